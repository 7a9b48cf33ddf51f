"""Data jobs per domain.  Each job is a function of DataFrames (the transformation)
plus a ``*_job(spark, root)`` function that reads the raw tables below ``root``
and returns the lazy result."""
