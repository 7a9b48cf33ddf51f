"""quarry: DataFrame operators and data jobs for retail, sales, staff, weather,
hospital, app-store and ride data, built on Spark's public API.

Operators are plain functions from DataFrames to DataFrames (or from Columns to
Columns), so they compose with ``DataFrame.transform``.  Jobs in
``quarry.plans`` read raw tables from a folder and return lazy results.
"""

__version__ = "0.1.0"
