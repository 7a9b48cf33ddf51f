"""Column functions: each takes Columns (or column names) and returns a Column.

All of them are built from Spark's native expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""
