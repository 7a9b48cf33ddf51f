"""Column types and fill of CSV exports that come without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.csv import NA_TOKENS, read_csv_strings, read_csv_typed

_WHOLE = r"-?(0|[1-9][0-9]*)"
_NUMBER = _WHOLE + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def profile_csv(spark: SparkSession, path: str, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """One row per column of header CSV files: ``column_name``, ``type``, ``filled``, ``missing``, ``distinct_values``.

    The type is the first of bigint, double, date and string that every filled field
    fits; spaces belong to a field.  Fields are counted by value first, so types are
    tested once for each different value and a frequent one doesn't burden a task.
    """
    fields = read_csv_strings(spark, path, na_tokens, line_breaks=True)
    cell = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
    values = (fields.select(F.explode(F.array(*[cell(c) for c in fields.columns])).alias("_f"))
              .groupBy("_f.column_name", "_f.value").agg(F.count("*").alias("n")))
    value = F.col("value")
    fits = lambda pattern, kind: F.every(value.isNull() | (value.rlike(rf"\A{pattern}\z") & value.try_cast(kind).isNotNull()))
    filled = F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0))
    kind = (F.when(F.count("value") == 0, "string").when(fits(_WHOLE, "bigint"), "bigint")
            .when(fits(_NUMBER, "double"), "double").when(fits(_DAY, "date"), "date").otherwise("string"))
    return values.groupBy("column_name").agg(
        kind.alias("type"), filled.alias("filled"), (F.sum("n") - filled).alias("missing"), F.count("value").alias("distinct_values"))


def read_csv_profiled(spark: SparkSession, path: str, profile: DataFrame) -> DataFrame:
    """The files with the types that their profile (one row per column) derived."""
    types = {r.column_name: r.type for r in profile.select("column_name", "type").collect()}
    names = read_csv_strings(spark, path).columns
    schema = T.StructType([T.StructField(c, T.DataType.fromDDL(types[c])) for c in names])
    return read_csv_typed(spark, path, schema, line_breaks=True)
