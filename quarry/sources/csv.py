"""CSV readers and writer.

Missing values arrive as empty fields, ``NaN`` or ``None`` text; readers turn
them into SQL NULL at the source.  Header names are trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parse import parse_double

# Text that means "no value" in the CSV exports.
NA_TOKENS = ("", "NaN", "None")


def _nullify(df: DataFrame, na_tokens: Sequence[str]) -> DataFrame:
    out = df.toDF(*[c.strip() for c in df.columns])
    texts = [f.name for f in out.schema.fields if isinstance(f.dataType, T.StringType)]
    return out.withColumns({c: F.when(~F.col(c).isin(list(na_tokens)), F.col(c)) for c in texts})


def read_csv_inferred(spark: SparkSession, path: str, na_tokens: Sequence[str] = NA_TOKENS,
                      date_cols: Sequence[str] = ()) -> DataFrame:
    """Header CSV with inferred types; named columns parsed as dates.

    Missing-value text is blanked first, so it doesn't decide a column's type:
    whole numbers, numbers, else text.  Costs an extra pass over the files;
    prefer ``read_csv_typed`` for large inputs.
    """
    df = read_csv_strings(spark, path, na_tokens)
    others = [c for c in df.columns if c not in date_cols]
    bad = lambda c, value: F.count_if(F.col(c).isNotNull() & value.isNull())
    row = df.agg(F.lit(0), *[m for c in others for m in (bad(c, F.col(c).try_cast("bigint")), bad(c, parse_double(c)), F.count(c))]).first()
    types = {}
    for c, not_whole, not_number, count in zip(others, row[1::3], row[2::3], row[3::3]):
        if count and not not_number:
            types[c] = parse_double(c) if not_whole else F.col(c).cast("bigint")
    return df.withColumns({**types, **{c: F.to_date(F.col(c)) for c in date_cols}})


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   na_tokens: Sequence[str] = NA_TOKENS, line_breaks: bool = False) -> DataFrame:
    """Header CSV with an explicit schema applied by position; unparsable fields and ``na_tokens`` become NULL.

    With ``line_breaks`` quoted texts may hold some; each file is then read by one task.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _nullify(spark.read.schema(texts).option("header", True).option("escape", '"').option("multiLine", line_breaks).csv(path), na_tokens)

    def typed(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return c
        if isinstance(f.dataType, T.DoubleType):
            return F.coalesce(parse_double(c), F.when(c.isin("Infinity", "-Infinity"), c.try_cast("double")))
        return c.try_cast(f.dataType)

    return raw.select(*[typed(f).alias(f.name) for f in schema.fields])


def read_csv_strings(spark: SparkSession, path: str, na_tokens: Sequence[str] = (), line_breaks: bool = False) -> DataFrame:
    """Header CSV with every column as text, to be typed later; ``line_breaks`` as in :func:`read_csv_typed`."""
    df = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
          .option("multiLine", line_breaks).csv(path))
    return _nullify(df, na_tokens) if na_tokens else df.toDF(*[c.strip() for c in df.columns])


def write_csv(df: DataFrame, path: str, lines_a_file: int = 0) -> None:
    """Overwrite ``path`` with header CSV files (no index column) of at most ``lines_a_file`` rows, if given.

    Spaces and quotes in texts are kept.
    """
    (df.write.mode("overwrite").option("header", True).option("maxRecordsPerFile", lines_a_file).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
