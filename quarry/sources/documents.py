"""JSON document exports with object-id and date wrappers, and flattening of nested documents.

Exports hold one JSON object per line.  An id column is written as
``{"$oid": "<24 hex>"}`` and timestamps as ``{"$date": "<ISO-8601 with offset>"}``; the
reader unwraps both.  JSON Lines (not one big array) keeps the files
splittable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 with the zone offset (``Z`` in a UTC session).
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def wrap_for_export(df: DataFrame, id_col: str | None = "_id", date_cols: Sequence[str] = ()) -> DataFrame:
    """Wrap the id column as ``{$oid}`` and timestamp columns as ``{$date}``."""
    cols = {}
    if id_col and id_col in df.columns:
        cols[id_col] = F.struct(F.col(id_col).alias("$oid"))
    for c in date_cols:
        cols[c] = F.when(F.col(c).isNotNull(), F.struct(F.date_format(F.col(c), ISO_INSTANT).alias("$date")))
    return df.withColumns(cols)


def write_documents(df: DataFrame, path: str, id_col: str | None = "_id", date_cols: Sequence[str] = (),
                    mode: str = "append") -> None:
    """Write documents as JSON Lines with wrappers (appending by default)."""
    wrap_for_export(df, id_col, date_cols).write.mode(mode).json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType, id_col: str | None = "_id",
                   date_cols: Sequence[str] = (), one_array: bool = False) -> DataFrame:
    """Read a wrapped JSON export into ``schema`` (id as text, dates as timestamps; bad dates NULL).

    ``one_array`` reads files that hold one JSON array over many lines, each file by one task.
    """
    fields = []
    for f in schema.fields:
        if f.name == id_col:
            fields.append(T.StructField(f.name, T.StructType([T.StructField("$oid", T.StringType())])))
        elif f.name in date_cols:
            fields.append(T.StructField(f.name, T.StructType([T.StructField("$date", T.StringType())])))
        else:
            fields.append(f)
    raw = spark.read.schema(T.StructType(fields)).json(path, multiLine=one_array)
    cols = {}
    if id_col and id_col in schema.fieldNames():
        cols[id_col] = F.col(id_col)["$oid"]
    for c in date_cols:
        cols[c] = F.col(c)["$date"].try_cast("timestamp")
    return raw.withColumns(cols).select(*schema.fieldNames())


def flatten_dotted(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields as flat ``parent.child`` columns, in schema order."""
    def walk(prefix: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from walk(prefix + [f.name], f.dataType)
        else:
            yield prefix

    cols = []
    for f in df.schema.fields:
        for path in walk([f.name], f.dataType):
            ref = F.col(path[0])
            for p in path[1:]:
                ref = ref.getField(p)
            cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)
