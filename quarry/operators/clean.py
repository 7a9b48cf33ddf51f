"""Projection, filtering, imputation and de-duplication operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import parse_double
from quarry.operators.median import exact_median


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_null_rows(df: DataFrame, subset: Sequence[str], empty_is_null: bool = False) -> DataFrame:
    """Drop rows missing any of ``subset``; optionally empty text counts as missing."""
    cond = F.lit(True)
    for c in subset:
        present = F.col(c).isNotNull()
        if empty_is_null:
            present = present & (F.col(c).cast("string") != F.lit(""))
        cond = cond & present
    return df.where(cond)


def match_any_path(df: DataFrame, paths: Sequence[str], value: object) -> DataFrame:
    """Rows where any of the (possibly nested) column paths equals ``value``; NULL never matches."""
    cond = F.lit(False)
    for p in paths:
        cond = cond | F.coalesce(F.col(p) == F.lit(value), F.lit(False))
    return df.where(cond)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def replace_invalid_with_median(df: DataFrame, col: str) -> DataFrame:
    """Replace NULL, NaN or non-positive values with the exact median of the positive values."""
    c = F.col(col)
    m = exact_median(df.where(c > 0), col)
    invalid = c.isNull() | F.isnan(c) | (c <= 0)
    return df.withColumn(col, F.when(invalid, F.lit(m).cast("double")).otherwise(c))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column to another row (NULLs compare equal), keeping one.

    Runs as a hash aggregate with map-side combining, so a row repeated many
    times collapses before the shuffle.
    """
    return df.dropDuplicates()


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                      last: bool = False) -> DataFrame:
    """One row per key: the first (or, with ``last``, the final) row by ``order_by``.

    ``order_by`` must be a total order within each key.  Uses ``min_by``/``max_by``
    on a struct of the row, which aggregates map-side, so a key holding a large
    share of the rows is reduced before the shuffle instead of landing whole in
    one task.
    """
    cols = [c for c in df.columns]
    order = F.struct(*[_c(o) for o in order_by])
    row = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by(row, order) if last else F.min_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def cast_all_or_nothing(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns; if any non-NULL value fails to cast, the result is empty.

    The check is one aggregate over the input whose single flag decides the
    result: all rows when no value failed, none otherwise.
    """
    read = {c: parse_double(c) if t == "double" else F.col(c).try_cast(t) for c, t in types.items()}
    failed = F.lit(False)
    for c, value in read.items():
        failed = failed | (F.col(c).isNotNull() & value.isNull())
    any_failed = df.agg(F.max(failed.cast("int"))).first()[0]
    casted = df.withColumns(read)
    return casted.where(F.lit(not any_failed))


def nest_fields(df: DataFrame, groups: Mapping[str, Mapping[str, str]], drop: bool = True) -> DataFrame:
    """Gather flat columns into structs: ``groups`` maps struct name -> {field: source column}."""
    structs = {name: F.struct(*[F.col(src).alias(field) for field, src in fields.items()])
               for name, fields in groups.items()}
    out = df.withColumns(structs)
    if drop:
        used = {src for fields in groups.values() for src in fields.values()} - set(groups)
        out = out.drop(*used)
    return out
