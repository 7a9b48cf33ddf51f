"""Keyed table changes: append, insert-if-absent, upsert, update, delete, surrogate ids.

Each operator takes the current table and a table of changes and returns the
new table; nothing is changed in place.  Writing the result to a new folder and
then switching readers to it keeps readers consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.clean import dedupe_keep_first
from quarry.session import materialize


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def append_rows(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union keeping duplicates; columns (nested fields too) absent on one side read as NULL."""
    return target.unionByName(incoming, allowMissingColumns=True)


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                     order_by: Sequence[Column | str]) -> DataFrame:
    """First write wins: add incoming rows whose key is not in the target.

    Within the batch the first row per key by ``order_by`` is taken.  Applying
    the same batch twice changes nothing.
    """
    first = dedupe_keep_first(incoming, keys, order_by)
    new_rows = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
           order_by: Sequence[Column | str]) -> DataFrame:
    """Last write wins for the supplied columns, NULLs included; other target columns survive.

    The newest incoming row per key (by ``order_by``) replaces the supplied
    columns of the matching target row, or is inserted when the key is new.
    """
    latest = dedupe_keep_first(incoming, keys, order_by, last=True)
    supplied = [c for c in incoming.columns if c not in keys]
    t = target.alias("t")
    n = latest.withColumn("_in", F.lit(True)).alias("n")
    joined = t.join(n, list(keys), "full_outer")
    cols = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in supplied:
            cols.append(F.when(F.col("n._in"), F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    extra = [F.col(f"n.{c}").alias(c) for c in supplied if c not in target.columns]
    return joined.select(*cols, *extra)


def update_by_key(target: DataFrame, changes: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Partial update by key: ``columns`` maps target column -> change column.

    A NULL change leaves the column as it was; changes for unknown keys are
    ignored and nothing is inserted.  Each key must appear at most once in
    ``changes``.
    """
    ch = changes.select(F.col(key).alias("_k"), *[F.col(v).alias(f"_new_{t}") for t, v in columns.items()])
    joined = target.join(ch, target[key] == ch["_k"], "left")
    return joined.select(*[
        F.coalesce(F.col(f"_new_{c}").cast(target.schema[c].dataType), target[c]).alias(c)
        if c in columns else target[c] for c in target.columns])


def changed_rows(target: DataFrame, changes: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Target rows that ``update_by_key`` would actually change."""
    ch = changes.select(F.col(key).alias("_k"), *[F.col(v).alias(f"_new_{t}") for t, v in columns.items()])
    differs = F.lit(False)
    for t in columns:
        differs = differs | (F.col(f"_new_{t}").isNotNull() & ~F.col(f"_new_{t}").eqNullSafe(target[t]))
    return target.join(ch, target[key] == ch["_k"], "inner").where(differs).select(*target.columns)


def delete_by_key(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key appears in ``keys``."""
    return target.join(keys.select(F.col(key)), [key], "left_anti")


def first_match_key(target: DataFrame, where: Column, id_col: str) -> DataFrame:
    """One-row frame holding the smallest ``id_col`` among matching rows (no row when none match)."""
    return target.where(where).agg(F.min(id_col).alias("_first")).where(F.col("_first").isNotNull())


def update_first_nested(target: DataFrame, where: Column, id_col: str, struct_col: str, field: str,
                        value: object) -> DataFrame:
    """Set ``struct_col.field = value`` on the first matching row (smallest ``id_col``).

    A NULL parent struct is first replaced by one whose fields are all NULL,
    so the field is created.  All other rows are unchanged.  The first match
    is a single-row aggregate, broadcast to mark the row to change.
    """
    first = first_match_key(target, where, id_col)
    marked = target.join(F.broadcast(first), target[id_col] == first["_first"], "left")
    stype = target.schema[struct_col].dataType
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stype.fields])
    parent = F.coalesce(F.col(struct_col), empty)
    updated = parent.withField(field, F.lit(value).cast(stype[field].dataType))
    return marked.select(*[
        F.when(F.col("_first").isNotNull(), updated).otherwise(F.col(struct_col)).alias(c)
        if c == struct_col else F.col(c) for c in target.columns])


def delete_first_match(target: DataFrame, where: Column, id_col: str) -> DataFrame:
    """Remove the first matching row (smallest ``id_col``); no match removes nothing."""
    first = first_match_key(target, where, id_col)
    return target.join(F.broadcast(first), target[id_col] == first["_first"], "left_anti")


def assign_ids(incoming: DataFrame, order_by: Sequence[str], start_after: int, out: str = "new_id",
               partitions: int | None = None) -> DataFrame:
    """Consecutive ids ``start_after + 1, + 2, ...`` in ``order_by`` order, without a single-task window.

    Rows are range-partitioned and sorted by ``order_by`` (which must be a
    total order) and stored once in the shared checkpoint folder, so that sizes
    and positions come from the same partitions.  Each row's id is its
    partition's offset (the sizes of earlier partitions, a tiny per-partition
    table) plus its position in the partition.  Position comes from
    ``monotonically_increasing_id``, whose low 33 bits count rows within a partition.
    """
    n = partitions or incoming.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(
        incoming.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_pid", "_off")
    # One row per partition: bounded by the partition count, safe to broadcast.
    out_df = ranged.join(F.broadcast(offsets), "_pid")
    return (out_df.withColumn(out, F.lit(start_after) + F.col("_off") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_off"))


def apply_defaults(incoming: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add omitted columns with their default; a column that is present keeps its NULLs."""
    return incoming.withColumns({c: v for c, v in defaults.items() if c not in incoming.columns})


def apply_generated(incoming: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Recompute generated columns, overriding any supplied value."""
    return incoming.withColumns(dict(exprs))
