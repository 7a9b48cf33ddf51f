"""Table rules as queries: row checks, uniqueness, references, guarded deletes and validated loads.

Parquet tables enforce no constraints, so rules are evaluated as set-based
checks that return the violating rows, and loads split a batch into accepted
and quarantined rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row rule: ``passes`` must be true; a NULL outcome counts as a pass, as in SQL CHECK."""

    name: str
    passes: Column


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(r.passes, F.lit(True)), F.lit(r.name)) for r in rules]))


def check_rows(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()) -> DataFrame:
    """Rows breaking at least one rule, with ``failed_rules`` naming every broken rule."""
    out = df.withColumn("failed_rules", failed_rules(rules))
    out = out.where(F.size("failed_rules") > 0)
    return out.select(*keep, "failed_rules") if keep else out


def check_unique(df: DataFrame, keys: Sequence[str], primary: bool = False) -> DataFrame:
    """Key values held by more than one row, with their count.

    NULL-containing keys may repeat unless ``primary``; a primary key rejects
    NULLs outright, so they are reported too.
    """
    src = df
    if not primary:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        src = df.where(cond)
    counts = src.groupBy(*keys).agg(F.count("*").alias("row_count"))
    if primary:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        return counts.where((F.col("row_count") > 1) | any_null)
    return counts.where(F.col("row_count") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row; a NULL key passes."""
    parent_key = parent_key or child_key
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    orphans = child.where(F.col(child_key).isNotNull())
    return orphans.join(parents, orphans[child_key] == parents["_pk"], "left_anti")


def restrict_delete(parent: DataFrame, key: str, requested: DataFrame,
                    children: Sequence[tuple[DataFrame, str]]) -> tuple[DataFrame, DataFrame]:
    """Delete requested parents unless a child references them.

    Returns (blockers, remaining parent table): blockers are requested keys
    still referenced, remaining is the parent without the unreferenced
    requested keys.
    """
    req = requested.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    refs = None
    for child, ckey in children:
        r = child.select(F.col(ckey).alias(key)).where(F.col(key).isNotNull())
        refs = r if refs is None else refs.unionByName(r)
    blockers = req.join(refs.distinct(), [key], "left_semi") if refs is not None else req.limit(0)
    deletable = req.join(blockers, [key], "left_anti")
    remaining = parent.join(deletable, [key], "left_anti")
    return blockers, remaining


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected-with-``failed_rules``) by row rules."""
    tagged = df.withColumn("failed_rules", failed_rules(rules))
    accepted = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = tagged.where(F.size("failed_rules") > 0)
    return accepted, rejected


def validated_load(target: DataFrame | None, incoming: DataFrame, rules: Sequence[Rule],
                   mode: str = "row") -> tuple[DataFrame, DataFrame]:
    """Validate a batch, then load: returns (new target, rejected rows with reasons).

    ``row`` mode loads the good rows and quarantines the bad ones; ``batch``
    mode loads nothing when any row is bad (the check is a single flag).
    """
    accepted, rejected = split_valid(incoming, rules)
    if mode == "batch":
        any_bad = rejected.limit(1).count() > 0
        if any_bad:
            accepted = accepted.limit(0)
    elif mode != "row":
        raise ValueError("mode must be 'row' or 'batch'")
    loaded = accepted if target is None else target.unionByName(accepted, allowMissingColumns=True)
    return loaded, rejected
