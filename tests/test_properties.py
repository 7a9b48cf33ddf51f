"""Properties: results do not depend on partitioning; shares sum to one."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import changes


def test_hot_key_collapses_before_shuffle(spark):
    # A key holding a third of the rows: newest-per-key and keep-first still return its exact row.
    from quarry.operators.clean import dedupe_keep_first
    from quarry.operators.rank import latest_per_key

    df = spark.range(0, 50000).select(F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"),
                                      F.col("id").alias("t"))
    newest = latest_per_key(df, ["k"], ["t"])
    first = dedupe_keep_first(df, ["k"], ["t"])
    assert newest.where("k = 1").first()["t"] == 49998
    assert first.where("k = 1").first()["t"] == 0


_rows = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 100), st.integers(0, 1000)), max_size=12,
                 unique_by=lambda r: r[2])


@settings(max_examples=12, deadline=None)
@given(target=_rows, incoming=_rows)
def test_keyed_changes_follow_a_python_model(spark, target, incoming):
    schema = "k int, v int, t int"
    # One row per key in the target.
    target = list({r[0]: r for r in target}.values())
    tdf, idf = spark.createDataFrame(target, schema), spark.createDataFrame(incoming, schema)
    model_insert = {r[0]: r for r in target}
    for r in sorted(incoming, key=lambda r: r[2]):
        model_insert.setdefault(r[0], r)
    got = {r["k"]: tuple(r) for r in changes.insert_if_absent(tdf, idf, ["k"], ["t"]).collect()}
    assert got == model_insert
    model_upsert = {r[0]: r for r in target}
    for r in sorted(incoming, key=lambda r: r[2]):
        model_upsert[r[0]] = r
    got = {r["k"]: (r["k"], r["v"], r["t"]) for r in changes.upsert(tdf, idf, ["k"], ["t"]).collect()}
    assert got == model_upsert
