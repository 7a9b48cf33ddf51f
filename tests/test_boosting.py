"""Boosted trees: what they learn, missing values, and how small a stored row is.  All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import boosting


def steps(spark, rows=600):
    """Label 10 where ``a`` > 3, 4 more where ``b`` is 4 or missing."""
    a, b = F.col("id") % 7, F.when(F.col("id") % 5 != 0, (F.col("id") % 5).cast("double"))
    return spark.range(rows).select("id", a.alias("a"), b.alias("b"), (F.when(a > 3, 10).otherwise(0) + F.when(F.coalesce(b, F.lit(4.0)) == 4, 4).otherwise(0)).alias("label"))


def test_steps_and_missing_values_are_learnt(spark, scratch_dir):
    df = steps(spark)
    model = boosting.fit_boosted_trees(df, ["a", "b"], "label", 20, 0.5, 2, 42)
    model.save(f"{scratch_dir}/trees")
    for m in (model, boosting.BoostedTrees.load(f"{scratch_dir}/trees")):
        assert m.transform(df).agg(F.max(F.abs(F.col("label") - F.col("prediction")))).first()[0] < 1e-4
    with pytest.raises(ValueError):
        boosting.fit_boosted_trees(df.limit(0), ["a", "b"], "label", 1, 0.3, 2, 42)


def test_sums_by_bin_match_a_plain_loop():
    rng = np.random.default_rng(1)
    sizes, rows = [5, 32, 1, 32], 3000
    bins = np.array([rng.integers(0, n, rows) for n in sizes], np.uint8)
    residual = rng.normal(size=rows) * 1000
    groups = boosting._groups([np.zeros(n - 1) for n in sizes])
    assert sorted(f for g in groups for f in g) == [0, 1, 2, 3]
    (sums,) = boosting._sums(sizes, groups, [], boosting.Tree([1], [15], []), [(bins[:, :1000], residual[:1000]), (bins[:, 1000:], residual[1000:])])
    for node, inside in enumerate((bins[1] <= 15, bins[1] > 15)):
        for f, size in enumerate(sizes):
            for b in range(size):
                here = inside & (bins[f] == b)
                assert sums[0, node, f, b] == here.sum()
                assert sums[1, node, f, b] == pytest.approx(residual[here].sum(), abs=1e-3)


def test_a_row_is_stored_in_a_byte_a_feature(spark):
    df = steps(spark, 5000).select(F.col("a").cast("double"), "b", F.col("label").cast("double"))
    edges = boosting._edges(df.drop("label"), 5000)
    assert [len(e) for e in edges] == [6, 3]
    blocks = list(boosting._to_blocks(edges, df.toArrow().to_batches()))
    assert sum(len(b["bins"][0].as_py()) + len(b["label"][0].as_py()) for b in blocks) == 5000 * (2 + 8)
