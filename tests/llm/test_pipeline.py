"""The corpus pipeline, stage by stage, on odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_docs, no_docs, scratch_dir):
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    for start in (odd_docs, no_docs):
        docs = start
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            kept = stage(spark, docs, scratch_dir)
            path = f"{scratch_dir}/{start.count()}-{number}"
            kept.write.parquet(path)
            if name != "packing":
                assert kept.columns == start.columns
            docs = spark.read.parquet(path)
            if name == "near duplicates":
                assert all(n == 1 for n in Counter(r.text for r in docs.collect()).values())
        assert (docs.count() > 0) == (start is odd_docs)


def _made_up_texts(count):
    draw = random.Random(2)
    return [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(count)]


def test_different_texts_of_one_id_stay_and_copies_without_id_go(spark):
    """Texts are made up."""
    *texts, shared, copied = _made_up_texts(32)
    rows = [*((7, t, "a") for t in texts), (7, shared, "a"), (3, shared, "a"), *[(None, copied, "a")] * 3, (None, copied, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert Counter(kept) == Counter([*((7, t) for t in texts), (3, shared), (None, copied)])


def test_mix_meets_targets_where_rows_share_an_id_or_have_none(spark):
    """Texts are made up. All have 40 words, so 91 rows are shared out 5 to 2."""
    texts = _made_up_texts(90)
    rows = [(None if i % 2 else 1, t, "a" if i < 60 else "b") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    mixed = Counter(r.source for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert abs(mixed["a"] - 91 * 5 / 7) <= 1 and abs(mixed["b"] - 91 * 2 / 7) <= 1
