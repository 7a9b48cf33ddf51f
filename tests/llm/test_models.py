"""The language model and the quality classifier on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import classifier, language_model


def test_word_scores_follow_their_formula(odd_docs, odd_rows, no_docs):
    found = sorted(map(tuple, language_model.score_texts(odd_docs, F.col("doc_id") % 3 != 0)
                       .select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()))
    words = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    counts = Counter(w for d, t, *_ in odd_rows if d % 3 for w in words(t))
    total, types = sum(counts.values()), len(counts)
    for (doc_id, n, known, train, base, score), row in zip(found, sorted(odd_rows, key=lambda r: r[0]), strict=True):
        text = words(row[1])
        wanted = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in text)
        assert (doc_id, n, known, train) == (row[0], len(text), sum(counts[w] > 0 for w in text), total)
        assert abs(base - wanted) < 1e-6 * abs(wanted) and score < 0
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0
    assert language_model.score_texts(odd_docs, F.lit(False)).count() == len(odd_rows)


def test_context_helps_on_held_out_texts(spark):
    """Two made-up languages that never mix: the words before tell which one goes on."""
    draw = random.Random(4)
    kinds = [[f"{a}{b}" for a in letters for b in letters] for letters in ("abcdefgh", "stuvwxyz")]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=80))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = language_model.score_texts(docs, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1").agg(F.sum("base_score"), F.sum("score")).first()
    assert held[1] > 0.9 * held[0]  # nearer to zero: a better score


def test_class_shares_are_probabilities():
    draw = np.random.default_rng(0)
    shape = language_model._CONTEXTS, language_model._CLASSES
    weights = language_model.Weights(draw.normal(size=shape), draw.normal(size=shape), draw.normal(size=(language_model._PAIRS, shape[1])))
    assert np.allclose(np.exp(weights.log_shares(np.arange(shape[0] ** 2)[::97])).sum(axis=1), 1)


def test_classifier_finds_poor_texts_it_has_not_seen(spark, odd_docs, odd_rows, no_docs):
    draw = random.Random(8)
    good = lambda: ". ".join(" ".join(draw.choices(["stone", "river", "walks", "under", "green", "and"], k=9)).capitalize() for _ in range(6))
    poor = [lambda: "BUY NOW!! " * draw.randint(5, 60), lambda: " | ".join(draw.choices("abcdef", k=60)), lambda: "same " * draw.randint(9, 99)]
    rows = [(i, poor[i % 3]() if i % 4 == 0 else good()) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in rows] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    held_out = classifier.is_held_out(F.col("doc_id"))
    scores = {r.doc_id: r.score for r in classifier.score_quality(docs, labels, held_out).where(held_out).collect()}
    assert len(scores) > 100 and all((s >= 0.3) == (d % 4 != 0) for d, s in scores.items())
    odd = classifier.score_quality(odd_docs, labels, held_out).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    assert classifier.score_quality(no_docs, labels, held_out).count() == 0
    assert {round(r.score, 6) for r in classifier.score_quality(odd_docs, labels.limit(0), held_out).collect()} == {0.5}


def test_repeated_labels_leave_room_for_others(spark):
    """Made-up texts; the label that is taken first comes 300 times."""
    docs = spark.createDataFrame([(i, "same " * 50 if i % 2 else f"A stone walks under river {i}. ") for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    often = labels.orderBy(F.xxhash64("doc_id")).limit(1).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("_n")
    model = classifier.fit_quality(docs, labels.unionByName(often), most_labels=200)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", classifier.quality_of_text(model)("text").alias("score")).collect()}
    assert all((s > 0.5) == (d % 2 == 0) for d, s in scores.items())
