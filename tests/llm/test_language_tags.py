"""Language labels: forward-backward against all labellings, and accuracy on unseen made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from quarry.llm import language_tags


def test_probabilities_match_all_labellings():
    draw = np.random.default_rng(4)
    score, change, first = draw.normal(size=(8, 3)), draw.normal(size=(3, 3)), draw.normal(size=3)
    bounds = np.array([0, 1, 6, 6, 8])
    chance, expected = language_tags.label_chains(score, bounds, change, first)
    wanted, changes = np.zeros((8, 3)), np.zeros((3, 3))
    for low, high in zip(bounds, bounds[1:]):
        paths = list(itertools.product(range(3), repeat=high - low)) if high > low else []
        weight = np.array([np.exp(first[p[0]] + sum(score[low + i, k] for i, k in enumerate(p)) + sum(change[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, share in zip(paths, weight / weight.sum() if paths else []):
            for i, k in enumerate(path):
                wanted[low + i, k] += share
            for a, b in zip(path, path[1:]):
                changes[a, b] += share
    assert np.allclose(chance, wanted) and np.allclose(expected, changes)


def made_up_languages(seed):
    """Two languages of invented words with different endings and common words."""
    draw = random.Random(seed)
    stems = ["".join(draw.choices("aeioukstrnlm", k=draw.randint(2, 6))) for _ in range(900)]
    word = {"x": lambda: draw.choice(["the", "of", draw.choice(stems) + "ing", draw.choice(stems) + "ed"]),
            "y": lambda: draw.choice(["der", "über", draw.choice(stems) + "ung", draw.choice(stems) + "ße"])}
    return lambda lang, words: " ".join(word[lang]() for _ in range(words))


def test_unseen_texts_and_switches(spark, odd_docs, odd_rows, no_docs):
    speak = made_up_languages(3)
    rows = [(i, speak("xy"[i % 2], 1 + i % 50), "xy"[i % 2]) for i in range(500)] + [(None, "the", "y"), (7, None, "x"), (8, "of", None)]
    field = language_tags.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, speak("xy"[i % 2], 3 + i % 50)) for i in range(200)]
    found = {r.doc_id: r for r in language_tags.label_texts(spark.createDataFrame(new, "doc_id long, text string"), field).collect()}
    assert sum(found[i].lang_pred == "xy"[i % 2] for i in range(200)) >= 198

    parts = [speak("x", 30), speak("y", 50), speak("x", 20)]
    mixed = language_tags.label_texts(spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string"), field).first()
    assert 0.45 < mixed.score < 0.6
    assert [s.lang for s in mixed.spans] == ["x", "y", "x"]
    whole = " ".join(parts).encode()
    assert abs(mixed.spans[1].start - len(parts[0].encode())) < 20 and mixed.spans[2].end == len(whole)

    odd = language_tags.label_texts(odd_docs, field).collect()
    texts = {r[0]: r[1] for r in odd_rows}
    assert len(odd) == len(odd_rows)
    for r in odd:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or "")) == (not r.spans) and 0 <= r.score <= 1
    assert language_tags.label_texts(no_docs, field).count() == 0


def test_without_languages_all_is_undetermined(spark, odd_docs, odd_rows):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = language_tags.label_texts(odd_docs, language_tags.learn_languages(docs)).collect()
    assert len(found) == len(odd_rows) and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
