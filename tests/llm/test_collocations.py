"""Phrases and their counts against a plain-Python count of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import collocations, fingerprints, tables


def mined(rows, most=2000, least=10):
    counts, totals = {}, Counter()
    for text, lang in rows:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            held.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, held in counts.items():
        ranked = []
        for phrase, a in held.items():
            if len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and phrase in (p[:2], p[1:]) and c >= least and 100 * c >= 50 * a for p, c in held.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (held[phrase[:k]] * held[phrase[k:]]), k, held[phrase[:k]], held[phrase[k:]])
                                 for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, n, p.decode(), -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def made_up_texts():
    draw = random.Random(6)
    words = ["Stone", "river", "über", "don't", "x1", "日本", "new", "york", "city", "a"]
    rows = [(" ".join(draw.choices(words, k=40)) + draw.choice([". ", ",", "\n", "\x0b", "\t ", ""]) + "New  York\tCity", draw.choice(["en", "de", None])) for _ in range(120)]
    return rows + [(None, "en"), ("", "en"), (" \t", None), ("...!", "de"), ("alone", "fr"), ("again " * 5000, "en"), ("w" * 5000, "en"), rows[0], rows[0]]


def test_phrases_match_plain_counts(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, lang, 1, "s") for t, lang in rows], "text string, lang string, a int, score string").repartition(3)
    assert sorted(map(tuple, collocations.mine_collocations(docs).collect())) == mined(rows)
    assert sorted(map(tuple, collocations.mine_collocations(docs, most=7, least=3).collect())) == mined(rows, 7, 3)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_many_groups_give_the_same_filter(spark):
    docs = spark.createDataFrame([(t, lang or "und") for t, lang in made_up_texts()], "text string, lang string")
    few, many = (collocations.frequent_filter(docs, 2, 10, None, bits) for bits in (0, 5))
    assert few.any() and (few == many).all()


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 10 ** 12 + 1, 10 ** 13 + 3, 10 ** 12 + 7
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(*[F.col(c).cast("decimal(14,0)").alias(c) for c in "alr"])
    assert row.select(F.expr("(a * a * 1000000) div (l * r)")).first()[0] == 10 ** 6 * a * a // (l * r)


def test_colliding_fingerprints_are_told_apart():
    things = np.array([5, 7, 5, 9, 7, 5, 9])
    first = np.empty(7, int)
    for some, pointer in collocations.same_occurrences(np.zeros(7, np.uint64), lambda a, b: things[a] == things[b]):
        first[some] = pointer
    assert first.tolist() == [0, 1, 0, 3, 1, 0, 3]


def test_words_are_compared_to_their_last_letter():
    texts = pa.array(["abcdefgh abcdefgi abcdefghijklmnopq abcdefghijklmnopr abc abd abcdefgh", "abcdefghijklmnopq abc"], pa.large_string())
    words = collocations.read_words(pa.RecordBatch.from_pydict({"lang": ["x", "x"]}), texts)
    every = [(i, j) for i in range(9) for j in range(9)]
    same = collocations._same_letters(words)(*np.array(every).T)
    named = " ".join(texts.to_pylist()).split()
    assert same.tolist() == [named[i] == named[j] for i, j in every]


def test_texts_cut_into_slices_stay_whole():
    """Slices of a few letters, also behind a null and a text longer than a slice."""
    texts = ["Ab ü", None, "", "x" * 50, "C d", "É", "last"]
    slices = list(tables.text_slices(iter([pa.RecordBatch.from_pydict({"text": texts, "n": range(7)})]), 8))
    assert len(slices) > 3 and [n for b, _ in slices for n in b.column("n").to_pylist()] == list(range(7))
    found = []
    for _, part in slices:
        letters, bounds = tables.letters(part)
        found += [letters[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
    assert found == ["ab ü", "", "", "x" * 50, "c d", "É", "last"]


def test_fingerprints_do_not_depend_on_the_place():
    values = np.frombuffer(b"abcabcxabc", np.uint8)
    a, b, c, d = fingerprints.of_parts(values, np.array([0, 3, 4, 7]), np.array([3, 6, 7, 10])).tolist()
    assert a == b == d != c


def test_fingerprint_blocks_compress_well():
    codes = np.sort(np.random.default_rng(3).integers(0, 1 << 32, 50_000, dtype=np.uint32))
    block = collocations.packed(codes)
    assert (collocations.unpacked(block) == codes).all()
    assert len(pa.compress(block, "lz4", asbytes=True)) < 0.85 * len(pa.compress(codes.tobytes(), "lz4", asbytes=True))


def test_counts_leave_a_task_in_alphabetical_order():
    found = collocations.counted(pa.array(["en", "de", "en"]), pa.array(["b c", "über", "a b"]), np.array([3, 1, 2]))
    assert found.to_pylist() == [{"lang": "en", "phrase": "a b", "count": 2}, {"lang": "en", "phrase": "b c", "count": 3}, {"lang": "de", "phrase": "über", "count": 1}]
