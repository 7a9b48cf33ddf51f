"""Small tables with odd rows for the text-corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, score string, size string, shard string, sequence_id string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: null, empty, blank and very long texts, repeated rows, null sources."""
    draw = random.Random(5)
    words = ["stone", "river", "Über", "don't", "x1", "a,b", "naïve", "<|endoftext|>", "café.", "THE"]
    prose = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    texts = [None, "", " ", "\n\t ", "one", "two words", "a  b   c", " lead", "trail ", "l1\nl2 \n l3\x0bz", "日本 語 x",
             "very long " * 6000, "w" * 5000, *prose, prose[3], prose[3]]
    sources = [None, "a", "b", "c", "b", "b"]
    rows = [(i, text, sources[i % 6], "s", "z", "h", "q") for i, text in enumerate(texts)]
    return [*rows, rows[20], rows[20]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
