"""The language of every word, and of whole texts, by a linear-chain conditional random field.

A word's affixes, letter n-grams and its place in a lexicon speak for each language;
learned transitions say how often neighbouring words change language.  Forward-backward
sums over all ways to label a text, so each word gets a probability for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import fingerprints, tables

_SLICE_BYTES = 16 << 20
# N-grams of letters with one space at either end of a word, so that affixes are n-grams too.
_SIZES = (2, 3, 4)
_GRAM_BITS, _LEXICON_BITS = 16, 17
_POSITIONS = 1 << 17
# Each sampled text teaches by two passages of 32 words; passages of eight texts are joined to one that changes language.
_PASSAGES, _PASSAGE_WORDS, _WORD_LETTERS, _JOINED = 2, 32, 40, 8
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
_SPAN = "array<struct<start: long, end: long, lang: string>>"


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters with spaces between words, the words' starts and ends, and per text its first letter and first word."""
    letters, bounds = tables.letters(pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())))
    inside = _LETTERS[letters]
    starts, ends = tables.runs(inside, bounds)
    spaced = np.concatenate([[32], np.where(inside, letters, 32), np.full(8, 32)]).astype(np.uint8)
    return spaced, starts + 1, ends + 1, bounds, np.searchsorted(starts, bounds)


def _grams(spaced: np.ndarray, low: int, high: int) -> Iterator[np.ndarray]:
    """For each n-gram size the table rows of the n-grams that start from ``low`` to ``high``."""
    eight = np.ndarray(high - low, "<u8", spaced, low, (1,))
    for size in _SIZES:
        yield ((eight << np.uint64(64 - 8 * size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)


@dataclass
class Field:
    """Weights by language: of n-grams (a table for each size), of lexicon words, of language changes and first words."""

    langs: list[str]
    grams: np.ndarray
    lexicon: np.ndarray  # fingerprints of known words, each in the row that its highest bits name
    known: np.ndarray
    change: np.ndarray
    first: np.ndarray

    def score_words(self, spaced: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each word's score for each language."""
        codes = fingerprints.of_parts(spaced, starts, ends)
        row = (codes >> np.uint64(64 - _LEXICON_BITS)).astype(np.int64)
        score = np.where((self.lexicon[row] == codes)[:, None], self.known[row], np.float32(0))
        done = 0
        while done < len(starts):
            low = int(starts[done]) - 1
            stop = max(done + 1, int(np.searchsorted(ends, low + _POSITIONS, side="right")))
            high = int(ends[stop - 1]) + 1
            for size, table, rows in zip(_SIZES, self.grams, _grams(spaced, low, high)):
                total = np.zeros((high - low + 1, len(self.langs)))
                np.cumsum(table[rows], axis=0, out=total[1:])
                first = starts[done:stop] - 1 - low
                score[done:stop] += total[np.maximum(first, ends[done:stop] + 2 - size - low)] - total[first]
            done = stop
        return score


def label_chains(score: np.ndarray, bounds: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels of each word, and the expected number of each change of label, by forward-backward.

    Chain i holds the words from ``bounds[i]`` to ``bounds[i + 1]``.  All chains advance
    together, one word a step.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, longest = bounds[:-1][order], int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")  # chains with more than t words
    own = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -40)) if len(score) else score
    change = np.exp(change - change.max()).astype(own.dtype)
    forward, expected = np.empty_like(own), np.zeros(change.shape)
    state = np.broadcast_to(np.exp(first - first.max()).astype(own.dtype), (len(starts), len(first)))
    for t in range(longest):
        at = starts[:active[t]] + t
        state = (state[:active[t]] @ change if t else state[:active[t]]) * own[at]
        state = state / state.sum(axis=1, keepdims=True)
        forward[at] = state
    after = np.zeros((0, len(first)), own.dtype)
    for t in range(longest - 1, -1, -1):
        at = starts[:active[t]] + t
        back = np.ones((active[t], len(first)), own.dtype)
        if len(after):
            before = forward[at[:len(after)]]
            back[:len(after)] = after @ change.T
            scale = 1 / (before * back[:len(after)]).sum(axis=1, keepdims=True)
            expected += (before * scale).T @ after * change
            back[:len(after)] *= scale
        after = own[at] * back
        after /= after.sum(axis=1, keepdims=True)
        forward[at] *= back
    return forward / forward.sum(axis=1, keepdims=True), expected


def fit_field(passages: pd.DataFrame, steps: int = 40, rate: float = 0.15, shrink: float = 0.01) -> Field:
    """Fit a field to passages (``text``, ``lang``) by gradient steps on the likelihood of all labels.

    Passages are shuffled and joined, so that the field meets texts that change language.
    """
    langs = sorted(passages["lang"].unique())
    passages = passages.sample(frac=1, random_state=1)
    spaced, starts, ends, _, bounds = read_words(pa.array(passages["text"], pa.large_string()))
    count, kinds = len(starts), len(langs)
    label = np.repeat(np.searchsorted(langs, passages["lang"]), np.diff(bounds))
    chains = np.unique(np.append(bounds[::_JOINED], count))

    # Every different word is looked at once.
    codes = fingerprints.of_parts(spaced, starts, ends)
    unique, example, word, often = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    sizes = (ends - starts)[example]
    rows, owners = [], []
    for size, table in zip(_SIZES, _grams(spaced, 0, len(spaced) - 8)):
        held = np.maximum(sizes + 3 - size, 0)
        owner = np.repeat(np.arange(len(unique)), held)
        rows.append(table[np.repeat(starts[example] - 1 - np.cumsum(held) + held, held) + np.arange(len(owner))])
        owners.append(owner)
    # Words seen once say little beyond their letters; where two share a row, the more frequent stays.
    common = np.flatnonzero(often > 2)
    common = common[np.argsort(often[common], kind="stable")]
    place = (unique >> np.uint64(64 - _LEXICON_BITS)).astype(np.int64)
    lexicon = np.zeros(1 << _LEXICON_BITS, np.uint64)
    lexicon[place[common]] = unique[common]
    listed = (lexicon[place] == unique)[:, None]

    weights = [np.zeros((len(_SIZES), 1 << _GRAM_BITS, kinds)), np.zeros((1 << _LEXICON_BITS, kinds)), np.zeros((kinds, kinds)), np.zeros(kinds)]
    moved = [np.full(w.shape, 10.0) for w in weights]
    inner = np.ones(count, bool)
    inner[chains[:-1]] = False
    changes = np.zeros((kinds, kinds))
    np.add.at(changes, (label[:-1][inner[1:]], label[1:][inner[1:]]), 1)
    summed = lambda at, values, size: np.stack([np.bincount(at, values[:, k], size) for k in range(kinds)], axis=1)
    for _ in range(steps if count else 0):
        grams, known, change, first = weights
        score = np.where(listed, known[place], 0)
        for table, at, owner in zip(grams, rows, owners):
            score += summed(owner, table[at], len(unique))
        chance, expected = label_chains(score[word], chains, change, first)
        missed = -chance
        missed[np.arange(count), label] += 1
        by_word = summed(word, missed, len(unique))
        slopes = [np.stack([summed(at, by_word[owner], 1 << _GRAM_BITS) for at, owner in zip(rows, owners)]),
                  summed(place, np.where(listed, by_word, 0), 1 << _LEXICON_BITS), changes - expected, missed[chains[:-1]].sum(axis=0)]
        for weight, slope, sum_of_squares in zip(weights, slopes, moved):
            slope = slope - shrink * weight
            sum_of_squares += slope ** 2
            weight += rate * slope / np.sqrt(sum_of_squares)
    grams, known, change, first = (w.astype(np.float32) for w in weights)
    return Field(langs, grams, lexicon, known, change, first)


def learn_languages(docs: DataFrame, most_texts: int = 2000) -> Field:
    """Fit a field to ``text`` and ``lang`` of at most ``most_texts`` documents of each language, lowest hashes first.

    Rows without doc_id, language or text teach nothing; of rows that share an id and a language one counts.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null")
    first = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = (known.select("doc_id", "lang", F.xxhash64("doc_id").alias("_hash")).distinct()
              .withColumn("_row", F.row_number().over(first)).where(F.col("_row") <= most_texts)
              .select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")))

    @F.pandas_udf("string")
    def passages(texts: pd.Series) -> pd.Series:
        def taken(text: str) -> str:
            words = text.split()
            starts = sorted({max(0, (len(words) - _PASSAGE_WORDS) * i // _PASSAGES) for i in range(_PASSAGES)})
            return "\n".join(" ".join(w[:_WORD_LETTERS] for w in words[s:s + _PASSAGE_WORDS]) for s in starts)
        return texts.map(taken)

    # The chosen ids are few enough to go to every task, so no text is shuffled for them.
    sample = (known.join(F.broadcast(chosen), (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang")))
              .select("doc_id", "lang", passages("text").alias("text")).groupBy("doc_id", "lang").agg(F.min("text").alias("text")).toPandas())
    sample = sample.sort_values(["lang", "doc_id"]).assign(text=lambda x: x["text"].str.split("\n")).explode("text")
    return fit_field(sample[["text", "lang"]].astype(object))


def label_texts(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    ``lang_pred`` is the language with the largest share of the text's words, ``score``
    that share (words count by their probabilities).  ``spans`` are the stretches of one
    language, by their first and after their last byte in UTF-8.  A text that is null or
    has no letter is ``und`` with score 0 and no spans, as are all texts if no language
    was learned.  Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = np.array([*field.langs, "und"], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, texts in tables.text_slices(batches, _SLICE_BYTES):
            spaced, starts, ends, letters, bounds = read_words(texts)
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.langs)
            share, kind = np.zeros((len(texts), max(1, len(model.langs)))), np.zeros(0, np.int64)
            if known.any():
                chance = label_chains(model.score_words(spaced, starts, ends), bounds, model.change, model.first)[0]
                held = np.flatnonzero(np.diff(bounds))
                share[held] = np.add.reduceat(chance, bounds[held], axis=0, dtype=np.float64) / np.diff(bounds)[held, None]
                kind = chance.argmax(axis=1)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(kind)]
            opens = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            closes = np.append(opens[1:], len(kind))[:len(opens)] - 1
            opens, closes = opens[known[text[opens]]], closes[known[text[opens]]]
            origin = letters[text[opens]] + 1
            spans = pa.StructArray.from_arrays([pa.array(starts[opens] - origin), pa.array(ends[closes] - origin),
                                                pa.array(names[kind[opens]], pa.string())], ["start", "end", "lang"])
            offsets = np.searchsorted(text[opens], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(known, share.argmax(axis=1), -1)], pa.string()),
                 pa.array(np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, f"doc_id long, lang_pred string, score double, spans {_SPAN}")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents by the checksum of their ids, kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def predict_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = tables.read(spark, root, "documents")
    field = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return label_texts(docs, field).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
