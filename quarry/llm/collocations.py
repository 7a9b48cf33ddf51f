"""Phrases whose words belong together, from exact counts of all phrases of a corpus.

Every phrase of a text gets a Rabin-Karp fingerprint, and a shuffle adds up how often
each fingerprint occurs.  Longer phrases are counted only where both shorter phrases in
them were frequent.  The texts of frequent phrases alone are then written out: in every
task a fingerprint points to its first occurrence, all others are compared with it word
for word, and what differs is counted apart, so colliding fingerprints change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import fingerprints, tables
from quarry.session import fresh_subdir

_BREAKS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(_BLANKS)] = 1
_KINDS[list(_BREAKS)] = 2
_SLICE_BYTES = 4 << 20
# Bits of the filter of frequent fingerprints: 8 MB whatever the corpus.  A fuller filter lets more rare phrases
# be counted and changes no result.
_FILTER_BITS, _FILTER_ROW = 26, 1 << 15
# Fingerprints that meet in one group of the shuffle.
_GROUP = 1 << 21
# Fingerprints that a task gathers before it sends them.
_WAITING = 3 << 20


@dataclass
class Words:
    """All words of some texts: where they lie in the ``letters``, their fingerprints, piece numbers and languages."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    langs: list[str]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every word the fingerprint of the phrase that starts there, by language, and whether there is one."""
        count = max(0, len(self.codes) - length + 1)
        at = np.arange(count)
        salts = np.array([int.from_bytes(blake2b(f"{length} {x}".encode(), digest_size=8).digest()) for x in self.langs], np.uint64)
        found = fingerprints.mixed(fingerprints.of_parts(self.codes, at, at + length) + salts[self.lang[:count]])
        return found, self.piece[:count] == self.piece[length - 1:length - 1 + count]


def read_words(batch: pa.RecordBatch, texts: pa.Array) -> Words:
    """The words of lower-cased texts, in pieces that end at punctuation, line breaks and the end of a text."""
    letters, bounds = tables.letters(texts)
    kinds = _KINDS[letters]
    starts, ends = tables.runs(kinds == 0, bounds)

    def cuts_before(cuts: np.ndarray) -> np.ndarray:
        """For each word how many of the ascending places ``cuts`` lie before it."""
        return np.repeat(np.arange(len(cuts) + 1), np.diff(np.searchsorted(starts, cuts), prepend=0, append=len(starts)))

    document = cuts_before(bounds[1:-1])
    coded = batch.column("lang").dictionary_encode()
    return Words(letters, starts, ends, fingerprints.of_parts(letters, starts, ends), cuts_before(np.flatnonzero(kinds == 2)) + document,
                 coded.indices.to_numpy()[document], coded.dictionary.to_pylist())


def _held(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold the fingerprints; it never misses one."""
    place = codes >> np.uint64(64 - _FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def packed(codes: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as the steps between them: first the lowest bytes of all steps, the highest last."""
    return np.diff(codes, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(block: bytes | pa.Buffer) -> np.ndarray:
    """The numbers of a block that :func:`packed` made."""
    steps = np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def frequent_filter(docs: DataFrame, length: int, least: int, shorter: np.ndarray | None, group_bits: int) -> np.ndarray:
    """A filter of the fingerprints of all phrases of ``length`` words that occur ``least`` times or more.

    ``shorter`` is the filter of phrases one word shorter.  Fingerprints travel in sorted
    blocks, one for each of 2 ** ``group_bits`` groups, and repeat in a block as often as
    they occur, up to ``least`` times: more can't change whether a phrase is frequent.
    Of each, 32 bits after those of its group are sent.  Phrases that share them may pass the
    filter without being frequent, which costs time but changes no result.  A block holds the
    steps between its fingerprints, which are small, so that it compresses well.
    """
    known = docs.sparkSession.sparkContext.broadcast(shorter)

    def capped(blocks: list[np.ndarray]) -> np.ndarray:
        codes = np.sort(np.concatenate(blocks))
        return codes[np.concatenate([np.ones(min(least, len(codes)), bool), codes[least:] != codes[:-least]])]

    def dealt(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.searchsorted(codes, np.arange(1 << group_bits, dtype=np.uint64) << np.uint64(64 - group_bits)) if group_bits else [0]
        short = (codes << np.uint64(group_bits) >> np.uint64(32)).astype(np.uint32)
        for group, (low, high) in enumerate(zip(bounds, [*bounds[1:], len(codes)])):
            if low < high:
                yield pa.RecordBatch.from_pydict({"group": pa.array([group], pa.int32()), "codes": [packed(short[low:high])]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = [np.zeros(0, np.uint64)]
        for batch, texts in tables.text_slices(batches, _SLICE_BYTES):
            words = read_words(batch, texts)
            codes, there = words.phrases(length)
            if known.value is not None:
                frequent = _held(known.value, words.phrases(length - 1)[0])
                there &= frequent[:-1] & frequent[1:]
            waiting.append(capped([codes[there]]))
            if sum(map(len, waiting)) > _WAITING:
                yield from dealt(capped(waiting))
                waiting = [np.zeros(0, np.uint64)]
        yield from dealt(capped(waiting))

    def frequent(rows: pa.Table) -> pa.Table:
        codes = np.sort(np.concatenate([unpacked(b.as_buffer()) for b in rows.column("codes")]))
        often = codes[least - 1:][codes[least - 1:] == codes[:len(codes) - least + 1]]
        place = np.unique((rows.column("group")[0].as_py() << 32 | often.astype(np.int64)) >> group_bits + 32 - _FILTER_BITS)
        return pa.table({"row": place // _FILTER_ROW, "bit": place % _FILTER_ROW})

    found = (docs.mapInArrow(count, "group int, codes binary").groupBy("group").applyInArrow(frequent, "row long, bit long")
             .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    bits = np.zeros((1 << _FILTER_BITS) // 8, np.uint8).reshape(-1, _FILTER_ROW // 8)
    for row, held in zip(found.column("row").to_pylist(), found.column("bits").to_pylist()):
        bits[row] = np.frombuffer(held, np.uint8)
    return bits.ravel()


def same_occurrences(codes: np.ndarray, same: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of occurrences and the first occurrence of the same thing, by fingerprints checked with ``same``.

    Occurrences whose fingerprint points to something else are taken up again among themselves.
    """
    rest = np.arange(len(codes), dtype=np.uint64)
    place = np.uint64((1 << len(codes).bit_length()) - 1)
    while len(rest):
        # Sorting fingerprints with their places in the lowest bits is far faster than sorting places by fingerprint.
        order = np.sort(codes[rest] & ~place | rest)
        some = (order & place).astype(np.int64)
        opens = np.concatenate([[True], (order[1:] ^ order[:-1]) > place])
        pointer = np.repeat(some[opens], np.diff(np.flatnonzero(opens), append=len(some)))
        equal = same(some, pointer)
        yield some[equal], pointer[equal]
        rest = some[~equal].astype(np.uint64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _same_letters(words: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Compares words eight letters at a time."""
    padded = np.concatenate([words.letters, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.letters) + 1, "<u8", padded, strides=(1,))
    sizes = words.ends - words.starts

    def same(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        equal = sizes[some] == sizes[others]
        check, done = np.flatnonzero(equal & (some != others)), 0
        while len(check):
            a, b = some[check], others[check]
            unread = np.uint64(8) * np.clip(8 - (sizes[a] - done), 0, 7).astype(np.uint64)
            differ = (eight[words.starts[a] + done] ^ eight[words.starts[b] + done]) << unread != 0
            equal[check[differ]] = False
            done += 8
            check = check[~differ & (sizes[a] > done)]
        return equal

    return same


def _phrase_texts(words: Words, first: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words that start at the words ``first``, joined by single spaces."""
    each = (first[:, None] + np.arange(length)).ravel()
    sizes = (words.ends - words.starts)[each] + 1
    # Every word is copied with the letter after it, which then becomes a space or is left out.
    source = np.minimum(_spread(words.starts[each], sizes), len(words.letters) - 1)
    after = np.cumsum(sizes) - 1
    text = words.letters[source]
    text[after] = ord(" ")
    text = np.delete(text, after[length - 1::length])
    bounds = np.concatenate([[0], np.cumsum(sizes.reshape(-1, length).sum(axis=1) - 1)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(text))


def counted(lang: pa.Array, phrase: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Counts of phrases in alphabetical order: neighbours share their first letters, so that the shuffle compresses well."""
    found = pa.RecordBatch.from_arrays([lang, phrase, pa.array(counts.astype(np.int64))], ["lang", "phrase", "count"])
    return found.take(pc.sort_indices(phrase))


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases of up to ``longest`` words that occur ``least`` times or more.

    Counts are exact.  The number of all words of a language comes as the count of the empty phrase.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group_bits = max(0, int(size // 4 // _GROUP).bit_length())
    filters: list[np.ndarray] = []
    for length in range(1, longest + 1):
        filters.append(frequent_filter(docs, length, least, filters[-1] if filters else None, group_bits))
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tables.text_slices(batches, _SLICE_BYTES):
            words = read_words(batch, texts)
            langs = pa.array(words.langs, pa.string())
            yield counted(langs, pa.array([""] * len(langs)), np.bincount(words.lang, minlength=len(langs)))
            word = np.empty(len(words.codes), np.int64)
            for some, first in same_occurrences(words.codes, _same_letters(words)):
                word[some] = first
            for length, bits in enumerate(known.value, 1):
                codes, there = words.phrases(length)
                at = np.flatnonzero(there)
                at = at[_held(bits, codes[at])]

                def same(some: np.ndarray, others: np.ndarray) -> np.ndarray:
                    a, b = at[some], at[others]
                    equal = words.lang[a] == words.lang[b]
                    for k in range(length):
                        equal &= word[a + k] == word[b + k]
                    return equal

                for _, first in same_occurrences(codes[at], same):
                    first, counts = np.unique(first, return_counts=True)
                    if len(first):
                        yield counted(langs.take(pa.array(words.lang[at[first]])), _phrase_texts(words, at[first], length), counts)

    found = docs.mapInArrow(write, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return (found.where((F.col("count") >= least) | (F.col("phrase") == ""))
            .withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))))


def mine_collocations(docs: DataFrame, most: int = 2000, longest: int = 3, least: int = 10, inside_percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words in each language of ``docs`` (``text``, ``lang``).

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line breaks;
    phrases are words in a row within a piece, separated by spaces or tabs.  A phrase of
    ``a`` occurrences, cut into two parts of ``l`` and ``r`` occurrences, scores
    ``floor(1000000 * a * a / (l * r))``; its worst cut counts, of equal ones the first.
    Phrases rarer than ``least`` are no candidates, and those that mostly occur
    inside one longer candidate (``inside_percent`` of the time or more) are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.  Equal scores go to the more frequent phrase, then by
    UTF-8 order.  A null text is empty, a null language is ``und``; repeated rows count
    each time; other columns are ignored; an empty table gives an empty result.  Counts are
    exact up to 10**14.
    """
    spark = docs.sparkSession
    folder = fresh_subdir(spark, "phrases")
    count_phrases(docs, longest, least).write.parquet(folder)
    known = spark.read.parquet(folder)
    exact = lambda name: F.col(name).cast("decimal(14,0)")
    part = lambda start, size: F.array_join(F.slice("_words", start, size), " ")
    candidates = known.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("_words"))
    counts = lambda name, count: known.where(F.col("words").between(1, longest - 1)).select("lang", F.col("phrase").alias(name), F.col("count").alias(count))

    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "a", "k", part(F.lit(1), F.col("k")).alias("_first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_rest"))
            .join(counts("_first", "l"), ["lang", "_first"]).join(counts("_rest", "r"), ["lang", "_rest"])
            .withColumn("phrase", F.concat_ws(" ", "_first", "_rest"))
            .withColumns({"_square": exact("a") * exact("a") * F.lit(1_000_000), "_product": exact("l") * exact("r")})
            .withColumn("score", F.expr("_square div _product")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_worst"))

    # Every shorter phrase of two words or more inside a candidate, with the candidate's count.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(start, size))))
    around = (candidates.where("words > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("_around")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = (scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"_around is null or 100 * _around < {inside_percent} * a"))
            .select("lang", "phrase", "a", "_worst.l", "_worst.r", "_worst.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most))
    totals = known.where("words = 0").select("lang", F.col("count").alias("n"))
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of two and three words in each language of the documents."""
    return mine_collocations(tables.read(spark, root, "documents"))
