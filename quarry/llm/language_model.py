"""Log-probabilities of texts under a hashed maximum-entropy model with word classes.

A word's probability is that of its class after the classes before it, times the
word's share of its class.  The first factor is a softmax over classes whose weights
belong to features of the context: the last class, the class before it (a skip), and
the hashed pair of both.  Gradients are summed over the cluster from counts of all
contexts.  The second factor is counted.

Classes come from the words' neighbours: the most frequent words are clustered by the
very frequent words beside them, and the others follow frequent words with the same
ending.  A word that repeats the one before it is a class of its own.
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

from quarry.llm import tables
from quarry.llm.tokens import with_end
from quarry.session import materialize

# The end of a text in the table of words: no word holds white space.
END_WORD = "\n"
# Words that tasks know without a join, those clustered, and the neighbours they are clustered by.
_KNOWN, _CLUSTERED, _NEIGHBOURS = 1 << 17, 1 << 14, 64
_CLUSTERS = 64
# Classes: clusters of frequent words, as many for words that follow them by ending, then end, repeat and (before a text) start.
END, REPEAT, START = 2 * _CLUSTERS, 2 * _CLUSTERS + 1, 2 * _CLUSTERS + 2
_CLASSES, _CONTEXTS = START, START + 1
_PAIRS = 2048
_ENDINGS = 65521
_SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Frequent words with their counts and the class of every word."""

    frequent: pa.Array
    counts: np.ndarray
    cluster: np.ndarray
    ending: np.ndarray  # class of other words by the hash of their last three bytes

    def known(self, words: pa.Array) -> np.ndarray:
        """Places among the frequent words, -1 for others."""
        return pc.fill_null(pc.index_in(words, self.frequent), -1).to_numpy(zero_copy_only=False)

    def classes(self, words: pa.Array, places: np.ndarray) -> np.ndarray:
        other = _CLUSTERS + self.ending[_last_bytes(words)]
        near = (places >= 0) & (places < len(self.cluster))
        found = np.where(near, self.cluster[np.where(near, places, 0)], other) if len(self.cluster) else other
        end = pc.equal(words, END_WORD).to_numpy(zero_copy_only=False)
        return np.where(end, END, found)


def _last_bytes(words: pa.Array) -> np.ndarray:
    """A hash of the last three bytes of each word."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    letters = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    code = np.zeros(len(words), np.int64)
    for back in (1, 2, 3):
        there = bounds[1:] - back >= bounds[:-1]
        code[there] += letters[(bounds[1:] - back)[there]].astype(np.int64) << 8 * back
    return code % _ENDINGS


def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Slices of the batches, their distinct words, the words in order as places among these, and each text's bounds.

    The last distinct word is the end, which follows every text.
    """
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else []
        done = 0
        while done < batch.num_rows:
            stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + _SLICE_BYTES, side="right")))
            lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(done, stop - done)))
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            flat = lists.flatten()
            real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # white space at either end leaves empty parts
            bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
            words = flat.filter(pa.array(real)).dictionary_encode()
            ids, bounds = with_end(words.indices.to_numpy().astype(np.int64), bounds, len(words.dictionary))
            distinct = pa.concat_arrays([words.dictionary, pa.array([END_WORD], pa.large_string())])
            yield batch.slice(done, stop - done), distinct, ids, bounds
            done = stop


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, distinct, ids, _ in coded(batches):
            yield pa.RecordBatch.from_arrays([distinct.cast(pa.string()), pa.array(np.bincount(ids, minlength=len(distinct)))],
                                             ["word", "count"])

    found = docs.select("text").mapInArrow(count, "word string, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def _summed_cells(docs: DataFrame, size: int, cells) -> DataFrame:
    """Counts of numbered cells, summed over all texts; ``cells`` gives the cells of one slice.

    The result has at most ``size`` rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, distinct, ids, bounds in coded(batches):
            total += np.bincount(cells(distinct, ids, bounds), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["cell", "count"])

    return docs.select("text").mapInArrow(count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count"))


def learn_classes(docs: DataFrame, vocabulary: DataFrame) -> Words:
    """Cluster the most frequent words by their neighbours in ``docs``."""
    # The lowest count that no more than _KNOWN words reach, so that only those come to the driver.
    falling = Window.orderBy(F.desc("count"))
    least = (vocabulary.groupBy("count").agg(F.count(F.lit(1)).alias("words"))
             .withColumn("upto", F.sum("words").over(falling)).where(F.col("upto") <= _KNOWN).agg(F.min("count")).first()[0])
    top = vocabulary.where(F.col("count") >= F.lit(least)).toArrow().to_pandas().sort_values(["count", "word"], ascending=[False, True])
    frequent, counts = pa.array(top["word"], pa.large_string()), top["count"].to_numpy(np.int64)
    clustered = min(_CLUSTERED, len(top))

    def beside(distinct: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        places = pc.fill_null(pc.index_in(distinct, frequent), _KNOWN).to_numpy(zero_copy_only=False)[ids].astype(np.int64)
        inside = np.ones(len(ids), bool)
        inside[bounds[:-1]] = False
        left, right = places[:-1][inside[1:]], places[1:][inside[1:]]
        after = (left < clustered) & (right < _NEIGHBOURS)
        before = (right < clustered) & (left < _NEIGHBOURS)
        return np.concatenate([left[after] * 2 * _NEIGHBOURS + right[after],
                               right[before] * 2 * _NEIGHBOURS + _NEIGHBOURS + left[before]])

    found = _summed_cells(docs, max(1, clustered) * 2 * _NEIGHBOURS, beside).toArrow().to_pandas()
    seen = np.zeros(clustered * 2 * _NEIGHBOURS)
    seen[found["cell"].to_numpy(np.int64)] = found["count"]
    cluster = _cluster(seen.reshape(clustered, -1), counts[:clustered]) if clustered else np.zeros(0, np.int64)
    votes = np.zeros(_ENDINGS * _CLUSTERS)
    np.add.at(votes, _last_bytes(frequent[:clustered]) * _CLUSTERS + cluster, 1)
    votes = votes.reshape(_ENDINGS, _CLUSTERS)
    common = int(np.bincount(cluster, minlength=_CLUSTERS).argmax())
    return Words(frequent, counts, cluster, np.where(votes.any(axis=1), votes.argmax(axis=1), common))


def _cluster(seen: np.ndarray, weights: np.ndarray, rounds: int = 12) -> np.ndarray:
    """k-means of smoothed neighbour shares, in the geometry of their square roots; starts from the most frequent words."""
    total = seen.sum(axis=1, keepdims=True)
    share = np.sqrt((seen + 20 * seen.sum(axis=0) / max(1, seen.sum())) / (total + 20))
    centres = share[:_CLUSTERS].copy()
    for _ in range(rounds):
        near = ((centres ** 2).sum(axis=1) - 2 * share @ centres.T).argmin(axis=1)
        member = np.zeros((len(centres), len(share)))
        member[near, np.arange(len(share))] = weights
        held = member.sum(axis=1) > 0
        centres[held] = (member[held] @ share) / member[held].sum(axis=1, keepdims=True)
    return near


def contexts(kinds: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its class and its context: the two classes before it as one number."""
    own = kinds[ids]
    again = np.flatnonzero(ids[1:] == ids[:-1]) + 1
    own[again[own[again] != END]] = REPEAT
    starts = bounds[:-1]
    last = np.concatenate([[START], own[:-1]])
    last[starts] = START
    before = np.concatenate([[START], last[:-1]])
    before[starts] = START
    return own, last * _CONTEXTS + before


@dataclass
class Weights:
    """Softmax weights of the context features, by class."""

    last: np.ndarray
    skip: np.ndarray
    pair: np.ndarray

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.last, self.skip, self.pair

    def log_shares(self, context: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probabilities of all classes, a row for each context."""
        score = sum(part[rows] for part, rows in zip(self.parts(), _features(context)))
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def _features(context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return context // _CONTEXTS, context % _CONTEXTS, context * 2654435761 % (1 << 32) * _PAIRS >> 32


def train_weights(docs: DataFrame, words: Words, rounds: int = 12, prior: float = 5.0) -> Weights:
    """Fit the class softmax to all texts: tasks sum gradients over their contexts, the driver applies them.

    Every weight moves by its gradient over its own curvature.  ``prior`` pulls weights
    to zero as that many observations would.
    """

    def follow(distinct: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        own, context = contexts(words.classes(distinct, words.known(distinct)), ids, bounds)
        return context * _CLASSES + own

    seen = materialize(_summed_cells(docs, _CONTEXTS * _CONTEXTS * _CLASSES, follow)
                       .select(F.floor(F.col("cell") / _CLASSES).alias("context"), (F.col("cell") % _CLASSES).alias("own"), "count")
                       .repartition(4))
    first = (seen.groupBy(F.floor(F.col("context") / _CONTEXTS).alias("last"), "own").agg(F.sum("count").alias("count")).toArrow().to_pandas())
    pairs = np.zeros((_CONTEXTS, _CLASSES))
    pairs[first["last"].to_numpy(np.int64), first["own"].to_numpy(np.int64)] = first["count"]
    overall = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * _CLASSES)
    weights = Weights(np.log((pairs + 20 * overall) / (pairs.sum(axis=1, keepdims=True) + 20)),
                      np.zeros((_CONTEXTS, _CLASSES)), np.zeros((_PAIRS, _CLASSES)))

    def gradient(weights: Weights):
        def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = list(frames)  # one task's share of a table of bounded size
            if not frames:
                return
            rows = pd.concat(frames)
            context, at = np.unique(rows["context"].to_numpy(np.int64), return_inverse=True)
            count = np.zeros((len(context), _CLASSES))
            count[at, rows["own"].to_numpy(np.int64)] = rows["count"]
            expected = np.exp(weights.log_shares(context)) * count.sum(axis=1, keepdims=True)
            sums = []
            for part, feature in zip(weights.parts(), _features(context)):
                for value in (count - expected, expected):
                    total = np.zeros_like(part)
                    np.add.at(total, feature, value)
                    sums.append(total.astype(np.float32).ravel())
            yield pd.DataFrame({"sums": [np.concatenate(sums).tobytes()]})

        return work

    for _ in range(rounds):
        sums = sum(np.frombuffer(row["sums"], np.float32).astype(np.float64)
                   for row in seen.mapInPandas(gradient(weights), "sums binary").collect())
        if np.isscalar(sums):
            break
        at = 0
        for part in weights.parts():
            slope, curve = sums[at:at + part.size].reshape(part.shape), sums[at + part.size:at + 2 * part.size].reshape(part.shape)
            at += 2 * part.size
            pull = 0 if part is weights.last else prior * part
            part += np.clip((slope - pull) / (curve + prior) / 2, -1, 1)
    return weights


def _class_sizes(vocabulary: DataFrame, words: Words) -> np.ndarray:
    """Smoothed counts of each class's words, with room for one unseen word."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("word").cast(pa.large_string())
            yield pa.RecordBatch.from_arrays([pa.array(words.classes(text, words.known(text)).astype(np.int64)), batch.column("count")],
                                             ["own", "count"])

    sizes = np.full(_CLASSES, 0.5)
    for row in (vocabulary.select("word", "count").mapInArrow(assign, "own long, count long")
                .groupBy("own").agg(F.sum(F.col("count") + 0.5).alias("size")).collect()):
        sizes[row["own"]] += row["size"]
    return sizes


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model of the texts for which ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts alone) and ``score`` (by the model).  A null text is empty and has only its
    end.  Every row is scored, repeated doc_ids too; other columns are ignored.  Without
    training texts all words are unseen; an empty table gives an empty result.
    """
    learned = docs.where(training).select("text")
    vocabulary = materialize(count_words(learned))
    tokens, types = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    words = learn_classes(learned, vocabulary)
    weights = train_weights(learned, words)
    sizes = np.log10(_class_sizes(vocabulary, words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what frequent words give, and one for each other word in a text."""
        follows = np.empty((_CONTEXTS * _CONTEXTS, _CLASSES), np.float32)
        for at in range(0, len(follows), 4096):
            follows[at:at + 4096] = weights.log_shares(np.arange(at, min(at + 4096, len(follows)))) / np.log(10)
        log_counts = np.log10(words.counts + 0.5)
        for batch, distinct, ids, bounds in coded(batches):
            places = words.known(distinct)
            own, context = contexts(words.classes(distinct, places), ids, bounds)
            place, repeat = places[ids], own == REPEAT
            frequent = place >= 0
            counted = np.where(frequent, log_counts[np.where(frequent, place, 0)], 0.0) if len(log_counts) else np.zeros(len(ids))
            inner = np.where(repeat, 0.0, counted - sizes[np.where(repeat, 0, own)])
            texts = lambda values: np.add.reduceat(values, bounds[:-1])
            row = batch.column("row").to_numpy()
            yield _rows(row, batch.column("doc_id"), pa.array([f"\n{r}" for r in row]), np.diff(bounds), texts(frequent.astype(np.int64)),
                        texts(counted), texts(follows[context, own].astype(np.float64) + inner), np.zeros(len(row), np.int64))
            text = np.repeat(np.arange(len(row)), np.diff(bounds))
            rare = ~frequent
            pair, at = np.unique(text[rare] * len(distinct) + ids[rare], return_inverse=True)
            text, word = pair // len(distinct), pair % len(distinct)
            new = np.bincount(at, weights=~repeat[rare], minlength=len(pair)).astype(np.int64)
            zero = np.zeros(len(pair))
            yield _rows(row[text], batch.column("doc_id").take(pa.array(text)), distinct.take(pa.array(word)).cast(pa.string()),
                        zero.astype(np.int64), np.bincount(at, minlength=len(pair)), zero, zero, new)

    columns = "row long, doc_id long, word string, n_tokens long, n long, counted double, modelled double, fresh long"
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
             .mapInArrow(score, columns).join(vocabulary, "word", "left"))
    # A text's own row has the numbers of its frequent words; other words count as the vocabulary says.
    own = F.col("n_tokens") > 0
    unsure = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    return (parts.groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(own | F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.when(own, F.col("counted")).otherwise(F.col("n") * unsure)).alias("_base"),
        F.sum(F.when(own, F.col("modelled")).otherwise(F.col("fresh") * unsure)).alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                (F.col("_base") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (types + 1)))).alias("base_score"), "score"))


def _rows(*columns) -> pa.RecordBatch:
    names = ["row", "doc_id", "word", "n_tokens", "n", "counted", "modelled", "fresh"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; every fifth by the hash of its doc_id is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = tables.read(spark, root, "documents")
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                               "base_score", "score")
