"""Document quality by gradient-boosted trees over statistics of the text.

Statistics are computed once for every whole text.  Trees are grown on histograms of
a bounded sample of labelled documents and flattened into arrays, which score
documents in numpy batches, one comparison a level for all documents and trees' rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables

STATISTICS = (
    "characters", "words", "word_length", "lines", "words_per_line", "distinct_words", "distinct_lines", "top_word",
    "repeated_words", "capital_words", "title_words", "letter_words", "long_words", "short_words", "longest_word",
    "non_ascii", "digits", "sentence_ends", "commas", "exclamations", "bars", "symbols", "brackets", "addresses")
_SIGNS = {"digits": "0123456789", "sentence_ends": ".?", "commas": ",;", "exclamations": "!", "bars": "|",
          "symbols": "#$%&*+=@^_~", "brackets": "<>{}[]\\/", "addresses": ":"}


def text_statistics(text: str) -> list[float]:
    """The numbers of ``STATISTICS`` for one text; shares are of its words, lines or characters."""
    words = text.split()
    n = len(words) or 1
    lines = [line for line in text.split("\n") if line]
    lengths = list(map(len, words))
    counts = Counter(words)
    size = len(text) or 1
    return [
        np.log1p(len(text)), np.log1p(len(words)), sum(lengths) / n, np.log1p(len(lines)), np.log1p(n / (len(lines) or 1)),
        len(counts) / n, len(set(lines)) / (len(lines) or 1), max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n,
        sum(map(str.isalpha, words)) / n, sum(x > 12 for x in lengths) / n, sum(x < 4 for x in lengths) / n,
        np.log1p(max(lengths, default=0)), (len(text.encode(errors="replace")) - len(text)) / size,
        *[sum(map(text.count, signs)) / size for signs in _SIGNS.values()]]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t or "") for t in texts], dtype=np.float32).reshape(-1, len(STATISTICS))


@dataclass
class Trees:
    """Complete binary trees of one depth, a row of each array for each tree.

    Node k has the children 2k+1 and 2k+2; a value above its limit goes to the latter.
    """

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probabilities of label 1, for rows of statistics."""
        total = np.full(len(values), self.start)
        rows = np.arange(len(values))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(values), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (values[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
               bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fit boosted trees for 0/1 labels: each level splits all nodes by sums over histograms of the values.

    Without rows every score is a half; with one label only, scores stay near that label.
    """
    rows, width = values.shape
    inner = 2 ** depth - 1
    share = (labels.sum() + 0.5) / (rows + 1)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                  float(np.log(share / (1 - share))))
    if not rows:
        return model
    cuts = np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], values[:, f], side="left") for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    total = np.full(rows, model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * bins + cells).ravel()
            sums = [np.bincount(at, weights=np.repeat(x, width), minlength=count * width * bins).reshape(count, width, bins)
                    for x in (slope, curve)]
            (low, low_curve), (all_, all_curve) = [s.cumsum(axis=2) for s in sums], [s.sum(axis=2, keepdims=True) for s in sums]
            gain = (low ** 2 / (low_curve + smooth) + (all_ - low) ** 2 / (all_curve - low_curve + smooth) - all_ ** 2 / (all_curve + smooth))
            gain[:, :, -1] = 0  # nothing above the last bin
            best = gain.reshape(count, -1).argmax(axis=1)
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            feature, cut = best // bins, best % bins
            model.feature[tree, first:first + count] = feature
            model.limit[tree, first:first + count] = np.where(split, cuts[np.minimum(cut, bins - 2), feature], np.inf)
            node = 2 * node + 1 + (values[np.arange(rows), model.feature[tree, node]] > model.limit[tree, node])
        leaf = node - inner
        model.leaf[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        total += model.leaf[tree][leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> Trees:
    """Fit trees to ``quality`` in ``labels``, of which at most ``most_labels`` different ones are used, lowest hashes first.

    Null labels and labels without a document teach nothing; of rows that share an id one counts for each label.
    """
    known = (labels.where("doc_id is not null and quality is not null")
             .select(F.col("doc_id").cast("long").alias("_labelled"), F.col("quality").cast("int").alias("_quality"))
             .distinct().orderBy(F.xxhash64("_labelled"), "_labelled", "_quality").limit(most_labels))

    @F.pandas_udf("array<float>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_table(texts)))

    # The labels in use are few enough to go to every task, so no text is shuffled for them.
    sample = (docs.join(F.broadcast(known), F.col("doc_id") == F.col("_labelled"))
              .select("_labelled", "_quality", measured("text").alias("stats"))
              .groupBy("_labelled", "_quality").agg(F.min("stats").alias("stats"))
              .toPandas().sort_values(["_labelled", "_quality"]))
    values = np.array(sample["stats"].tolist(), dtype=np.float32).reshape(len(sample), len(STATISTICS))
    return grow_trees(values, sample["_quality"].to_numpy(np.float64))


def quality_of_text(model: Trees):
    """A column function from texts to the probability of label 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_table(texts)))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, most_labels: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``: how likely each document's text is of quality 1, from 0 to 1.

    Scores depend on the text alone.  Labels of rows for which ``held_out`` (a condition
    on doc_id) is true are never used.  A null text counts as empty and is scored too, as
    is every row of a repeated doc_id.  Other columns are ignored; an empty table gives
    an empty result.
    """
    model = fit_quality(docs, labels.where(~held_out), most_labels)
    return docs.select("doc_id", quality_of_text(model)("text").alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id, kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    held_out = is_held_out(F.col("doc_id"))
    found = score_quality(tables.read(spark, root, "documents"), tables.read(spark, root, "labels"), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
