"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate: its prior times exp(multiplier of its source), at most
``most``.  These are the rates closest to the priors, in relative entropy weighted by
words, under which every source meets its target.  The multipliers solve a convex
dual by Newton steps over per-source sums.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import tables
from quarry.session import materialize

_STEPS = 60
_NEAR = 1e-9


def capped_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the size of all sources by ``weight``, none above ``most`` times its own ``source_size``.

    What a source can't take goes to the others by weight.  Adds ``target``.
    """
    ratio = most * F.col("source_size") / F.col("weight")
    rising = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    upto, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    full = F.col("_ratio") <= (total - F.coalesce(F.sum(most * F.col("source_size")).over(upto), F.lit(0.0))) / F.sum("weight").over(onward)
    level = ((total - F.sum(F.when(F.col("_full"), most * F.col("source_size")).otherwise(0.0)).over(everything))
             / F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything))
    return (sources.withColumn("_ratio", ratio).withColumn("_full", full)
            .withColumn("target", F.when(F.col("_full"), most * F.col("source_size")).otherwise(level * F.col("weight")))
            .drop("_ratio", "_full"))


def solve_multipliers(cells: DataFrame, targets: DataFrame, most: float = 3.0) -> DataFrame:
    """``source`` and ``multiplier`` under which the rates meet each target.

    ``cells`` has the words of each source and prior, ``targets`` the size and target of
    each source; the first guess is right for equal priors.  Every step sums rates and their slope per source, then moves all
    multipliers by Newton's rule, or halves the bracket where that rule would leave it.
    """
    state = materialize(targets.select("source", "target", F.coalesce(F.ln(F.try_divide("target", "source_size")), F.lit(0.0)).alias("multiplier"),
                                               F.lit(-50.0).alias("low"), F.lit(50.0).alias("high"), F.lit(False).alias("done")))
    grown = F.col("prior") * F.exp("multiplier")
    for _ in range(_STEPS):
        met = tables.joined(cells, state, ["source"]).groupBy("source", "target", "multiplier", "low", "high", "done").agg(
            F.sum(F.col("words") * F.least(grown, F.lit(most))).alias("reached"),
            F.sum(F.when(grown < most, F.col("words") * grown).otherwise(0.0)).alias("slope"))
        gap = F.col("reached") - F.col("target")
        newton = F.col("multiplier") - F.try_divide(gap, F.col("slope"))
        moved = (met.withColumn("done", F.abs(gap) <= _NEAR * F.greatest(F.col("target"), F.lit(1.0)))
                 .withColumn("low", F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low")))
                 .withColumn("high", F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high")))
                 .withColumn("multiplier", F.when(F.col("done"), F.col("multiplier"))
                             .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                             .otherwise((F.col("low") + F.col("high")) / 2)))
        state = materialize(moved.select(*state.columns))
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("source", "multiplier")


def _whole_copies(cells: DataFrame, most: float) -> DataFrame:
    """Give each cell (source, size, prior) a whole number of ``copies`` so that sources come near their targets.

    Copies follow the running sum of rates from the largest documents down, which
    leaves at most half of one such document over or under; copies of ever
    smaller documents then close the gap.
    """
    source = Window.partitionBy("source")
    running = source.orderBy(F.desc("size"), F.desc("prior")).rowsBetween(Window.unboundedPreceding, 0)
    due = F.col("rate") * F.col("documents")
    cells = (cells.withColumn("_sum", F.sum(due).over(running))
             .withColumn("copies", F.least(F.floor(F.col("_sum") + 0.5) - F.floor(F.greatest(F.col("_sum") - due, F.lit(0.0)) + 0.5),
                                           (most * F.col("documents")).cast("long"))))
    for _ in range(4):
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        room = F.when(F.col("_gap") > 0, F.floor(F.lit(most)) * F.col("documents") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("_gap")) & (F.col("_room") > 0)
        chosen = F.max(F.when(fits, F.struct("size", "prior"))).over(source)
        moved = F.least(F.floor(F.abs("_gap") / F.col("size")), F.col("_room")) * F.signum("_gap").cast("long")
        cells = (cells.withColumn("_gap", gap).withColumn("_room", room).withColumn("_chosen", chosen)
                 .withColumn("copies", F.col("copies") + F.when(F.col("_chosen") == F.struct("size", "prior"), moved).otherwise(0)))
    return cells.drop("_sum", "_gap", "_room", "_chosen")


def mix_documents(docs: DataFrame, weights: DataFrame, most: int = 3, prior: str | None = None) -> DataFrame:
    """Copies of each document so that sources' words come near shares by weight.

    ``docs`` has ``doc_id``, ``text``, ``source`` and perhaps a ``prior`` column of
    rates before balancing (null: 1); ``weights`` has a positive ``weight`` for each
    source.  Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies`` (0 to ``most``).  A null text has no words; a null source
    is a source.  Documents of equal source, size and prior get copies that differ by
    one at most, those of lower hashes first, so reruns agree.  Rows that repeat a
    doc_id are documents of their own.  An empty table gives an empty result.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(tables.WORD_PATTERN)).cast("long")
    first = F.greatest(F.coalesce(F.col(prior).cast("double"), F.lit(1.0)), F.lit(1e-6)) if prior else F.lit(1.0)
    sized = materialize(docs.select("doc_id", "source", words.alias("size"), first.alias("prior")))
    cells = materialize(sized.groupBy("source", "size", "prior").agg(F.count(F.lit(1)).alias("documents")))
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = materialize(capped_targets(tables.joined(sources, weights, ["source"]), float(most)).drop("weight"))
    rates = solve_multipliers(cells.groupBy("source", "prior").agg(F.sum(F.col("size") * F.col("documents")).alias("words")),
                              targets, float(most))
    rated = tables.joined(tables.joined(cells, targets, ["source"]), rates, ["source"]).withColumn(
        "rate", F.least(F.col("prior") * F.exp("multiplier"), F.lit(float(most))))
    rounded = _whole_copies(rated, float(most)).select(
        "source", "size", "prior", "source_size", "target", "documents", F.col("copies").alias("_all"))
    blocks = max(1, sized.count() >> 17)
    return (tables.numbered(sized, ["source", "size", "prior"], F.pmod(F.xxhash64("doc_id"), F.lit(blocks)),
                            [F.xxhash64("doc_id"), F.col("doc_id")], "_nth", rounded)
            .withColumn("copies", F.floor(F.col("_all") / F.col("documents"))
                        + (F.col("_nth") < F.col("_all") % F.col("documents")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for a table's sources: ``cycle`` over and over, in code-point order of their names, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return docs.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), place + 1))


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix takes from every document, its sources weighing 5, 2 and 1 in turn."""
    docs = tables.read(spark, root, "documents")
    return mix_documents(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
