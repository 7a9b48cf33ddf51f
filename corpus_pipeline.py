"""A training corpus from raw documents: drop poor texts, keep one of each group of near copies, mix sources, pack.

Each stage takes the documents that the stage before kept.  All but the last return
the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import classifier, mixing, near_duplicates, packing, tables, tokens
from quarry.session import fresh_subdir


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score is 0.3 or more.

    Rows that share a doc_id stay or go one by one, by their own texts.
    """
    labels = tables.read(spark, root, "labels")
    model = classifier.fit_quality(docs, labels.where(~classifier.is_held_out(F.col("doc_id"))))
    return docs.where(classifier.quality_of_text(model)("text") >= 0.3)


def _with_row_id(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a hash of all columns: rows share it only if they are equal, whatever their doc_ids."""
    return docs.withColumn("_row", F.xxhash64(*docs.columns))


def _rows_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose ``_row`` is in ``chosen``, with its other columns; of equal rows (``_repeated``) one."""
    rows = _with_row_id(docs).join(chosen, "_row")
    return rows.where(~F.col("_repeated")).unionByName(rows.where("_repeated").dropDuplicates())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates the row with the smallest doc_id; one without doc_id only if no row has one.

    Rows are grouped by their own texts, also where they share a doc_id.
    """
    rows = _with_row_id(docs)
    found = near_duplicates.near_duplicate_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = found.groupBy(F.col("doc_id").alias("_row")).agg(
        F.min("component_id").alias("_group"), (F.count(F.lit(1)) > 1).alias("_repeated"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_unnamed"), "doc_id", "_row", "_repeated")).alias("_first")
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("_group").agg(first)
    return _rows_of(docs, kept.select("_first._row", "_first._repeated")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each row as often as the mix takes it: sources weigh 5, 2 and 1 in turn, no row comes more than 3 times."""
    rows = _with_row_id(docs).select(F.col("_row").alias("doc_id"), "text", "source")
    copies = (mixing.mix_documents(rows, mixing.cycled_weights(docs)).groupBy(F.col("doc_id").alias("_row"))
              .agg(F.sum("copies").cast("int").alias("_copies"), (F.count(F.lit(1)) > 1).alias("_repeated")))
    return (_rows_of(docs, copies.where("_copies > 0"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents with their place in sequences of 1024 tokens."""
    pieces = packing.cut_documents(docs, tokens.default_tokenizer())
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``, storing what each stage gives in the shared folder."""
    docs = tables.read(spark, root, "documents")
    folder = fresh_subdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
