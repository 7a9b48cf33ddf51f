"""Sharding, mixing and web archives on small tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.llm import mixing, sharding, web_archives


def test_shards_hold_all_rows_and_grow_into_the_new_one(odd_docs, odd_rows, no_docs):
    rows = sharding.shard_documents(odd_docs, [1.0] * 4).collect()
    assert Counter((r.doc_id, r.text_crc32, r["size"]) for r in rows) == Counter(
        (d, zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for d, t, *_ in odd_rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(no_docs, [1.0]).count() == 0


def test_shards_follow_weights(spark):
    keys = spark.range(40_000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 0.0, 3.0]).alias("shard"))
    counts = {r.shard: r["count"] for r in keys.groupBy("shard").count().collect()}
    assert set(counts) == {0, 2} and abs(counts[2] / 40_000 - 0.75) < 0.01


def shared_out(sizes, weights, most=3.0):
    """Share the total by weight, over and over, holding sources that reach their limit."""
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = {s: w for s, w in weights.items() if s not in full}
        share = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = {s for s in share if share[s] > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in full}
        full |= over


def test_sources_meet_their_targets(spark, odd_docs, odd_rows, no_docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, ["a", "b", "b", "b", "c", "d"])),
                                    (F.col("id") % 6 + 1).cast("int")).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") * 7 % 50).cast("int")).alias("text"))
    many = many.withColumn("source", F.when(F.col("doc_id") < 9, None).otherwise(F.col("source")))
    # One text of the odd documents is most of its source, which can only come within half of that text.
    for docs, near in ((many, 1), (odd_docs, 6000)):
        rows = mixing.mix_documents(docs, mixing.cycled_weights(docs)).collect()
        sizes, taken, targets = Counter(), Counter(), {}
        for r in rows:
            sizes[r.source] += r["size"]
            taken[r.source] += r.copies * r["size"]
            targets[r.source] = r.target
            assert 0 <= r.copies <= 3
        names = sorted(sizes, key=lambda s: (s is None, s))
        wanted = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
        for s in names:
            assert abs(targets[s] - wanted[s]) < 1e-6 * (1 + wanted[s]) and abs(taken[s] - targets[s]) <= near
    assert mixing.mix_documents(no_docs, mixing.cycled_weights(no_docs)).count() == 0


def test_priors_tilt_documents_within_a_source(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("a b c").alias("text"),
                                    F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("prior"))
    docs = docs.unionByName(docs.withColumn("source", F.lit("t")))
    weights = spark.createDataFrame([("s", 3.0), ("t", 1.0)], "source string, weight double")
    mixed = mixing.mix_documents(docs, weights, prior="prior")
    copies = {(r.source, r.even): r.n for r in mixed.groupBy("source", (F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    assert abs(copies["t", True] - 4 * copies["t", False]) <= 4
    assert copies["s", True] + copies["s", False] == 3000 and copies["s", True] > copies["s", False]


def test_archives_give_back_pages_and_name_repeats(spark, scratch_dir):
    body = "<p>é</p>" * 40
    pages = [(5, "u5", body), (3, "u3", body), (9, None, body), (7, "a b\n", None), (8, "s", "short"), (2, "s", "short"),
             (1, "long", "x" * 300_000), (None, "n", "lost"), (4, "WARC/1.1\r\n", "WARC/1.1\r\n\r\n" * 30)]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, size string")
    manifest = web_archives.write_archives(table, scratch_dir, shard_bytes=2000, file_bytes=500)
    assert manifest.count() > 2 and manifest.agg(F.sum("records")).first()[0] == len(pages)
    found = {r.page_id: r for r in web_archives.read_archives(manifest).collect()}
    for page_id, _, html in pages:
        r, content = found[page_id], (html or "").encode()
        repeat = html == body and page_id != 3
        assert (r.payload_bytes, r.payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if repeat else ("response", None))
        assert r.payload == (None if repeat else content)


def test_rerun_writes_the_same_archives(spark, scratch_dir):
    table = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("t"), F.col("id").cast("int")).alias("html"))
    content = []
    for run, parts in (("a", 2), ("b", 5)):
        manifest = web_archives.write_archives(table.repartition(parts), f"{scratch_dir}/{run}", shard_bytes=50_000)
        content.append({r.file.rpartition("/")[2]: open(r.file, "rb").read() for r in manifest.collect()})
    assert content[0] == content[1] and len(content[0]) > 3
