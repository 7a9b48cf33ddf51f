"""Web pages as WARC files: written in shards by page order, committed by a manifest, and read back.

Shards depend on the pages alone, and so do record ids, headers and digests, so a
rerun writes the same files.  Each record is a gzip member of its own.  Tasks write
under temporary names and rename whole files; the manifest, written last, lists the
files that count.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import storage, tables
from quarry.session import fresh_subdir

_MANIFEST = "file string, records long, bytes long"
_RECORDS = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
            "payload_digest string, refers_to long")
_REVISIT = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
# Bytes that a record takes beside its payload, for sharing pages out.
_HEADERS = 600


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit, whose ``payload`` is None, names the page that holds its payload."""
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode() + (payload or b"")
    headers = [f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
               f"WARC-Date: {date}", f"WARC-Target-URI: {address}", "Content-Type: application/http; msgtype=response",
               f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if payload is None:
        headers += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join(["WARC/1.1", *headers, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of an uncompressed WARC stream; one whose digest doesn't match its content is an error."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n" or "sha256:" + hashlib.sha256(block).hexdigest() != headers["warc-block-digest"]:
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        page = lambda name: int(v) if (v := headers.get(name, "").strip("<>").rpartition(":")[2]).lstrip("-").isdigit() else None
        revisit = headers["warc-type"] == "revisit"
        yield {"page_id": page("warc-record-id"), "url": headers["warc-target-uri"], "record_type": headers["warc-type"],
               "payload": None if revisit else payload,
               "payload_bytes": int(http.lower().rpartition(b"content-length:")[2]),
               "payload_digest": headers["warc-payload-digest"].rpartition(":")[2], "refers_to": page("warc-refers-to")}


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sorted pages, each with the page that it repeats, if a mark before it names one."""
    mark = None
    for batch in batches:
        for part in range(0, batch.num_rows, 256):
            for row in batch.slice(part, 256).to_pylist():
                if row["payload"] is None:
                    mark = row
                    continue
                if mark and (mark["page_id"], mark["digest"]) == (row["page_id"], row["digest"]):
                    row |= {"first": mark["first"], "payload": None}
                yield row


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write rows sorted by shard; start another file for each shard and whenever one is full."""
    rows = _pages(batches)
    row = next(rows, None)
    shard, number = None, 0
    while row:
        number = number + 1 if row["shard"] == shard else 0
        shard = row["shard"]
        uri = f"{folder}/pages-{shard:06d}-{number:04d}.warc.gz"
        records = size = 0
        with storage.committed(uri) as out:
            while row and row["shard"] == shard and size < file_bytes:
                made = record(row["page_id"], row["url"], row["payload"], row["size"], row["digest"], row["first"], date)
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                size += out.write(pack.compress(made) + pack.flush())
                records += 1
                row = next(rows, None)
        yield pa.RecordBatch.from_pydict({"file": [uri], "records": [records], "bytes": [size]})


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 32 << 20, file_bytes: int = 8 << 20,
                   least_revisit: int = 100, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as WARC files below ``folder``; returns the manifest of files.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one with the
    smallest page_id is a response and the others are revisits of it.  A null html is
    an empty payload, a null url ``about:blank``; pages without id come first.  Rows
    that repeat a response's id and payload are responses too.  Shards take about
    ``shard_bytes`` of pages, a file ends once it has ``file_bytes``.  Other columns are
    ignored; an empty table gives an empty manifest.
    """
    content = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select(F.col("page_id").cast("long"), (F.coalesce(F.octet_length("html"), F.lit(0)) + _HEADERS).cast("long").alias("size"))
    low, high, total = sized.agg(F.min("page_id"), F.max("page_id"), F.sum("size")).first()
    low, high, bins = low or 0, high or 0, max(1, 16 * (total or 0) // shard_bytes)
    slot = F.coalesce(F.floor((F.col("page_id") - low) / float(high - low + 1) * bins), F.lit(0))
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    shards = (sized.groupBy(slot.alias("bin")).agg(F.sum("size").alias("size"))
              .select("bin", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / shard_bytes).cast("long").alias("shard")))

    known = pages.select(F.col("page_id").cast("long"), "url", content.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.length("payload").cast("long").alias("size"), slot.alias("bin"))
    keys = known.select("bin", "page_id", "digest", "size").where(F.col("size") >= least_revisit)
    firsts = (keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").select(F.col("digest").alias("_digest"), "first"))
    # A mark travels to its page's shard and sorts just before it, so payloads are shuffled once.
    marks = (keys.join(firsts, F.col("digest") == F.col("_digest")).where(~F.col("page_id").eqNullSafe(F.col("first")))
             .select("bin", "page_id", "digest", "first"))
    records = known.unionByName(marks, allowMissingColumns=True).join(shards, "bin").drop("bin")
    manifest = f"{folder}/manifest"
    (records.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.col("first").isNull())
     .mapInArrow(lambda batches: _write_shards(batches, folder, file_bytes, date), _MANIFEST).write.parquet(manifest))
    return pages.sparkSession.read.schema(_MANIFEST).parquet(manifest)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Records of the listed files; a revisit has no ``payload`` of its own but the size and digest of the full one."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                with storage.opened(uri) as file, io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 18) as stream:
                    ready, size = [], 0
                    for found in read_records(stream):
                        ready.append(found)
                        size += len(found["payload"] or b"")
                        if size > 4 << 20 or len(ready) == 2000:
                            yield pa.RecordBatch.from_pylist(ready, schema)
                            ready, size = [], 0
                    if ready:
                        yield pa.RecordBatch.from_pylist(ready, schema)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(load, _RECORDS)


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every record."""
    records = read_archives(write_archives(tables.read(spark, root, "pages"), fresh_subdir(spark, "archives")))
    own = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(own, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
