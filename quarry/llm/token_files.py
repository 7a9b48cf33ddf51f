"""Token ids in binary files: fixed blocks of ids split into byte planes, each compressed by itself.

File layout: the blocks' compressed planes one after another; an index (zstandard
over JSON) with each block's place, id count and plane sizes; the compressed ids of
the documents and their lengths; a trailer with the sizes of these parts.  Where
documents lack an id, a bit for each document follows the ids and marks them.  High
bytes of ids are mostly equal within a block, so planes compress better than ids.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import storage, tables, tokens
from quarry.session import fresh_subdir

BLOCK_IDS = 1 << 16
_TRAILER = struct.Struct("<QQQ8s")
_MAGIC = b"IDPLANE1"
_MANIFEST = "part int, file string, documents long, ids long"
_READ = "doc_id long, start long, ids binary"


def compress_block(ids: np.ndarray, level: int = 1) -> list[bytes]:
    """The four byte planes of a block of 32-bit ids, lowest first; a plane of zeros is empty."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    pack = zstandard.ZstdCompressor(level=level)
    return [pack.compress(np.ascontiguousarray(p)) if p.any() else b"" for p in planes]


def restore_block(planes: list[bytes], count: int) -> np.ndarray:
    """The ids whose planes :func:`compress_block` gave."""
    out = np.zeros((count, 4), dtype=np.uint8)
    unpack = zstandard.ZstdDecompressor()
    for k, plane in enumerate(planes):
        if plane:
            out[:, k] = np.frombuffer(unpack.decompress(plane, max_output_size=count), dtype=np.uint8)
    return out.reshape(-1).view("<u4")


class Writer:
    """Writes documents' ids to a binary stream block by block."""

    def __init__(self, out):
        self._out, self._place = out, 0
        self._waiting: list[np.ndarray] = []
        self._blocks: list[tuple[int, int, list[int]]] = []
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        ids = np.concatenate([*self._waiting, ids])
        whole = len(ids) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self._write(ids[at:at + BLOCK_IDS])
        self._waiting = [ids[whole:]]

    def _write(self, block: np.ndarray) -> None:
        planes = compress_block(block)
        self._blocks.append((self._place, len(block), [len(p) for p in planes]))
        for plane in planes:
            self._out.write(plane)
            self._place += len(plane)

    def close(self) -> tuple[int, int]:
        """Write what is left and the index; returns the numbers of documents and ids."""
        for rest in self._waiting:
            if len(rest):
                self._write(rest)
        pack = zstandard.ZstdCompressor()
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        marks = np.packbits(doc_ids.is_null().to_numpy()).tobytes() if doc_ids.null_count else b""
        lengths = np.concatenate([np.zeros(0, "<i8"), *self._lengths]).astype("<i8")
        parts = [pack.compress(x) for x in (json.dumps(self._blocks).encode(),
                                          doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes() + marks, lengths.tobytes())]
        for part in parts:
            self._out.write(part)
        self._out.write(_TRAILER.pack(*map(len, parts), _MAGIC))
        return len(doc_ids), int(lengths.sum())


def read_file(file) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Groups of whole documents of one file: their ids, lengths and joined token ids."""
    size = file.size()
    file.seek(size - _TRAILER.size)
    *sizes, magic = _TRAILER.unpack(file.read(_TRAILER.size))
    if magic != _MAGIC:
        raise ValueError("not a token file, or one cut short")
    file.seek(size - _TRAILER.size - sum(sizes))
    unpack = zstandard.ZstdDecompressor()
    index, doc_ids, lengths = (unpack.decompress(file.read(n)) for n in sizes)
    lengths = np.frombuffer(lengths, "<i8")
    marks = np.unpackbits(np.frombuffer(doc_ids, np.uint8, offset=8 * len(lengths)), count=len(lengths)) if len(doc_ids) > 8 * len(lengths) else None
    doc_ids = pa.array(np.frombuffer(doc_ids, "<i8", count=len(lengths)), mask=None if marks is None else marks.astype(bool))
    ends, done, given = np.cumsum(lengths), 0, 0
    waiting: list[np.ndarray] = []
    have = 0
    for place, count, planes in json.loads(index):
        file.seek(place)
        waiting.append(restore_block([file.read(n) for n in planes], count))
        have += count
        stop = int(np.searchsorted(ends, given + have, side="right"))
        if stop > done and (have >= 8 * BLOCK_IDS or stop == len(ends)):
            ids, take = np.concatenate(waiting), int(ends[stop - 1]) - given
            yield doc_ids[done:stop], lengths[done:stop], ids[:take]
            waiting, have, given, done = [ids[take:]], have - take, given + take, stop


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Tokenise ``doc_id``, ``text`` and write them below ``folder`` in ascending ``doc_id`` order.

    Returns the manifest, stored beside the files: one row per file, ``part`` in the
    order of the documents.  A null text counts as empty and has only its end id;
    rows without doc_id come first; rows that repeat a doc_id are all kept, side by side.
    Other columns are ignored.  An empty table gives an empty manifest.  Files take
    their names when complete, so a lost executor's task is simply run again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        while first is not None and not first.num_rows:
            first = next(batches, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        uri = f"{folder}/part-{part:06d}.planes"

        def rest():
            yield first
            yield from batches

        with storage.committed(uri) as out:
            writer = Writer(out)
            for batch, ids, offsets in tokens.encoded(rest(), tokenizer):
                ids, offsets = tokens.with_end(ids, offsets, end_id)
                writer.add(batch.column("doc_id"), np.diff(offsets), ids)
            documents, count = writer.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [uri],
                                          "documents": [documents], "ids": [count]})

    manifest = f"{folder}/manifest"
    order = F.col("doc_id"), F.xxhash64("text")  # the hash spreads rows that share an id, or have none, over files
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, _MANIFEST).write.parquet(manifest))
    return docs.sparkSession.read.schema(_MANIFEST).parquet(manifest)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` (ids of all documents before) and ``ids``
    (little-endian unsigned 32-bit integers)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with storage.opened(uri) as file:
                    for doc_ids, lengths, ids in read_file(file):
                        ends = np.cumsum(lengths)
                        bounds = np.concatenate([[0], ends]).astype(np.int32) * 4
                        raw = pa.BinaryArray.from_buffers(pa.binary(), len(doc_ids),
                                                          [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [doc_ids, pa.array(start + ends - lengths), raw], ["doc_id", "start", "ids"])
                        start += int(ends[-1])

    return files.repartition(max(1, manifest.count())).mapInArrow(load, _READ)


def token_file_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, length and checksum."""
    manifest = write_token_files(tables.read(spark, root, "documents"), fresh_subdir(spark, "token-files"),
                                 tokens.default_tokenizer())
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
