"""Token ids, token files and packing against the tokenizer itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, token_files, tokens


@pytest.fixture(scope="module")
def direct():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_give_back_every_document_in_order(odd_docs, odd_rows, direct, scratch_dir):
    manifest = token_files.write_token_files(odd_docs, scratch_dir, tokens.default_tokenizer())
    found = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist())
             for r in token_files.read_token_files(manifest).orderBy("start").collect()]
    assert [d for d, _, _ in found] == sorted(r[0] for r in odd_rows)
    texts, start = {r[0]: r[1] for r in odd_rows}, 0
    for doc_id, at, ids in found:
        assert at == start and ids == [*direct(texts[doc_id]), 0]
        start += len(ids)


def test_documents_without_id_come_first_in_token_files(spark, direct, scratch_dir):
    rows = [(7, "stone river"), (None, "walks under"), (-3, "green"), (None, "café and"), (None, None), (7, "one more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_files.read_token_files(token_files.write_token_files(docs, scratch_dir, tokens.default_tokenizer())).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, None, -3, 7, 7]
    assert [r.start for r in found] == [sum(len(r.ids) // 4 for r in found[:i]) for i in range(len(found))]
    ids = lambda d, values: (d is not None, d or 0, list(values))
    assert sorted(ids(r.doc_id, np.frombuffer(r.ids, "<u4")) for r in found) == sorted(ids(d, [*direct(t), 0]) for d, t in rows)


def test_no_documents_give_no_files(no_docs, scratch_dir):
    manifest = token_files.write_token_files(no_docs, scratch_dir, tokens.default_tokenizer())
    assert manifest.count() == 0 and token_files.read_token_files(manifest).count() == 0


def test_blocks_round_trip():
    for ids in (np.arange(70_000) % 50_257, np.zeros(5), np.array([2 ** 32 - 1]), np.zeros(0)):
        ids = ids.astype("<u4")
        assert (token_files.restore_block(token_files.compress_block(ids), len(ids)) == ids).all()


def test_packing_keeps_all_ids_and_wastes_little(odd_docs, odd_rows, direct):
    pieces = packing.cut_documents(odd_docs, tokens.default_tokenizer(), capacity=128)
    packed = packing.pack_pieces(pieces, capacity=128).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length <= 512
        whole[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in odd_rows:
        wanted, parts = [*direct(text), 2], sorted(whole[doc_id])
        copies = sum(r[0] == doc_id for r in odd_rows)
        assert sum((ids for _, _, ids in parts[::copies]), []) == wanted
        assert len(parts) == copies * -(-len(wanted) // 128)
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 128
    assert len(sequences) <= 1.03 * sum(r.length for r in packed) / 128 + 1


def test_rows_that_fit_nowhere_stay_without_a_place(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 11), (5, 10)], "k int, length long")
    placed = {r.k: r.sequence_id for r in packing.pack_pieces(rows, capacity=10).collect()}
    assert placed[2] is placed[3] is placed[4] is None and placed[1] != placed[5] and None not in (placed[1], placed[5])
    assert packing.pack_pieces(rows.limit(0), capacity=10).count() == 0


def test_patterns_hold_the_histogram():
    """Pieces cut from full sequences, so the least number of sequences is known."""
    draw, histogram, fewest = np.random.default_rng(1), defaultdict(int), 0
    for _ in range(400):
        cuts, times = np.sort(draw.choice(np.arange(1, 256), draw.integers(1, 5), replace=False)), int(draw.integers(1, 900))
        fewest += times
        for length in np.diff([0, *cuts, 256]):
            histogram[int(length)] += times
    plan, held = packing.plan_patterns(dict(histogram), 256), defaultdict(int)
    for times, pattern in plan:
        assert sum(n * c for n, c in pattern.items()) <= 256
        for length, count in pattern.items():
            held[length] += times * count
    assert held == histogram
    assert fewest <= sum(times for times, _ in plan) <= 1.02 * fewest


def test_checksums_are_those_of_the_ids(odd_docs):
    place = ["doc_id", "piece", "start", "length"]
    whole = packing.cut_documents(odd_docs, tokens.default_tokenizer(), capacity=128).collect()
    brief = packing.cut_documents(odd_docs, tokens.default_tokenizer(), capacity=128, checksums=True)
    assert brief.columns == [*place, "ids_crc32"]
    assert sorted(map(tuple, brief.collect()), key=str) == sorted(
        ((*(r[c] for c in place), zlib.crc32(r.ids)) for r in whole), key=str)


def test_ids_are_those_of_the_library_around_special_tokens(direct):
    mark = "<|endoftext|>"
    texts = [f"a {mark} b", f"a{mark}b", f"{mark} {mark}", f"a  {mark}  b", f"a {mark}", mark, f"stone {mark}, river.\n{mark} x",
             f"one {mark}{mark} two", "<|endof text|>", "plain, words. And more, it's. 12, !, ,", "", " ", "é. ü, 東京."] * 3
    encoder = tokens.TextEncoder(tokens.default_tokenizer())
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [direct(t) for t in texts]
