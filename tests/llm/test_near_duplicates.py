"""Fingerprints and their links against plain loops over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from quarry.llm import near_duplicates


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes: dict[int, int], most: int) -> dict[int, int]:
    """Smallest node reachable for every node of ``nodes`` (node: fingerprint)."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, x in nodes.items():
            for b, y in nodes.items():
                if (x ^ y).bit_count() <= most and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_components_of_odd_documents(odd_docs, odd_rows, no_docs):
    found = {(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in near_duplicates.near_duplicate_components(odd_docs).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in odd_rows}
    least = plain_components(prints, 3)
    assert found == {(d, p, least[d]) for d, p in prints.items()}
    assert near_duplicates.near_duplicate_components(odd_docs).count() == len(odd_rows)
    assert near_duplicates.near_duplicate_components(no_docs).count() == 0


@pytest.mark.parametrize("together", [4, 1 << 15])
def test_links_of_crowded_fingerprints(spark, monkeypatch, together):
    """Clusters around a few centres, joined whole or split by their next bits."""
    monkeypatch.setattr(near_duplicates, "_TOGETHER", together)
    draw = np.random.default_rng(3)
    values = {0}
    for centre in draw.integers(0, 2 ** 63, 5):
        for _ in range(60):
            bits = draw.choice(64, draw.integers(0, 7), replace=False)
            values.add(int(centre) ^ sum(1 << int(b) for b in bits))
    nodes = dict(enumerate(sorted(values)))
    classes = spark.createDataFrame([(n, v - (v >> 63 << 64)) for n, v in nodes.items()], "node long, fingerprint long")
    links = near_duplicates.fingerprint_links(classes)
    found = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    assert {n: found.get(n, n) for n in nodes} == plain_components(nodes, 3)
