"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from linkfuse.llm import simhash


def brute_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(codes: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "É é x", "a b c " * 3]
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(6):  # near copies, some of which repeat
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, id string")
    got = {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    codes = {i: brute_fingerprint(t or "") for i, t, *_ in rows}
    expected = brute_components(codes, 3)
    assert got == {i: (codes[i], expected[i]) for i in codes}
    assert len(set(expected.values())) < len(texts) - 20
    kept = simhash.one_per_group(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_links_connect_close_random_fingerprints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 5, dtype=np.uint64)
    codes = {int(c) for c in centres}
    for c in centres:  # chains that wander from the centre, up to three bits a step
        for _ in range(60):
            for bit in rng.integers(0, 64, rng.integers(1, 4)):
                c ^= np.uint64(1) << np.uint64(bit)
            codes.add(int(c))
    nodes = dict(enumerate(sorted(codes)))
    table = spark.createDataFrame([(c - 2**64 if c >= 2**63 else c, i) for i, c in nodes.items()], "fingerprint long, node long")
    links = simhash.fingerprint_links(table)
    got = {r["node"]: r["component"] for r in simhash.link_components(links).collect()}
    assert {i: got.get(i, i) for i in nodes} == brute_components(nodes, 3)


def test_repeated_null_and_missing_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "same text here now"), (1, "same text here now"), (2, "same text here now"), (None, "same text here now"), (None, None)]
    docs = spark.createDataFrame(rows, schema)
    found = simhash.near_duplicates(docs, "doc_id", "text").collect()
    assert sorted((r["id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1)]
    assert sorted(r["doc_id"] or 0 for r in simhash.one_per_group(docs, "doc_id", "text").collect()) == [0, 0, 1]
    empty = spark.createDataFrame([], schema)
    assert simhash.near_duplicates(empty, "doc_id", "text").count() == 0
    assert simhash.one_per_group(empty, "doc_id", "text").count() == 0
