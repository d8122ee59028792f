"""Best-fit packing against a plain search over all open sequences."""

from __future__ import annotations

import random

import numpy as np

from linkfuse.llm import packing


def brute_best_fit(lengths, sources, clusters, capacity):
    bins, placed = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = [
            (capacity - sum(lengths[j] for j in b), n) for n, b in enumerate(bins)
            if sum(lengths[j] for j in b) + lengths[i] <= capacity
            and all(sources[j] != sources[i] and clusters[j] != clusters[i] for j in b)
        ]
        n = min(fitting)[1] if fitting else len(bins)
        if not fitting:
            bins.append([])
        bins[n].append(i)
        placed[i] = n
    return placed


def test_tightest_compatible_sequence_is_found():
    rng = np.random.default_rng(6)
    for n in (1, 2, 50, 200):
        lengths, sources, clusters = rng.integers(0, 101, n), rng.integers(0, 9, n), rng.integers(0, n, n)
        assert packing.best_fit(lengths, sources, clusters, 100).tolist() == brute_best_fit(lengths, sources, clusters, 100)


def test_all_text_is_packed_once_and_no_sequence_conflicts(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(None, None, None, "a"), (1, "", "s1", "b"), (1, "", "s1", "b"), (2, "  " * 90, "s2", "c"), (3, "wörd\n " * 1000, "s3", "d")]
    rows += [(i, " ".join(["w"] * rng.randrange(120)) + f" d{i % 50}", f"s{rng.randrange(6)}", "x") for i in range(10, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words string").coalesce(2)
    sequences = packing.pack(docs, "doc_id", "source", "text", capacity=100).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    source = {r[0]: r[2] for r in rows}
    pieces = {}
    for s in sequences:
        assert s["n_words"] == sum(p["words"] for p in s["pieces"]) <= 100
        assert len({source[p["id"]] for p in s["pieces"]}) == len(s["pieces"])
        assert all(p["words"] == len(p["text"].split()) for p in s["pieces"])
        for p in s["pieces"]:
            pieces.setdefault(p["id"], []).append((p["start"], p["end"], p["text"]))
    whole = {i: "".join(t for *_, t in sorted(p)) for i, p in pieces.items()}
    assert whole == {r[0]: r[1] or "" for r in rows}
    assert len(pieces[1]) == 2 and len(pieces[3]) == 10
    assert packing.pack(docs.limit(0), "doc_id", "source", "text").count() == 0


def test_sources_stored_one_after_the_other_share_sequences(spark):
    rows = spark.range(3 * packing.WINDOW_ROWS, numPartitions=1).selectExpr(
        "id", f"id div {packing.WINDOW_ROWS} AS source", "concat_ws(' ', id, sha2(string(id), 256), md5(string(id))) AS text"
    )
    assert packing.pack(rows, "id", "source", "text", capacity=9).count() < 1.2 * packing.WINDOW_ROWS


def test_near_copies_from_different_sources_lie_apart(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(5000)}" for _ in range(200)]
    changed = ["other" if i in (50, 120, 121) else w for i, w in enumerate(words)]
    unlike = [f"w{rng.randrange(5000)}" for _ in range(200)]
    texts = [" ".join(t) for t in (words, changed, unlike)]
    a, b, c = packing.near_copies(texts)
    assert a == b != c
    docs = spark.createDataFrame([(i, f"s{i}", t) for i, t in enumerate(texts[:2])], "id long, source string, text string").coalesce(1)
    assert packing.pack(docs, "id", "source", "text", capacity=1000).count() == 2


def test_windows_hold_every_row(monkeypatch, spark):
    monkeypatch.setattr(packing, "WINDOW_ROWS", 7)
    monkeypatch.setattr(packing, "WINDOW_BYTES", 40)
    import pyarrow as pa

    rng = random.Random(1)
    texts = ["x" * rng.choice([0, 1, 5, 30, 100]) for _ in range(200)]
    batches = [pa.RecordBatch.from_pydict({"text": texts[a : a + 33]}) for a in range(0, 200, 33)]
    windows = [w.column("text").to_pylist() for w in packing._windows(iter(batches))]
    assert [t for w in windows for t in w] == texts
    assert all(0 < len(w) <= 7 and (len(w) == 1 or sum(map(len, w)) <= 40) for w in windows)
