"""Hard negatives against plain Python that scores every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linkfuse.llm import negatives, queries

ODD = [(1001, None, 1), (1002, [0.5, None], 1), (1003, [float("nan")] * 3, 2), (1004, [float("inf"), 0.0, 0.0], 2), (1050, [], 1), (1051, [], 1), (1052, [], 2), (1100, [0.5, 0.25], 1), (1101, [0.5, 0.5], 1)]


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    whole = [
        (i, [math.floor(256 * x) for x in v], (label + 1) % 10 if i % 7 == 0 else label)
        for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for anchor, query, label in whole:
        if anchor % 50 == 0:
            scored = sorted((-sum(x * y for x, y in zip(query, v)), i, own == label) for i, v, own in whole if i != anchor and len(v) == len(query))
            for p, positive, _ in [s for s in scored if s[2]][:5]:
                window = [(i, -n) for n, i, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p]
                found |= {(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(window[:3], 1)}
    return found


@pytest.mark.parametrize("size,step,shard_rows", [(3, 1, 16_384), (20, 8, 150)])
def test_equal_all_pairs(spark, tmp_path, monkeypatch, size, step, shard_rows):
    monkeypatch.setattr(negatives, "STEP", step)
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(size)
    points = (rng.normal(size=(12, size))[rng.integers(0, 12, 700)] + rng.normal(scale=0.4, size=(700, size))).astype(np.float32)
    points[100:300] = points[100]  # ties and copies
    rows = [(i, p.tolist(), None if i % 41 == 0 else int(label)) for i, (p, label) in enumerate(zip(points, rng.integers(0, 4, 700)))]
    rows += ODD
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.hard_negatives(spark, str(tmp_path))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    expected = plain_negatives(rows)
    assert len(expected) > 50 and len(got) == len(set(got)) and set(got) == expected


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.hard_negatives(spark, str(tmp_path)).count() == 0


def test_the_scan_drops_rows_before_the_last_dimension():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    points = rng.integers(-5, 5, (2000, 64)) + np.where(np.arange(2000) < 20, 200, 0)[:, None]
    table = pa.table({"id": range(2000), "label": [1] * 2000, "size": [64] * 2000, "vector": pa.array(list(points), pa.list_(pa.int64()))})
    left = []
    negatives.Columns(table).scan(points[0], np.arange(2000), lambda low, high: (kept := high >= negatives._kth(low, 5), left.append(kept.sum()))[0])
    assert left[-2] <= 20
