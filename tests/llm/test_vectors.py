"""Exact search and embedding groups against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkfuse.llm import embedding_links, top_k

ODD = [(900, None), (901, [1.0, None, 2.0]), (902, [float("nan")] * 3), (903, [float("inf"), 0.0, 0.0]), (904, [])]


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 130)
    monkeypatch.setattr(top_k, "SAMPLE_VALUES", 90)
    rng = np.random.default_rng(2)
    points = rng.integers(-20, 20, (600, 3))
    points[200:400] = points[0]  # ties and copies
    rows = [(int(i), v.tolist(), "x") for i, v in zip(rng.permutation(600), points)]
    schema = "vec_id long, vector array<double>, score string"
    table = spark.createDataFrame([(i, [float(x) for x in v], s) for i, v, s in rows] + [(i, v, "") for i, v in ODD] + [(905, [1.0, 2.0], ""), (910, [], ""), (911, [], "")], schema)
    found = top_k.top_k(table, "vec_id", "vector", F.col("vec_id") % 5 == 0, 4)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    expected = {}
    for q, v, _ in rows:
        if q % 5 == 0:
            scores = sorted((-int(np.dot(v, w)), i) for i, w, _ in rows if i != q)[:4]
            expected[q] = [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    expected |= {910: [(1, 904, 0), (2, 911, 0)]}  # empty vectors score zero with each other
    assert got == expected
    few = top_k.top_k(table.where("vec_id < 3"), "vec_id", "vector", F.col("vec_id") >= 0, 5)
    assert few.count() == 6
    assert top_k.top_k(table.limit(0), "vec_id", "vector", F.col("vec_id") >= 0, 5).count() == 0


@pytest.mark.parametrize("size", [2, 9, 24])
def test_groups_match_all_cosines(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(25, size))
    points = np.repeat(centres, 12, 0) + rng.normal(scale=0.25, size=(300, size))
    points[50:80] = points[50]
    points[80:85] = points[50] * 3
    points[85] = 0
    labels = [None if i % 31 == 0 else i % 2 for i in range(300)]
    rows = [(i, p.tolist(), lab, "x") for i, (p, lab) in enumerate(zip(points, labels))]
    rows += [(i, v, 1, "x") for i, v in ODD]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int, node string")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embedding_links.near_duplicates(table, "vec_id", "vector", "label", 0.93).collect()}
    links = {i: set() for i, *_ in rows}
    for i in range(300):
        for j in range(i):
            a, b = points[i], points[j]
            if labels[i] is not None and labels[i] == labels[j] and a.any() and b.any() and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    component = {i: i for i in links}
    while any(component[j] < component[i] for i in links for j in links[i]):
        for i in links:
            component[i] = min([component[i], *(component[j] for j in links[i])])
    assert got == {i: (len(links[i]), component[i]) for i in links}


def test_crowded_slabs_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CHUNK_ROWS", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=16) + rng.normal(scale=0.05, size=(200, 16))
    table = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, vector array<double>, label int")
    got = embedding_links.near_duplicates(table, "vec_id", "vector", "label", 0.93).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(199, 0)}
    assert embedding_links.near_duplicates(table.limit(0), "vec_id", "vector", "label", 0.93).count() == 0
