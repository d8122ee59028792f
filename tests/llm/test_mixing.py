"""Poisson replication: its distribution, the sources' weights and odd rows."""

from __future__ import annotations

import math

import pytest

from linkfuse.llm import mixing


@pytest.mark.parametrize("rate", [0.0, 0.2, 1.0, 7.5, 900.0])
def test_steps_are_the_poisson_distribution(rate):
    first, steps = mixing.poisson_steps(rate)
    total = 0.0
    for k in range(first, first + len(steps)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        assert abs(steps[k - first] - total) < 1e-9
    assert not steps or steps[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    text = "ten signs "
    rows = [(i, text, "hot" if i % 3 else f"s{i % 4}", i) for i in range(12_000)] + [(20_000, text, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.replicate(docs, "doc_id", "source", "text", weights={"hot": 1, "s0": 1, "s1": 2, "s3": 0}, size=2)
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"hot", "s0", "s1"}
    for source, share in (("hot", 0.25), ("s0", 0.25), ("s1", 0.5)):
        assert abs(counts[source] / (2 * len(rows)) - share) < 0.02
    again = mixing.replicate(docs, "doc_id", "source", "text", weights={"hot": 1, "s0": 1, "s1": 2, "s3": 0}, size=2)
    assert sorted(again.collect()) == sorted(mixed.collect())
    first = [r["doc_id"] for r in mixed.limit(500).collect()]
    assert first != sorted(first)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, row string"
    rows = [(None, None, None, "a"), (1, "", "x", "b"), (1, "", "x", "b"), (2, "long " * 50_000, "x", None)]
    docs = spark.createDataFrame(rows, schema)
    mixed = mixing.replicate(docs, "doc_id", "source", "text", size=40).collect()
    assert {r["source"] for r in mixed} <= {None, "x"} and len(mixed) > 0
    assert sum(r["doc_id"] == 1 for r in mixed) % 2 == 0
    assert mixing.replicate(docs.limit(0), "doc_id", "source", "text").count() == 0
