"""Ranked search against plain Python that scores every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from linkfuse.llm import lexical, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    words = [(i, plain_terms(text)) for i, text in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    found = set()
    for item, text in items:
        scores = []
        for i, own in words:
            score = 0
            for term in set(plain_terms(text)):
                if tf := own.count(term):
                    df = sum(term in w for _, w in words)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (100 - 90 + 90 * len(own) * n_docs // total)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    common = "the of and to in Über straße 版本 x1 42 İstanbul".split()
    rare = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(common if rng.random() < 0.6 else rare) + rng.choice(["", ",", "!", "\n", "_"]) for _ in range(n))
    docs = [(i * 3, text(rng.choice([1, 5, 20, 60]))) for i in range(300)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(3000, None), (3001, ""), (3002, "... --"), (None, "w1 w2 w3"), (3003, "THE w5 " * 2000)]
    items = [(i, text(rng.choice([2, 10, 40]))) for i in range(30)]
    items += [(90, docs[7][1]), (91, None), (92, "unheard"), (93, "the"), (94, "")]
    return docs, items


@pytest.mark.parametrize("block,step", [(1 << 21, 8), (200, 1)])
def test_ranking_equals_scoring_every_document(spark, tmp_path, monkeypatch, block, step):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical, "FIRST_STEP", step)
    docs, items = made_up_tables()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.ranked_documents(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_ranking(docs, items, 10)


def test_queries_in_groups_and_empty_tables(spark, monkeypatch):
    docs, items = made_up_tables()
    table = spark.createDataFrame([(*d, "x") for d in docs], "id long, words string, score string")
    asked = spark.createDataFrame([*items, items[0]], "query_id long, text string")
    monkeypatch.setattr(lexical, "QUERY_BYTES", 1000)
    assert {tuple(r) for r in lexical.search(table, "id", "words", asked, "query_id", "text", 3).collect()} == plain_ranking(docs, items, 3)
    assert lexical.search(table.limit(0), "id", "words", asked.limit(2), "query_id", "text", 3).count() == 0
    assert lexical.search(table, "id", "words", asked.limit(0), "query_id", "text", 3).count() == 0


def test_search_stops_before_the_end_of_long_lists(monkeypatch):
    """One document holds all rare words often, so the lists need not be read far."""
    import numpy as np

    n = 5000
    numbers, counts = np.tile([0, 1], n), np.ones(2 * n, np.int64)
    counts[:2] = 50
    block = lexical.Block(np.arange(n), np.full(n, 100), np.full(n, 2), numbers, counts, 2)
    looked_up = []
    monkeypatch.setattr(lexical.Block, "look_up", lambda self, d, w, f=lexical.Block.look_up: looked_up.extend(d) or f(self, d, w))
    assert block.search(np.array([0, 1]), np.array([5, 7]), 1, []) == [(-12 * (50 * 10**9 // (50_000 + 800)), 0)]
    assert len(looked_up) < 50
