"""The language model: its gradient, its scores, and held-out text."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from linkfuse.llm import gru, language_model


#: Codes by class.
SIZES = np.array([1, 5, 3])


def test_probabilities_of_all_continuations_add_up():
    weights = gru.initial(SIZES, np.full(9, 1 / 9))
    weights += np.random.default_rng(4).normal(0, 0.3, len(weights))
    pairs = [np.array([a, b]) for a in range(9) for b in range(9)]
    assert np.isclose(np.exp(gru.log_likelihoods(weights, SIZES, pairs)).sum(), 1, rtol=1e-4)


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 4, 3])
    sequences = [rng.integers(0, 8, n) for n in (3, 1, 7, 4)]
    weights = gru.initial(sizes, np.full(8, 1 / 8))
    weights += rng.normal(0, 0.1, len(weights))
    found = {}

    class Held(gru.Trainer):
        def _step(self, gradient):
            found["gradient"] = gradient.copy()

    Held(weights, sizes).learn(sequences)
    for at in rng.choice(len(weights), 90, replace=False):
        step = np.zeros(len(weights))
        step[at] = 0.03
        up, down = (gru.log_likelihoods(weights + s, sizes, sequences).sum() for s in (step, -step))
        assert abs((down - up) / 0.06 / 15 - found["gradient"][at]) < 1e-4


def test_likelihood_does_not_depend_on_the_other_sequences():
    rng = np.random.default_rng(1)
    sequences = [rng.integers(0, 9, n) for n in rng.integers(1, 90, 700)]
    weights = gru.initial(SIZES, np.full(9, 1 / 9))
    weights += rng.normal(0, 0.2, len(weights))
    together = gru.log_likelihoods(weights, SIZES, sequences)
    alone = [gru.log_likelihoods(weights, SIZES, [s])[0] for s in sequences[:40]]
    assert np.allclose(together[:40], alone, rtol=1e-4)


def test_one_long_sequence_needs_no_more_memory_than_its_words():
    rng = np.random.default_rng(2)
    long = rng.integers(0, 9, 100_000).astype(np.uint8)
    sequences = [long, *(rng.integers(0, 9, 20).astype(np.uint8) for _ in range(1000))]
    weights = gru.initial(SIZES, np.full(9, 1 / 9))
    tracemalloc.start()
    together = gru.log_likelihoods(weights, SIZES, sequences)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50e6
    assert np.isclose(together[0], gru.log_likelihoods(weights, SIZES, [long])[0], rtol=1e-4)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_SIZE", 60)
    rng = random.Random(3)
    tongues = [[f"{a}{b}" for a in "bcdfghklmn" for b in ends] for ends in (("on", "ing", "ly"), ("eux", "oi", "ait"))]
    texts: list[str | None] = [None, "", " Bon\tbon ", "é " * 5000]
    texts += [" ".join(rng.choices(rng.choice(tongues), k=rng.randrange(1, 80))) + f" x{i}" for i in range(800)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, logs string")
    got = {r["id"]: r for r in language_model.score_documents(docs, "doc_id", "text", F.col("doc_id") % 5 != 1).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 != 1 for w in own)
    below = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    for i, own in enumerate(tokens):
        row = got[i]
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(w in counts for w in own))
        assert (row["train_tokens"], row["trains"]) == (counts.total(), i % 5 != 1)
        assert abs(row["base_score"] - sum(math.log10(counts[w] + 0.5) - below for w in own)) < 1e-6 * len(own)
        assert row["score"] < 0
    held_out = [r for i, r in got.items() if i % 5 == 1 and i > 3]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) * 0.9
    assert language_model.score_documents(docs.limit(0), "doc_id", "text", F.lit(True)).count() == 0
    assert language_model.score_documents(docs.limit(9), "doc_id", "text", F.lit(False)).count() == 9
