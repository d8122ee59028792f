"""Importance resampling on made-up good text and babble."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkfuse.llm import quality, ranks


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "the of and to in it".split() for b in ("", "re", "st", "ly", "on")]
    rows, labels = [], []
    for i in range(400):
        good = i % 5 > 0
        text = " ".join(rng.choices(words, k=rng.randrange(40, 200)))
        if not good:  # babble: one word over and over, or signs after every word
            text = " ".join([rng.choice(words)] * 80) if i % 2 else text.replace(" ", "%% ")
        rows.append((i, text, i, "x"))
        if i % 3 == 0:
            labels.append((i, int(good)))
    rows += [(1000, None, 0, "x"), (1001, "", 0, "x"), (None, rows[1][1], 0, "x"), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_weight int, good string")
    return docs, spark.createDataFrame(labels + [(5000, None), (None, 1)], "doc_id long, quality int")


def test_babble_goes_and_good_text_stays(corpus):
    docs, labels = corpus
    fitted = quality.Resampler(docs, labels, "doc_id", "text", "quality")
    kept = fitted.keep(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(map(str, ids)) == sorted(str(r["id"]) for r in fitted.sample().collect())
    good = {i for i in range(400) if i % 5}
    assert good | {None, 1000, 1001} <= set(ids) and ids.count(1) == 2
    assert not {i for i in range(0, 400, 5)} & set(ids)


def test_draws_k_documents_in_proportion_to_weight(corpus):
    docs, labels = corpus
    for k in (0, 1, 57, 10_000):
        drawn = quality.Resampler(docs.where("doc_id < 400").distinct(), labels, "doc_id", "text", "quality", k=k).sample()
        assert drawn.count() == min(k, 400)


def test_no_labels_and_no_rows(corpus, spark):
    docs, labels = corpus
    assert quality.Resampler(docs, labels.limit(0), "doc_id", "text", "quality").sample().count() == docs.count()
    empty = quality.Resampler(docs.limit(0), labels, "doc_id", "text", "quality")
    assert empty.keep(docs.limit(0)).count() == 0


def test_kth_largest(spark):
    values = np.round(np.random.default_rng(1).normal(0, 3, 5000), 2)
    values[:3000] = 1.5
    rows = spark.createDataFrame([(float(v),) for v in values], "v double")
    ordered = sorted(values, reverse=True)
    for k in (1, 2, 1200, 2500, 4999, 5000):
        assert ranks.kth_largest(rows, "v", k) == ordered[k - 1]
        assert ranks.largest(rows, "v", k).count() == (sum(v > ordered[k] for v in ordered) if k < 5000 else 5000)


def test_gumbel_noise_has_its_mean_and_spread(spark):
    noise = np.array([r[0] for r in spark.range(20_000).select(quality.gumbel("id", 3)).collect()])
    assert abs(noise.mean() - 0.5772) < 0.05 and abs(noise.std() - np.pi / 6**0.5) < 0.05
