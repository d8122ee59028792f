"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are counted: one of target text, one
of the raw corpus.  A document's log importance weight is the sum over its
n-grams of the log ratio of their probabilities; text unlike the target scores
far below zero.  Adding Gumbel noise to the log weights and keeping the ``k``
largest draws ``k`` documents without replacement, in proportion to weight.

N-grams are single tokens and pairs of neighbours.  Tokens are runs of letters
and digits or of other signs; one that repeats its predecessor counts as a
repetition, whatever it says, so that babble is learnt as such.

The raw model is counted from every document, the target model from labelled
rows, of which at most ``LABELLED_ROWS`` are used.  A third of them are held out
of the model: ``k`` is the number of documents that score above the cut that
separates those best.  Pass ``k`` to draw another number.

A null or empty text has weight zero.  The noise follows from the id, so a run
can be repeated; rows that repeat an id and text share it and stay or go
together, as do documents tied at the k-th place.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.llm.ranks import kth_largest, largest
from linkfuse.session import stored

#: Bound on the labelled rows that the target model and the cut are fitted on.
LABELLED_ROWS = 20_000
#: Hash buckets of the n-gram models.
BUCKETS = 1 << 14
#: N-grams' worth of raw text, per bucket, that the target model starts from.
PRIOR = 8
TOKENS = re.compile(r"\w+|[^\w\s]+")
REPEATED = np.uint32(1)


class _TokenHashes(dict):
    """Hashes of tokens seen before; emptied when large, so that a worker's memory stays bounded."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


_hashes = _TokenHashes()


def ngram_buckets(text: str | None) -> np.ndarray:
    """The hash bucket of each token and each pair of neighbouring tokens."""
    found = TOKENS.findall(text or "")
    tokens = np.fromiter(map(_hashes.__getitem__, found), np.uint32, len(found))
    tokens[1:][tokens[1:] == tokens[:-1]] = REPEATED
    pairs = tokens[:-1] * np.uint32(2654435761) ^ tokens[1:] * np.uint32(40503)
    mixed = np.concatenate([tokens, pairs ^ pairs >> np.uint32(15)])
    return (mixed ^ mixed >> np.uint32(16)) % np.uint32(BUCKETS)


def fit_log_ratios(docs: DataFrame, text_column: str, is_target: Column) -> np.ndarray:
    """Log ratio of target to raw probability of each bucket.

    ``is_target`` marks the rows of the target; the raw model counts all rows.
    The target model starts from the raw one, so that an n-gram too rare to
    judge by the target's rows has a ratio near one.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros((2, BUCKETS), np.int64)
        for frame in frames:
            for text, chosen in zip(frame["text"], frame["target"]):
                buckets = ngram_buckets(text)
                if len(buckets) < BUCKETS // 16:
                    np.add.at(raw, buckets, 1)
                    if chosen:
                        np.add.at(target, buckets, 1)
                else:
                    counts = np.bincount(buckets, minlength=BUCKETS)
                    raw += counts
                    target += counts * bool(chosen)
        at = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": at, "raw": raw[at], "target": target[at]})

    rows = docs.select(F.col(text_column).alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    sums = rows.mapInPandas(count, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.zeros((2, BUCKETS))
    for bucket, r, t in sums.collect():  # at most BUCKETS rows
        raw[bucket], target[bucket] = r, t
    raw = (raw + 1) / (raw.sum() + BUCKETS)
    prior = PRIOR * BUCKETS
    target = (target + prior * raw) / (target.sum() + prior)
    return np.log(target / raw)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of a text."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[ngram_buckets(t)].sum()) for t in texts], dtype="float64")

    return weigh(text)


def gumbel(key: Column | str, seed: int) -> Column:
    """Standard Gumbel noise that follows from ``key``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / F.lit(2.0**53)
    return -F.log(-F.log(uniform))


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that separates good rows (above) from the others with the fewest errors.

    Lies midway between the two rows it separates; without others, below all rows.
    """
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    at = int(errors.argmin())
    if at == 0:
        return -np.inf
    return float(weights[at - 1] + weights[min(at, len(weights) - 1)]) / 2


class Resampler:
    """The fitted models and the number ``k`` of documents to draw."""

    def __init__(
        self, docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str,
        k: int | None = None, seed: int = 17,
    ):
        """``labels`` has the id column and a label that is 1 for target text and 0 for other text."""
        self.id_column, self.text_column, self.seed = id_column, text_column, seed
        known = labels.select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("good")).dropna()
        held_out = (F.pmod(F.xxhash64("labelled_id"), F.lit(3)) == 0).alias("held_out")
        known = known.groupBy("labelled_id").agg(F.max("good").alias("good")).select("*", held_out)
        known = stored(known.withColumn("draw", F.xxhash64("labelled_id").cast("double")), "labels")
        known = stored(largest(known, "draw", LABELLED_ROWS).drop("draw"), "labelled")
        rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        rows = rows.join(F.broadcast(known), F.col("id") == F.col("labelled_id"), "left")  # bounded by LABELLED_ROWS
        self.ratios = fit_log_ratios(rows, "text", (F.col("good") == 1) & ~F.col("held_out"))
        self.weights = stored(
            rows.select("id", log_weight(F.col("text"), self.ratios).alias("log_weight"), "good", "held_out")
            .withColumn("sample_key", F.col("log_weight") + gumbel(F.col("id"), seed)),
            "weights",
        )
        if k is None:
            seen = self.weights.where("held_out").select("log_weight", "good").toPandas()  # labelled rows
            cut = _best_cut(seen["log_weight"].to_numpy(), seen["good"].to_numpy() == 1)
            k = self.weights.where(F.col("log_weight") >= cut).count()
        self.k = min(k, self.weights.count())
        self.threshold = kth_largest(self.weights, "sample_key", self.k) if self.k else np.inf

    def sample(self) -> DataFrame:
        """``id, log_weight, sample_key`` of the documents drawn."""
        return self.weights.where(F.col("sample_key") >= self.threshold).select("id", "log_weight", "sample_key")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that are drawn, with all their columns.

        Weighs the texts again where they lie, which spares a shuffle of them.
        """
        rows = docs.select(F.struct("*").alias("row"), F.col(self.id_column).alias("id"), F.col(self.text_column).alias("text"))
        key = log_weight(F.col("text"), self.ratios) + gumbel(F.col("id"), self.seed)
        return rows.where(key >= self.threshold).select("row.*")
