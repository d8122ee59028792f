"""Hard negatives for contrastive training, by a vertical scan of vectors (BOND).

An anchor's positives are the rows of its label that score highest with it by
inner product.  Its hard negatives are rows of other labels that score nearly as
high as a positive, but not so high that they may be unlabelled positives: their
scores lie within a window of the positive's.

Vectors are stored by dimension.  For an anchor, a shard reads the dimensions in the
order of the anchor's magnitudes, so the first ones settle most of each score.  The
least and the greatest value of every dimension bound what the rest can still add.
Rows whose bounds rule them out leave the bitmap of candidates; for those that
remain at the end, the scores are whole and exact.

1. In each shard, a row stays while it can be among the anchor's ``positives`` best of
   its label.  The best of all shards are the positives.
2. In each shard, a row of another label stays while it can lie in the window of some
   positive, above the ``negatives`` rows that surely lie there.

Vectors hold whole numbers.  Equal scores go to the smaller id.  Rows with a null id,
label or vector or with a null component take no part; vectors of different lengths
don't meet.  An anchor without positives, and a positive with an empty window, give no
rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfuse.llm.shards import SHARD_ROWS, ask_all
from linkfuse.llm.vectors import is_whole, matrix
from linkfuse.session import stored

#: Dimensions that are read between two looks at the bounds.
STEP = 8


class Columns:
    """Vectors by dimension, in the order of their ids."""

    def __init__(self, points: pa.Table):
        order = np.argsort(points.column("id").to_numpy(), kind="stable")
        self.ids, self.labels = (points.column(c).to_numpy()[order] for c in ("id", "label"))
        self.values = np.ascontiguousarray(matrix(points.column("vector"), points.column("size")[0].as_py())[order].T)
        self.least, self.most = (f(self.values, axis=1) for f in (np.min, np.max))

    def scan(self, query: np.ndarray, rows: np.ndarray, stay: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``stay`` keeps by their least and greatest possible scores, with their scores at last."""
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.sort([query * self.least, query * self.most], axis=0)[:, order]
        rest = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]  # from each dimension on
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), STEP):
            for at in order[start : start + STEP]:
                scores += query[at] * (self.values[at] if len(rows) == len(self.ids) else self.values[at][rows])
            low, high = rest[:, start + STEP] if start + STEP < len(order) else (0, 0)
            kept = stay(scores + low, scores + high)
            rows, scores = rows[kept], scores[kept]
        return rows, scores


def _kth(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value; below all others if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _first(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; rows are in the order of their ids."""
    return np.lexsort((rows, -scores))[:k]


def find_positives(shard: Columns, anchors: pa.Table, k: int) -> pa.Table:
    """``anchor, id, score``: the ``k`` best rows of each anchor's label in a shard."""
    found = []
    queries = matrix(anchors.column("vector"), len(shard.values))
    for anchor, label, query in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), queries):
        rows = np.flatnonzero((shard.labels == label) & (shard.ids != anchor))
        rows, scores = shard.scan(query, rows, lambda low, high: high >= _kth(low, k))
        best = _first(rows, scores, k)
        found += zip([anchor] * k, shard.ids[rows[best]].tolist(), scores[best].tolist())
    return _table(found, ["anchor", "id", "score"])


def find_negatives(shard: Columns, anchors: pa.Table, k: int) -> pa.Table:
    """``anchor, positive, id, score``: the ``k`` best rows of other labels in each positive's window in a shard."""
    found = []
    queries = matrix(anchors.column("vector"), len(shard.values))
    for anchor, label, query, windows in zip(
        anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), queries, anchors.column("windows").to_pylist()
    ):
        spans = {(w["low"], w["high"]) for w in windows}

        def stay(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(low), bool)
            for least, most in spans:
                sure = low[(low >= least) & (high <= most)]
                kept |= (low <= most) & (high >= max(least, _kth(sure, k)))
            return kept

        rows, scores = shard.scan(query, np.flatnonzero((shard.labels != label) & (shard.ids != anchor)), stay)
        for window in windows:
            inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
            best = inside[_first(rows[inside], scores[inside], k)]
            found += zip([anchor] * k, [window["id"]] * k, shard.ids[rows[best]].tolist(), scores[best].tolist())
    return _table(found, ["anchor", "positive", "id", "score"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.table(dict(zip(names, map(pa.array, columns))))


def _hundredth(value: Column) -> Column:
    """Whole hundredths of a whole number, rounded down."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, id_column: str, vector_column: str, label_column: str, is_anchor: Column,
    positives: int, negatives: int, least_percent: int, most_percent: int,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each anchor and each of its ``positives`` best rows, the ``negatives`` best rows of
    other labels that score from ``least_percent`` to ``most_percent`` of the positive's score.
    """
    vector = F.col(vector_column)
    usable = is_whole(vector) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    points = stored(
        rows.where(usable).select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
            vector.cast("array<long>").alias("vector"), F.size(vector).alias("size"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        ),
        "vectors",
    )
    shards = -(-points.count() // SHARD_ROWS) or 1
    anchors, points = points.where("anchor").drop("anchor"), points.drop("anchor")
    near = ask_all(points, anchors, shards, Columns, lambda s, a: find_positives(s, a, positives), "anchor long, id long, score long")
    best = stored(_ranked(near, ["anchor"], positives), "positives")

    bounds = best.select(
        "anchor", "id", "score",
        (-_hundredth(-least_percent * F.col("score"))).alias("low"), _hundredth(most_percent * F.col("score")).alias("high"),
    ).where("low <= high")
    windows = bounds.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "low", "high")).alias("windows"))
    found = ask_all(
        points, anchors.join(windows, "id"), shards, Columns, lambda s, a: find_negatives(s, a, negatives),
        "anchor long, positive long, id long, score long",
    )
    ranked = _ranked(found, ["anchor", "positive"], negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    scores = best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return ranked.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score"
    )
