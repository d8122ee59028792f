"""Exact top-k search by inner product, with ball trees and branch and bound.

Vectors are dealt over shards of about ``SHARD_ROWS`` rows.  A task builds one ball
tree over each of its shards and then searches it for all queries, which stream by.
No vector in a ball scores more than the query's product with the centre plus the
query's length times the radius; nodes are opened in the order of that bound, and the
search ends where it falls below the k-th score found.

That score is shared between shards: each query is first searched in a small sample
of the vectors, and the k-th score found there is where the search of every shard
starts.  The sample only saves work; answers come from the shards alone.

Vectors hold whole numbers and scores are exact.  Equal scores go to the
smaller id.  Vectors that are null or hold nulls take no part, vectors of
different lengths don't meet, and rows that repeat a query's id aren't among its
answers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfuse.llm.shards import SHARD_ROWS, ask_all
from linkfuse.llm.vectors import is_whole, matrix
from linkfuse.session import stored

LEAF_ROWS = 128
#: Components of all vectors in the sample that is broadcast.
SAMPLE_VALUES = 1 << 19


class BallTree:
    """Nodes over runs of rows; ``order`` tells which rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        order = np.arange(len(points))
        self.runs: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        centres, radii, least = [], [], []
        todo = [(0, len(points), -1)]
        while todo:
            start, end, parent = todo.pop()
            rows = order[start:end]
            own = points[rows].astype(float)
            centre = own.mean(0)
            node = len(self.runs)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            self.runs.append((start, end))
            self.children.append(None)
            centres.append(centre)
            radii.append(np.sqrt(((own - centre) ** 2).sum(1).max()))
            least.append(ids[rows].min())
            if end - start > LEAF_ROWS and radii[-1] > 0:
                axis = np.ptp(own, 0).argmax()
                middle = (end - start) // 2
                order[start:end] = rows[np.argpartition(own[:, axis], middle)]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.points = ids[order], points[order]
        self.centres, self.radii, self.least = np.array(centres), np.array(radii), least

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that each query can score in each node, rounded up a little and then to a whole number."""
        lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
        raw = queries @ self.centres.T + lengths[:, None] * self.radii
        return np.floor(raw + 1e-6 + 1e-12 * np.abs(raw))

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: tuple[float, int]) -> list[tuple[int, int]]:
        """Up to ``k`` pairs of score and negative id that are above ``floor``, another such pair."""
        best: list[tuple[int, int]] = []
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if -bound < floor[0]:
                break
            if (-bound, -self.least[node]) < floor:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            start, end = self.runs[node]
            scores = self.points[start:end] @ query
            near = np.flatnonzero((scores >= floor[0]) & (self.ids[start:end] != query_id))
            if len(near) > k:
                near = near[np.lexsort((self.ids[start:end][near], -scores[near]))[:k]]
            for at in near:
                found = (int(scores[at]), -int(self.ids[start + at]))
                if found > floor:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, found)
                    if len(best) == k:
                        floor = max(floor, best[0])
        return best


def _tree(points: pa.Table) -> BallTree:
    return BallTree(points.column("id").to_numpy(), matrix(points.column("vector"), points.column("size")[0].as_py()))


def _answers(tree: BallTree, asked: pa.Table, k: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Each query's id and up to ``k`` pairs of score and negative id that reach its floor."""
    queries = matrix(asked.column("vector"), tree.points.shape[1])
    floors = zip(*(asked.column(c).to_pylist() if c in asked.column_names else [None] * len(queries) for c in ("floor", "floor_id")))
    ids = asked.column("id").to_pylist()
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        for query_id, query, bounds, (score, other) in zip(ids[start:], part, tree.bounds(part), floors):
            yield query_id, tree.search(query_id, query, bounds, k, (-np.inf, 0) if score is None else (score, -other - 1))


def _search(tree: BallTree, asked: pa.Table, k: int) -> pa.Table:
    found = [(query_id, -i, score) for query_id, best in _answers(tree, asked, k) for score, i in best]
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, columns))))


def _with_floors(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``queries`` with the score and id of the ``k``-th best vector of a sample, null where it has fewer."""
    values, most = points.agg(F.sum(F.col("size").cast("long")), F.max("size")).first()
    share = -(-(values or 0) // SAMPLE_VALUES) or 1
    chosen = points.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(share)) == 0)
    sample = queries.sparkSession.sparkContext.broadcast(chosen.limit(2 * SAMPLE_VALUES // max(1, most or 0)).toArrow())

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = sample.value.column("size").to_numpy()
        trees = {size: _tree(sample.value.filter(sizes == size)) for size in np.unique(sizes).tolist()}
        for batch in batches:
            for size in np.unique(batch.column("size")).tolist():
                part = pa.Table.from_batches([batch]).filter(np.asarray(batch.column("size")) == size)
                found = [best[0] if len(best) == k else (None, None) for _, best in _answers(trees[size], part, k)] if size in trees else []
                found = found or [(None, None)] * len(part)
                part = part.append_column("floor", pa.array([score for score, _ in found], pa.int64()))
                yield from part.append_column("floor_id", pa.array([i if i is None else -i for _, i in found], pa.int64())).to_batches()

    return queries.mapInArrow(look, "id long, vector array<long>, size int, floor long, floor_id long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(rows: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` best rows for each row that ``is_query`` marks.

    Ids and the components of vectors are whole numbers.
    """
    vector = F.col(vector_column)
    whole = rows.where(is_whole(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), vector.cast("array<long>").alias("vector"),
        F.size(vector).alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    whole = stored(whole, "vectors")
    points, queries = whole.drop("asks"), whole.where("asks").drop("asks")
    shards = -(-whole.count() // SHARD_ROWS) or 1
    found = ask_all(
        points, _with_floors(queries, points, k), shards, _tree, lambda tree, asked: _search(tree, asked, k),
        "query_id long, id long, score long",
    )
    return _best(found, k).select("query_id", "rank", "id", "score")
