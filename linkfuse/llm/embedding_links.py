"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors of one label are linked when their cosine is at least ``least_cosine``.
For vectors of length one that is a bound on their squared distance.

1. Equal vectors collapse to one row with the number of copies.
2. Vectors are scaled to length one and rotated at random, which spreads
   distances evenly, and cut into blocks of ``BLOCK_SIZE`` components.  Each
   block gets its share of the distance bound; a linked pair is within the
   share in at least one block.
3. In each block, a range join brings together the vectors whose first
   components are close enough: rows go to the slab that theirs lies in, and
   also to the next one when within reach of it.  Slabs with many rows are dealt
   over tasks by pairs of chunks, so a crowded one is neither held nor compared
   in one task.
4. A pair within its share in a block is verified by its exact cosine.  It
   counts in the first such block only, so no list of pairs is gathered to
   remove repetitions.  Tasks return numbers of links and a spanning forest of
   them, never the pairs.

Rows with a null label, id or vector, a vector of zeros or one that holds null
or non-finite components have no links.  Vectors of different lengths don't
meet.  Rows that repeat an id and vector count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.llm.vectors import is_whole, matrix
from linkfuse.operators.clusters import link_components
from linkfuse.session import stored

BLOCK_SIZE = 8
#: Rows of a slab that a task compares with as many others.
CHUNK_ROWS = 4_096
#: Room for rounding in bounds that must not lose a pair.
SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of a size."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _rotated(rows: DataFrame) -> DataFrame:
    """``rows`` with each ``vector`` scaled to length one and rotated."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for size in np.unique(table.column("size").to_numpy()):
                part = table.filter(pa.compute.equal(table.column("size"), pa.scalar(size, pa.int32())))
                own = matrix(part.column("vector"), size)
                own = own / np.abs(own).max(1, keepdims=True)  # so that squares neither vanish nor overflow
                own = own / np.sqrt((own**2).sum(1, keepdims=True)) @ rotation(size)
                starts = pa.array(np.arange(len(own) + 1) * size, pa.int32())
                vectors = pa.ListArray.from_arrays(starts, pa.array(own.ravel()))
                yield from part.set_column(part.column_names.index("vector"), "vector", vectors).to_batches()

    return rows.mapInArrow(rotate, rows.schema)


def _links(left: np.ndarray, right: np.ndarray, same: bool, block: int, least_cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left``, the linked rows of ``right`` whose pair counts in ``block``."""
    size = left.shape[1]
    edges = [*range(0, size, BLOCK_SIZE), size]
    shares = 2 * (1 - least_cosine) * np.diff(edges) / size * (1 + SLACK)
    a, b = left[:, edges[block] : edges[block + 1]], right[:, edges[block] : edges[block + 1]]
    lengths = (b**2).sum(1)
    for start in range(0, len(left), 256):
        part = a[start : start + 256]
        near = (part**2).sum(1)[:, None] + lengths - 2 * part @ b.T <= shares[block] + SLACK
        if same:
            near &= np.arange(len(right)) > np.arange(start, start + len(part))[:, None]
        rows, others = np.nonzero(near)
        for at in range(0, len(rows), 1 << 16):  # bounds the memory of a crowded slab
            x, y = rows[at : at + (1 << 16)] + start, others[at : at + (1 << 16)]
            linked = np.einsum("ij,ij->i", left[x], right[y]) >= least_cosine
            x, y = x[linked], y[linked]
            within = np.add.reduceat((left[x] - right[y]) ** 2, edges[:-1], axis=1) <= shares
            counts = within.argmax(1) == block
            x, y = x[counts], y[counts]
            cuts = np.flatnonzero(np.diff(x)) + 1
            for own, found in zip(np.split(x, cuts), np.split(y, cuts)):
                if len(own):
                    yield int(own[0]), found


def vector_links(nodes: DataFrame, least_cosine: float) -> DataFrame:
    """``a, b, links``: links between different vectors, and with ``a = b`` numbers of copies linked to ``a``.

    ``nodes`` has ``node, label, size, copies, vector`` with rotated vectors.
    """
    reach = F.sqrt(2 * (1 - least_cosine) * F.least(F.lit(BLOCK_SIZE), F.col("size") - F.col("first")) / F.col("size")) * (1 + SLACK) + SLACK
    width = 2 * F.col("reach")
    value = F.element_at("vector", F.col("first") + 1)
    slabs = (
        nodes.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(BLOCK_SIZE))))
        .withColumn("reach", reach)
        .withColumn("own", F.floor(value / width))
        .withColumn("slab", F.explode(F.sequence("own", F.floor((value + F.col("reach")) / width))))
    )
    key = ["label", "size", "first", "slab"]
    crowds = slabs.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
    dealt = (
        slabs.join(stored(crowds, "slabs"), key)
        .withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .select(
            *key, F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
            "chunk", "node", "copies", (F.col("own") == F.col("slab")).alias("is_own"), "vector",
        )
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        size, first, low, high = (key[i].as_py() for i in (1, 2, 4, 5))
        vectors = matrix(rows.column("vector"), size)
        nodes, copies, own, chunk = (rows.column(c).to_numpy() for c in ("node", "copies", "is_own", "chunk"))
        left = np.flatnonzero(chunk == low)
        right = left if low == high else np.flatnonzero(chunk == high)
        links = np.zeros(len(nodes), np.int64)
        tree = np.arange(len(nodes))
        forest = []
        for x, ys in _links(vectors[left], vectors[right], low == high, first // BLOCK_SIZE, least_cosine):
            x, ys = left[x], right[ys]
            ys = ys[own[x] | own[ys]]  # two rows of the slab before have met there
            links[x] += copies[ys].sum()
            links[ys] += copies[x]
            for root, at in zip(*np.unique(tree[ys], return_index=True)):
                if root != tree[x]:
                    forest.append((x, ys[at]))
                    tree[tree == root] = tree[x]
        linked = np.flatnonzero(links)
        a, b = np.array(forest, np.int64).reshape(-1, 2).T
        return pa.table({
            "a": np.concatenate([nodes[a], nodes[linked]]), "b": np.concatenate([nodes[b], nodes[linked]]),
            "links": np.concatenate([np.zeros(len(a), np.int64), links[linked]]),
        })

    return dealt.groupBy(*key, "low", "high").applyInArrow(compare, "a long, b long, links long")


def near_duplicates(rows: DataFrame, id_column: str, vector_column: str, label_column: str, least_cosine: float) -> DataFrame:
    """``id, n_links, component_id`` of every row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable by links, the row's own included.
    """
    vector = F.col(vector_column)
    usable = is_whole(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    all_rows = stored(
        rows.select(
            F.col(id_column).alias("id"), F.col(label_column).alias("label"),
            F.when(usable, vector.cast("array<double>")).alias("vector"),
        ),
        "vectors",
    )
    distinct = all_rows.dropna().groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.select("node", "label", F.size("vector").alias("size"), "copies", "vector"), "distinct")
    found = stored(vector_links(stored(_rotated(distinct), "rotated"), least_cosine), "links")
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = link_components(found.where("a <> b").select("a", "b"))
    classes = (
        distinct.join(counts, "node", "left").join(components, "node", "left")
        .select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return all_rows.join(stored(classes, "classes"), ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
