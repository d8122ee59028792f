"""Ranked lexical search by the Best Position Algorithm.

A document's score for a query is the sum, over the query's distinct terms, of
the term's weight times its impact in the document (see :func:`search`).

1. Every document is cut into terms once.  Of those, only the terms that some
   query holds are kept, with their numbers of occurrences.
2. The corpus's statistics are summed from that.
3. Each task takes the documents it reads block by block.  In a block, every
   term has a list of its documents by falling impact.  A query reads its lists
   from the top.  A document that comes up is looked up directly in all of the
   query's lists, which gives its whole score and marks its place in each as seen.
   The best position of a list is the end of its unbroken run of seen places.
   No unseen document scores more than the sum of what stands at the best
   positions, so the search ends when that sum is below the k-th score found.
   It goes on while they are equal, as the smaller id may still come.
4. The k-th score is carried from block to block.  Each task returns its best
   ``k`` documents for each query, and the best of those are ranked.

Queries are taken in groups of at most ``QUERY_BYTES`` of text, so what every
task is given is bounded; the corpus is read once for each group.

Terms are runs of letters and digits; all characters beyond ASCII count as
letters, and only A to Z are lower-cased.  A null or empty text has no terms.
Documents without an id count in the statistics but are no answers.  Queries
that share an id are one query; documents that share one are ranked apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfuse.session import stored

#: Text of the queries that are searched together.
QUERY_BYTES = 1 << 25
#: Occurrences of terms in a block of documents.
BLOCK_TERMS = 1 << 21
#: Places of each list that are read before the best positions are looked at again; it doubles each time.
FIRST_STEP = 8

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
FOLDED = bytes.maketrans(SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")


def terms(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8."""
    return text.translate(FOLDED).split()


class Block:
    """Lists by falling impact of some documents, and each document's places in them.

    ``norms`` has a number for each document that stands for its length;
    ``sizes`` tells how many of ``numbers`` and ``counts`` are each document's.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, counts: np.ndarray, n_terms: int):
        owners = np.repeat(np.arange(len(ids)), sizes)
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * norms[owners])
        order = np.lexsort((-impacts, numbers))
        self.ids, self.numbers = ids, numbers
        self.documents, self.impacts = owners[order], impacts[order]
        self.lists = np.searchsorted(numbers[order], np.arange(n_terms + 1))
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    def look_up(self, documents: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents, and the places they hold in the lists of terms with a weight of zero or more."""
        sizes = self.starts[documents + 1] - self.starts[documents]
        firsts = np.cumsum(sizes) - sizes
        own = np.arange(sizes.sum()) + np.repeat(self.starts[documents] - firsts, sizes)
        weight, places = weights[self.numbers[own]], self.places[own]
        scores = np.add.reduceat(np.maximum(weight, 0) * self.impacts[places], firsts)
        return scores, places[weight >= 0]

    def search(self, query: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best``, up to ``k`` pairs of negative score and id in order, with this block's documents added."""
        starts, ends = self.lists[query], self.lists[query + 1]
        query, starts, ends = (x[starts < ends] for x in (query, starts, ends))
        own = np.full(len(weights), -1)
        own[query] = weights[query]
        seen, known = np.zeros(len(self.places) + 1, bool), np.zeros(len(self.ids), bool)
        positions, depth, step = starts.copy(), 0, FIRST_STEP
        while (starts + depth < ends).any():
            read = [self.documents[a + depth : min(a + depth + step, b)] for a, b in zip(starts, ends) if a + depth < b]
            new = np.unique(np.concatenate(read))
            new = new[~known[new]]
            known[new] = True
            if len(new):
                scores, places = self.look_up(new, own)
                seen[places] = True
                least = -best[-1][0] if len(best) == k else 1
                good = np.flatnonzero(scores >= least)
                if len(good) > k:
                    good = good[np.lexsort((self.ids[new[good]], -scores[good]))[:k]]
                best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[new[good]].tolist())])[:k]
            for at, (place, end) in enumerate(zip(positions, ends)):
                run = seen[place:end]
                positions[at] = end if run.all() else place + run.argmin()
            most = np.where(positions < ends, own[query] * self.impacts[np.maximum(positions - 1, starts)], 0).sum()
            if most < (-best[-1][0] if len(best) == k else 1):
                break
            depth, step = depth + step, 2 * step
        return best


def _known_terms(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``id, n_terms, numbers, counts``: all terms of each document counted, and those of the vocabulary by number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, lengths, numbers, counts = [0], [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                own = Counter(map(known.get, found))
                own.pop(None, None)
                lengths.append(len(found))
                numbers += own.keys()
                counts += own.values()
                sizes.append(len(numbers))
            ends = pa.array(sizes, pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (numbers, counts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists], ["id", "n_terms", "numbers", "counts"])

    return docs.mapInArrow(read, "id long, n_terms long, numbers array<int>, counts array<int>")


def _search(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """``query, id, score``: the best ``k`` documents of each task; ``query`` is a place in ``queries``."""
    context = docs.sparkSession.sparkContext
    vocabulary = {term: number for number, term in enumerate(sorted({t for _, own in queries for t in own}))}
    index = stored(_known_terms(docs, context.broadcast(vocabulary)), "known-terms")
    n_docs, n_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for number, df in index.select(F.explode("numbers").alias("number")).groupBy("number").count().collect():  # the queries' terms only
        weights[number] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = context.broadcast((weights, [np.array([vocabulary[t] for t in own], np.int64) for _, own in queries]))

    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(np.diff(batch.column("numbers").offsets.to_numpy()))
        cuts = np.flatnonzero(np.diff(ends // BLOCK_TERMS)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = asked.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for part in blocks(batch):
                numbers, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("numbers", "counts"))
                norms = 10 + 90 * part.column("n_terms").to_numpy() * n_docs // n_terms
                sizes = np.diff(part.column("numbers").offsets.to_numpy())
                block = Block(part.column("id").to_numpy(), norms, sizes, numbers, counts, len(weights))
                best = [block.search(query, weights, k, own) for query, own in zip(queries, best)]
        rows = [(query, i, -score) for query, own in enumerate(best) for score, i in own]
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "id", "score"])

    some = index.where("id is not null and size(numbers) > 0")
    return some.mapInArrow(answer, "query long, id long, score long")


def _groups(queries: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Ids and distinct terms of the queries, group by group."""
    group, size = [], 0
    for query, texts in queries.groupBy("query_id").agg(F.collect_set("text")).toLocalIterator():
        own = sorted({t for text in texts for t in terms(text.encode())})
        if size and size + sum(map(len, own)) > QUERY_BYTES:
            yield group
            group, size = [], 0
        group.append((query, own))
        size += sum(map(len, own))
    if group:
        yield group


def search(docs: DataFrame, id_column: str, text_column: str, queries: DataFrame, query_id_column: str, query_column: str, k: int) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` best documents for each query; ids are whole numbers.

    With N documents that have terms, L terms in all of them, n in the document and
    df documents that hold the term, a term that occurs tf times adds

        floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf div (1000 * tf + 8m)),  m = 10 + 90 * n * N div L

    to the score.  Documents with a score of zero aren't ranked; among equals the smaller id comes first.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_column).cast("long").alias("query_id"), F.col(query_column).alias("text"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = docs.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    for group in _groups(asked):
        names = docs.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(group)], "query long, query_id long")
        best = _search(rows, group, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.union(best.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
    return ranked
