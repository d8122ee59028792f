"""Pack documents into training sequences by conflict-constrained best fit.

A sequence holds up to ``capacity`` words.  Longer documents are cut into
pieces of that length and a rest.  No sequence takes two pieces of one source,
nor two of one duplicate cluster, so that what a model sees side by side is
varied and never repeats itself.

Pieces are placed from the longest to the shortest.  Open sequences are kept in
the order of their free room, and each carries a bitmap of its sources and one
of its clusters.  The search starts at the least room that fits the piece and
goes on to the next until a sequence has neither bit set: the tightest that is
compatible.  If there is none, the piece opens a sequence.

Each task packs ``WINDOW_ROWS`` documents or ``WINDOW_BYTES`` of text at a
time, so memory is bounded.  Rows are dealt to tasks and ordered there by
hashes, so each window has the corpus's mix of sources, however the table is
stored.  Near copies are looked for within a window, as only its documents can
meet in a sequence.  No text is dropped: the pieces of a document, joined in order, are its
text.

A null or empty text has no words and takes no place but is listed in a
sequence like any other.  A null source or id is a value like any other.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.llm import simhash

WINDOW_ROWS = 4096
WINDOW_BYTES = 64 << 20
#: Near copies that share four fifths of their shingles differ in up to about as many bits, unrelated
#: texts in about 32.  A link too many only keeps two documents out of one sequence.
NEAR_BITS = 12
WORD = re.compile(r"\S+\s*")


def cut(text: str, capacity: int) -> list[tuple[int, int, int]]:
    """``start, end, words`` of the pieces of a text."""
    if len(text) < 2 * capacity:  # cannot hold more words than that
        return [(0, len(text), len(text.split()))]
    starts = [m.start() for m in WORD.finditer(text)]
    edges = [0, *starts[capacity::capacity], len(text)]
    return [(a, b, min(capacity, len(starts) - k * capacity)) for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece.  Sources and clusters are numbered from 0."""
    placed = np.empty(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # free room and number of each open sequence, in order
    taken: list[tuple[int, int]] = []  # bitmaps of its sources and clusters
    repeated = np.bincount(clusters) > 1 if len(clusters) else clusters  # others cannot conflict
    for piece in np.argsort(-lengths, kind="stable"):
        length, source = int(lengths[piece]), 1 << int(sources[piece])
        cluster = 1 << int(clusters[piece]) if repeated[clusters[piece]] else 0
        for at in range(bisect_left(room, (length, -1)), len(room)):
            free, bin_ = room[at]
            own = taken[bin_]
            if not (own[0] & source or own[1] & cluster):
                del room[at]
                break
        else:
            free, bin_, own = capacity, len(taken), (0, 0)
            taken.append(own)
        taken[bin_] = own[0] | source, own[1] | cluster
        insort(room, (free - length, bin_))
        placed[piece] = bin_
    return placed


def near_copies(texts: list[str]) -> np.ndarray:
    """The number of each text's group of near copies, from 0."""
    codes, own = np.unique(np.array([simhash.fingerprint(t.lower().encode()) for t in texts], np.uint64), return_inverse=True)
    groups = np.arange(len(codes))
    for at, near in simhash.spanning_forest(codes, np.empty((0, len(codes)), np.int8), NEAR_BITS):
        groups[near] = groups[at]  # links start from a text that has its group
    return groups[own]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows to pack at once."""
    held: list[pa.RecordBatch] = []
    rows = size = 0
    for batch in batches:
        start = 0
        lengths = np.cumsum(pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        while start < batch.num_rows:
            used = lengths[start - 1] if start else 0
            fits = int(np.searchsorted(lengths, used + WINDOW_BYTES - size, side="right")) - start
            part = batch.slice(start, min(max(fits, 0 if held else 1), WINDOW_ROWS - rows))
            held.append(part)
            start += part.num_rows
            rows += part.num_rows
            size += lengths[start - 1] - used if part.num_rows else 0
            if start < batch.num_rows or rows == WINDOW_ROWS:
                yield pa.Table.from_batches(held)
                held, rows, size = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def pack(
    docs: DataFrame, id_column: str, source_column: str, text_column: str,
    capacity: int = 1024, cluster: Column | None = None,
) -> DataFrame:
    """One row for each sequence: ``sequence_id, n_words, pieces``.

    A piece has the document's ``id``, the ``start`` and ``end`` of its text in
    code points, ``words`` and ``text``.  ``cluster`` tells which documents are
    duplicates; without it, those are whose SimHash fingerprints are linked by
    steps of at most ``NEAR_BITS`` bits.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    given = [] if cluster is None else [cluster.alias("cluster")]
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), *given, text.alias("text"))
    # tasks get their rows in the order of the files, so dealing them out doesn't mix a window
    rows = rows.repartition("id", "text").sortWithinPartitions(F.xxhash64("id", "source", "text"))
    id_type = docs.schema[id_column].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for window in _windows(batches):
            texts = window.column("text").to_pylist()
            pieces = [(row, *piece) for row, t in enumerate(texts) for piece in cut(t, capacity)]
            row, start, end, words = np.array(pieces, np.int64).T
            source, *cluster = (
                pd.factorize(window.column(c).to_pandas(), use_na_sentinel=False)[0] for c in ("source", "cluster")[: 1 + len(given)]
            )
            copies = cluster[0] if given else near_copies(texts)
            placed = best_fit(words, source[row], copies[row], capacity)
            order = np.argsort(placed, kind="stable")
            edges = np.searchsorted(placed[order], np.arange(placed.max() + 2))
            fields = {
                "id": window.column("id").combine_chunks().take(pa.array(row[order])),
                "start": pa.array(start[order], pa.int32()),
                "end": pa.array(end[order], pa.int32()),
                "words": pa.array(words[order], pa.int32()),
                "text": pa.array([texts[row[i]][start[i] : end[i]] for i in order], pa.string()),
            }
            items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            found = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), items)
            ids = pa.array(np.arange(len(found)) + number)
            number += len(found)
            total = pa.array(np.add.reduceat(words[order], edges[:-1]))
            for at in range(0, len(found), 512):
                part = [x.slice(at, 512) for x in (ids, total, found)]
                yield pa.RecordBatch.from_arrays(part, ["sequence_id", "n_words", "pieces"])

    piece = f"struct<id:{id_type},start:int,end:int,words:int,text:string>"
    return rows.mapInArrow(packed, f"sequence_id long, n_words long, pieces array<{piece}>")
