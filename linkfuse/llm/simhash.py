"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set where over half of its word-shingle
hashes have it set, so texts that share most shingles differ in few bits.
Documents are linked when their fingerprints differ in at most ``max_bits``
bits, and links are followed to any depth.

1. Equal fingerprints collapse to one row, however many documents carry them.
2. Fingerprints that differ in ``b`` bits agree on all but ``b`` of any blocks
   the 64 bits are cut into.  With ``max_bits + 2`` blocks, two agree whole, so
   linked fingerprints meet in a task under at least one pair of blocks.
3. There, a table holds each fingerprint's Hamming distance to many reference
   fingerprints.  By the triangle inequality, a pair whose distances to any
   reference differ by more than ``max_bits`` cannot be linked; only pairs that
   pass every column are compared bit by bit.  A group that meets yields a
   spanning forest of its links, never its pairs.
4. Components of those links give the result.

A null text is an empty text; without words the fingerprint is zero, and such
documents are linked to each other like any others.  Rows with a null id keep a
fingerprint and have no component.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfuse.llm.groups import whole_groups
from linkfuse.operators.clusters import link_components
from linkfuse.session import stored

HASH_SEED = 42
#: Shingles hashed at once; bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16
#: The reference fingerprints of the distance tables.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    shorter than a shingle is one shingle; repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        if len(part) > shingle_words:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        else:
            shingles = [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` of every row; the fingerprint is held as a signed long."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            codes = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), codes], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, f"id {docs.schema[id_column].dataType.simpleString()}, fingerprint long")


def _block_keys(max_bits: int) -> list[int]:
    """Masks of every pair of blocks, as signed longs."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]


def spanning_forest(codes: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of a spanning forest of the links among ``codes``.

    Walks from fingerprint to linked fingerprint; each that is reached leaves
    the rest, so a dense group costs few comparisons.
    """
    found = []
    rest = np.arange(1, len(codes))
    reached = [0]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        at = reached.pop()
        near = rest
        for distances, own in zip(table, table[:, at]):
            near = near[np.abs(distances[near] - own) <= max_bits]
            if not len(near):
                break
        near = near[np.bitwise_count(codes[near] ^ codes[at]) <= max_bits]
        if len(near):
            found += [(at, x) for x in near]
            reached += near.tolist()
            rest = np.setdiff1d(rest, near, assume_unique=True)
    return found


def fingerprint_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b`` links that connect all fingerprints within ``max_bits`` of each other.

    ``codes`` has one row ``fingerprint, node`` for each distinct fingerprint.
    """
    masks = F.array(*(F.lit(m) for m in _block_keys(max_bits)))
    met = (
        codes.select("fingerprint", "node", F.posexplode(masks).alias("blocks", "mask"))
        .select("blocks", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint", "node")
        .repartition("blocks", "shared")
        .sortWithinPartitions("blocks", "shared", "fingerprint")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, 2):
            values = rows.column("fingerprint").to_numpy().view(np.uint64)
            nodes = rows.column("node").combine_chunks()
            table = np.bitwise_count(values ^ PIVOTS[:, None]).astype(np.int8)
            a, b = [], []
            for k in np.flatnonzero(np.diff(edges) > 1):
                start, end = edges[k], edges[k + 1]
                for x, y in spanning_forest(values[start:end], table[:, start:end], max_bits):
                    a.append(start + x)
                    b.append(start + y)
            pairs = [nodes.take(pa.array(x, pa.int64())) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(pairs, ["a", "b"])

    kind = codes.schema["node"].dataType.simpleString()
    return met.mapInArrow(linked, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``id, fingerprint, component_id`` of every row.

    ``fingerprint`` is a signed long and ``component_id`` the smallest id
    reachable by links, the row's own included.
    """
    marked = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    codes = stored(marked.dropna(subset=["id"]).groupBy("fingerprint").agg(F.min("id").alias("node")), "codes")
    components = link_components(fingerprint_links(codes, max_bits))
    found = codes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(stored(found, "classes"), "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def hex_digits(fingerprint: Column) -> Column:
    """A signed long as the 16 lower-case hex digits of its bits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def one_per_group(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    The smallest id of a group stays.  Of rows that repeat an id one stays, and
    rows with a null id all stay.  All columns are returned as they were.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, max_bits)
    copies = stored(found.where("id <> component_id").select(F.col("id").alias("copy_id")).distinct(), "copies")
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    first = Window.partitionBy("id", F.when(F.col("id").isNull(), F.monotonically_increasing_id())).orderBy(F.lit(0))
    return (
        rows.join(copies, F.col("id") == F.col("copy_id"), "left_anti")
        .withColumn("n", F.row_number().over(first))
        .where("n = 1")
        .select("row.*")
    )
