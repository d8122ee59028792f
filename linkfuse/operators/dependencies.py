"""Which columns of a table determine others, and which identify a row, despite some dirty rows.

A set of columns determines another column if few rows need to be left out for equal
values in the set to mean an equal value in the column.  The search goes by size: a set
is tried for a column only if no smaller set inside it determines that column already.
Columns that even all others together don't determine are left out from the start.

The rows are kept in a few orders, each by one column with many rare values, and cut into
ranges of equal size.  A set is tested in the order of its column with the most rare values,
where nearly all rows that agree in the set share a range.  Rows to leave out within the
ranges are too few at most, never too many, so they rule out most sets without a shuffle.
For the others, only groups of rows that may reach into the next range are counted across
ranges.  The driver holds column sets and their counts.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.session import stored

WHOLE_ROW = "*"
DEPENDENCY_SCHEMA = "determinants string, determined string, considered bigint, violations bigint"
#: Rows that one task holds at a time.
RANGE_ROWS = 100_000
#: A column has its own order if at least this share of the rows hold a rare value there.
RARE_SHARE = 0.1

Candidate = tuple[tuple[int, ...], list[int]]
TALLY_SCHEMA = pa.schema(
    [("columns", pa.list_(pa.int32())), ("target", pa.int32()), ("key", pa.list_(pa.string())), ("value", pa.string()), ("n", pa.int64())]
)


def _tally(candidates: list[Candidate], order: int, across: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count, in one range of the rows, those that can stay if a set is to determine a target; -1 is the whole row.

    With ``across``, groups that may have rows in other ranges are returned with the count of
    each value instead, to be added up; all else is one total, without a key.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        place = rows["place"].to_numpy()
        at_edge = (place == place.min()) | (place == place.max())
        cells = [rows[i].combine_chunks() for i in range(rows.num_columns - 1)]
        codes = [c.dictionary_encode("encode").indices.to_numpy().astype("int64") for c in cells]
        filled = [np.array(pc.fill_null(pc.not_equal(c, ""), False)) for c in cells]

        @functools.lru_cache(maxsize=64)
        def key(columns: tuple[int, ...]) -> np.ndarray:
            if not columns:
                return np.zeros(len(place), "int64")
            return pd.factorize(key(columns[:-1]) * len(place) + codes[columns[-1]])[0]

        for columns, targets in candidates:
            keys = key(columns)
            shared = at_edge if order in columns else np.ones(len(place), bool)
            for target in targets:
                value = codes[target] if target >= 0 else np.zeros(len(place), "int64")
                own = np.flatnonzero(filled[target]) if target >= 0 else np.arange(len(place))
                pair, pairs = pd.factorize(keys[own] * len(place) + value[own])
                n = np.bincount(pair, minlength=len(pairs)) if target >= 0 else np.ones(len(pairs), "int64")
                example = np.zeros(len(pairs), "int64")
                example[pair] = own
                outside = shared[example] if across else np.zeros(len(pairs), bool)
                most = np.zeros(len(place), "int64")
                np.maximum.at(most, pairs[~outside] // len(place), n[~outside])
                yield pa.RecordBatch.from_pylist([{"columns": columns, "target": target, "n": int(most.sum())}], TALLY_SCHEMA)
                if outside.any():
                    taken = pa.array(example[outside])
                    texts = [cells[c].take(taken).to_pylist() for c in columns]
                    named = list(zip(*texts)) if texts else [()] * len(taken)
                    values = cells[target].take(taken) if target >= 0 else pa.nulls(len(taken), pa.string())
                    same = [pa.array([v] * len(taken), t.type) for v, t in ((columns, TALLY_SCHEMA.field(0)), (target, TALLY_SCHEMA.field(1)))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(named, TALLY_SCHEMA.field(2).type), values, pa.array(n[outside])], schema=TALLY_SCHEMA)

    return tally


def _tallies(orders: dict[int, DataFrame], candidates: list[Candidate], across: bool) -> DataFrame:
    """What the ranges count for each candidate set, in the order that suits it best."""
    by_order = defaultdict(list)
    for columns, targets in candidates:
        by_order[next((o for o in orders if o in columns), next(iter(orders)))].append((columns, targets))
    schema = "columns array<int>, target int, key array<string>, value string, n bigint"
    return functools.reduce(DataFrame.union, (orders[o].mapInArrow(_tally(own, o, across), schema) for o, own in by_order.items()))


def _kept_rows(orders: dict[int, DataFrame], candidates: list[Candidate], across: bool) -> dict[tuple[tuple[int, ...], int], int]:
    """For each candidate set and target: the rows that can stay; without ``across``, at least as many."""
    counted = _tallies(orders, candidates, across).groupBy("columns", "target", "key", "value").agg(F.sum("n").alias("n"))
    # Distinct rows never equal each other as a whole, so one row of each key can stay.
    one_row = F.col("key").isNotNull() & (F.col("target") < 0)
    most = counted.groupBy("columns", "target", "key").agg(F.max(F.when(one_row, 1).otherwise(F.col("n"))).alias("n"))
    kept = most.groupBy("columns", "target").agg(F.sum("n").alias("n")).collect()
    return {(tuple(r["columns"]), r["target"]): r["n"] for r in kept}


def _in_orders(rows: DataFrame, count: int) -> dict[int, DataFrame]:
    """The rows by the hash of each column with many rare values, most first, in ranges of equal size.

    The columns of ``rows`` are named by their numbers from 0.
    Rows with the same value follow by a hash of the whole row, so that a frequent value fills several ranges.
    """
    ranges = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // RANGE_ROWS))
    cells = rows.select(F.posexplode(F.array(*map(F.xxhash64, rows.columns))).alias("column", "value"))
    # A rare value fills a small part of a range, so that few of them reach into the next one.
    rare = F.sum(F.when(F.col("count") <= max(1, count // (20 * ranges)), F.col("count")).otherwise(0)).alias("rare")
    by_column = sorted(cells.groupBy("column", "value").count().groupBy("column").agg(rare).collect(), key=lambda r: (-r["rare"], r["column"]))
    chosen = [r["column"] for r in by_column if r["rare"] >= RARE_SHARE * count] or [0]
    return {i: rows.withColumn("place", F.xxhash64(str(i))).repartitionByRange(ranges, "place", F.xxhash64(*rows.columns)).persist() for i in chosen}


def column_dependencies(df: DataFrame, max_violations: float = 0.05) -> DataFrame:
    """Minimal column sets that determine each text column, or the whole row (``*``).

    Exact repeats of a row count once.  Only rows whose value in the determined column is
    neither null nor ``""`` are considered; at most a share ``max_violations`` of them may be
    left out.  Within a set, null equals null and differs from ``""``.  ``determinants`` are
    column names, ascending and comma-joined: ``""`` for a column with one dominant value.
    """
    names = df.columns
    rows = stored(df.distinct().toDF(*map(str, range(len(names)))), "distinct-rows")
    filled = rows.agg(F.count(F.lit(1)), *(F.count(F.when(F.col(c) != "", 1)) for c in rows.columns)).first()
    considered = {target: n for target, n in zip(range(-1, len(names)), filled) if n}
    orders = _in_orders(rows, filled[0]) if considered else {}

    def few(target: int, left_out: int) -> bool:
        return left_out <= max_violations * considered[target]

    def determining(candidates: list[Candidate]) -> dict[tuple[tuple[int, ...], int], int]:
        """The rows to leave out for each set and target where they are few."""
        for across in (False, True):
            if not candidates:
                return {}
            left_out = {k: considered[k[1]] - n for k, n in _kept_rows(orders, candidates, across).items()}
            open_sets = defaultdict(list)
            for columns, target in left_out:
                if few(target, left_out[columns, target]):
                    open_sets[columns].append(target)
            candidates = list(open_sets.items())
        return {(columns, t): left_out[columns, t] for columns, targets in candidates for t in targets}

    try:
        targets = [t for _, t in determining([(tuple(i for i in range(len(names)) if i != t), [t]) for t in considered])]
        found: dict[int, list[tuple[frozenset[int], int]]] = {t: [] for t in targets}
        for size in range(len(names) + 1):
            candidates = []
            for columns in itertools.combinations(range(len(names)), size):
                open_targets = [t for t in targets if t not in columns and not any(smaller <= set(columns) for smaller, _ in found[t])]
                if open_targets:
                    candidates.append((columns, open_targets))
            if not candidates:
                break
            for (columns, target), left_out in determining(candidates).items():
                found[target].append((frozenset(columns), left_out))
    finally:
        for ordered in orders.values():
            ordered.unpersist()
    result = [
        (",".join(sorted(names[c] for c in columns)), WHOLE_ROW if t < 0 else names[t], considered[t], left_out)
        for t, sets in found.items()
        for columns, left_out in sets
    ]
    return df.sparkSession.createDataFrame(result, DEPENDENCY_SCHEMA)
