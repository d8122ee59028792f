"""Questions that every shard of a table of vectors answers.

A table is dealt over shards by a hash of its ids, so no label or group of copies
crowds one.  Each shard's points reach one task, once, ahead of the questions; the
task indexes them and then answers the questions as they stream by.  It holds one
shard and one batch of questions at a time, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 16_384


def ask_all(
    points: DataFrame, questions: DataFrame, shards: int,
    build: Callable[[pa.Table], Any], answer: Callable[[Any, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """All that ``answer(build(points), questions)`` returns, for each shard's points and each batch of questions.

    Both tables have ``id, size``; points and questions of different ``size`` don't meet.
    Columns that only one of them has are null to the other.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = points.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "asks": F.lit(False)})
    sent = questions.withColumns({"shard": every, "asks": F.lit(True)})
    rows = dealt.unionByName(sent, allowMissingColumns=True)
    keys = ["shard", "size", "asks"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            shard, size, asks = (np.asarray(batch.column(k)) for k in keys)
            changes = (np.diff(shard) != 0) | (np.diff(size) != 0) | (asks[1:] != asks[:-1])
            for start, end in pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if current != (shard[start], size[start]):
                    current, held, index = (shard[start], size[start]), [], None
                if not asks[start]:
                    held.append(part)
                elif held:
                    index = build(pa.Table.from_batches(held)) if index is None else index
                    yield from answer(index, pa.Table.from_batches([part])).to_batches()

    return rows.repartitionById(shards, "shard").sortWithinPartitions(*keys).mapInArrow(work, schema)
