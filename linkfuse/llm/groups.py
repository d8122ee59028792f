"""Key groups in sorted Arrow batches, for tasks that handle many small groups at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_edges(table: pa.Table, keys: int) -> np.ndarray:
    """First rows of the runs of equal values in the first ``keys`` integer columns, then the row count."""
    changed = np.zeros(max(table.num_rows - 1, 0), bool)
    for k in range(keys):
        values = table.column(k).to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group ends, each with its ``group_edges``.

    Rows must be sorted by the first ``keys`` columns.  A group that spans
    batches is held until its last row has come.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held:
            joint = pa.concat_tables([held[-1].slice(held[-1].num_rows - 1), table.slice(0, 1)])
            if len(group_edges(joint, keys)) == 3:  # the held group has ended
                whole = pa.concat_tables(held)
                yield whole, group_edges(whole, keys)
                held = []
        last = group_edges(table, keys)[-2]
        if last:
            whole = pa.concat_tables([*held, table.slice(0, last)])
            yield whole, group_edges(whole, keys)
            held = []
        held.append(table.slice(last))
    if held:
        whole = pa.concat_tables(held)
        yield whole, group_edges(whole, keys)
