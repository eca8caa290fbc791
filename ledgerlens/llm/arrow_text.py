"""Arrow helpers shared by the operators that work on batches of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's values, with null read as the empty string."""
    return [value or "" for value in batch.column(column).to_pylist()]


def with_columns(batch: pa.RecordBatch, keep: list[str], **columns) -> pa.RecordBatch:
    """``keep`` columns of the batch followed by new ones."""
    arrays = [batch.column(name) for name in keep] + list(columns.values())
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *columns])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroups batches sorted by ``keys`` so that no group is cut between two tables.

    The rows of the last group of each batch wait for the next one, so memory holds one batch and
    one group.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(key)[-1] for key in keys]
        if waiting and [waiting[0].column(key)[-1] for key in keys] == last and (
                [batch.column(key)[0] for key in keys] == last):
            waiting.append(batch)
            continue
        start, end = 0, batch.num_rows - 1  # first row of the last group, by bisection
        while start < end:
            middle = (start + end) // 2
            if [batch.column(key)[middle] for key in keys] == last:
                end = middle
            else:
                start = middle + 1
        if waiting or start:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
        waiting = [batch.slice(start)]
    if waiting:
        yield pa.Table.from_batches(waiting)


def each_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per group of batches sorted by the whole-numbered ``keys``."""
    for table in whole_groups(batches, keys):
        values = np.stack([table[key].to_numpy().astype(np.int64) for key in keys])
        starts = np.flatnonzero(np.append(True, (np.diff(values) != 0).any(axis=0)))
        for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
            yield table.slice(start, end - start)
