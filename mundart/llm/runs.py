"""Read groups of equal keys from sorted Arrow batches, one group in memory at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: int = 1, at_least: int = 2) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` columns, for groups of ``at_least`` rows.

    The input is sorted by these columns, which hold integers without nulls.
    A group that goes on in the next batch is held back until it ends.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1, [batch.num_rows]])
        first = 0
        if held:
            if all(column[0] == held[-1].column(i)[-1].as_py() for i, column in enumerate(columns)):
                held.append(batch.slice(0, starts[1]))
                first = 1
                if len(starts) == 2:
                    continue
            yield from _whole(held, at_least)
        lengths = np.diff(starts)
        for i in np.flatnonzero(lengths[first:-1] >= at_least) + first:
            yield pa.Table.from_batches([batch.slice(starts[i], lengths[i])])
        held = [batch.slice(starts[-2], lengths[-1])] if first < len(lengths) else []
    if held:
        yield from _whole(held, at_least)


def _whole(held: list[pa.RecordBatch], at_least: int) -> Iterator[pa.Table]:
    if sum(part.num_rows for part in held) >= at_least:
        yield pa.Table.from_batches(held)
