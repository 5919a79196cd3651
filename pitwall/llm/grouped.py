"""Work on many small groups at a time in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, enough: int,
                 sizes: Callable[[pa.RecordBatch], np.ndarray] | None = None) -> Iterator[pa.Table]:
    """Join batches sorted by a number in ``column`` into tables that end where a group ends.

    A table is given out at the first such end after it has ``enough`` rows, or that sum of ``sizes``.
    """
    held, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[column].to_numpy()
        before = np.append(0, np.cumsum(np.ones(len(keys), np.int64) if sizes is None else sizes(batch)))
        begin = 0
        opens = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for first in ([0] if keys[0] != last else []) + opens.tolist():
            if size + before[first] - before[begin] >= enough:
                yield pa.Table.from_batches([*held, batch.slice(begin, first - begin)]).combine_chunks()
                held, size, begin = [], 0, first
        held.append(batch.slice(begin))
        size += int(before[-1] - before[begin])
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
