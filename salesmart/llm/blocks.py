"""Comparisons within large groups, dealt to tasks in pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` in sorted batches, one at a time."""
    run: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if hi > lo:
                if run and run[-1].column(key)[0].as_py() != keys[lo]:
                    yield pa.Table.from_batches(run)
                    run = []
                run.append(batch.slice(lo, hi - lo))
    if run:
        yield pa.Table.from_batches(run)
