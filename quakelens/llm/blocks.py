"""Comparing the rows of bounded blocks with a stream of other rows.

The rows of a block are kept by the task that works on it; everything that is to
be compared with them follows row by row, so a task needs memory for one block
only, however many rows ask for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quakelens.llm.work import mapped


def stretches(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches of equal values."""
    changes = np.flatnonzero(pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(False)) + 1
    bounds = [0, *changes.tolist(), len(column)]
    return zip(bounds, bounds[1:])


def met(rows: DataFrame, prepare: Callable[[pa.Table], object],
        meet: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``meet`` yields for every block and the guests that come to it.

    ``rows`` has the columns ``block`` (never null) and ``guest``: 0 for a row of
    the block itself, more for a row that is compared with it. ``prepare`` gets
    all rows of a block at once, ``meet`` its result and the guests in batches.
    Guests of a block without rows meet nobody.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own, ready = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            for start, end in stretches(batch.column("block")):
                part = batch.slice(start, end - start)
                if part.column("block")[0].as_py() != block:
                    block, own, ready = part.column("block")[0].as_py(), [], None
                n_own = int(np.searchsorted(part.column("guest").to_numpy(False), 1))
                if n_own:
                    own.append(part.slice(0, n_own))
                if n_own < part.num_rows and own:
                    ready = prepare(pa.Table.from_batches(own)) if ready is None else ready
                    yield from meet(ready, part.slice(n_own))

    dealt = rows.repartition("block").sortWithinPartitions("block", "guest")
    return mapped(dealt, run, schema)
