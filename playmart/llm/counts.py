"""Adding up count tables of fixed size that each task fills."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 15
SLICED = "slice long, counts binary"


def sliced(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's table in slices, so that many tasks can share the adding up."""
    for k in range(0, len(total), SLICE):
        own = total[k : k + SLICE]
        if own.any():
            yield pa.RecordBatch.from_arrays([pa.array([k // SLICE]), pa.array([own.astype(np.int64).tobytes()], pa.binary())], names=["slice", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x.as_py(), np.int64) for x in table["counts"]], axis=0)
    return pa.table({"slice": pa.array([table["slice"][0].as_py()], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})


def added(slices: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' tables; ``size`` entries reach the driver, however large the input is."""
    total = np.zeros(size, np.int64)
    for r in slices.groupBy("slice").applyInArrow(_add, SLICED).toLocalIterator():
        own = np.frombuffer(r.counts, np.int64)
        total[r.slice * SLICE : r.slice * SLICE + len(own)] = own
    return total
