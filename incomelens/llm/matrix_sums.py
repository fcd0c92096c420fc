"""Sums of matrices over all rows of a table, added up in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MERGING_TASKS = 16


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int,
           kind: type = np.float64) -> np.ndarray:
    """Sum of ``measure(batch)``, an array of ``size`` numbers, over all batches of a table.

    Every task adds up its own batches, a fixed number of tasks adds up those
    sums, and only their few arrays reach the driver.  An empty table gives zeros.
    """
    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(size, kind)
        for array in arrays:
            out += array
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["total"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(measure(b) for b in batches if b.num_rows)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(x.as_buffer(), kind) for b in batches for x in b["total"])

    parts = (rows.mapInArrow(measured, "total binary").repartition(MERGING_TASKS)
             .mapInArrow(added, "total binary").collect())
    return sum((np.frombuffer(x.total, kind) for x in parts), np.zeros(size, kind))
