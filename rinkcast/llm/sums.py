"""Sums of numeric vectors over all tasks, without gathering every task's vectors in one place."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "part int, total binary"


def vector_rows(parts: np.ndarray) -> pa.RecordBatch:
    """The rows of a 2-D float64 array, numbered, as a batch for ``summed``."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)),
                                       pa.array([p.astype(np.float64).tobytes() for p in parts], pa.binary())], names=["part", "total"])


def _added(batches):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(values.as_buffer(), np.float64)
            totals[part] = totals[part] + values if part in totals else values
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                     names=["part", "total"])


def summed(vectors: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum, by number, of the rows that ``vector_rows`` made in all tasks. Missing ones are 0."""
    result = np.zeros(shape)
    for r in vectors.repartition("part").mapInArrow(_added, SCHEMA).collect():
        result[r["part"]] = np.frombuffer(r["total"], np.float64)
    return result
