"""Sums of long numeric vectors over all tasks, added up on executors.

Each task hands on its own vector in numbered slices. Slices with the same number meet
in one task, so a task receives a few kilobytes from every other one, however many
there are, and the driver gets the finished sum only.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame

# Tasks receive these functions with the job, so executors needn't have the package.
register_pickle_by_value(sys.modules[__name__])

SCHEMA = "slice int, total binary"
SLICE = 1024


def vector_rows(values: np.ndarray) -> pa.RecordBatch:
    """A float64 vector as numbered slices, for ``summed``."""
    slices = [values[i:i + SLICE].tobytes() for i in range(0, len(values), SLICE)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices), dtype=np.int32)), pa.array(slices, pa.binary())],
                                      names=["slice", "total"])


def _added(batches):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            values = np.frombuffer(values)
            totals[number] = totals[number] + values if number in totals else values
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                     names=["slice", "total"])


def summed(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of the vectors of length ``size`` that tasks gave to ``vector_rows``; zeros without any."""
    result = np.zeros(size)
    for r in vectors.repartition("slice").mapInArrow(_added, SCHEMA).collect():
        part = np.frombuffer(r["total"])
        result[r["slice"] * SLICE:][:len(part)] = part
    return result
