"""Distributed element-wise summation of fixed-shape arrays over the rows of a DataFrame."""

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrays are shuffled in segments of this many elements and pre-aggregated in groups of this many tasks.
_SEGMENT_SIZE = 1 << 14
_TASKS_PER_REDUCE_GROUP = 256
_SCHEMA = "segment int, numbers binary"


def aggregate_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Call `accumulate` to add each partition's batches to a zero-filled array, and return the sum of those arrays.

    The reduction runs on the executors, so the driver collects only one array regardless of the number of tasks.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        accumulate(total, batches)
        starts = range(0, total.size, _SEGMENT_SIZE)
        segments = [
            total.ravel()[start : start + _SEGMENT_SIZE].tobytes() for start in starts
        ]
        yield pa.record_batch(
            {"segment": pa.array(starts, pa.int32()), "numbers": segments}
        )

    partial_sums = df.mapInArrow(aggregate_partition, _SCHEMA).withColumn(
        "lane", F.floor(F.spark_partition_id() / _TASKS_PER_REDUCE_GROUP)
    )
    group_sums = partial_sums.groupBy("segment", "lane").applyInArrow(
        _sum_segments, _SCHEMA
    )
    total = np.zeros(prod(shape))
    for start, segment in (
        group_sums.groupBy("segment").applyInArrow(_sum_segments, _SCHEMA).collect()
    ):
        total[start : start + _SEGMENT_SIZE] = np.frombuffer(segment)
    return total.reshape(shape)


def _sum_segments(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(segment.as_py())
        for batch in batches
        for segment in batch["numbers"]
    )
    yield pa.record_batch(
        {
            "segment": pa.array([key[0].as_py()], pa.int32()),
            "numbers": [total.tobytes()],
        }
    )
