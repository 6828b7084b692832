"""Concurrency and partitioning helpers for cases where Spark would otherwise leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that uses all cores and keeps partitions no larger than the input splits."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before work that costs far more per row than a shuffle.

    Spark sizes tasks by bytes, not compute cost. Tables with more partitions than cores are returned unchanged, as
    are streaming DataFrames, whose micro-batches can be any size.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
