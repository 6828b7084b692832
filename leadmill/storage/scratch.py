"""Intermediate results materialized on the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadmill.settings import MissingSettingError
from leadmill.storage.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_stages_in_scope: ContextVar[list[SharedPath]] = ContextVar("stages_in_scope")


@dataclass(frozen=True)
class Written:
    """The result of a write: a DataFrame over the written files, with its row count and observed metrics."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: str

    def read_in(self, spark: SparkSession) -> "Written":
        """Return a copy that reads the same files in another session, using that session's configuration."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self.folder)
        )


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without and gets a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise MissingSettingError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="leadmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path on shared storage."""
    return f"{get_scratch_root(spark).rstrip('/')}/leadmill/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, preserving partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is retained, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_with_metrics(rows: DataFrame, folder: str, **metrics: Column) -> Written:
    """Write rows as Parquet into a new folder, and evaluate aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, F.count("*").alias("_count"), *metric_cols).write.parquet(
        folder
    )
    observed = dict(observation.get)
    count = observed.pop("_count")
    return Written(
        rows.sparkSession.read.schema(rows.schema).parquet(folder),
        count,
        observed,
        folder,
    )


def stage_with_metrics(rows: DataFrame, **metrics: Column) -> Written:
    """Like `stage`, for callers that also need the row count or other aggregates."""
    written = write_with_metrics(
        rows, new_scratch_path(rows.sparkSession, "stage"), **metrics
    )
    folder = SharedPath(rows.sparkSession, written.folder)
    folder.discard_at_exit()
    _stages_in_scope.get([]).append(folder)
    return written


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet staging table, so downstream reads benefit from column pruning.

    The table has a dedicated folder, which is deleted when its `scratch_scope` or the application exits.
    """
    return stage_with_metrics(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged within this block on exit, so that they do not accumulate in streaming jobs."""
    staged_folders = []
    token = _stages_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _stages_in_scope.reset(token)
        for folder in staged_folders:
            folder.discard()
