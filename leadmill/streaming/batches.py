"""Write a stream's micro-batches to an output folder with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadmill.sources.streams import TableStream
from leadmill.storage.output_folder import InputChangedError, OutputFolder
from leadmill.storage.scratch import Written, scratch_scope, stage_with_metrics

DEFAULT_FILES_PER_BATCH = 10_000

# Lead keys never expire, so their state is kept on disk instead of the executors' heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    name: str,
    source: TableStream,
    stream: DataFrame,
    output_dir: str | None,
    apply_batch: Callable[[OutputFolder, Written], None],
) -> OutputFolder:
    """Process all input that has arrived since the last run, and return the updated output folder.

    Each batch contains the stream's new and updated rows. Its writes and batch ID are committed together, so a batch
    replayed after a restart is a no-op. Offsets and state are checkpointed under `_streams/<name>`.
    Raises `InputChangedError` if an upstream job has rewritten the source, since old rows would be counted twice.
    """
    spark = stream.sparkSession
    initial_output = OutputFolder(spark, output_dir)
    path = initial_output.path
    if rewritten := set(
        initial_output.reports.get(name, {}).get("source_folders", ())
    ) - set(source.folders):
        raise InputChangedError(
            f"{sorted(rewritten)} no longer belong to the input of {name}; use a new output folder"
        )

    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(), OutputFolder(spark, path) as output:
            # Staging consumes the batch exactly once. Replayed batches must be consumed too, to rebuild Spark's state.
            batch = stage_with_metrics(rows).read_in(spark)
            if name not in output.reports or output.reports[name]["batch"] < batch_id:
                apply_batch(output, batch)
                output.report(
                    name,
                    batch=batch_id,
                    rows=batch.count,
                    source_folders=source.folders,
                )

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    with _temporary_conf_defaults(spark, STATE_STORE_DEFAULTS):
        query = writer.option("checkpointLocation", f"{path}/_streams/{name}").start()
    query.awaitTermination()
    if name not in OutputFolder(spark, path).reports:
        # No input files yet. Commit an empty batch to create the tables, so that readers need not wait for data.
        commit_batch(spark.createDataFrame([], stream.schema), -1)
    return OutputFolder(spark, path)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset session configs while a query starts; the query keeps its own copy."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
