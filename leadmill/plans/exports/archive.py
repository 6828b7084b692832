"""Archive of raw export rows, partitioned by source type and fetch day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.exports import source_type
from leadmill.functions.times import moment
from leadmill.operators.ordering import range_partition_distinct
from leadmill.sources.export_rows import EXPORT_ROW_KEY
from leadmill.sources.tables import read_table
from leadmill.storage.output_folder import OutputFolder

PARTITION_COLUMNS = ("source_type", "fetch_day")


def raw_export_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Write deduplicated export rows to `export_archive`, partitioned by source type and fetch day.

    Returns per-partition counts for the whole archive. With `day`, only that day is loaded. Reloading a day
    overwrites all of that day's partitions and no others in a single commit, so neither a restart nor a renamed
    or withdrawn export leaves stale rows.
    """
    rows = read_table(spark, input_dir, "export_rows")
    if day is not None:
        rows = rows.filter(
            (F.col("fetched_at") >= moment(day))
            & (F.col("fetched_at") < moment(day + timedelta(1)))
        )
    with OutputFolder(spark, output_dir) as output:
        partitioned = range_partition_distinct(
            _with_partition_columns(rows), PARTITION_COLUMNS, spread_by=EXPORT_ROW_KEY
        )
        output.replace_partitions(
            "export_archive",
            partitioned,
            PARTITION_COLUMNS,
            also=[day] if day else [],
            are_sorted=True,
        )
    return summarise_archive(read_archive(output))


def read_archive(output: OutputFolder, day: date | None = None) -> DataFrame:
    """Read the archived rows. With `day`, only that day's partitions are scanned."""
    return _with_partition_columns(
        output.read(
            "export_archive", partition=None if day is None else f"fetch_day={day}"
        )
    )


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", source_type(), F.col("fetched_at").cast("date").alias("fetch_day")
    )


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Count the exports, accounts, rows and non-empty cells in each partition."""
    non_empty_count = F.array_size(F.array_remove(F.array_compact("cells"), ""))
    export_counts = archive.groupBy(*PARTITION_COLUMNS, "export_id", "account_id").agg(
        F.count("*").alias("data_rows"),
        F.sum(F.coalesce(non_empty_count, F.lit(0))).alias("filled_cells"),
    )
    return export_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.count_distinct("export_id").alias("exports"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("data_rows").alias("data_rows"),
        F.sum("filled_cells").alias("filled_cells"),
    )
