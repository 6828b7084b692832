"""Incremental appends to the master table and full backfills from ingested exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import LEAD_FIELDS, LEAD_KEY
from leadmill.functions.times import format_import_timestamp, format_timestamp
from leadmill.operators.ids import next_id
from leadmill.operators.joins import filter_new_keys
from leadmill.operators.ordering import number_rows
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.master.dedup import deduplicate_by_fetch_order
from leadmill.settings import DEFAULT_RUN_TIME
from leadmill.sources.export_rows import (
    EXPORT_ROW_KEY,
    FETCH_ORDER,
    extract_lead_fields,
)
from leadmill.sources.master import stored_leads
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written, pin, stage_with_metrics

MASTER_COLUMNS = ("lead_id", *LEAD_FIELDS)


def master_append_new(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append exported leads with new keys to the `master_leads` working copy and return them.

    Reads only the master's keys and ids, and writes only the new rows. The job is idempotent.
    """
    candidates = deduplicate_by_fetch_order(read_table(spark, input_dir, "export_rows"))
    with OutputFolder(spark, output_dir) as output:
        master = get_or_create_working_copy(
            output, input_dir, "master_leads", required=False
        )
        new_leads, first_id = run_concurrently(
            spark,
            lambda: new_master_rows(candidates, master, FETCH_ORDER, run_time),
            lambda: next_lead_id(output),
        )
        appended = append_to_master(output, new_leads, first_id)
        output.report("append", appended=appended.count)
    return appended.rows.select(*LEAD_FIELDS)


def new_master_rows(
    candidates: DataFrame,
    master: DataFrame,
    order_by: tuple[str, ...],
    run_time: datetime,
) -> DataFrame:
    """Return candidates not in the master, with `imported_at` and a zero-based `number` ordered by `order_by`.

    `candidates` must already be deduplicated by lead key.
    """
    # A sort evaluates its input twice, first to sample range bounds. Materialize it so the master join runs once.
    new_leads = pin(
        filter_new_keys(stage_with_metrics(candidates), stored_leads(master), LEAD_KEY)
    )
    return number_rows(new_leads, order_by, "number", start=0).withColumn(
        "imported_at", format_import_timestamp(run_time)
    )


def next_lead_id(output: OutputFolder) -> int:
    """Return the next lead id, scanning the master only if its commit metadata has no `highest_id`."""
    master = output.read("master_leads")
    if "highest_id" not in output.tables["master_leads"].facts:
        output.note(
            "master_leads", highest_id=master.agg(F.max("lead_id")).first()[0] or 0
        )
    return next_id(
        "lead_id", master, highest=output.tables["master_leads"].facts["highest_id"]
    )


def append_to_master(
    output: OutputFolder, new_leads: DataFrame, first_id: int
) -> Written:
    """Append the result of `new_master_rows` with ids from `next_lead_id`, and update the master's commit metadata."""
    metadata = output.tables["master_leads"].facts
    rows = new_leads.withColumn("lead_id", F.col("number") + first_id).select(
        *MASTER_COLUMNS
    )
    appended = output.append("master_leads", rows)
    output.note(
        "master_leads",
        highest_id=max(metadata["highest_id"], first_id + appended.count - 1),
    )
    if "rows_without_repeats" in metadata:
        output.note(
            "master_leads",
            rows_without_repeats=metadata["rows_without_repeats"] + appended.count,
        )
    return appended


def master_daily_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the master as if it had been loaded once per fetch day, and return the daily reports.

    Each key is inserted on the day it was first fetched, so one aggregation covers all days. The result, including
    lead ids, depends only on the exports, so an interrupted backfill is safe to rerun.
    """
    export_rows = read_table(spark, input_dir, "export_rows")
    deduped_leads = number_rows(
        deduplicate_by_fetch_order(export_rows), FETCH_ORDER, "lead_id"
    )
    master = deduped_leads.withColumn(
        "imported_at", format_timestamp(F.col("fetched_at"))
    ).select(*MASTER_COLUMNS)
    with OutputFolder(spark, output_dir) as output:
        written_master, daily_reports = run_concurrently(
            spark,
            lambda: output.replace("master_leads", master),
            lambda: output.replace(
                "backfill_days", _build_daily_reports(export_rows, deduped_leads)
            ),
        )
        output.report("backfill", days=daily_reports.count, total=written_master.count)
    return daily_reports.rows


def _build_daily_reports(export_rows: DataFrame, deduped_leads: DataFrame) -> DataFrame:
    run_day = F.col("fetched_at").cast("date").alias("run_day")
    lead_row_no = F.when(F.col("email") != "", F.col("row_no"))
    fetched_counts = (
        extract_lead_fields(export_rows, ["email"], kept=(run_day, *EXPORT_ROW_KEY))
        .groupBy("run_day", "export_id")
        .agg(F.count_distinct(lead_row_no).alias("leads"))
        .groupBy("run_day")
        .agg(F.count("*").alias("exports"), F.sum("leads").alias("leads"))
    )
    added_counts = deduped_leads.groupBy(run_day).agg(F.count("*").alias("added"))
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_window = Window.orderBy("run_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return select_with_aliases(
        fetched_counts.join(added_counts, "run_day", "left").fillna(0),
        "*",
        duplicates=F.col("leads") - F.col("added"),
        total=F.sum("added").over(cumulative_window),
    )
