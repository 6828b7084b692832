"""Streaming jobs over incoming export rows.

Exports redeliver their full history and may arrive weeks late, so none of these streams uses a watermark: results
are independent of arrival order and batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import LEAD_KEY
from leadmill.functions.times import format_date, exact_seconds_between
from leadmill.operators.picking import first_per_key
from leadmill.operators.projection import select_with_aliases
from leadmill.sources.export_rows import EXPORT_ROW_KEY, FETCH_ORDER, extract_leads
from leadmill.sources.master import lead_time
from leadmill.sources.streams import stream_table
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written
from leadmill.streaming.batches import DEFAULT_FILES_PER_BATCH, run_stream
from leadmill.streaming.dedup import append_new_rows

RECORD_DETAIL_FIELDS = ("name", "company", "source_file")


def stream_redelivery_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate leads into `lead_records`, keeping the first delivery in fetch order and the latest fetch time."""
    exports = stream_table(spark, input_dir, "export_rows", files_per_batch)
    leads = extract_leads(exports.rows, (*LEAD_KEY, *RECORD_DETAIL_FIELDS), FETCH_ORDER)
    records = first_per_key(
        leads, LEAD_KEY, FETCH_ORDER, last_fetched_at=F.max("fetched_at")
    ).selectExpr(
        *LEAD_KEY,
        *EXPORT_ROW_KEY,
        *RECORD_DETAIL_FIELDS,
        "fetched_at AS first_fetched_at",
        "last_fetched_at",
    )

    def upsert_batch(output: OutputFolder, batch: Written) -> None:
        output.upsert("lead_records", batch.rows, LEAD_KEY)

    return run_stream(
        "redelivery_dedup", exports, records, output_dir, upsert_batch
    ).read("lead_records")


def stream_fresh_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    fresh_hours: int = 72,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Append one alert to `lead_alerts` for each lead fetched within `fresh_hours` of its event time.

    Deliveries that are not fresh go to `diverted_leads`, once per lead and reason: 'undated', 'dated_ahead' or 'old'.
    """
    exports = stream_table(spark, input_dir, "export_rows", files_per_batch)
    leads = extract_leads(exports.rows, LEAD_KEY, ("fetched_at",))
    classified = select_with_aliases(
        leads.withColumn("lead_at", lead_time()),
        *LEAD_KEY,
        "lead_at",
        reason=_staleness_reason(fresh_hours),
    )

    def route_batch(output: OutputFolder, batch: Written) -> None:
        run_concurrently(
            spark,
            lambda: append_new_rows(
                output,
                "lead_alerts",
                batch.rows.filter("reason IS NULL").drop("reason"),
            ),
            lambda: append_new_rows(
                output, "diverted_leads", batch.rows.filter("reason IS NOT NULL")
            ),
        )

    return run_stream("fresh_leads", exports, classified, output_dir, route_batch).read(
        "lead_alerts"
    )


def _staleness_reason(fresh_hours: int) -> Column:
    age = exact_seconds_between(F.col("lead_at"), F.col("fetched_at"))
    return (
        F.when(F.isnull("lead_at"), "undated")
        .when(age < 0, "dated_ahead")
        .when(age > fresh_hours * 3_600, "old")
    )


def stream_daily_source_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain exact distinct counts of leads and contacts per lead day and source type in `daily_source_counts`.

    Each delivery is exploded into a lead key and a contact key. Both are deduplicated in one pass and only new keys
    increment the counts, which avoids holding a set of emails per day.
    """
    group_cols = ("lead_day", "source_type")
    exports = stream_table(spark, input_dir, "export_rows", files_per_batch)
    leads = extract_leads(exports.rows, (*LEAD_KEY, "source_type"))
    keys = select_with_aliases(
        leads,
        "source_type",
        "email",
        lead_day=F.coalesce(format_date(lead_time()), F.lit("undated")),
        lead=F.explode(F.array(F.struct("date", "resource"), F.lit(None))),
    )

    def update_counts(output: OutputFolder, batch: Written) -> None:
        new_keys = append_new_rows(output, "counted_sightings", batch.rows)
        counts = new_keys.rows.selectExpr(
            *group_cols,
            "bigint(lead IS NOT NULL) AS leads",
            "bigint(lead IS NULL) AS contacts",
        )
        if "daily_source_counts" in output:
            counts = counts.unionByName(output.read("daily_source_counts"))
        totals = [F.sum(name).alias(name) for name in ("leads", "contacts")]
        output.replace("daily_source_counts", counts.groupBy(*group_cols).agg(*totals))

    return run_stream(
        "daily_source_counts", exports, keys, output_dir, update_counts
    ).read("daily_source_counts")
