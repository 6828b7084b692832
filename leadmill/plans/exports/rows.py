"""Jobs that normalize ingested export rows into leads and report on rejects, row counts and header usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import FIELD_HEADERS, LEAD_KEY, SOURCED_FIELDS
from leadmill.functions.exports import field_index, field_of_header, source_type
from leadmill.functions.text import null_to_empty
from leadmill.functions.times import format_import_timestamp
from leadmill.settings import DEFAULT_RUN_TIME
from leadmill.sources.export_rows import (
    EXPORT_ROW_KEY,
    extract_leads,
    extract_lead_fields,
    with_reject_reason,
)
from leadmill.sources.tables import read_table
from leadmill.storage.output_folder import OutputFolder


def lead_normalize(
    spark: SparkSession, input_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Normalize export rows of any layout to the master's 13 lead fields, deduplicating re-ingested rows."""
    leads = extract_leads(
        read_table(spark, input_dir, "export_rows"), SOURCED_FIELDS, EXPORT_ROW_KEY
    )
    return leads.distinct().withColumn("imported_at", format_import_timestamp(run_time))


def lead_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the export rows that produce no lead, with their reject reason.

    The full rows, including header and cells, are written to `rejected_rows` so they can be fixed and re-ingested.
    """
    rejects = (
        with_reject_reason(read_table(spark, input_dir, "export_rows"))
        .filter("reason IS NOT NULL")
        .distinct()
    )
    with OutputFolder(spark, output_dir) as output:
        written = output.replace("rejected_rows", rejects)
        output.report("rejects", rejected_rows=written.count)
    return extract_lead_fields(
        written.rows,
        ("name", "company", "phone"),
        kept=(*EXPORT_ROW_KEY, "file_name", "reason"),
    )


def leads_per_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows, leads, distinct lead keys and contacts per export, including exports with no leads."""
    rows = extract_lead_fields(
        read_table(spark, input_dir, "export_rows"),
        LEAD_KEY,
        kept=(*EXPORT_ROW_KEY, "file_name"),
    )
    key_counts = rows.groupBy("export_id", "file_name", *LEAD_KEY).agg(
        F.count_distinct("row_no").alias("copies")
    )
    is_lead = F.col("email") != ""
    file_counts = key_counts.groupBy("export_id", "file_name").agg(
        F.sum("copies").alias("data_rows"),
        F.sum(F.when(is_lead, F.col("copies")).otherwise(0)).alias("leads"),
        F.count_if(is_lead).alias("distinct_keys"),
        F.count_distinct(F.when(is_lead, F.col("email"))).alias("contacts"),
    )
    return file_counts.select(
        "export_id",
        "file_name",
        source_type(),
        "data_rows",
        "leads",
        "distinct_keys",
        "contacts",
    )


def header_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each distinct export header with its mapped field, usage counts and first and last seen timestamps.

    Rows are aggregated map-side to one per export and layout, so the cells are neither read nor shuffled.
    """
    layouts = (
        read_table(spark, input_dir, "export_rows")
        .groupBy("export_id", "header")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn(
            "chosen",
            F.array(*[F.get("header", field_index(name)) for name in FIELD_HEADERS]),
        )
    )
    headers = layouts.withColumn("header", F.explode("header")).withColumn(
        "header", null_to_empty("header")
    )
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        headers.groupBy("header", "export_id")
        .agg(
            F.bool_or(F.array_contains("chosen", F.col("header"))).alias("used"),
            *time_range_aggs,
        )
        .groupBy("header")
        .agg(
            field_of_header("header").alias("field"),
            F.count("*").alias("exports"),
            F.count_if("used").alias("used_exports"),
            *time_range_aggs,
        )
    )
