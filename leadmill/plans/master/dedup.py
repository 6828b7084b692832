"""Deduplication of leads across successive exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import LEAD_KEY, SOURCED_FIELDS
from leadmill.functions.times import format_date
from leadmill.operators.picking import first_per_key
from leadmill.sources.export_rows import EXPORT_ROW_KEY, FETCH_ORDER, extract_leads
from leadmill.sources.master import lead_time
from leadmill.sources.tables import read_table

FILE_ORDER = ("source_file", "file_id", "row_no")


def lead_dedup_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate leads by email, date and resource, keeping the first fetched and counting occurrences."""
    deduped_leads = _deduplicate_deliveries(
        read_table(spark, input_dir, "export_rows"), SOURCED_FIELDS
    )
    return deduped_leads.select(*SOURCED_FIELDS, *EXPORT_ROW_KEY, "copies")


def lead_dedup_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate leads by email, resource and calendar day, regardless of date format.

    Keeps the first lead fetched. Leads without a parseable date are grouped by their raw date string.
    """
    deduped_leads = _deduplicate_deliveries(
        read_table(spark, input_dir, "export_rows"), (*LEAD_KEY, "source_type")
    )
    daily_leads = first_per_key(
        deduped_leads.withColumn(
            "lead_day", F.coalesce(format_date(lead_time()), "date")
        ),
        ["email", "lead_day", "resource"],
        FETCH_ORDER,
        day_copies=F.sum("copies"),
        date_texts=F.count("*"),
    )
    return daily_leads.selectExpr(
        "email",
        "lead_day",
        "resource",
        *EXPORT_ROW_KEY,
        "date",
        "source_type",
        "day_copies AS copies",
        "date_texts"
    )


def _deduplicate_deliveries(rows: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    leads = extract_leads(rows, fields, FETCH_ORDER).distinct()
    return first_per_key(leads, LEAD_KEY, FETCH_ORDER, copies=F.count("*"))


def deduplicate_by_fetch_order(rows: DataFrame) -> DataFrame:
    """Return the first lead fetched per key. Re-ingested rows do not affect the result, so one shuffle is enough."""
    return first_per_key(
        extract_leads(rows, SOURCED_FIELDS, FETCH_ORDER), LEAD_KEY, FETCH_ORDER
    )


def deduplicate_by_file_order(rows: DataFrame) -> DataFrame:
    """Return the first lead per key from downloaded file rows, ordered by file name, file id and row number."""
    return first_per_key(
        extract_leads(rows, SOURCED_FIELDS, kept=("file_id", "row_no")),
        LEAD_KEY,
        FILE_ORDER,
    )
