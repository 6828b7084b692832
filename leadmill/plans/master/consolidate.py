"""Jobs that merge CSV exports of any layout into the master table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import LEAD_FIELDS, LEAD_KEY
from leadmill.operators.picking import first_per_key
from leadmill.plans.exports.files import unreadable_files
from leadmill.plans.master.append import (
    MASTER_COLUMNS,
    append_to_master,
    new_master_rows,
    next_lead_id,
)
from leadmill.plans.master.dedup import FILE_ORDER, deduplicate_by_file_order
from leadmill.plans.master.publish import sort_master
from leadmill.settings import DEFAULT_RUN_TIME
from leadmill.sources.export_files import csv_file_rows, is_first_file_row
from leadmill.sources.export_rows import extract_lead_fields, with_reject_reason
from leadmill.sources.master import stored_leads
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import stage_with_metrics


class ConsolidationResult(NamedTuple):
    """The deduplicated master after consolidation, its row count, the inserted rows and whether it was written."""

    master: DataFrame
    leads: int
    added: DataFrame
    written: bool


def consolidate_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge all CSV exports into the master and return it, deduplicated by email, date and resource.

    Existing rows take precedence, so `imported_at` remains the time a lead was first seen. The master is written to
    the `master_leads` table and exported newest first to `master_csv`; both are skipped if no file contains a lead.
    Every run writes counts of the returned rows to `leads_per_source_type`.
    """
    files = read_table(spark, input_dir, "export_files")
    with OutputFolder(spark, output_dir) as output:
        master = get_or_create_working_copy(
            output, input_dir, "master_leads", required=False
        )
        result = merge_csv_files(output, master, files, run_time)
        export_master(output, sort_master(result.master), result.written)
    return result.master.select(*LEAD_FIELDS)


def merge_csv_files(
    output: OutputFolder, master: DataFrame, files: DataFrame, run_time: datetime
) -> ConsolidationResult:
    """Merge CSV leads into the master's working copy, quarantine rejected files and rows, and report the counts."""
    master, known_count = stored_leads(master), output.tables["master_leads"].facts.get(
        "rows_without_repeats"
    )
    metric_exprs = {
        "csv_files": F.count_if(is_first_file_row()),
        "incoming": F.count_if(F.isnull("reason")),
    }
    parsed = stage_with_metrics(
        with_reject_reason(csv_file_rows(files)), **metric_exprs
    )
    if parsed.metrics["incoming"]:
        reject_counts, new_leads, existing = run_concurrently(
            output.spark,
            lambda: _quarantine_rejects(output, parsed.rows),
            lambda: new_master_rows(
                deduplicate_by_file_order(parsed.rows), master, FILE_ORDER, run_time
            ),
            lambda: (
                _deduplicate_master(output, master)
                if known_count is None
                else known_count
            ),
        )
        appended = append_to_master(output, new_leads, next_lead_id(output))
        inserted = appended.count
        total = output.tables["master_leads"].facts["rows_without_repeats"]
        result = ConsolidationResult(
            stored_leads(output.read("master_leads")),
            total,
            appended.rows,
            written=True,
        )
    else:
        deduped_leads = (
            first_per_key(master, LEAD_KEY, ["lead_id"])
            if known_count is None
            else master
        )
        reject_counts, existing, key_count = run_concurrently(
            output.spark,
            lambda: _quarantine_rejects(output, parsed.rows),
            master.count,
            deduped_leads.count,
        )
        result = ConsolidationResult(
            deduped_leads, key_count, master.limit(0), written=False
        )
        inserted, total = 0, existing
    row_counts = {
        "existing": existing,
        "inserted": inserted,
        "total": total,
        "new_leads_added": total - existing,
    }
    output.report("consolidation", **parsed.metrics, **reject_counts, **row_counts)
    return result


def _deduplicate_master(output: OutputFolder, master: DataFrame) -> int:
    """Rewrite the master with one row per key and return its original row count.

    The deduplicated count is saved in the commit metadata so later runs can skip this step.
    """
    observation = Observation()
    deduped_leads = first_per_key(
        master, LEAD_KEY, ["lead_id"], copies=F.count("*"), last_id=F.max("lead_id")
    )
    observed = deduped_leads.observe(
        observation, F.sum("copies").alias("rows"), F.max("last_id").alias("highest_id")
    )
    written = output.replace("master_leads", observed.select(*MASTER_COLUMNS))
    input_metrics = observation.get if written.count else {}
    output.note(
        "master_leads",
        rows_without_repeats=written.count,
        highest_id=input_metrics.get("highest_id") or 0,
    )
    return input_metrics.get("rows", 0)


def _quarantine_rejects(output: OutputFolder, rows: DataFrame) -> dict[str, int]:
    failed_files, rejected_rows = run_concurrently(
        output.spark,
        lambda: output.replace("unreadable_files", unreadable_files(rows)),
        lambda: output.replace(
            "rejected_rows", rows.dropna(subset=["row_no", "reason"]).drop("fault")
        ),
    )
    return {"failed_files": failed_files.count, "rejected_rows": rejected_rows.count}


def export_master(
    output: OutputFolder, sorted_master: DataFrame, write_csv: bool
) -> None:
    """Write lead counts per source type, and optionally export the sorted master as CSV with a header.

    The writes run sequentially so a cached master is computed only once.
    """
    output.replace(
        "leads_per_source_type",
        sorted_master.groupBy("source_type").agg(F.count("*").alias("leads")),
    )
    if write_csv:
        output.export_csv("master_csv", sorted_master.select(*LEAD_FIELDS))


def consolidation_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a one-row dry-run summary of `consolidate_master`: files read, duplicates removed and leads added.

    `new_leads_added` is the net change in the master's row count, which is negative if more existing duplicates are
    removed than leads inserted; `inserted` counts only the new leads.
    """
    master_keys = stored_leads(read_table(spark, input_dir, "master_leads")).selectExpr(
        *LEAD_KEY, "true AS is_stored"
    )
    export_keys = extract_lead_fields(
        csv_file_rows(read_table(spark, input_dir, "export_files")),
        LEAD_KEY,
        kept=(
            F.lit(False).alias("is_stored"),
            is_first_file_row().alias("opens_file"),
            "fault",
        ),
    )
    key_counts = (
        master_keys.unionByName(export_keys, allowMissingColumns=True)
        .groupBy(*LEAD_KEY)
        .agg(
            F.count_if("opens_file").alias("csv_files"),
            F.count("fault").alias("failed_files"),
            F.count_if("is_stored").alias("existing"),
            F.expr("count_if(NOT is_stored AND email <> '')").alias("incoming"),
        )
    )
    count_cols = ("csv_files", "failed_files", "existing", "incoming")
    totals = key_counts.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols],
        F.expr("count_if(existing + incoming > 0)").alias("keys"),
        F.expr("count_if(existing = 0 AND incoming > 0)").alias("inserted"),
    )
    return totals.withColumn(
        "total", F.expr("if(incoming = 0, existing, keys)")
    ).selectExpr(
        *count_cols,
        "total",
        "existing + incoming - total AS duplicates_removed",
        "total - existing AS new_leads_added",
        "inserted",
    )
