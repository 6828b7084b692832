"""Daily pipeline: load downloaded exports into the master, publish the shared sheet and sync the CRM."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import CONTACT_PROPERTIES, LEAD_FIELDS
from leadmill.operators.joins import anti_join_keys
from leadmill.plans.crm.contacts import applied_properties
from leadmill.plans.crm.master_sync import sync_leads
from leadmill.plans.exports.files import (
    convert_downloads,
    converted_files,
    save_conversions,
)
from leadmill.plans.master.consolidate import export_master, merge_csv_files
from leadmill.plans.master.publish import export_sheet, build_header_row, sort_master
from leadmill.settings import DEFAULT_LIST_ID, DEFAULT_RUN_TIME, require_settings
from leadmill.sources.export_files import is_csv
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written, cached


def daily_lead_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    list_id: str | None = DEFAULT_LIST_ID,
    newest_wins: bool = False,
    publish_sheet: bool = True,
    sync_crm: bool = True,
) -> DataFrame:
    """Convert the downloads, merge them into the master, publish it, and upsert and enrol its CRM contacts.

    Returns one row per email in the updated master, with its synced contact and its number of new leads.
    All tables and stage reports are committed together at the end, so restarting an interrupted run produces
    the same outputs, and the next day's run continues from them. Disabled stages are skipped; with
    `sync_crm=False`, every row's action is 'skipped'. For `newest_wins`, see `sync_master_to_crm`.
    """
    require_settings(input_dir=input_dir, run_time=run_time)
    downloads = read_table(spark, input_dir, "export_files")
    with OutputFolder(spark, output_dir) as output:
        existing_master = get_or_create_working_copy(
            output, input_dir, "master_leads", required=False
        )
        conversions = convert_downloads(downloads)
        _, merged = run_concurrently(
            spark,
            lambda: save_conversions(output, conversions),
            lambda: merge_csv_files(
                output,
                existing_master,
                _merge_converted_files(downloads, conversions),
                run_time,
            ),
        )

        def sync_contacts(master: DataFrame) -> DataFrame:
            if not sync_crm:
                return _build_skipped_contacts(output, merged.master)
            return sync_leads(
                output, input_dir, master, run_time, list_id, newest_wins, merged.leads
            )

        # Cache the sorted master, since the CSV export, the sheet, the counts and the CRM sync all read it.
        with cached(sort_master(merged.master)) as sorted_master:
            # Export first to populate the cache. Concurrent readers of a cold cache would each repeat the sort.
            export_master(output, sorted_master, merged.written)
            sheet_rows = build_header_row(spark).unionByName(
                sorted_master.select(*LEAD_FIELDS)
            )
            contacts, _ = run_concurrently(
                spark,
                lambda: sync_contacts(sorted_master),
                lambda: export_sheet(output, sheet_rows) if publish_sheet else None,
            )
        output.report(
            "sheet",
            skipped=not publish_sheet,
            leads=merged.leads if publish_sheet else 0,
        )
    new_lead_counts = merged.added.groupBy("email").agg(F.count("*").alias("new_leads"))
    return (
        contacts.join(new_lead_counts, "email", "left")
        .fillna(0, "new_leads")
        .select(
            "email", "action", "contact_id", "leads", "new_leads", *CONTACT_PROPERTIES
        )
    )


def _merge_converted_files(downloads: DataFrame, conversions: Written) -> DataFrame:
    """Upsert the converted workbooks into the downloaded CSV files, keyed by account and file name."""
    converted = converted_files(conversions.rows)
    file_key = F.struct("account_id", "file_name").alias("name")
    csv_files = downloads.filter(is_csv()).select("*", file_key)
    replaced_keys = converted.select(file_key).join(csv_files, "name", "left_semi")
    return (
        anti_join_keys(csv_files, replaced_keys, "name", conversions.count)
        .drop("name")
        .unionByName(converted)
    )


def _build_skipped_contacts(output: OutputFolder, master: DataFrame) -> DataFrame:
    output.report("crm_sync", skipped=True)
    return applied_properties(master).selectExpr(
        "*", "'skipped' AS action", "bigint(NULL) AS contact_id"
    )
