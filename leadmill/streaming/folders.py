"""Incrementally ingest each downloaded file once as it arrives, instead of reprocessing all files daily."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import CONTACT_PROPERTIES, LEAD_KEY, SOURCED_FIELDS
from leadmill.functions.text import cleaned
from leadmill.functions.times import moment
from leadmill.operators.joins import prefilter_by_key_hash, filter_new_keys
from leadmill.operators.picking import first_per_key, last_per_key
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.crm.contacts import (
    applied_properties,
    upsert_contacts,
    next_contact_id,
    merge_contact_changes,
    with_new_ids,
)
from leadmill.plans.exports.files import unreadable_files
from leadmill.plans.master.append import append_to_master, new_master_rows, next_lead_id
from leadmill.plans.master.dedup import FILE_ORDER
from leadmill.settings import DEFAULT_LIST_ID, DEFAULT_RUN_TIME, require_settings
from leadmill.sources.export_files import FILE_COLUMNS, file_rows
from leadmill.sources.export_rows import extract_lead_fields
from leadmill.sources.streams import stream_table
from leadmill.sources.tables import get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written, stage, stage_with_metrics
from leadmill.streaming.batches import DEFAULT_FILES_PER_BATCH, run_stream


def stream_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Append unseen leads from each new CSV file and workbook to the `master_leads` working copy.

    The input folder contains either the `export_files` table or raw files under `downloads/<account id>/`. Leads are
    deduplicated against the master table, so keys never expire and need no streaming state. Returns all leads
    appended so far with their file IDs; files that cannot be read are recorded in `unreadable_files`.
    """

    def ingest(output: OutputFolder, batch: Written) -> None:
        _ingest_batch(output, input_dir, batch.rows, run_time)

    files = stream_table(spark, input_dir, "export_files", files_per_batch)
    return run_stream(
        "folder_ingest", files, _parse_leads_and_errors(files.rows), output_dir, ingest
    ).read("ingested_leads")


def stream_downloads_to_crm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    list_id: str = DEFAULT_LIST_ID,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new files like `stream_folder_ingest`, then upsert contacts with new leads and add them to the list.

    Each contact is derived from all of its master rows, as in `sync_master_to_crm`. Each batch atomically commits the
    `master_leads`, `crm_contacts` and `list_members` working copies. Returns one row per affected email: its current
    properties, plus `action`, `contact_id` and `newly_listed` relative to the CRM before the stream started.
    """
    require_settings(list_id=list_id)

    def ingest_and_sync(output: OutputFolder, batch: Written) -> None:
        new_leads = _ingest_batch(output, input_dir, batch.rows, run_time)
        new_lead_counts = stage_with_metrics(
            new_leads.groupBy(F.col("email").alias("gainer")).agg(
                F.count("*").alias("new_leads")
            )
        )
        output.append(
            "contact_syncs",
            _sync_contacts(output, input_dir, new_lead_counts, list_id, run_time),
        )

    files = stream_table(spark, input_dir, "export_files", files_per_batch)
    output = run_stream(
        "downloads_to_crm",
        files,
        _parse_leads_and_errors(files.rows),
        output_dir,
        ingest_and_sync,
    )
    # An email's lead count increases with every sync, so it serves as the ordering key.
    first_sync = F.min_by(F.struct("action", "contact_id", "newly_listed"), "leads")
    latest = last_per_key(
        output.read("contact_syncs"),
        ["email"],
        ["leads"],
        first=first_sync,
        gained=F.sum("new_leads"),
    )
    return latest.selectExpr(
        "email",
        "first.action",
        "first.contact_id",
        "gained AS new_leads",
        "first.newly_listed",
        *CONTACT_PROPERTIES,
    )


def _parse_leads_and_errors(files: DataFrame) -> DataFrame:
    parsed = extract_lead_fields(
        file_rows(files), SOURCED_FIELDS, kept=(*FILE_COLUMNS, "row_no", "fault")
    )
    return parsed.filter("email <> '' OR fault IS NOT NULL")


def _ingest_batch(
    output: OutputFolder, input_dir: str, batch: DataFrame, run_time: datetime
) -> DataFrame:
    """Append a batch's unseen leads to the master table, and return them."""
    master = get_or_create_working_copy(
        output, input_dir, "master_leads", required=False
    )
    leads = batch.filter("fault IS NULL").select(*SOURCED_FIELDS, "file_id", "row_no")
    deduped = first_per_key(leads, LEAD_KEY, FILE_ORDER)
    new_leads, first_id = run_concurrently(
        output.spark,
        lambda: new_master_rows(deduped, master, FILE_ORDER, run_time),
        lambda: next_lead_id(output),
    )
    run_concurrently(
        output.spark,
        lambda: append_to_master(output, new_leads, first_id),
        lambda: output.append(
            "ingested_leads", new_leads.select(*SOURCED_FIELDS, "file_id")
        ),
        lambda: output.append("unreadable_files", unreadable_files(batch)),
    )
    return new_leads


def _sync_contacts(
    output: OutputFolder,
    input_dir: str,
    new_lead_counts: Written,
    list_id: str,
    run_time: datetime,
) -> DataFrame:
    """Upsert contacts and add list memberships only for emails with new leads."""
    contacts = get_or_create_working_copy(output, input_dir, "crm_contacts")
    members = get_or_create_working_copy(
        output, input_dir, "list_members", required=False
    ).filter(F.col("list_id") == list_id)
    leads = prefilter_by_key_hash(
        output.read("master_leads").withColumn("gainer", cleaned("email")),
        new_lead_counts,
        ["gainer"],
    )
    candidates = prefilter_by_key_hash(
        contacts.withColumn("gainer", F.col("email")), new_lead_counts, ["gainer"]
    ).drop("gainer")
    changes = applied_properties(leads).join(
        new_lead_counts.rows.withColumnRenamed("gainer", "email"), "email"
    )
    merged, first_id = run_concurrently(
        output.spark,
        lambda: stage(merge_contact_changes(changes, candidates, CONTACT_PROPERTIES)),
        lambda: next_contact_id(output),
    )
    staged = stage_with_metrics(with_new_ids(merged, first_id))
    non_members = filter_new_keys(staged, members, ["contact_id"])
    new_members = select_with_aliases(
        non_members,
        F.lit(list_id).alias("list_id"),
        "contact_id",
        added_at=moment(run_time),
    )
    _, appended_members = run_concurrently(
        output.spark,
        lambda: output.upsert(
            "crm_contacts",
            upsert_contacts(candidates, staged.rows, run_time, "right"),
            ["contact_id"],
        ),
        lambda: output.append("list_members", new_members),
    )
    return select_with_aliases(
        staged.rows.join(appended_members.rows, "contact_id", "left"),
        *merged.drop("contact_id").columns,
        contact_id=F.when(F.col("action") == "updated", F.col("contact_id")),
        newly_listed=F.isnotnull("list_id"),
    )
