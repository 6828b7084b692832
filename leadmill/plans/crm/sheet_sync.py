"""Sync manually edited spreadsheets to CRM contacts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import (
    CONTACT_PROPERTIES,
    LEAD_FIELDS,
    PERSON_FIELDS,
    SHEET_SYNC_PROPERTIES,
    SHEET_ORIGIN_PROPERTIES,
    SYNC_DATE,
    SYNC_FLAG,
)
from leadmill.functions.contacts import contact_property
from leadmill.functions.text import clean, cleaned
from leadmill.operators.picking import last_filled
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.crm.contacts import (
    upsert_contacts,
    next_contact_id,
    merge_contact_changes,
    contact_ids_by_email,
    with_new_ids,
)
from leadmill.settings import DEFAULT_RUN_TIME, require_settings
from leadmill.sources.sheets import SHEET_ROW_KEY, sheet_records
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written, stage_with_metrics

log = logging.getLogger(__name__)

SYNCED_FIELDS = ("email", *PERSON_FIELDS, *SHEET_ORIGIN_PROPERTIES)
# Unlike the master sync, the sheet sync sends every state value as `state` and never sets `state_region`.
PASSTHROUGH_FIELDS = ("company", "phone", "country", "state", "city", "address")
RECORD_PROPERTIES = (
    "firstname",
    "lastname",
    *PASSTHROUGH_FIELDS,
    *SHEET_ORIGIN_PROPERTIES.values(),
)


def sheet_contacts_read(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw values of the 13 lead fields from every spreadsheet row that has an email."""
    return sheet_records(
        read_table(spark, input_dir, "sheet_rows"), *LEAD_FIELDS
    ).filter("email <> ''")


def sheet_contact_properties(
    spark: SparkSession, input_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Unpivot spreadsheet records to one row per record and non-empty CRM property."""
    records = sheet_records(read_table(spark, input_dir, "sheet_rows"), *SYNCED_FIELDS)
    properties = _mark_synced(record_properties(records), run_time).unpivot(
        list(SHEET_ROW_KEY),
        ["email", *RECORD_PROPERTIES, SYNC_FLAG, SYNC_DATE],
        "property",
        "property_value",
    )
    return properties.filter("property_value <> ''")


def record_properties(records: DataFrame) -> DataFrame:
    """Project each sheet record with an email to its row key, cleaned `email` and CRM properties."""
    clean_records = records.select(*SHEET_ROW_KEY, *map(cleaned, SYNCED_FIELDS)).filter(
        "email <> ''"
    )
    with_name_parts = clean_records.select(
        "*", contact_property("firstname"), contact_property("lastname")
    )
    return with_name_parts.withColumnsRenamed(SHEET_ORIGIN_PROPERTIES).select(
        *SHEET_ROW_KEY, "email", *RECORD_PROPERTIES
    )


def _mark_synced(contacts: DataFrame, run_time: datetime) -> DataFrame:
    return contacts.withColumns(
        {SYNC_FLAG: F.lit("true"), SYNC_DATE: F.lit(run_time.isoformat())}
    )


def sync_sheet_to_crm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert one CRM contact per spreadsheet email, flag it for the active list, and return the synced contacts.

    This is the entry point for both manual and scheduled runs. On success it reports its counts; on failure it logs
    the error and re-raises without committing. It overwrites the `crm_contacts` table and quarantines records with
    a whitespace-only email in `sheet_errors`. Nothing is written if no record has an email.
    """
    try:
        require_settings(input_dir=input_dir, run_time=run_time)
        return _sync_sheets(OutputFolder(spark, output_dir), input_dir, run_time)
    except Exception as error:
        log.error("sheet_sync: failed: %s", error)
        raise


def _sync_sheets(output: OutputFolder, input_dir: str, run_time: datetime) -> DataFrame:
    contacts = get_or_create_working_copy(output, input_dir, "crm_contacts")
    staged = _stage_records(output.spark, input_dir)
    merged = _apply_records(staged.rows, contacts, run_time)
    if not staged.count:
        log.warning("sheet_sync: no record has an email, so there is nothing to sync")
        return merged

    synced, _, first_id = run_concurrently(
        output.spark,
        lambda: output.replace(
            "synced_contacts",
            merged,
            created=F.count_if(F.isnull("contact_id")),
            updated=F.count("contact_id"),
        ),
        lambda: _quarantine_records(output, staged.rows),
        lambda: next_contact_id(output),
    )
    if synced.count:
        output.replace(
            "crm_contacts",
            upsert_contacts(contacts, with_new_ids(synced.rows, first_id), run_time),
        )
    output.report("sheet_sync", status="success", **staged.metrics, **synced.metrics)
    output.commit()
    return synced.rows


def _stage_records(spark: SparkSession, input_dir: str) -> Written:
    records = sheet_records(read_table(spark, input_dir, "sheet_rows"), *SYNCED_FIELDS)
    is_blank = clean("email") == ""
    return stage_with_metrics(
        records.filter("email <> ''"),
        successes=F.count_if(~is_blank),
        errors=F.count_if(is_blank),
    )


def _quarantine_records(output: OutputFolder, records: DataFrame) -> Written:
    invalid_records = records.filter(clean("email") == "")
    return output.replace(
        "sheet_errors", invalid_records.withColumn("reason", F.lit("blank_email"))
    )


def _apply_records(
    records: DataFrame, contacts: DataFrame, run_time: datetime
) -> DataFrame:
    properties = (*CONTACT_PROPERTIES, *SHEET_SYNC_PROPERTIES)
    merged = merge_contact_changes(
        _changes_per_email(records, run_time), contacts, properties
    )
    return merged.select("email", "action", "contact_id", *properties)


def _changes_per_email(records: DataFrame, run_time: datetime) -> DataFrame:
    with_sort_key = record_properties(records).withColumn(
        "sheet_order", F.struct(*SHEET_ROW_KEY)
    )
    last_values = [
        last_filled(name, "sheet_order").alias(name) for name in RECORD_PROPERTIES
    ]
    return _mark_synced(
        with_sort_key.groupBy("email").agg(F.count("*").alias("records"), *last_values),
        run_time,
    )


def sheet_delivery_outbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write the sheet sync's pending CRM requests to `sheet_outbox`: one 'create' or 'update' per email.

    Each request holds the last non-empty value of each property in the email's records, as columns and as a JSON
    `payload`. The contact table is not modified. Records with a whitespace-only email go to `sheet_errors`.
    """
    staged = _stage_records(spark, input_dir)
    payload_columns = (
        "firstname",
        "lastname",
        *PASSTHROUGH_FIELDS,
        *SHEET_SYNC_PROPERTIES,
    )
    existing_ids = contact_ids_by_email(read_table(spark, input_dir, "crm_contacts"))
    requests = select_with_aliases(
        _changes_per_email(staged.rows, run_time).join(existing_ids, "email", "left"),
        "email",
        F.when(F.isnull("contact_id"), "create").otherwise("update").alias("action"),
        "contact_id",
        "records",
        *payload_columns,
        payload=F.to_json(
            F.struct(F.struct("email", *payload_columns).alias("properties")),
            {"ignoreNullFields": "true"},
        ),
    )
    counts = {
        "creates": F.count_if(F.isnull("contact_id")),
        "updates": F.count("contact_id"),
    }
    with OutputFolder(spark, output_dir) as output:
        outbox, errors = run_concurrently(
            spark,
            lambda: output.replace("sheet_outbox", requests, **counts),
            lambda: _quarantine_records(output, staged.rows),
        )
        output.report("sheet_outbox", **outbox.metrics, errors=errors.count)
    return outbox.rows


def sheet_sync_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each spreadsheet's records by sync outcome: skipped, error, created or updated.

    A new email counts as created in the first sheet that contains it; all its other records count as updates.
    """
    sheet_rows = read_table(spark, input_dir, "sheet_rows")
    is_empty = (F.col("email") == "").alias("is_empty")
    records = sheet_records(sheet_rows, "email").select(
        "sheet_id", is_empty, cleaned("email")
    )
    first_sheets = (
        records.filter("email <> ''")
        .groupBy("email")
        .agg(F.min("sheet_id").alias("sheet_id"))
    )
    joined = first_sheets.join(
        contact_ids_by_email(read_table(spark, input_dir, "crm_contacts")),
        "email",
        "left",
    )
    outcome = (
        F.when(F.col("is_empty"), "skipped")
        .when(F.col("email") == "", "error")
        .otherwise("applied")
    )
    events = (
        records.select("sheet_id", outcome.alias("event"))
        .union(joined.filter("contact_id IS NULL").select("sheet_id", F.lit("created")))
        .union(sheet_rows.filter("row_no <= 1").select("sheet_id", F.lit("header")))
    )
    counts = events.groupBy("sheet_id").agg(
        *[
            F.count_if(F.col("event") == name).alias(name)
            for name in ("skipped", "error", "applied", "created")
        ]
    )
    return counts.selectExpr(
        "sheet_id",
        "skipped + error + applied AS records",
        "skipped",
        "error AS errors",
        "created",
        "applied - created AS updated",
    )
