"""CRM list membership: explicit enrolment in the static list, and the active list driven by the sync flag."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import SYNC_FLAG
from leadmill.functions.text import cleaned
from leadmill.functions.times import moment
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.crm.contacts import contacts_by_email, contact_ids_by_email
from leadmill.settings import DEFAULT_LIST_ID, DEFAULT_RUN_TIME, require_settings
from leadmill.sources.master import clean_leads
from leadmill.sources.sheets import sheet_records
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written


def static_list_enrol(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    list_id: str = DEFAULT_LIST_ID,
) -> DataFrame:
    """Add existing contacts that match a master email to a static list.

    Returns the list's members, labelled 'added', 'confirmed' or 'kept', and overwrites the `list_members` table.
    No member is duplicated or removed, and other lists are unchanged.
    """
    require_settings(list_id=list_id)
    emails = (
        clean_leads(read_table(spark, input_dir, "master_leads"))
        .select("email")
        .distinct()
    )
    matched_contacts = contact_ids_by_email(
        read_table(spark, input_dir, "crm_contacts")
    ).join(emails, "email")
    with OutputFolder(spark, output_dir) as output:
        members = get_or_create_working_copy(
            output, input_dir, "list_members", required=False
        )
        return enrol(output, members, matched_contacts, list_id, run_time).rows


def enrol(
    output: OutputFolder,
    members: DataFrame,
    contacts: DataFrame,
    list_id: str,
    run_time: datetime,
) -> Written:
    """Add the contacts to the list, overwrite `list_members`, and return the list's members with an `added` metric."""
    is_target_list = F.col("list_id") == list_id
    existing_members = members.filter(is_target_list).selectExpr(
        "contact_id", "added_at", "true AS was_member"
    )
    is_new = F.isnull("was_member")
    updated_members = select_with_aliases(
        existing_members.join(
            contacts.selectExpr("contact_id", "true AS is_synced"), "contact_id", "full"
        ),
        "contact_id",
        membership=F.when(is_new, "added")
        .when(F.col("is_synced"), "confirmed")
        .otherwise("kept"),
        added_at=F.when(is_new, moment(run_time)).otherwise(F.col("added_at")),
    )
    write_result = output.replace(
        "list_enrolment",
        updated_members,
        added=F.count_if(F.col("membership") == "added"),
    )
    enrolled = write_result.rows.select(
        F.lit(list_id).alias("list_id"), "contact_id", "added_at"
    )
    output.replace(
        "list_members", members.filter(~is_target_list).unionByName(enrolled)
    )
    output.report(
        "list_enrolment",
        list_id=list_id,
        members=write_result.count,
        **write_result.metrics,
    )
    return write_result


def filter_active_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contacts on the active list: those whose sync flag is exactly 'true'."""
    return contacts.filter(F.col(SYNC_FLAG) == "true")


def active_list_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the active list after a sheet sync, labelling members 'created', 'joined', 'refreshed' or 'not_in_sheet'.

    A sync never clears the flag, so members removed from the sheets stay on the list.
    """
    contacts = read_table(spark, input_dir, "crm_contacts")
    records = sheet_records(read_table(spark, input_dir, "sheet_rows"), "email")
    emails = records.select(cleaned("email")).filter("email <> ''").distinct()
    synced = select_with_aliases(
        emails.join(contacts_by_email(contacts, [SYNC_FLAG]), "email", "left"),
        "contact_id",
        "email",
        membership=F.when(F.isnull("contact_id"), "created")
        .when(F.col(f"stored.{SYNC_FLAG}") == "true", "refreshed")
        .otherwise("joined"),
    )
    unmatched = filter_active_contacts(contacts).join(
        synced.filter("contact_id IS NOT NULL"), "contact_id", "left_anti"
    )
    return synced.unionByName(
        unmatched.selectExpr("contact_id", "email", "'not_in_sheet' AS membership")
    )
