"""Sync master leads to CRM contacts, and preview what the sync will send."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import CONTACT_PROPERTIES
from leadmill.functions.text import cleaned, null_to_empty
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.joins import lookup_join
from leadmill.operators.ordering import with_running_aggregates, running_count
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.crm.contacts import (
    applied_properties,
    upsert_contacts,
    lead_properties,
    latest_properties,
    next_contact_id,
    merge_contact_changes,
    contacts_by_email,
    contact_ids_by_email,
    with_new_ids,
)
from leadmill.plans.crm.lists import enrol
from leadmill.settings import DEFAULT_LIST_ID, DEFAULT_RUN_TIME
from leadmill.sources.master import clean_leads
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder

PLAN_ACTIONS = ("create", "update", "skip")


def sync_master_to_crm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    list_id: str | None = DEFAULT_LIST_ID,
    newest_wins: bool = False,
) -> DataFrame:
    """Upsert one CRM contact per master email, enrol it in the static list, and return the synced contacts.

    Leads are applied newest first, so a contact keeps its oldest non-empty values, or its newest with `newest_wins`.
    Overwrites the `crm_contacts` table and, unless `list_id` is empty, `list_members`. Contacts are never deleted,
    and a rerun on the same output folder sees the contacts created by the previous run.
    """
    master = read_table(spark, input_dir, "master_leads")
    with OutputFolder(spark, output_dir) as output:
        return sync_leads(output, input_dir, master, run_time, list_id, newest_wins)


def sync_leads(
    output: OutputFolder,
    input_dir: str,
    master: DataFrame,
    run_time: datetime,
    list_id: str | None,
    newest_wins: bool,
    master_row_count: int | None = None,
) -> DataFrame:
    """Sync master leads to the output folder's contacts and list members. Leads without an email are skipped.

    A table-to-table sync makes no requests that could fail, so `errors` is always reported as 0.
    """
    contacts = get_or_create_working_copy(output, input_dir, "crm_contacts")
    members = get_or_create_working_copy(
        output, input_dir, "list_members", required=False
    )
    changes = latest_properties(master) if newest_wins else applied_properties(master)
    observation = Observation()
    merged = merge_contact_changes(
        changes,
        contacts.observe(observation, F.max("contact_id").alias("highest_id")),
        CONTACT_PROPERTIES,
    )
    synced, lead_count = run_concurrently(
        output.spark,
        lambda: output.replace(
            "synced_contacts",
            merged.select(
                "email", "action", "contact_id", "leads", *CONTACT_PROPERTIES
            ),
            created=F.count_if(F.isnull("contact_id")),
            updated=F.count("contact_id"),
            applied=F.coalesce(F.sum("leads"), F.lit(0)),
        ),
        lambda: master.count() if master_row_count is None else master_row_count,
    )
    # Spark optimises away a join with an empty side, along with its observation.
    # At least one match guarantees that all contacts were observed.
    first_id = next_contact_id(
        output, observation.get["highest_id"] if synced.metrics["updated"] else None
    )
    upserts = with_new_ids(synced.rows, first_id)
    _, list_additions = run_concurrently(
        output.spark,
        lambda: output.replace(
            "crm_contacts", upsert_contacts(contacts, upserts, run_time)
        ),
        lambda: (
            enrol(output, members, upserts, list_id, run_time).metrics["added"]
            if list_id
            else 0
        ),
    )
    skipped_count = lead_count - synced.metrics["applied"]
    output.report(
        "crm_sync",
        **synced.metrics,
        skipped=skipped_count,
        errors=0,
        list_additions=list_additions,
    )
    return synced.rows


def _leads_without_email(master: DataFrame) -> DataFrame:
    return master.select("lead_id", cleaned("email")).filter("email = ''")


def contact_properties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot master leads to one row per lead and non-empty CRM property."""
    leads = lead_properties(read_table(spark, input_dir, "master_leads"))
    properties = leads.unpivot(
        "lead_id", ["email", *CONTACT_PROPERTIES], "property", "property_value"
    )
    return properties.filter("property_value <> ''")


def crm_upsert_plan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each master row as 'create', 'update' or 'skip', and write the result to `upsert_plan`.

    `apply_no` is the row number within each email. Only the first row of an unmatched email creates a contact.
    """
    plan = plan_upserts(
        read_table(spark, input_dir, "master_leads"),
        read_table(spark, input_dir, "crm_contacts"),
    )
    counts = {action: F.count_if(F.col("action") == action) for action in PLAN_ACTIONS}
    with OutputFolder(spark, output_dir) as output:
        write_result = output.replace("upsert_plan", plan, **counts)
        output.report("upsert_plan", **write_result.metrics)
    return write_result.rows


def plan_upserts(master: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build the plan for `crm_upsert_plan`.

    Hot keys, such as a shared mailbox, are split for the row numbering and the lookup join to avoid skew.
    """
    leads = clean_leads(master, ordered=True)
    hot_keys = find_hot_keys(leads, ["email"])
    numbered = with_running_aggregates(
        leads, ["email"], ["master_order"], hot_keys, apply_no=running_count()
    )
    joined = lookup_join(
        numbered,
        contact_ids_by_email(contacts),
        ["email"],
        spread_by=["lead_id"],
        hot=hot_keys,
    )
    all_leads = joined.unionByName(
        _leads_without_email(master), allowMissingColumns=True
    )
    action = (
        F.when(F.col("email") == "", "skip")
        .when(F.isnull("contact_id") & (F.col("apply_no") == 1), "create")
        .otherwise("update")
    )
    return all_leads.select(
        "lead_id", "email", action.alias("action"), "contact_id", "apply_no"
    )


def crm_property_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview which properties of existing contacts the master sync would fill or overwrite, one row per change."""
    existing_contacts = contacts_by_email(
        read_table(spark, input_dir, "crm_contacts"), CONTACT_PROPERTIES
    )
    matched = applied_properties(read_table(spark, input_dir, "master_leads")).join(
        existing_contacts, "email"
    )
    stack_args = ", ".join(
        f"'{name}', stored.{name}, {name}" for name in CONTACT_PROPERTIES
    )
    unpivoted = matched.selectExpr(
        "contact_id",
        "email",
        f"stack({len(CONTACT_PROPERTIES)}, {stack_args}) AS (property, old_value, new_value)",
    )
    change_type = (
        F.when(null_to_empty("old_value") == "", "filled")
        .otherwise("overwritten")
        .alias("change")
    )
    return unpivoted.filter(F.col("new_value") != null_to_empty("old_value")).select(
        "contact_id", "property", "email", "old_value", "new_value", change_type
    )


def crm_delivery_outbox(
    spark: SparkSession, input_dir: str, *, list_id: str | None = DEFAULT_LIST_ID
) -> DataFrame:
    """Return the contacts that require a CRM request from the master sync, with their `properties` as JSON.

    `needs_save` is true if the contact is new or a property changes, and `needs_list` if it is not yet on the list.
    """
    members = read_table(spark, input_dir, "list_members").filter(
        F.col("list_id") == list_id
    )
    existing_contacts = contacts_by_email(
        read_table(spark, input_dir, "crm_contacts"), CONTACT_PROPERTIES
    )
    changes = applied_properties(read_table(spark, input_dir, "master_leads"))
    has_changes_sql = " OR ".join(
        f"{name} <> nvl(stored.{name}, '')" for name in CONTACT_PROPERTIES
    )
    return select_with_aliases(
        changes.join(
            existing_contacts.join(members, "contact_id", "left"), "email", "left"
        ),
        "email",
        "contact_id",
        properties=F.to_json(
            F.struct("email", *CONTACT_PROPERTIES), {"ignoreNullFields": "true"}
        ),
        needs_save=F.expr(f"nvl(contact_id IS NULL OR {has_changes_sql}, false)"),
        needs_list=F.isnull("list_id") if list_id else F.lit(False),
    ).filter("needs_save OR needs_list")
