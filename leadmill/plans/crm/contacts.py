"""Contact transformations shared by all CRM syncs.

Applying leads sequentially, overwriting only with non-empty values, yields the last non-empty value of each
property. A single aggregation by email and a single join with the existing contacts therefore replace a lookup
and a write per lead.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.fields import CONTACT_PROPERTIES, PERSON_FIELDS
from leadmill.functions.contacts import contact_property
from leadmill.functions.times import moment
from leadmill.operators.ids import next_id
from leadmill.operators.ordering import number_rows
from leadmill.operators.picking import first_filled, first_per_key, last_filled
from leadmill.sources.master import clean_leads
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import pin


def lead_properties(master: DataFrame) -> DataFrame:
    """Project each master row with an email to `lead_id`, `email`, `master_order` and the nine contact properties."""
    leads = clean_leads(master, *PERSON_FIELDS, ordered=True)
    return leads.select(
        "lead_id", "email", "master_order", *map(contact_property, CONTACT_PROPERTIES)
    )


def applied_properties(master: DataFrame) -> DataFrame:
    """Return each email's `leads` count and the last non-empty value of each property in master order.

    These values usually come from the oldest or undated leads.
    """
    return _aggregate_by_email(master, last_filled)


def latest_properties(master: DataFrame) -> DataFrame:
    """Return each email's `leads` count and the latest non-empty value of each property. Undated leads rank last."""
    return _aggregate_by_email(master, first_filled)


def _aggregate_by_email(master: DataFrame, agg_func) -> DataFrame:
    agg_exprs = [
        agg_func(name, "master_order").alias(name) for name in CONTACT_PROPERTIES
    ]
    return (
        lead_properties(master)
        .groupBy("email")
        .agg(F.count("*").alias("leads"), *agg_exprs)
    )


def contact_ids_by_email(contacts: DataFrame) -> DataFrame:
    """Return the `contact_id` that an exact-match lookup finds for each email: the lowest if there are duplicates."""
    return (
        contacts.filter("email <> ''")
        .groupBy("email")
        .agg(F.min("contact_id").alias("contact_id"))
    )


def contacts_by_email(contacts: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Return the same contacts as `contact_ids_by_email`, with their properties in the `stored` struct."""
    projected = contacts.filter("email <> ''").select(
        "email", "contact_id", F.struct(*properties).alias("stored")
    )
    return first_per_key(projected, ["email"], ["contact_id"])


def merge_contact_changes(
    changes: DataFrame, contacts: DataFrame, properties: Sequence[str]
) -> DataFrame:
    """Merge one row of changes per email with its existing contact, adding `action` and `contact_id`.

    A property that is null or missing in `changes` keeps its existing value. New contacts have a null id.
    """
    merged_columns = {
        name: (
            F.coalesce(name, f"stored.{name}")
            if name in changes.columns
            else F.col(f"stored.{name}")
        )
        for name in properties
    }
    action = F.when(F.isnull("contact_id"), "created").otherwise("updated")
    joined = changes.join(contacts_by_email(contacts, properties), "email", "left")
    return joined.withColumns({**merged_columns, "action": action}).drop("stored")


def next_contact_id(output: OutputFolder, highest: int | None = None) -> int:
    """Return the next available contact id. A list may still reference a deleted contact, whose id must not be reused.

    Pass the maximum existing contact id as `highest`, if known, to avoid scanning the contact table.
    """
    tables = {
        name: output.read(name)
        for name in ("crm_contacts", "list_members")
        if name in output
    }
    if highest is not None and "list_members" in tables:
        highest = max(
            highest, tables["list_members"].agg(F.max("contact_id")).first()[0] or 0
        )
    return next_id("contact_id", *tables.values(), highest=highest)


def with_new_ids(contacts: DataFrame, first_id: int) -> DataFrame:
    """Assign sequential ids to contacts that have none, starting at `first_id` and ordered by email."""
    # Materialise the new contacts so the filter runs once rather than in both passes of the sort.
    new_contacts = number_rows(
        pin(contacts.filter("contact_id IS NULL")), ["email"], "contact_id", first_id
    )
    return contacts.filter("contact_id IS NOT NULL").unionByName(new_contacts)


def upsert_contacts(
    contacts: DataFrame, saved: DataFrame, run_time: datetime, how: str = "full"
) -> DataFrame:
    """Upsert `saved` into `contacts` and return the full table, or only the upserted rows with `how='right'`.

    Every row in `saved` must have a `contact_id`.
    """
    update_columns = [
        name
        for name in contacts.columns
        if name in saved.columns and name != "contact_id"
    ]
    changes = saved.select(
        "contact_id",
        F.struct(*update_columns, moment(run_time).alias("updated_at")).alias("new"),
    )
    merged_columns = {
        name: F.coalesce(f"new.{name}", name)
        for name in (*update_columns, "updated_at")
    }
    return (
        contacts.join(changes, "contact_id", how)
        .withColumns(merged_columns)
        .select(*contacts.columns)
    )
