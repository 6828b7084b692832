"""Build one record per person: latest lead profiles, the CRM import file and deduplicated CRM contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import CONTACT_PROPERTIES
from leadmill.functions.contacts import first_name, last_name
from leadmill.functions.text import clean, cleaned
from leadmill.operators.joins import lookup_join
from leadmill.operators.picking import first_filled, last_filled
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.crm.contacts import lead_properties
from leadmill.sources.master import clean_leads
from leadmill.sources.tables import read_table
from leadmill.storage.output_folder import OutputFolder

# Column headers expected by the CRM's contact import.
IMPORT_HEADERS = {
    "first_name": "First Name",
    "last_name": "Last Name",
    "email_address": "Email Address",
    "mobile_phone_number": "Mobile phone number",
}


def contact_latest_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one contact per email from the latest non-empty value of each property.

    The master sync applies the newest lead first, so older values overwrite it. `stale_properties` counts the
    properties whose synced value would differ from the latest.
    """
    latest_values = {
        name: first_filled(name, "master_order") for name in CONTACT_PROPERTIES
    }
    stale_flags = [
        F.when(value != last_filled(name, "master_order"), 1).otherwise(0)
        for name, value in latest_values.items()
    ]
    return (
        lead_properties(read_table(spark, input_dir, "master_leads"))
        .groupBy("email")
        .agg(
            *[value.alias(name) for name, value in latest_values.items()],
            sum(stale_flags).alias("stale_properties"),
        )
    )


def crm_import_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per email with its latest name and phone to `crm_import`, as CSV for the CRM's contact import.

    Overwrites the previous export and returns the rows read back from the exported files.
    """
    leads = clean_leads(
        read_table(spark, input_dir, "master_leads"), "name", "phone", ordered=True
    )
    profiles = leads.groupBy("email").agg(
        *[first_filled(name, "master_order").alias(name) for name in ("name", "phone")]
    )
    import_rows = select_with_aliases(
        profiles.fillna(""),
        first_name=first_name("name"),
        last_name=last_name("name"),
        email_address=F.col("email"),
        mobile_phone_number=F.col("phone"),
    )
    with OutputFolder(spark, output_dir) as output:
        output.export_csv("crm_import", import_rows.withColumnsRenamed(IMPORT_HEADERS))
    return output.read("crm_import").toDF(*IMPORT_HEADERS).fillna("")


def crm_duplicate_contacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate contacts by trimmed, lowercased email, and propose one merged record per group.

    The lowest id survives, and each property comes from the most recently updated contact with a non-empty value.
    The mapping from each duplicate to its survivor is written to `contact_merges`.
    """
    contacts = select_with_aliases(
        read_table(spark, input_dir, "crm_contacts"),
        "contact_id",
        *map(cleaned, CONTACT_PROPERTIES),
        email_key=F.lower(clean("email")),
        latest_first=F.expr(
            "struct(timestamp_ntz'2000-01-01 00:00:00' - updated_at AS age, contact_id)"
        ),
    ).filter("email_key <> ''")
    groups = contacts.groupBy("email_key").agg(
        F.count("*").alias("contacts"),
        F.min("contact_id").alias("survivor_id"),
        *[
            first_filled(name, "latest_first").alias(name)
            for name in CONTACT_PROPERTIES
        ],
    )
    with OutputFolder(spark, output_dir) as output:
        merged = output.replace("merged_contacts", groups.filter("contacts > 1"))
        survivors = merged.rows.select("email_key", "survivor_id")
        duplicates = lookup_join(
            contacts, survivors, ["email_key"], spread_by=["contact_id"], how="inner"
        )
        merges = output.replace(
            "contact_merges",
            duplicates.filter("contact_id <> survivor_id").select(
                "contact_id", "survivor_id"
            ),
        )
        output.report("duplicate_contacts", groups=merged.count, merges=merges.count)
    return merged.rows
