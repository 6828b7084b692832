"""Segmentation of distinct leads by content, geography and company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.fields import QUOTATION
from leadmill.functions.contacts import is_us_state, mail_domain
from leadmill.operators.co_occurrence import frequent_pairs
from leadmill.operators.joins import lookup_join, with_group_aggregates
from leadmill.operators.picking import first_filled
from leadmill.operators.projection import select_with_aliases, with_computed
from leadmill.sources.master import clean_leads, distinct_leads
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage


def lead_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count leads, contacts and repeat contacts per source type and resource, and rank resources within each type."""
    segments = stage(
        distinct_leads(read_table(spark, input_dir, "master_leads"), "source_type")
        .groupBy("source_type", "resource", "email")
        .agg(F.count("*").alias("leads"), F.max("time").alias("last_lead_at"))
        .groupBy("source_type", "resource")
        .agg(
            F.sum("leads").alias("leads"),
            F.count("*").alias("contacts"),
            F.count_if(F.col("leads") > 1).alias("repeat_contacts"),
            F.max("last_lead_at").alias("last_lead_at"),
        )
    )
    # Rank distinct segment sizes to keep the window small: n leads produce at most sqrt(2n) distinct sizes.
    rank_window = (
        Window.partitionBy("source_type")
        .orderBy(F.desc("contacts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = select_with_aliases(
        segments.groupBy("source_type", "contacts").count(),
        "source_type",
        "contacts",
        type_rank=F.coalesce(F.sum("count").over(rank_window) + 1, F.lit(1)).cast(
            "int"
        ),
    )
    ranked_segments = lookup_join(
        segments, ranks, ["source_type", "contacts"], spread_by=["resource"]
    )
    return ranked_segments.select(*segments.columns, "type_rank")


def lead_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count leads and contacts per country and state, with the CRM property that each state maps to."""
    region_counts = (
        distinct_leads(read_table(spark, input_dir, "master_leads"), "country", "state")
        .groupBy("country", "state")
        .agg(F.count("*").alias("leads"), F.count_distinct("email").alias("contacts"))
    )
    state = F.col("state")
    return with_group_aggregates(
        region_counts, ["country"], spread_by=["state"], country_leads=F.sum("leads")
    ).select(
        "country",
        "state",
        F.when(is_us_state(state), "state")
        .when(state == "", "none")
        .otherwise("state_region")
        .alias("crm_field"),
        "leads",
        "contacts",
        (F.col("leads") / F.col("country_leads")).alias("country_share"),
    )


def company_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate leads by email domain and label each domain with its most frequent company name."""
    leads = distinct_leads(
        read_table(spark, input_dir, "master_leads"), "company", "source_type"
    )
    leads = with_computed(leads, domain=mail_domain(F.col("email"))).filter(
        "domain IS NOT NULL"
    )
    # Stack each lead into a contact row and a company row so a single groupBy counts both.
    stacked_leads = leads.selectExpr(
        "*", "stack(2, lower(email), NULL, NULL, company) AS (contact, name)"
    )
    group_counts = stacked_leads.groupBy("domain", "contact", "name").agg(
        F.count("contact").alias("leads"),
        F.count_if(F.isnotnull("contact") & (F.col("source_type") == QUOTATION)).alias(
            "quotations"
        ),
        F.struct(-F.count("*"), "name").alias("most_used_first"),
        F.max("time").alias("time"),
    )
    return group_counts.groupBy("domain").agg(
        F.sum("leads").alias("leads"),
        F.sum("quotations").alias("quotations"),
        F.count("contact").alias("contacts"),
        first_filled("name", "most_used_first").alias("company"),
        F.max("time").alias("last_lead_at"),
    )


def resource_co_interest(
    spark: SparkSession, input_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Find resource pairs with at least `min_shared` contacts in common, for cross-selling.

    `lift` is the ratio of observed co-occurrence to that expected if the two resources were independent.
    """
    leads = clean_leads(
        read_table(spark, input_dir, "master_leads"), "resource"
    ).filter("resource <> ''")
    pairs = frequent_pairs(
        leads.selectExpr("email AS basket", "resource AS item"), min_shared
    )
    return pairs.toDF(
        "resource_a", "resource_b", "shared", "contacts_a", "contacts_b", "lift"
    )
