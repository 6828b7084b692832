"""Fuzzy matching and clustering of company names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.text import cleaned
from leadmill.operators.components import connected_components
from leadmill.operators.joins import with_group_aggregates
from leadmill.operators.near_spellings import one_edit_links, text_digest
from leadmill.operators.set_similarity import jaccard_join
from leadmill.sources.master import distinct_leads
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage

# In shorter names, a one-character difference is more likely to be a different company than a typo.
MIN_TYPO_LENGTH = 8


def company_name_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the spellings of each company and use the one with the most leads as the canonical name.

    Names are normalized to lowercase letters and digits. Two normalized names match if they are equal, or if they
    are one edit apart and both have at least eight characters. Matches are transitive.
    """
    leads = distinct_leads(
        read_table(spark, input_dir, "master_leads"), "company"
    ).filter("company <> ''")
    normalized_name = F.regexp_replace(F.lower("company"), r"[^\p{L}\p{Nd}]+", "")
    names = stage(
        leads.groupBy("company").agg(
            F.count("*").alias("leads"), normalized_name.alias("text")
        )
    )
    fuzzy_candidates = (
        names.filter(F.length("text") >= MIN_TYPO_LENGTH).select("text").distinct()
    )
    components = connected_components(one_edit_links(fuzzy_candidates))
    # Hash the original name if it has no letters or digits, so that it forms a singleton cluster.
    node = text_digest(
        F.when(F.col("text") == "", F.col("company")).otherwise(F.col("text"))
    )
    labelled = names.withColumn("node", node).join(components, "node", "left")
    clustered = with_group_aggregates(
        labelled.select(
            "company", "leads", F.coalesce("component", "node").alias("group")
        ),
        ["group"],
        spread_by=["company"],
        standard_name=F.min_by("company", F.struct(-F.col("leads"), "company")),
        spellings=F.count("*"),
    )
    return clustered.drop("group")


def similar_company_names(
    spark: SparkSession, input_dir: str, *, min_similarity: float = 0.7
) -> DataFrame:
    """Match lead company names missing from the CRM to all similar CRM names, using trigram Jaccard similarity."""
    lead_companies = read_table(spark, input_dir, "master_leads").selectExpr(
        "company", "false AS in_crm"
    )
    crm_companies = read_table(spark, input_dir, "crm_contacts").selectExpr(
        "company", "true AS in_crm"
    )
    name = F.lower(cleaned("company")).alias("name")
    names = (
        lead_companies.union(crm_companies)
        .groupBy(name)
        .agg(F.bool_or("in_crm").alias("is_right"))
    )
    trigrams = F.array_distinct(
        F.expr(
            "transform(sequence(1, length(name) - 2), start -> substr(name, start, 3))"
        )
    )
    token_sets = names.filter(F.length("name") >= 3).withColumn("tokens", trigrams)
    return jaccard_join(token_sets, min_similarity).toDF(
        "lead_company", "crm_company", "similarity"
    )
