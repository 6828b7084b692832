"""Identity resolution for emails that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.functions.contacts import phone_key
from leadmill.operators.components import connected_components
from leadmill.operators.joins import with_group_aggregates
from leadmill.sources.master import clean_leads
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage


def contact_identity_clusters(
    spark: SparkSession, input_dir: str, *, max_phone_users: int = 5
) -> DataFrame:
    """Cluster emails that differ only in case or are transitively linked by shared phone numbers.

    A number shared by more than `max_phone_users` mailboxes is treated as a switchboard or placeholder and ignored.
    Each cluster is identified by its lexicographically smallest email.
    """
    leads = clean_leads(read_table(spark, input_dir, "master_leads"), "phone")
    contacts = stage(
        leads.select(
            "email", F.lower("email").alias("node"), phone_key("phone").alias("phone")
        ).distinct()
    )
    components = connected_components(_phone_links(contacts, max_phone_users))
    emails = (
        contacts.select("email", "node").distinct().join(components, "node", "left")
    )
    clustered = with_group_aggregates(
        emails.select("email", F.coalesce("component", "node").alias("cluster")),
        ["cluster"],
        spread_by=["email"],
        cluster_email=F.min("email"),
        cluster_size=F.count("*"),
    )
    return clustered.drop("cluster")


def _phone_links(contacts: DataFrame, max_users: int) -> DataFrame:
    """Build edges from each user of a phone number to its smallest node, skipping numbers above `max_users` users.

    Keeping `max_users + 1` rows per number is enough to detect a switchboard. Spark applies this rank limit before
    the shuffle, so placeholder numbers cannot cause partition skew.
    """
    users = contacts.filter("phone IS NOT NULL").select("phone", "node").distinct()
    phone_window = Window.partitionBy("phone")
    ranked = users.withColumn("turn", F.row_number().over(phone_window.orderBy("node")))
    capped_users = ranked.filter(F.col("turn") <= max_users + 1)
    edges = capped_users.select(
        F.col("node").alias("a"),
        F.min("node").over(phone_window).alias("b"),
        F.count("*").over(phone_window).alias("users"),
    )
    return edges.filter(F.col("users") <= max_users).drop("users")
