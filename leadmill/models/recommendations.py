"""Recommend resources based on the topics in a contact's interaction history.

Topics are found by label propagation between contacts and resources (Barber and Clark, 2009). Each step is one join
and one count over the history, so the full history is used at linear cost. This avoids both generating resource
pairs per contact and scoring each contact against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.functions.times import moment
from leadmill.operators.ordering import (
    number_rows,
    with_running_aggregates,
    running_count,
)
from leadmill.sources.master import clean_leads, lead_time
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage, stage_with_metrics

# Fallback topic that contains the whole catalogue. Other topics use item IDs, which start at 1.
ANY_TOPIC = 0


def resource_recommendations(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: date = date(2025, 10, 1),
    suggestions: int = 5,
    steps: int = 4,
) -> DataFrame:
    """Recommend the top unseen resources for each contact, using only leads before `cutoff`.

    A resource's score is the contact's interaction count in its topic times the resource's share of that topic.
    Remaining slots are filled by popularity, so a contact gets fewer suggestions only if no unseen resources remain.
    """
    leads = clean_leads(
        read_table(spark, input_dir, "master_leads"), "date", "resource"
    ).filter("resource <> ''")
    history = (
        leads.filter(lead_time() < moment(cutoff))
        .select("email", "resource")
        .distinct()
    )
    return recommend(stage(history), suggestions, steps)


def recommend(history: DataFrame, suggestions: int, steps: int) -> DataFrame:
    """Return `(email, rank, resource)` recommendations from a history with one row per `email` and `resource`.

    All joins are between plain tables, so adaptive execution handles skew from shared mailboxes and popular resources.
    """
    popularity = history.groupBy("resource").agg(F.count("*").alias("contacts"))
    catalogue = stage(number_rows(popularity, [F.desc("contacts"), "resource"], "item"))
    interactions = stage(history.join(catalogue, "resource").select("email", "item"))
    topics = catalogue.selectExpr("item", "item AS topic")
    for _ in range(steps):
        topics = stage(
            _assign_resource_topics(
                interactions, stage(_assign_contact_topics(interactions, topics))
            )
        )

    # If a contact has seen n items of a topic, its top n + suggestions items include enough unseen candidates.
    interests = interactions.join(topics, "item").withColumn(
        "topic", F.explode(F.array("topic", F.lit(ANY_TOPIC)))
    )
    candidate_ranks = F.explode(F.sequence(F.lit(1), F.col("count") + suggestions))
    candidates = stage(interests.groupBy("email", "topic").count()).withColumn(
        "place", candidate_ranks
    )
    scored = (
        candidates.join(
            stage(_rank_items_by_topic(catalogue.join(topics, "item"))),
            ["topic", "place"],
        )
        .join(interactions, ["email", "item"], "left_anti")
        .groupBy("email", "item", "resource")
        .agg(F.max(F.col("count") * F.col("share")).alias("score"))
    )
    rank_window = Window.partitionBy("email").orderBy(F.desc("score"), "item")
    ranked = scored.select(
        "email", F.row_number().over(rank_window).alias("rank"), "resource"
    )
    return ranked.filter(F.col("rank") <= suggestions)


def _assign_contact_topics(interactions: DataFrame, topics: DataFrame) -> DataFrame:
    """Assign each contact its most frequent topic. A single interaction links no items, so it gives a `vote` of 0."""
    return (
        interactions.join(topics, "item")
        .groupBy("email", "topic")
        .count()
        .groupBy("email")
        .agg(
            F.expr("max_by(topic, (count, -topic)) AS topic"),
            F.expr("int(sum(count) > 1) AS vote"),
        )
    )


def _assign_resource_topics(
    interactions: DataFrame, contact_topics: DataFrame
) -> DataFrame:
    """Assign each item to the topic whose votes for it most exceed the count expected from the topic's size."""
    vote_counts = (
        interactions.join(contact_topics, "email")
        .groupBy("item", "topic")
        .agg(F.sum("vote").alias("votes"))
    )
    staged = stage_with_metrics(vote_counts, votes=F.sum("votes"))
    votes = staged.rows
    for key in ("item", "topic"):
        votes = votes.join(
            stage(staged.rows.groupBy(key).agg(F.sum("votes").alias(f"{key}_votes"))),
            key,
        )
    excess_votes = F.col("votes") - F.col("item_votes") * (
        F.col("topic_votes") / (staged.metrics["votes"] or 1)
    )
    return votes.groupBy("item").agg(
        F.max_by("topic", F.struct(excess_votes, -F.col("topic"))).alias("topic")
    )


def _rank_items_by_topic(items: DataFrame) -> DataFrame:
    """Return each item's 1-based popularity rank (`place`) and `share` of interactions within its topic."""
    topic_sizes = stage(items.groupBy("topic").agg(F.sum("contacts").alias("takes")))
    ranked = with_running_aggregates(
        items.join(topic_sizes, "topic"), ["topic"], ["item"], place=running_count()
    )
    overall = items.select(
        F.lit(ANY_TOPIC), F.col("item").alias("place"), "item", "resource", F.lit(0.0)
    )
    return ranked.selectExpr(
        "topic", "place", "item", "resource", "contacts / takes AS share"
    ).union(overall)
