"""Train a record linkage model on manual reviews to predict whether two leads are the same person."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.contacts import phone_key
from leadmill.functions.text import clean, empty_to_null, collapse_whitespace
from leadmill.functions.times import moment
from leadmill.models.logistic import fit_probability
from leadmill.operators.joins import lookup_join
from leadmill.operators.projection import select_with_aliases
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage

REVIEW_COLUMNS = ("review_id", "lead_id_a", "lead_id_b", "same_person")
# Fields that may differ by a typo or an accent. All others are compared by exact match only.
FUZZY_MATCH_FIELDS = ("mailbox", "given_name", "family_name", "company")


def contact_match_model(
    spark: SparkSession, input_dir: str, *, cutoff: date = date(2025, 9, 1)
) -> DataFrame:
    """Train on reviews labelled before `cutoff` and predict the match probability for all other reviews.

    The features measure only field similarity between the two leads, so their order does not matter. Reviews that
    refer to leads missing from the master table are dropped.
    """
    pairs = _build_review_pairs(
        read_table(spark, input_dir, "match_reviews"),
        read_table(spark, input_dir, "master_leads"),
    )
    features = _agreement_features()
    is_training = (
        F.col("same_person").isin(0, 1) & (F.col("reviewed_at") < moment(cutoff))
    ).eqNullSafe(True)
    pair_features = stage(
        select_with_aliases(pairs, *REVIEW_COLUMNS, is_example=is_training, **features)
    )
    training_set = pair_features.filter("is_example").withColumn(
        "label", F.col("same_person") == 1
    )
    probability = fit_probability(training_set, list(features))
    scored = select_with_aliases(
        pair_features.filter("NOT is_example"), *REVIEW_COLUMNS, probability=probability
    )
    return scored.withColumn("predicted", F.col("probability") >= 0.5)


def _normalized_match_fields() -> dict[str, Column]:
    """Return the lead fields used for matching, normalized for case, whitespace and punctuation."""
    name = F.lower(collapse_whitespace(clean("name")))
    email = F.lower(clean("email"))
    return {
        "mailbox": F.regexp_replace(
            F.regexp_extract(email, r"\A[^@+(]*", 0), r"\P{L}+", ""
        ),
        "domain": F.substring_index(email, "@", -1),
        "initial": F.regexp_extract(name, r"\p{L}", 0),
        "given_name": F.regexp_extract(name, r"\A([^ .]{2,}) ", 1),
        "family_name": F.substring_index(name, " ", -1),
        "phone": phone_key("phone"),
        "company": F.regexp_replace(F.lower("company"), r"[^\p{L}\p{Nd}]+", ""),
        **{field: F.lower(clean(field)) for field in ("country", "city", "address")},
    }


def _build_review_pairs(reviews: DataFrame, master: DataFrame) -> DataFrame:
    """Add the match fields of each review's two leads as structs `a` and `b`, joining the master table only once."""
    review_leads = reviews.withColumn(
        "lead_id", F.explode(F.array("lead_id_a", "lead_id_b"))
    )
    leads = lookup_join(
        review_leads, master, ["lead_id"], spread_by=["review_id"], how="inner"
    )
    match_fields = F.struct(
        *[
            empty_to_null(field).alias(name)
            for name, field in _normalized_match_fields().items()
        ]
    )
    pairs = leads.groupBy(*reviews.columns).agg(
        F.collect_list(match_fields).alias("ends")
    )
    return pairs.filter("size(ends) = 2").selectExpr(
        *reviews.columns, "ends[0] AS a", "ends[1] AS b"
    )


def _agreement_features() -> dict[str, Column]:
    """Score each field as 1 (match), -1 (mismatch) or 0 (missing), and add Levenshtein similarity for fuzzy fields."""
    exact = {
        f"same_{name}": F.expr(f"nvl(int(a.{name} = b.{name}) * 2 - 1, 0)")
        for name in _normalized_match_fields()
    }
    fuzzy = {}
    for name in FUZZY_MATCH_FIELDS:
        max_length = f"greatest(length(a.{name}), length(b.{name}))"
        edit_distance = f"levenshtein(a.{name}, b.{name})"
        fuzzy[f"alike_{name}"] = F.expr(
            f"if(a.{name} IS NULL OR b.{name} IS NULL, 0, 1 - 2 * {edit_distance} / {max_length})"
        )
    return exact | fuzzy
