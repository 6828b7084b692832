"""Propensity model that predicts which contacts will request a quotation in the next quarter."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import DATASHEET, INQUIRY, QUOTATION, WHITEPAPER
from leadmill.models.logistic import fit_probability
from leadmill.operators.projection import select_with_aliases
from leadmill.sources.master import dated_leads
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage

HALF_LIFE_DAYS = 90


def quote_propensity(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: date = date(2025, 10, 1),
    training_quarters: int = 2
) -> DataFrame:
    """Score each contact known before `cutoff` by its probability of requesting a quotation in the next three months.

    The model is trained on the `training_quarters` before the cutoff, so no data from the cutoff onwards leaks into
    the scores. `training_quarters` limits only the labelled examples; features always cover a contact's full history.
    `quoted` holds the actual outcome, for evaluation.
    """
    features = _feature_columns()
    leads = dated_leads(read_table(spark, input_dir, "master_leads"), "source_type")
    snapshots = stage(_build_snapshots(leads, cutoff, training_quarters))
    score = fit_probability(
        snapshots.filter("quarters_back > 0").withColumnRenamed("quoted", "label"),
        list(features),
    )
    return select_with_aliases(
        snapshots.filter("quarters_back = 0"),
        "email",
        "past_leads",
        "past_quotations",
        "quoted",
        score=score,
    )


def _build_snapshots(
    leads: DataFrame, cutoff: date, training_quarters: int
) -> DataFrame:
    """Build point-in-time features and next-quarter labels per contact, at the cutoff and at each training quarter."""
    as_of = F.add_months(F.lit(cutoff), F.col("quarters_back") * -3)
    lead_date = F.col("time").cast("date")
    snapshot_leads = select_with_aliases(
        leads.withColumn(
            "quarters_back", F.explode(F.sequence(F.lit(0), F.lit(training_quarters)))
        ),
        "email",
        "quarters_back",
        age=F.when(lead_date < as_of, F.datediff(as_of, lead_date)),
        past_type=F.when(lead_date < as_of, F.col("source_type")),
        quotes_next=(F.col("source_type") == QUOTATION)
        & (lead_date >= as_of)
        & (lead_date < F.add_months(as_of, 3)),
    )
    contacts = snapshot_leads.groupBy("email", "quarters_back").agg(
        F.count("age").alias("past_leads"),
        F.count_if(F.col("past_type") == QUOTATION).alias("past_quotations"),
        F.bool_or("quotes_next").alias("quoted"),
        *[F.log1p(feature).alias(name) for name, feature in _feature_columns().items()],
    )
    return contacts.filter("past_leads > 0")


def _feature_columns() -> dict[str, Column]:
    """Return aggregate expressions for the frequency, source type and recency of a contact's leads."""
    past_type = F.col("past_type")
    decay_weight = F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)
    return {
        "leads": F.count("age"),
        "datasheets": F.count_if(past_type == DATASHEET),
        "whitepapers": F.count_if(past_type == WHITEPAPER),
        "quotations": F.count_if(past_type == QUOTATION),
        "inquiries": F.count_if(past_type == INQUIRY),
        "recent_leads": F.sum(decay_weight),
        "recent_quotations": F.sum(
            F.when(past_type == QUOTATION, decay_weight).otherwise(0)
        ),
        "days_since_last": F.min("age"),
        "days_since_first": F.max("age"),
    }
