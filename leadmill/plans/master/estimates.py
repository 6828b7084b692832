"""Approximate profiling of the master table using mergeable, bounded-size sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.text import cleaned
from leadmill.functions.times import format_month, parse_time, seconds_between
from leadmill.operators.projection import select_with_aliases
from leadmill.sources.master import clean_leads, distinct_leads, lead_time
from leadmill.sources.tables import read_table

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
PROFILED_FIELDS = ("email", "phone", "company", "resource")
# A frequent-items sketch that tracks k values has a count error of at most SKETCH_ERROR * rows / k.
SKETCH_ERROR = 3.5
# Partial sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 512


def approx_segment_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct people each source type reached per month, per quarter and overall.

    Rows are aggregated once into monthly HLL sketches, which are unioned for the quarterly and overall estimates.
    """
    leads = clean_leads(
        read_table(spark, input_dir, "master_leads"), "date", "source_type"
    )
    monthly_sketches = leads.groupBy(
        "source_type", F.trunc(lead_time().cast("date"), "month").alias("month")
    ).agg(
        F.count("*").alias("lead_rows"),
        F.hll_sketch_agg(F.lower("email"), HLL_PRECISION).alias("people"),
    )
    month = F.col("month")
    periods = F.array(
        format_month(month),
        F.concat_ws("-Q", F.year(month), F.quarter(month)),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.when(month.isNotNull(), periods))
        )
        .groupBy("source_type", "period")
        .agg(
            F.sum("lead_rows").alias("lead_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("reach"),
        )
    )


def approx_import_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of the lag in seconds between a lead's event time and its import, per source type."""
    leads = distinct_leads(
        read_table(spark, input_dir, "master_leads"), "source_type", "imported_at"
    )
    lags = select_with_aliases(
        leads,
        "source_type",
        lag=seconds_between(F.col("time"), parse_time(F.col("imported_at"))),
    )
    lag_stats = lags.groupBy("source_type").agg(
        F.count("lag").alias("leads"),
        F.max("lag").alias("max_lag"),
        F.percentile_approx(
            "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = {
        name: F.get("quantiles", index) for index, name in enumerate(LAG_QUANTILES)
    }
    return select_with_aliases(
        lag_stats.filter("leads > 0"), "source_type", "leads", "max_lag", **quantiles
    )


def frequent_lead_values(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the emails, phones, companies and resources that occur in at least `min_share` of the master rows.

    Frequent-items sketches are built in a single pass. They overestimate by less than a tenth of `min_share` and
    never underestimate, so there are no false negatives, but values just below the threshold may be included.
    """
    max_items_tracked = ceil(SKETCH_ERROR / (min_share / 10))
    values = read_table(spark, input_dir, "master_leads").select(
        *map(cleaned, PROFILED_FIELDS)
    )
    partial_sketches = values.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("all_rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked})").alias(name)
            for name in PROFILED_FIELDS
        ],
    )
    sketches = (
        partial_sketches.unpivot("all_rows", list(PROFILED_FIELDS), "field", "sketch")
        .groupBy("field")
        .agg(
            F.sum("all_rows").alias("all_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_items = sketches.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)}))"
    )
    frequent_items = top_items.filter(
        (F.col("item") != "") & (F.col("count") / F.col("all_rows") >= min_share)
    )
    return frequent_items.selectExpr(
        "field", "item AS field_value", "count AS est_rows"
    )
