"""Contact engagement, lead trend, cohort retention and quote attribution reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.fields import DATASHEET, QUOTATION, WHITEPAPER
from leadmill.functions.text import empty_to_null
from leadmill.functions.times import format_month, seconds_between
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.ordering import RunningAggregate, with_running_aggregates
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.crm.contacts import contact_ids_by_email
from leadmill.sources.master import clean_leads, dated_leads, distinct_leads
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage_with_metrics

TOUCH_TYPES = (DATASHEET, WHITEPAPER)


def contact_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate lead, resource and active-day counts per contact, and add the contact's CRM id."""
    leads = distinct_leads(read_table(spark, input_dir, "master_leads"), "source_type")
    first_lead = F.min(
        F.when(F.isnotnull("time"), F.struct("time", "lead_id", "source_type"))
    )
    contacts = leads.groupBy("email").agg(
        F.count("*").alias("leads"),
        F.count_if(F.col("source_type") == QUOTATION).alias("quotations"),
        F.count_distinct(empty_to_null("resource")).alias("resources"),
        F.count_distinct(F.col("time").cast("date")).alias("active_days"),
        first_lead["time"].alias("first_at"),
        F.max("time").alias("last_at"),
        first_lead["source_type"].alias("first_source_type"),
    )
    return contacts.join(
        contact_ids_by_email(read_table(spark, input_dir, "crm_contacts")),
        "email",
        "left",
    )


def weekly_lead_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count leads and new contacts per source type and week, including empty weeks, with a four-week rolling mean."""
    leads = dated_leads(read_table(spark, input_dir, "master_leads"), "source_type")
    group_keys = ("source_type", "week_start")
    contact_weeks = (
        leads.withColumn("week_start", F.trunc(F.col("time").cast("date"), "week"))
        .groupBy("email", *group_keys)
        .agg(
            F.count("*").alias("leads"),
            F.min(F.struct("time", "lead_id")).alias("earliest"),
        )
    )
    first_contact_weeks = contact_weeks.groupBy("email").agg(
        F.min_by(F.struct(*group_keys), "earliest").alias("cell")
    )
    weekly_counts = stage_with_metrics(
        contact_weeks.selectExpr(*group_keys, "leads", "0 AS new_contacts")
        .unionByName(
            first_contact_weeks.selectExpr("cell.*", "0 AS leads", "1 AS new_contacts")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("leads").alias("leads"), F.sum("new_contacts").alias("new_contacts")
        ),
        first=F.min("week_start"),
        last=F.max("week_start"),
    )
    date_bounds = [
        F.lit(weekly_counts.metrics[bound]).cast("date") for bound in ("first", "last")
    ]
    week_starts = F.explode(F.sequence(*date_bounds, F.expr("INTERVAL 7 DAYS")))
    date_spine = (
        weekly_counts.rows.select("source_type")
        .distinct()
        .withColumn("week_start", week_starts)
    )
    # Timestamps span at most two centuries, which limits each window partition to about 10,000 rows.
    rolling_window = (
        Window.partitionBy("source_type")
        .orderBy("week_start")
        .rowsBetween(-3, Window.currentRow)
    )
    gap_filled_counts = date_spine.join(
        weekly_counts.rows, list(group_keys), "left"
    ).fillna(0)
    return gap_filled_counts.withColumn(
        "four_week_mean", F.avg("leads").over(rolling_window)
    )


def contact_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count active and quote-requesting contacts per month for each cohort, defined by the month of the first lead.

    Both windows run over monthly aggregates, so no contact or cohort can produce a large partition.
    """
    leads = dated_leads(read_table(spark, input_dir, "master_leads"), "source_type")
    cohort_activity = (
        leads.groupBy(
            "email", F.trunc(F.col("time").cast("date"), "month").alias("month")
        )
        .agg(F.bool_or(F.col("source_type") == QUOTATION).alias("quoted"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("email")))
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active"), F.count_if("quoted").alias("quoting"))
        .withColumn(
            "cohort_size",
            F.first("active").over(Window.partitionBy("first_month").orderBy("month")),
        )
    )
    return cohort_activity.select(
        format_month(F.col("first_month")).alias("cohort"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
        "cohort_size",
        "active",
        "quoting",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def quote_attribution(
    spark: SparkSession, input_dir: str, *, window_days: int = 90
) -> DataFrame:
    """Attribute each quote request to the contact's last datasheet or white paper in the preceding `window_days`.

    Each request adds a start and an end event for its lookback window to the contact's timeline. Its touch count
    is the difference between the running counts at those events, which avoids joining requests to touches.
    """
    master = read_table(spark, input_dir, "master_leads")
    source_type = F.col("source_type")
    time = F.col("time")
    event_type = F.col("mark")
    # On timestamp ties, window boundaries sort before touches, making the start inclusive and the end exclusive.
    start_event, end_event, touch_event = range(3)
    is_quote = source_type == QUOTATION
    is_touch = source_type.isin(*TOUCH_TYPES)
    event_types = F.when(is_quote, F.lit([start_event, end_event])).when(
        is_touch, F.lit([touch_event])
    )
    timeline = select_with_aliases(
        dated_leads(master, "source_type").withColumn("mark", F.explode(event_types)),
        "email",
        "lead_id",
        "mark",
        "resource",
        at=F.when(
            event_type == start_event, time - F.make_dt_interval(F.lit(window_days))
        ).otherwise(time),
    )
    running_stats = with_running_aggregates(
        timeline,
        ["email"],
        ["at", "mark", "lead_id"],
        find_hot_keys(clean_leads(master), ["email"]),
        touches_so_far=RunningAggregate(F.sum, (event_type == touch_event).cast("int")),
        last_touch=RunningAggregate(
            F.max,
            F.when(event_type == touch_event, F.struct("at", "lead_id", "resource")),
        ),
    )
    quotes = (
        running_stats.filter(event_type != touch_event)
        .groupBy("lead_id", "email")
        .agg(
            F.max("at").alias("quoted_at"),
            (F.max("touches_so_far") - F.min("touches_so_far")).alias("touches"),
            F.max("last_touch").alias("last_touch"),
        )
    )
    attributed_touch = F.when(F.col("touches") > 0, F.col("last_touch"))
    return select_with_aliases(
        quotes,
        "lead_id",
        "email",
        "quoted_at",
        "touches",
        touch_lead_id=attributed_touch["lead_id"],
        touch_resource=attributed_touch["resource"],
        seconds_before=seconds_between(attributed_touch["at"], F.col("quoted_at")),
    )
