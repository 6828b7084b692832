"""Master table audits: profiling, data quality checks and reconciliation against exports and sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import LEAD_FIELDS, LEAD_KEY, PERSON_FIELDS
from leadmill.functions.contacts import is_valid_email
from leadmill.functions.text import cleaned, join_matching_names, empty_to_null
from leadmill.functions.times import format_month, parse_time
from leadmill.operators.joins import lookup_join
from leadmill.operators.projection import select_with_aliases, with_computed
from leadmill.sources.export_rows import extract_leads
from leadmill.sources.master import clean_leads, distinct_leads, lead_time, stored_leads
from leadmill.sources.sheets import SHEET_ROW_KEY, sheet_records
from leadmill.sources.tables import read_table


def source_type_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the master's rows and source files per source type as stored, with each type's share of all rows."""
    master = stored_leads(read_table(spark, input_dir, "master_leads"))
    type_counts = master.groupBy("source_type").agg(
        F.count("*").alias("leads"),
        F.count_distinct(empty_to_null("source_file")).alias("files"),
    )
    return type_counts.withColumn(
        "share", F.col("leads") / master.agg(F.count("*")).scalar()
    )


def master_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate lead keys in the master and list the fields with conflicting values.

    A field conflicts exactly when the min and max of its non-empty values differ, which avoids pairwise comparison.
    """
    leads = clean_leads(
        read_table(spark, input_dir, "master_leads"), "date", "resource", *PERSON_FIELDS
    )
    conflict_conditions = {
        name: F.min(empty_to_null(name)) != F.max(name) for name in PERSON_FIELDS
    }
    return (
        leads.groupBy(*LEAD_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("lead_id").alias("kept_lead_id"),
            join_matching_names(conflict_conditions).alias("conflicts"),
        )
        .filter("copies > 1")
    )


def master_field_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the 13 lead fields for missing values, padding, cardinality, length and invalid emails and dates.

    Values are grouped first so each distinct value is validated only once.
    """
    unpivoted = read_table(spark, input_dir, "master_leads").unpivot(
        [], list(LEAD_FIELDS), "field", "stored"
    )
    value_counts = (
        unpivoted.withColumn("value", cleaned("stored"))
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(value <> '' AND value <> stored)").alias("padded"),
        )
    )
    field_defaults = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(LEAD_FIELDS))), F.lit(""), F.lit(0), F.lit(0)
    )
    field = F.col("field")
    value = F.col("value")
    row_count = F.col("rows")
    is_invalid = (
        F.when(value == "", False)
        .when(field == "email", ~is_valid_email(value))
        .when(field.isin("date", "imported_at"), parse_time(value).isNull())
    )
    return (
        value_counts.union(field_defaults)
        .groupBy("field")
        .agg(
            F.sum(F.when(value == "", row_count)).alias("missing"),
            F.sum("padded").alias("padded"),
            F.count_if(value != "").alias("distinct_values"),
            F.max(F.length(value)).alias("longest"),
            F.sum(F.when(is_invalid, row_count).otherwise(0)).alias("invalid"),
        )
    )


def export_master_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count exported leads per account and month with an exact match, a normalized match or no match in the master.

    A normalized match (`respelt`) has the same resource, calendar day and case-insensitive email.
    """
    export_keys = extract_leads(
        read_table(spark, input_dir, "export_rows"), LEAD_KEY, ("account_id",)
    ).distinct()
    master_keys = (
        clean_leads(read_table(spark, input_dir, "master_leads"), "date", "resource")
        .select(*LEAD_KEY)
        .distinct()
    )
    normalized_cols = {"mailbox": F.lower("email"), "day": lead_time().cast("date")}
    master_day_keys = (
        select_with_aliases(master_keys, "resource", **normalized_cols)
        .filter("day IS NOT NULL")
        .distinct()
    )
    joined = (
        export_keys.join(
            master_keys.withColumn("is_stored", F.lit(True)), list(LEAD_KEY), "left"
        )
        .withColumns(normalized_cols)
        .join(
            master_day_keys.withColumn("on_stored_day", F.lit(True)),
            ["resource", *normalized_cols],
            "left",
        )
    )
    lead_month = F.coalesce(format_month(F.col("day")), F.lit("undated")).alias(
        "lead_month"
    )
    return joined.groupBy("account_id", lead_month).agg(
        F.count("*").alias("exported"),
        F.count("is_stored").alias("stored"),
        F.expr("count_if(is_stored IS NULL AND on_stored_day)").alias("respelt"),
        F.expr("count_if(is_stored IS NULL AND on_stored_day IS NULL)").alias(
            "missing"
        ),
    )


def sheet_master_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find manually added or edited spreadsheet rows, which the next refresh from the master will overwrite."""
    drifted = find_drifted_records(
        read_table(spark, input_dir, "sheet_rows"),
        read_table(spark, input_dir, "master_leads"),
    )
    drift_type = F.when(F.isnull("lead_id"), "added").otherwise("edited").alias("drift")
    return drifted.select(*SHEET_ROW_KEY, "email", drift_type, "lead_id", "fields")


def find_drifted_records(
    sheet_rows: DataFrame, master: DataFrame, *extra_fields: str
) -> DataFrame:
    """Return cleaned sheet records that match no distinct master lead or differ from the matching `lead`.

    The `fields` column lists the fields that differ.
    """
    fields = (*LEAD_KEY, *PERSON_FIELDS, *extra_fields)
    records = with_computed(
        sheet_records(sheet_rows, *fields), **{name: cleaned(name) for name in fields}
    )
    leads = distinct_leads(master, *PERSON_FIELDS).select(
        *LEAD_KEY, "lead_id", F.struct(*PERSON_FIELDS).alias("lead")
    )
    edit_conditions = {
        name: F.expr(f"{name} <> '' AND {name} <> lead.{name}")
        for name in PERSON_FIELDS
    }
    joined = lookup_join(
        records.filter("email <> ''"), leads, LEAD_KEY, spread_by=SHEET_ROW_KEY
    )
    return joined.withColumn("fields", join_matching_names(edit_conditions)).filter(
        "lead_id IS NULL OR fields <> ''"
    )
