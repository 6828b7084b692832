"""Reports on past sync runs and pending requests, derived from the CRM call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.functions.calls import (
    CONTACT_OPERATIONS,
    LIST_ADD,
    RATE_LIMITED,
    UPSERT_OPERATIONS,
    extract_response_id,
    is_retryable,
    parse_numeric_id,
    is_successful_upsert,
    is_successful_call,
)
from leadmill.functions.times import SECONDS_PER_DAY, exact_seconds_between, parse_time
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.joins import lookup_join
from leadmill.operators.ordering import join_next_event
from leadmill.operators.projection import select_with_aliases
from leadmill.settings import DEFAULT_LIST_ID
from leadmill.sources.master import clean_leads, distinct_leads
from leadmill.sources.tables import read_table
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import stage

CALL_ORDER = ("called_at", "call_id")


def crm_run_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the creates, updates, list additions, errors and rate-limited calls for each past sync run."""
    return summarise_runs(read_table(spark, input_dir, "crm_calls"))


def summarise_runs(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and aggregate them by run. Failed list additions are not counted as errors."""
    operation = F.col("operation")
    is_success = is_successful_call()
    return (
        calls.select("run_id", *CALL_ORDER, "operation", "http_status")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.min("called_at").alias("started_at"),
            F.max("called_at").alias("ended_at"),
            F.count("*").alias("calls"),
            F.count_if(is_success & (operation == "create")).alias("created"),
            F.count_if(is_success & (operation == "update")).alias("updated"),
            F.count_if(is_success & (operation == LIST_ADD)).alias("list_adds"),
            F.count_if(~is_success & operation.isin(*CONTACT_OPERATIONS)).alias(
                "errors"
            ),
            F.count_if(F.col("http_status") == RATE_LIMITED).alias("rate_limited"),
        )
    )


def crm_retry_queue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the emails with failed requests since their last successful upsert.

    Emails whose latest failure is retryable are written to `retry_queue`, the rest to `rejected_contacts`.
    """
    failures = stage(
        find_unresolved_failures(read_table(spark, input_dir, "crm_calls"))
    )
    with OutputFolder(spark, output_dir) as output:
        queued, rejected = run_concurrently(
            spark,
            lambda: output.replace("retry_queue", failures.filter("retryable")),
            lambda: output.replace(
                "rejected_contacts", failures.filter("NOT retryable")
            ),
        )
        output.report("retry_queue", queued=queued.count, rejected=rejected.count)
    return failures


def find_unresolved_failures(calls: DataFrame) -> DataFrame:
    """Aggregate by email the failed searches, creates and updates that have no later successful upsert."""
    sort_key = F.struct(*CALL_ORDER)
    latest_upserts = (
        calls.filter(is_successful_upsert())
        .groupBy("email")
        .agg(F.max(sort_key).alias("last_save"))
    )
    failed_calls = calls.filter(
        F.col("operation").isin(*CONTACT_OPERATIONS) & ~is_successful_call()
    )
    # Deduplicate before the join, since duplicates of a call would get the same salt.
    deduplicated = failed_calls.select("email", *CALL_ORDER, "http_status").distinct()
    joined = lookup_join(
        deduplicated,
        latest_upserts,
        ["email"],
        ["call_id"],
        hot=find_hot_keys(failed_calls, ["email"]),
    )
    unresolved = joined.filter(F.isnull("last_save") | (sort_key > F.col("last_save")))
    latest_failure = F.max(F.struct(*CALL_ORDER, "http_status"))
    return unresolved.groupBy("email").agg(
        F.count("*").alias("failures"),
        F.min("called_at").alias("first_failed_at"),
        latest_failure["call_id"].alias("last_call_id"),
        latest_failure["http_status"].alias("last_status"),
        is_retryable(latest_failure["http_status"]).alias("retryable"),
    )


def list_add_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    list_id: str = DEFAULT_LIST_ID
) -> DataFrame:
    """Build the pending list-add requests for contacts that a run upserted but did not enrol.

    Payloads are written to `list_requests`; contacts whose response had no valid id go to `unusable_ids`.
    """
    pending = stage(
        find_pending_list_additions(read_table(spark, input_dir, "crm_calls"))
    )
    valid_requests = pending.filter("vid IS NOT NULL").withColumn(
        "list_id", F.lit(list_id)
    )
    with OutputFolder(spark, output_dir) as output:
        requests, invalid_ids = run_concurrently(
            spark,
            lambda: output.replace("list_requests", valid_requests),
            lambda: output.replace(
                "unusable_ids", pending.filter("vid IS NULL").drop("vid", "payload")
            ),
        )
        output.report(
            "list_requests",
            list_id=list_id,
            requests=requests.count,
            unusable_ids=invalid_ids.count,
        )
    return pending


def find_pending_list_additions(calls: DataFrame) -> DataFrame:
    """Return the id from the latest upsert for each run and email that was upserted but not enrolled.

    Only the responses to those upserts are parsed.
    """
    is_upsert = F.col("operation").isin(*UPSERT_OPERATIONS)
    outcomes = (
        calls.filter(
            F.col("operation").isin(*UPSERT_OPERATIONS, LIST_ADD) & is_successful_call()
        )
        .groupBy("run_id", "email")
        .agg(
            F.max(F.when(is_upsert, F.struct(*CALL_ORDER, "response"))).alias("save"),
            F.bool_and(is_upsert).alias("never_enrolled"),
        )
    )
    pending = select_with_aliases(
        outcomes.filter("never_enrolled"),
        "run_id",
        "email",
        "save.call_id",
        id_text=extract_response_id(F.col("save.response")),
    )
    payload = F.when(
        F.isnotnull("vid"), F.to_json(F.struct(F.array("vid").alias("vids")))
    )
    return pending.withColumn("vid", parse_numeric_id(F.col("id_text"))).withColumn(
        "payload", payload
    )


def lead_to_crm_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of leads delivered to the CRM and their latency in seconds, by import day.

    A lead is delivered by the first successful create or update of its email at or after its import.
    """
    master = read_table(spark, input_dir, "master_leads")
    upserts = (
        read_table(spark, input_dir, "crm_calls")
        .filter(is_successful_upsert())
        .selectExpr("email", "called_at AS at")
    )
    imports = select_with_aliases(
        distinct_leads(master, "imported_at"),
        "email",
        "lead_id",
        at=parse_time(F.col("imported_at")),
    )
    hot_keys = find_hot_keys(
        clean_leads(master).select("email").union(upserts.select("email")), ["email"]
    )
    deliveries = join_next_event(
        imports.filter("at IS NOT NULL"), upserts, ["email"], "at", hot_keys
    )
    delay_seconds = exact_seconds_between(F.col("at"), F.col("next.at"))
    return deliveries.groupBy(F.col("at").cast("date").alias("import_day")).agg(
        F.count("*").alias("leads"),
        F.count(delay_seconds).alias("delivered"),
        F.count_if(delay_seconds <= SECONDS_PER_DAY).alias("within_day"),
        F.try_divide(F.sum(delay_seconds).cast("double"), F.count(delay_seconds)).alias(
            "mean_delay"
        ),
        F.max(delay_seconds).cast("double").alias("max_delay"),
    )
