"""Streaming jobs that upsert CRM contacts and monitor CRM rate limits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import CONTACT_PROPERTIES
from leadmill.functions.calls import RATE_LIMITED
from leadmill.functions.times import exact_seconds_between
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.joins import prefilter_by_key_hash
from leadmill.operators.ordering import RunningAggregate, with_running_aggregates
from leadmill.plans.crm.call_log import CALL_ORDER
from leadmill.plans.crm.contacts import (
    upsert_contacts,
    latest_properties,
    next_contact_id,
    merge_contact_changes,
    with_new_ids,
)
from leadmill.settings import DEFAULT_RUN_TIME
from leadmill.sources.streams import stream_table
from leadmill.sources.tables import get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written, stage
from leadmill.streaming.batches import DEFAULT_FILES_PER_BATCH, run_stream
from leadmill.streaming.dedup import append_new_rows


def stream_crm_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each contact's latest properties into the `crm_contacts` working copy as master rows arrive in any order.

    State tracks each property's latest value and its position in master order, so late-arriving leads never overwrite
    newer values. Returns one row per email seen; `contact_id` is null for contacts created by the stream.
    """

    def upsert_batch(output: OutputFolder, batch: Written) -> None:
        contacts = get_or_create_working_copy(output, input_dir, "crm_contacts")
        candidates = prefilter_by_key_hash(contacts, batch, ["email"])
        merged, first_id = run_concurrently(
            spark,
            lambda: stage(
                merge_contact_changes(batch.rows, candidates, CONTACT_PROPERTIES)
            ),
            lambda: next_contact_id(output),
        )
        if "streamed_contacts" not in output.reports:
            output.report("streamed_contacts", first_created_id=first_id)
        is_preexisting = (
            F.col("contact_id")
            < output.reports["streamed_contacts"]["first_created_id"]
        )
        streamed_contacts = merged.select(
            "email",
            F.when(is_preexisting, F.col("contact_id")).alias("contact_id"),
            "leads",
            *CONTACT_PROPERTIES,
        )
        upserts = upsert_contacts(
            candidates, with_new_ids(merged, first_id), run_time, how="right"
        )
        run_concurrently(
            spark,
            lambda: output.upsert("streamed_contacts", streamed_contacts, ["email"]),
            lambda: output.upsert("crm_contacts", upserts, ["contact_id"]),
        )

    master = stream_table(spark, input_dir, "master_leads", files_per_batch)
    profiles = latest_properties(master.rows)
    return run_stream("crm_upsert", master, profiles, output_dir, upsert_batch).read(
        "streamed_contacts"
    )


def stream_rate_limit_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap_seconds: int = 30,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each run's rate-limited calls by inactivity gap, and upsert them into `rate_limit_episodes`.

    A late call can merge two episodes, which a session window supports only by processing each run in a single task.
    Instead, each batch recomputes the episodes of the affected runs.
    """

    def update_episodes(output: OutputFolder, batch: Written) -> None:
        new_calls = append_new_rows(output, "rate_limited_calls", batch.rows)
        affected_run_calls = prefilter_by_key_hash(
            output.read("rate_limited_calls"), new_calls, ["run_id"]
        )
        output.upsert(
            "rate_limit_episodes",
            sessionize_calls(affected_run_calls, gap_seconds),
            ["run_id"],
        )

    calls = stream_table(spark, input_dir, "crm_calls", files_per_batch)
    throttled = calls.rows.filter(F.col("http_status") == RATE_LIMITED).select(
        "run_id", *CALL_ORDER, "email"
    )
    return run_stream(
        "rate_limit_episodes", calls, throttled, output_dir, update_episodes
    ).read("rate_limit_episodes")


def sessionize_calls(calls: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each run's distinct calls into sessions at gaps longer than `gap_seconds`, and aggregate each session."""
    called_at = F.col("called_at")
    hot_keys = find_hot_keys(calls, ["run_id"])
    with_previous = with_running_aggregates(
        calls,
        ["run_id"],
        CALL_ORDER,
        hot_keys,
        previous=RunningAggregate(F.max, called_at, with_current=False),
    )
    is_session_start = F.isnull("previous") | (
        exact_seconds_between(F.col("previous"), called_at) > gap_seconds
    )
    sessionized = with_running_aggregates(
        with_previous,
        ["run_id"],
        CALL_ORDER,
        hot_keys,
        started_at=RunningAggregate(F.max, F.when(is_session_start, called_at)),
    )
    return sessionized.groupBy("run_id", "started_at").agg(
        F.max(called_at).alias("ended_at"),
        F.count("*").alias("calls"),
        F.count_distinct("email").alias("emails"),
    )
