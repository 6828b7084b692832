"""Deliver the master table to a live CRM.

Spark computes the pending changes, producing one request per changed contact instead of a lookup and a write per
lead. A small number of tasks send them in batches, and each batch's receipts are committed before the next starts.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadmill.concurrency import run_concurrently
from leadmill.connectors.crm_client import (
    RECEIPT_SCHEMA,
    RECEIPT_WITH_CALLS_SCHEMA,
    deliver_batches,
)
from leadmill.connectors.transport import Service
from leadmill.operators.ids import next_id
from leadmill.operators.ordering import number_rows
from leadmill.plans.crm.master_sync import crm_delivery_outbox
from leadmill.settings import DEFAULT_LIST_ID, require_settings
from leadmill.sources.tables import get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder, Table
from leadmill.storage.scratch import Written, stage_with_metrics

OUTCOMES = ("created", "updated", "unchanged", "failed")
NUM_BUCKETS = 2**40


def crm_live_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    crm: Service,
    list_id: str | None = DEFAULT_LIST_ID,
    contacts_per_wave: int = 250_000,
) -> DataFrame:
    """Send the contacts in `crm_delivery_outbox` to the CRM, backing off on rate limits and continuing on failure.

    Returns `crm_receipts`, the latest outcome for each email address ever sent. A rerun with the same output folder
    skips changes those receipts mark as delivered, so it resumes an interrupted run and retries failures. Every API
    call is appended to the working copy of `crm_calls`, which feeds the run report and the retry queue.
    """
    require_settings(crm_url=crm.url, crm_token=crm.token)
    outbox_df = crm_delivery_outbox(spark, input_dir, list_id=list_id)
    with OutputFolder(spark, output_dir) as output:
        if "crm_receipts" not in output:
            output.adopt(
                "crm_receipts", Table([], from_arrow_schema(RECEIPT_SCHEMA).jsonValue())
            )
        call_log_df = get_or_create_working_copy(
            output, input_dir, "crm_calls", required=False
        )
        pending, run_id, first_call_id = run_concurrently(
            spark,
            lambda: stage_with_metrics(
                _assign_buckets(
                    _get_unsent_contacts(
                        outbox_df, output.read("crm_receipts"), list_id
                    )
                )
            ),
            lambda: next_id("run_id", call_log_df),
            lambda: next_id("call_id", call_log_df),
        )
        totals = Counter(dict.fromkeys((*OUTCOMES, "calls"), 0))
        output.report("crm_delivery", run_id=run_id, owed=pending.count, **totals)
        for batch_df in _iter_batches(pending, contacts_per_wave):
            result = _send_batch(batch_df, crm, list_id)
            totals.update(
                result.metrics,
                calls=_write_receipts_and_calls(
                    output, result.rows, run_id, first_call_id + totals["calls"]
                ),
            )
            output.report("crm_delivery", run_id=run_id, owed=pending.count, **totals)
            output.commit()
    return output.read("crm_receipts").drop("saved_digest")


def _get_unsent_contacts(
    outbox_df: DataFrame, receipts_df: DataFrame, list_id: str | None
) -> DataFrame:
    """Return outbox rows that still need an upsert or a list add, enriched with state from earlier receipts."""
    digest = F.md5("properties")
    state_cols = {
        "digest": digest,
        "crm_id": F.coalesce("crm_id", F.col("contact_id").cast("string")),
        "enrolled_in": F.when(F.col("needs_list"), F.col("enrolled_in")).otherwise(
            list_id or F.col("enrolled_in")
        ),
        "needs_save": F.col("needs_save") & ~digest.eqNullSafe(F.col("saved_digest")),
        "needs_list": F.col("needs_list") & ~F.col("enrolled_in").eqNullSafe(list_id),
    }
    return (
        outbox_df.join(receipts_df, "email", "left")
        .withColumns(state_cols)
        .where("needs_save OR needs_list")
    )


def _assign_buckets(pending_df: DataFrame) -> DataFrame:
    """Hash emails into buckets and sort by bucket, so each batch's range scan can skip other batches' data pages."""
    return pending_df.withColumn(
        "lot", F.pmod(F.xxhash64("email"), NUM_BUCKETS)
    ).sortWithinPartitions("lot")


def _iter_batches(pending: Written, contacts_per_wave: int) -> Iterator[DataFrame]:
    num_batches = ceil(pending.count / contacts_per_wave)
    for i in range(num_batches):
        yield pending.rows.where(
            F.col("lot").between(
                i * NUM_BUCKETS // num_batches, (i + 1) * NUM_BUCKETS // num_batches - 1
            )
        )


def _send_batch(batch_df: DataFrame, crm: Service, list_id: str | None) -> Written:
    """Send a batch and materialize its receipts, so downstream actions do not repeat the API calls."""
    receipts_df = batch_df.repartition(crm.connections, "email").mapInArrow(
        partial(deliver_batches, crm, list_id),
        from_arrow_schema(RECEIPT_WITH_CALLS_SCHEMA),
    )
    return stage_with_metrics(
        receipts_df,
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES},
    )


def _write_receipts_and_calls(
    output: OutputFolder, receipts_df: DataFrame, run_id: int, first_call_id: int
) -> int:
    """Upsert a batch's receipts, append its calls to the call log and return the number of calls logged."""
    calls_df = receipts_df.select("email", F.posexplode("calls").alias("turn", "call"))
    calls_df = calls_df.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "email", "turn", "call.*"
    )
    numbered_df = number_rows(
        calls_df, ["called_at", "email", "turn"], "call_id", first_call_id
    )
    append_result, _ = run_concurrently(
        output.spark,
        lambda: output.append(
            "crm_calls", numbered_df.select(*output.read("crm_calls").columns)
        ),
        lambda: output.upsert("crm_receipts", receipts_df.drop("calls"), ["email"]),
    )
    return append_result.count
