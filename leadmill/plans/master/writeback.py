"""Write manual spreadsheet edits back to the master table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import run_concurrently
from leadmill.fields import LEAD_KEY, PERSON_FIELDS
from leadmill.functions.text import null_to_empty
from leadmill.functions.times import format_import_timestamp
from leadmill.operators.ordering import number_rows
from leadmill.operators.picking import last_filled
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.master.append import MASTER_COLUMNS, next_lead_id
from leadmill.plans.master.audit import find_drifted_records
from leadmill.settings import DEFAULT_RUN_TIME
from leadmill.sources.sheets import SHEET_ROW_KEY
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import stage

ORIGIN_FIELDS = ("source_type", "source_file")


def sheet_edits_writeback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert edited and added spreadsheet rows into the `master_leads` working copy and return the changed keys.

    The last edit to each field wins, and a key is marked `disputed` if any field has conflicting edits. Empty cells
    never overwrite existing values. All edits are logged to `sheet_edits`; added rows with neither a date nor a
    resource go to `unplaced_records` instead. Refresh the sheets before the next run, or their stale values will be
    treated as edits.
    """
    grid = read_table(spark, input_dir, "sheet_rows")
    with OutputFolder(spark, output_dir) as output:
        master = get_or_create_working_copy(output, input_dir, "master_leads")
        drifted = stage(find_drifted_records(grid, master, *ORIGIN_FIELDS))
        is_rejected = F.expr("lead_id IS NULL AND date = '' AND resource = ''")
        edits = drifted.filter(~is_rejected).withColumns(
            {name: _edited_value(name) for name in PERSON_FIELDS}
        )
        changes, edit_log, rejected, start_id = run_concurrently(
            spark,
            lambda: stage(_changes_per_key(edits)),
            lambda: output.replace("sheet_edits", _build_edit_log(edits)),
            lambda: output.replace(
                "unplaced_records",
                drifted.filter(is_rejected).drop("lead_id", "lead", "fields"),
            ),
            lambda: next_lead_id(output),
        )
        merged = output.replace(
            "master_leads", _upsert_master(master, changes, start_id, run_time)
        )
        output.report(
            "writeback",
            edits=edit_log.count,
            unplaced=rejected.count,
            total=merged.count,
        )
    return select_with_aliases(
        changes,
        *LEAD_KEY,
        F.when(F.isnull("lead_id"), "inserted").otherwise("updated").alias("action"),
        "lead_id",
        "records",
        **{
            name: null_to_empty(F.coalesce(name, f"lead.{name}"))
            for name in PERSON_FIELDS
        },
        disputed=F.col("disputed"),
    )


def _edited_value(field: str) -> Column:
    return F.expr(f"nullif(nullif({field}, ''), lead.{field})")


def _build_edit_log(edits: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', nvl(lead.{name}, ''), {name}" for name in PERSON_FIELDS
    )
    unpivot_expr = (
        f"stack({len(PERSON_FIELDS)}, {stack_args}) AS (field, old_value, new_value)"
    )
    return edits.selectExpr(*SHEET_ROW_KEY, *LEAD_KEY, "lead_id", unpivot_expr).dropna(
        subset="new_value"
    )


def _changes_per_key(edits: DataFrame) -> DataFrame:
    """Return one row per key with the last edit to each field, or null for unedited fields."""
    conflict_checks = [F.min(name) != F.max(name) for name in PERSON_FIELDS]
    return (
        edits.withColumn("sheet_order", F.struct(*SHEET_ROW_KEY))
        .groupBy(F.struct(*LEAD_KEY, "lead_id", "lead").alias("key"))
        .agg(
            F.count("*").alias("records"),
            F.greatest(F.lit(False), *conflict_checks).alias("disputed"),
            *[
                last_filled(name, "sheet_order").alias(name)
                for name in (*PERSON_FIELDS, *ORIGIN_FIELDS)
            ],
        )
        .select("key.*", "records", "disputed", *PERSON_FIELDS, *ORIGIN_FIELDS)
    )


def _upsert_master(
    master: DataFrame, changes: DataFrame, start_id: int, run_time: datetime
) -> DataFrame:
    updates = changes.dropna(subset="lead_id").select(
        "lead_id", F.struct(*PERSON_FIELDS).alias("edit")
    )
    updated = master.join(updates, "lead_id", "left").withColumns(
        {name: F.coalesce(f"edit.{name}", name) for name in PERSON_FIELDS}
    )
    inserts = number_rows(
        changes.filter("lead_id IS NULL").fillna(""), LEAD_KEY, "lead_id", start_id
    )
    timestamped_inserts = inserts.withColumn(
        "imported_at", format_import_timestamp(run_time)
    )
    return updated.select(*MASTER_COLUMNS).union(
        timestamped_inserts.select(*MASTER_COLUMNS)
    )
