"""Tests for the output written by the master table jobs."""

from pathlib import Path

import pytest

from leadmill.fields import LEAD_FIELDS, LEAD_KEY, SOURCED_FIELDS
from leadmill.plans.master.append import master_append_new, master_daily_backfill
from leadmill.plans.master.consolidate import consolidate_master
from leadmill.plans.master.dedup import lead_dedup_exact
from leadmill.plans.master.publish import publish_master_sheet
from leadmill.plans.master.takeover import UnreadableMasterError, import_master_csv
from leadmill.storage.output_folder import OutputFolder
from tests.support.files import csv_file
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    read_csv_parts,
    read_rows,
    to_tuples,
    write_tables,
)


def write_single_export(folder: Path, *emails: str, **tables: list[dict]) -> str:
    content = csv_file([["email", "phone"], *[[email, "+0044"] for email in emails]])
    return write_tables(
        folder,
        export_files=[
            {"file_id": 1, "account_id": 1, "file_name": "a.csv", "content": content}
        ],
        **tables,
    )


def test_master_is_not_written_when_exports_have_no_valid_leads(spark, tmp_path, out):
    duplicates = [{"lead_id": lead_id, "email": "ann@a.example"} for lead_id in (1, 2)]
    consolidate_master(
        spark, write_single_export(tmp_path, " ", "N/A", master_leads=duplicates), out
    )
    assert not list(Path(out).glob("master_*"))
    output = OutputFolder(spark, out)
    assert (
        output.reports["consolidation"]["total"]
        == output.read("master_leads").count()
        == 2
    )
    assert_same_rows(
        output.read("rejected_rows").select("row_no", "reason"),
        [(1, "blank_email"), (2, "missing_mark")],
    )
    assert to_tuples(output.read("leads_per_source_type")) == [("", 1)]


def test_interrupted_consolidation_preserves_previous_master(
    spark, tmp_path, out, stopped
):
    previous_rows = to_tuples(
        consolidate_master(
            spark, write_single_export(tmp_path / "monday", "ann@a.example"), out
        )
    )
    with stopped():
        consolidate_master(
            spark, write_single_export(tmp_path / "tuesday", "bo@a.example"), out
        )
    output = OutputFolder(spark, out)
    assert (
        to_tuples(output.read("master_csv").fillna(""))
        == to_tuples(output.read("master_leads").drop("lead_id"))
        == previous_rows
    )


def test_master_without_duplicates_is_appended_to_without_rewrite(
    spark, awkward, tmp_path, out
):
    initial_count = consolidate_master(spark, awkward, out).count()
    initial_locations = OutputFolder(spark, out).locations("master_leads")
    assert (
        consolidate_master(
            spark, write_single_export(tmp_path, "new@a.example"), out
        ).count()
        == initial_count + 1
    )
    assert OutputFolder(spark, out).locations("master_leads")[:-1] == initial_locations


def test_incremental_appends_insert_each_new_key_once(
    spark, awkward, tmp_path, out, stopped
):
    export_rows = read_rows(awkward, "export_rows")
    existing_leads = read_rows(awkward, "master_leads")
    master_append_new(
        spark,
        write_tables(
            tmp_path, export_rows=export_rows[::2], master_leads=existing_leads
        ),
        out,
    )
    with stopped():
        master_append_new(spark, awkward, out)
    master_append_new(spark, awkward, out)
    assert master_append_new(spark, awkward, out).isEmpty()

    master = sorted(
        to_dicts(OutputFolder(spark, out).read("master_leads")),
        key=lambda lead: lead["lead_id"],
    )
    assert len({lead["lead_id"] for lead in master}) == len(master)
    assert master[: len(existing_leads)] == sorted(
        existing_leads, key=lambda lead: lead["lead_id"]
    )
    appended_keys = [
        tuple(lead[name] for name in LEAD_KEY) for lead in master[len(existing_leads) :]
    ]
    assert_same_rows(appended_keys, master_append_new(spark, awkward).select(*LEAD_KEY))


def test_resumed_backfill_writes_deduplicated_leads_with_fetch_times(
    spark, awkward, out, stopped
):
    with stopped():
        master_daily_backfill(spark, awkward, out)
    master_daily_backfill(spark, awkward, out)
    fetch_times = {
        (row["export_id"], row["row_no"]): row["fetched_at"]
        for row in read_rows(awkward, "export_rows")
    }
    deduplicated_leads = sorted(
        (fetch_times[lead[-3:-1]], lead[-3:-1], lead[: len(SOURCED_FIELDS)])
        for lead in to_tuples(lead_dedup_exact(spark, awkward))
    )
    expected = [
        (lead_id, *fields, f"{fetched_at:%Y-%m-%d %H:%M:%S}")
        for lead_id, (fetched_at, _, fields) in enumerate(deduplicated_leads, 1)
    ]
    assert_same_rows(OutputFolder(spark, out).read("master_leads"), expected)


@pytest.mark.usefixtures("low_limits")
def test_sheet_is_written_in_row_order_and_fully_overwritten(
    spark, awkward, tmp_path, out
):
    grid = sorted(to_tuples(publish_master_sheet(spark, awkward, out)))
    parts = read_csv_parts(*OutputFolder(spark, out).locations("sheet_export"))
    assert len(parts) > 2
    assert sum(parts, []) == [list(row[1:]) for row in grid]

    publish_master_sheet(spark, write_tables(tmp_path), out)
    assert sum(
        read_csv_parts(*OutputFolder(spark, out).locations("sheet_export")), []
    ) == [list(LEAD_FIELDS)]


def test_import_master_csv_preserves_values_and_row_order(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [
        [lead[field] or "" for field in LEAD_FIELDS]
        for lead in read_rows(awkward, "master_leads")
    ]
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        (tmp_path / name).write_bytes(csv_file([LEAD_FIELDS, *rows], line_ending))
        assert_same_rows(
            import_master_csv(spark, str(tmp_path / name)),
            [(n, *row) for n, row in enumerate(rows, 1)],
        )


def test_import_master_csv_rejects_header_mismatch(spark, tmp_path, out):
    (tmp_path / "other.csv").write_bytes(csv_file([LEAD_FIELDS[::-1], LEAD_FIELDS]))
    with pytest.raises(UnreadableMasterError, match="other_header"):
        import_master_csv(spark, str(tmp_path / "other.csv"), out)
    assert not OutputFolder(spark, out).tables
