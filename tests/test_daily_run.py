"""Tests for the daily run: outputs, reruns, recovery from interruption and disabled steps."""

from pathlib import Path

import pytest

from leadmill.fields import CONTACT_PROPERTIES, LEAD_FIELDS
from leadmill.operators import ordering
from leadmill.operators.ids import next_id
from leadmill.plans import daily_run
from leadmill.plans.crm import contacts
from leadmill.plans.crm.master_sync import sync_leads, sync_master_to_crm
from leadmill.plans.daily_run import daily_lead_run
from leadmill.storage.named_files import sanitize_file_name
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import pin
from tests.plain.files import read_files_by_extension
from tests.plain.leads import clean, sort_master
from tests.support.files import csv_file, workbook
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    read_csv_parts,
    read_rows,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def finished(spark, awkward, tmp_path_factory) -> OutputFolder:
    output_dir = str(tmp_path_factory.mktemp("daily"))
    daily_lead_run(spark, awkward, output_dir)
    return OutputFolder(spark, output_dir)


def test_converts_workbooks_and_quarantines_corrupt_files(awkward, finished):
    workbooks = read_files_by_extension(awkward, ".xlsx")
    expected_files = {
        (str(file["account_id"]), sanitize_file_name(file["file_name"][:-4] + "csv"))
        for file in workbooks
        if file["grid"]
    }
    assert {
        path.parts[-2:]
        for path in Path(finished.path.removeprefix("file:")).glob("downloads/*/*")
    } == expected_files
    assert_same_rows(
        finished.read("failed_workbooks").select("file_id"),
        [(file["file_id"],) for file in workbooks if not file["grid"]],
    )
    for table in ("failed_workbooks", "unreadable_files", "rejected_rows"):
        reasons = [row["reason"] for row in to_dicts(finished.read(table))]
        assert reasons and all(reasons)


def test_master_and_sheet_are_written_newest_first(finished):
    master = to_dicts(finished.read("master_leads"))
    assert len({lead["lead_id"] for lead in master}) == len(master)
    expected_rows = [
        [lead[field] for field in LEAD_FIELDS] for lead in sort_master(master)
    ]
    assert sum(read_csv_parts(*finished.locations("sheet_export")), []) == [
        list(LEAD_FIELDS),
        *expected_rows,
    ]
    parts = read_csv_parts(*finished.locations("master_csv"))
    assert all(part[0] == list(LEAD_FIELDS) for part in parts)
    assert [row for part in parts for row in part[1:]] == expected_rows


def test_contacts_are_upserted_with_unused_ids_and_enrolled_once(awkward, finished):
    before = {
        contact["contact_id"]: contact for contact in read_rows(awkward, "crm_contacts")
    }
    after = {
        contact["contact_id"]: contact
        for contact in to_dicts(finished.read("crm_contacts"))
    }
    members_before = read_rows(awkward, "list_members")
    members = to_dicts(finished.read("list_members"))
    created = {
        after[new_id]["email"]: new_id for new_id in after.keys() - before.keys()
    }
    synced = {
        created.get(row["email"], row["contact_id"]): row
        for row in to_dicts(finished.read("synced_contacts"))
    }

    assert (
        finished.read("crm_contacts").count()
        == len(before) + len(created)
        == len(before | synced)
    )
    assert not set(created.values()) & {
        member["contact_id"] for member in members_before
    }
    assert all(
        after[contact_id] == contact
        for contact_id, contact in before.items()
        if contact_id not in synced
    )
    assert all(
        after[contact_id][name] == row[name]
        for contact_id, row in synced.items()
        for name in CONTACT_PROPERTIES
    )
    assert all(member in members for member in members_before)
    expected = {
        (member["list_id"], member["contact_id"]) for member in members_before
    } | {("101", n) for n in synced}
    assert sorted(
        (member["list_id"], member["contact_id"]) for member in members
    ) == sorted(expected)


def test_report_counts_match_output_tables(awkward, finished):
    def count_added_rows(table: str) -> int:
        return finished.read(table).count() - len(read_rows(awkward, table))

    reports = finished.reports
    assert set(reports) == {
        "conversion",
        "consolidation",
        "sheet",
        "crm_sync",
        "list_enrolment",
    }
    assert reports["consolidation"]["new_leads_added"] == count_added_rows(
        "master_leads"
    )
    assert (
        reports["consolidation"]["total"]
        == reports["sheet"]["leads"]
        == finished.read("master_leads").count()
    )
    assert (
        sum(count for _, count in to_tuples(finished.read("leads_per_source_type")))
        == reports["sheet"]["leads"]
    )
    assert reports["crm_sync"]["created"] == count_added_rows("crm_contacts") > 0
    blank_email_count = sum(
        not clean(lead["email"]) for lead in to_dicts(finished.read("master_leads"))
    )
    assert (
        reports["crm_sync"]["skipped"]
        == blank_email_count
        > reports["crm_sync"]["errors"]
        == 0
    )
    assert reports["crm_sync"]["list_additions"] == count_added_rows("list_members") > 0


def test_restart_produces_same_outputs_and_rerun_is_idempotent(
    spark, awkward, finished, out, stopped
):
    with stopped():
        daily_lead_run(spark, awkward, out)
    assert not OutputFolder(spark, out).tables
    daily_lead_run(spark, awkward, out)
    restarted = OutputFolder(spark, out)
    assert restarted.reports == finished.reports
    for table in (
        "master_leads",
        "sheet_export",
        "synced_contacts",
        "crm_contacts",
        "list_members",
    ):
        assert_same_rows(restarted.read(table), finished.read(table))

    rerun_df = daily_lead_run(spark, awkward, out)
    assert to_tuples(rerun_df.select("action", "new_leads").distinct()) == [
        ("updated", 0)
    ]
    for table in ("master_leads", "crm_contacts", "list_members"):
        assert_same_rows(OutputFolder(spark, out).read(table), finished.read(table))


def test_initial_load_from_download_folder_with_sheet_and_crm_disabled(
    spark, tmp_path, out
):
    header = ["User Email", "Downloaded On", "Part Number"]
    lead_rows = [["ann@a.example", "Nov 15", "007"]] * 2 + [
        ["ann@a.example", "Nov 20", "007"],
        ["ann@a.example", "Nov 15", ""],
    ]
    download_dir = tmp_path / "in" / "downloads" / "12"
    download_dir.mkdir(parents=True)
    (download_dir / "Datasheet (ü).xlsx").write_bytes(workbook([header, *lead_rows]))
    (download_dir / "Datasheet (ü).csv").write_bytes(
        csv_file([header, ["outdated@a.example"]])
    )

    result_df = daily_lead_run(
        spark, str(tmp_path / "in"), out, publish_sheet=False, sync_crm=False
    )
    assert to_tuples(result_df.select("email", "action", "leads", "new_leads")) == [
        ("ann@a.example", "skipped", 3, 3)
    ]
    output = OutputFolder(spark, out)
    assert not {"sheet_export", "crm_contacts", "list_members"} & set(output.tables)
    master_df = output.read("master_leads").select(
        "lead_id", "email", "date", "resource", "source_file"
    )
    assert_same_rows(
        master_df,
        [
            (lead_id, *lead, "Datasheet (ü).csv")
            for lead_id, lead in enumerate(lead_rows[1:], 1)
        ],
    )
    assert Path(out, "downloads", "12", "Datasheet (ü).csv").exists()


def test_intermediate_results_are_computed_once(spark, awkward, monkeypatch):
    sort_plans, was_cached, had_max_id = [], [], []

    def spy_pin(df):
        sort_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return pin(df)

    def spy_sync_leads(output, input_dir, master_df, *args):
        was_cached.append(
            master_df._jdf.queryExecution()
            .withCachedData()
            .cacheBuilder()
            .isCachedColumnBuffersLoaded()
        )
        return sync_leads(output, input_dir, master_df, *args)

    def spy_next_id(*args, highest=None):
        had_max_id.append(highest is not None)
        return next_id(*args, highest=highest)

    monkeypatch.setattr(ordering, "pin", spy_pin)
    monkeypatch.setattr(daily_run, "sync_leads", spy_sync_leads)
    monkeypatch.setattr(contacts, "next_id", spy_next_id)
    daily_lead_run(spark, awkward)
    assert ["Join" in plan or "FileScan" in plan for plan in sort_plans] == [
        False,
        False,
    ]
    assert was_cached == had_max_id == [True]


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize(
    ("stored", "listed", "new_id"),
    [
        ([(1, "ann@a.example"), (1, "ann@a.example"), (7, None)], [None], 8),
        ([(1, "ann@a.example")], [9], 10),
        ([(4, ""), (5, None)], [], 6),
        ([], [], 1),
    ],
)
def test_new_ids_do_not_collide_with_unmatched_contacts(
    spark, tmp_path, out, stored, listed, new_id
):
    # The email addresses are made up for the test.
    input_dir = write_tables(
        tmp_path,
        master_leads=[
            {"lead_id": n, "email": email}
            for n, email in enumerate(("ann@a.example", "bo@b.example", None))
        ],
        crm_contacts=[
            {"contact_id": contact_id, "email": email} for contact_id, email in stored
        ],
        list_members=[
            {"list_id": "other", "contact_id": contact_id} for contact_id in listed
        ],
    )
    sync_master_to_crm(spark, input_dir, out)
    ids_after = {
        contact["contact_id"]
        for contact in to_dicts(OutputFolder(spark, out).read("crm_contacts"))
    }
    assert min(ids_after - dict(stored).keys()) == new_id
