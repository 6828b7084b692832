"""Tests for the outputs of the CRM jobs."""

from pathlib import Path

import pytest

from leadmill.plans.crm.call_log import crm_retry_queue, list_add_requests
from leadmill.plans.crm.lists import (
    filter_active_contacts,
    active_list_refresh,
    static_list_enrol,
)
from leadmill.plans.crm.master_sync import crm_upsert_plan, sync_master_to_crm
from leadmill.plans.crm.profiles import crm_duplicate_contacts, crm_import_file
from leadmill.plans.crm.sheet_sync import sheet_sync_report, sync_sheet_to_crm
from leadmill.settings import MissingSettingError
from leadmill.sources.tables import MissingTableError, read_table
from leadmill.storage.output_folder import OutputFolder
from tests.plain.leads import clean
from tests.support.tables import (
    assert_same_rows,
    read_csv_parts,
    read_rows,
    to_tuples,
    write_tables,
)


@pytest.mark.parametrize("sync", [sync_master_to_crm, sync_sheet_to_crm])
def test_sync_rerun_creates_no_duplicate_contacts(spark, awkward, out, stopped, sync):
    with stopped():
        sync(spark, awkward, out)
    created_count = sync(spark, awkward, out).filter("action = 'created'").count()
    contacts = to_tuples(read_table(spark, out, "crm_contacts"))
    assert (
        len({contact[0] for contact in contacts})
        == len(contacts)
        == len(read_rows(awkward, "crm_contacts")) + created_count
    )
    assert (
        created_count
        and sync(spark, awkward, out).filter("action = 'created'").isEmpty()
    )
    assert_same_rows(read_table(spark, out, "crm_contacts"), contacts)


def test_sync_without_list_id_skips_enrolment(spark, awkward, out):
    sync_master_to_crm(spark, awkward, out, list_id=None)
    assert_same_rows(
        read_table(spark, out, "list_members"),
        read_table(spark, awkward, "list_members"),
    )


@pytest.mark.parametrize(
    ("newest_wins", "kept"), [(False, ("undated", "old")), (True, ("new", "old"))]
)
def test_newest_wins_controls_precedence_of_non_blank_values(
    spark, tmp_path, newest_wins, kept
):
    lead_values = [
        ("2024-01-01", "old", "old"),
        ("11/20/2025", "new", " "),
        ("soon", "undated", None),
    ]
    leads = [
        {
            "lead_id": lead_id,
            "email": "ann@a.example",
            "date": date,
            "company": company,
            "city": city,
        }
        for lead_id, (date, company, city) in enumerate(lead_values)
    ]
    synced_df = sync_master_to_crm(
        spark, write_tables(tmp_path, master_leads=leads), newest_wins=newest_wins
    )
    assert to_tuples(synced_df.select("company", "city")) == [kept]


def test_sheet_sync_matches_previews(spark, awkward, out):
    sync_sheet_to_crm(spark, awkward, out)
    output = OutputFolder(spark, out)
    report = output.reports["sheet_sync"]
    preview_df = sheet_sync_report(spark, awkward).selectExpr(
        "sum(errors)", "sum(created)", "sum(created + updated)"
    )
    assert to_tuples(preview_df) == [
        (report["errors"], report["created"], report["successes"])
    ]
    assert (
        report["status"] == "success"
        and output.read("sheet_errors").count() == report["errors"] > 0
    )
    assert_same_rows(
        filter_active_contacts(output.read("crm_contacts")).select("email"),
        active_list_refresh(spark, awkward).select("email"),
    )


def test_sheet_sync_writes_nothing_without_settings_tables_or_emails(
    spark, awkward, tmp_path, out
):
    with pytest.raises(MissingSettingError, match="run_time"):
        sync_sheet_to_crm(spark, awkward, out, run_time=None)
    with pytest.raises(MissingTableError):
        sync_sheet_to_crm(spark, str(tmp_path), out)
    sheet_rows = [
        {"sheet_id": 1, "row_no": n, "cells": cells}
        for n, cells in enumerate([["email", "name"], ["", "Ann"]], 1)
    ]
    assert sync_sheet_to_crm(
        spark, write_tables(tmp_path, sheet_rows=sheet_rows), out
    ).isEmpty()
    assert not Path(out).exists()


def test_enrolment_is_idempotent_and_preserves_other_lists(spark, awkward, out):
    first_run_df = static_list_enrol(spark, awkward, out)
    assert (
        OutputFolder(spark, out).reports["list_enrolment"]["added"]
        == first_run_df.filter("membership = 'added'").count()
        > 0
    )
    static_list_enrol(spark, awkward, out)
    assert OutputFolder(spark, out).reports["list_enrolment"]["added"] == 0
    other_lists_df = read_table(spark, awkward, "list_members").filter(
        "list_id <> '101'"
    )
    assert_same_rows(
        read_table(spark, out, "list_members"),
        other_lists_df.union(
            first_run_df.selectExpr("'101'", "contact_id", "added_at")
        ),
    )


def test_upsert_plan_is_written_with_action_counts(spark, awkward, out):
    crm_upsert_plan(spark, awkward, out)
    output = OutputFolder(spark, out)
    assert output.reports["upsert_plan"] == dict(
        to_tuples(output.read("upsert_plan").groupBy("action").count())
    )


def test_import_file_matches_returned_rows(spark, awkward, data_dir, out):
    crm_import_file(spark, str(data_dir / "sf0.001"), out)
    result_df = crm_import_file(spark, awkward, out)
    parts = read_csv_parts(*OutputFolder(spark, out).locations("crm_import"))
    assert all(
        part[0] == ["First Name", "Last Name", "Email Address", "Mobile phone number"]
        for part in parts
    )
    assert_same_rows([tuple(row) for part in parts for row in part[1:]], result_df)


def test_duplicate_contacts_merge_into_lowest_id_per_email(spark, awkward, out):
    crm_duplicate_contacts(spark, awkward, out)
    email_keys = {
        contact["contact_id"]: clean(contact["email"]).lower()
        for contact in read_rows(awkward, "crm_contacts")
    }
    min_ids = {
        key: min(other_id for other_id in email_keys if email_keys[other_id] == key)
        for key in email_keys.values()
    }
    expected = [
        (contact_id, min_ids[key])
        for contact_id, key in email_keys.items()
        if key and min_ids[key] != contact_id
    ]
    assert_same_rows(OutputFolder(spark, out).read("contact_merges"), expected)


def test_failures_are_split_into_retry_queue_and_rejects(spark, awkward, out):
    failures = to_tuples(crm_retry_queue(spark, awkward, out))
    output = OutputFolder(spark, out)
    assert_same_rows(output.read("retry_queue"), [row for row in failures if row[-1]])
    assert_same_rows(
        output.read("rejected_contacts"), [row for row in failures if not row[-1]]
    )


def test_list_requests_are_split_by_id_validity(spark, awkward, out):
    pending_requests = to_tuples(list_add_requests(spark, awkward, out))
    output = OutputFolder(spark, out)
    assert_same_rows(
        output.read("list_requests"),
        [(*row, "101") for row in pending_requests if row[-1]],
    )
    assert_same_rows(
        output.read("unusable_ids"),
        [row[:-2] for row in pending_requests if not row[-1]],
    )
