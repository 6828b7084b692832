"""Test jobs on handwritten rows against manually derived expected results. All personal data is fictional."""

import json
from datetime import datetime

from leadmill.plans.crm.sheet_sync import sheet_delivery_outbox
from leadmill.plans.exports.files import workbook_lead_dates
from leadmill.plans.master.writeback import sheet_edits_writeback
from leadmill.plans.portal.sign_ins import visit_signin_outcome
from leadmill.storage.output_folder import OutputFolder
from tests.support.files import workbook_from_xml
from tests.support.tables import assert_same_rows, to_dicts, write_tables


def create_sheet_rows(*rows: list[str]) -> list[dict]:
    return [
        {"sheet_id": 1, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, 1)
    ]


def test_sheet_outbox_has_one_request_per_email(spark, tmp_path, out):
    new_contact_rows = [
        ["new@a.example", "Bern"],
        [" new@a.example", "Zug"],
        ["new@a.example", ""],
    ]
    input_dir = write_tables(
        tmp_path,
        sheet_rows=create_sheet_rows(
            ["Email", "City"],
            *new_contact_rows,
            [" ", "x"],
            ["", "y"],
            ["old@a.example"],
        ),
        crm_contacts=[{"contact_id": 1, "email": "old@a.example", "city": "Oslo"}],
    )
    outbox_df = sheet_delivery_outbox(spark, input_dir, out)
    assert_same_rows(
        outbox_df.select("action", "contact_id", "records", "city"),
        [("create", None, 3, "Zug"), ("update", 1, 1, None)],
    )
    (update_row,) = to_dicts(outbox_df.filter("action = 'update'"))
    sync_properties = {
        "google_sheet_sync": "true",
        "google_sheet_sync_date": "2026-01-01T09:00:00",
    }
    assert json.loads(update_row["payload"]) == {
        "properties": {"email": "old@a.example", **sync_properties}
    }
    output = OutputFolder(spark, out)
    assert output.reports == {"sheet_outbox": {"creates": 1, "updates": 1, "errors": 1}}
    assert set(output.tables) == {"sheet_outbox", "sheet_errors"}


def test_writeback_updates_only_edited_master_fields(spark, tmp_path, out):
    lead = {"email": "ann@a.example", "resource": "P1", "name": " Ann ", "city": "Bern"}
    rows = create_sheet_rows(
        ["email", "resource", "name", "city", "source_type"],
        *[["ann@a.example", "P1", "Ann", city] for city in ("Oslo", "Zug", "Bern", "")],
        ["bo@a.example", "P2", "Bo", "", "Other"],
        ["bo@a.example", "P2"],
        ["cy@a.example", "", "Cy"],
    )
    input_dir = write_tables(
        tmp_path,
        sheet_rows=rows,
        master_leads=[lead | {"lead_id": 4}, lead | {"lead_id": 9}],
    )
    changes_df = sheet_edits_writeback(spark, input_dir, out).select(
        "action", "records", "name", "city", "disputed"
    )
    assert_same_rows(
        changes_df,
        [("updated", 2, "Ann", "Zug", True), ("inserted", 2, "Bo", "", False)],
    )

    output = OutputFolder(spark, out)
    inserted_row = (10, "Bo", "", "Other", "2026-01-01 09:00:00")
    assert_same_rows(
        output.read("master_leads").select(
            "lead_id", "name", "city", "source_type", "imported_at"
        ),
        [
            (4, " Ann ", "Zug", None, None),
            (9, " Ann ", "Bern", None, None),
            inserted_row,
        ],
    )
    assert_same_rows(
        output.read("sheet_edits").select("row_no", "field", "old_value", "new_value"),
        [
            (2, "city", "Bern", "Oslo"),
            (3, "city", "Bern", "Zug"),
            (6, "name", "", "Bo"),
        ],
    )
    assert_same_rows(
        output.read("unplaced_records").select("email"), [("cy@a.example",)]
    )


def test_lead_dates_use_cell_format_and_workbook_epoch(spark, tmp_path, out):
    def text_cell(value: str) -> str:
        return f'<c t="inlineStr" s="2"><is><t>{value}</t></is></c>'

    date_cells = [f'<c s="{style}"><v>1.5</v></c>' for style in range(4)] + [
        text_cell("2025-03-09"),
        "",
    ]
    rows = [
        text_cell("email") + text_cell("Downloaded On"),
        *[text_cell("ann@a.example") + cell for cell in date_cells],
        text_cell("N/A"),
    ]
    xml = "".join(f"<row>{row}</row>" for row in rows)
    contents = [workbook_from_xml(xml), workbook_from_xml(xml, from_1904=True), b"junk"]
    files = [
        {"file_id": index, "file_name": "a.xlsx", "content": content}
        for index, content in enumerate(contents)
    ]
    expected = [
        (file_id, row_no, *date_fields)
        for file_id, timestamp in enumerate([None, datetime(1904, 1, 2, 12)])
        for row_no, date_fields in enumerate(
            [
                ("plain", None),
                ("builtin", timestamp),
                ("custom", timestamp),
                ("plain", None),
            ]
            + [("plain", datetime(2025, 3, 9)), ("plain", None)],
            1,
        )
    ]
    lead_dates_df = workbook_lead_dates(
        spark, write_tables(tmp_path, export_files=files), out
    )
    assert_same_rows(lead_dates_df.drop("email"), expected)
    assert_same_rows(
        OutputFolder(spark, out).read("unreadable_files").select("file_id"), [(2,)]
    )


def test_classifies_signin_outcome_per_visit(spark, tmp_path):
    visits = [
        (
            "signed_in",
            1,
            [("panel", 403), ("panel", 200), ("panel", 200), ("panel", 500)],
        ),
        ("refused", 12, [("signin", 302), ("panel", None), ("panel", 401)]),
        ("no_answer", 22, [("signin", 200), ("panel", 403), ("panel", None)]),
        ("no_answer", None, [("signin", 200), ("signin", 503)]),
        ("signin_unavailable", 41, [("signin", None), ("panel", 403)]),
        ("signin_unavailable", None, [("leads", 200)]),
    ]
    pages = [
        {
            "page_id": 10 * visit_id + page_index,
            "visit_id": visit_id,
            "page_kind": kind,
            "http_status": status,
        }
        for visit_id, (*_, page_loads) in enumerate(visits)
        for page_index, (kind, status) in enumerate(page_loads)
    ]
    outcomes_df = visit_signin_outcome(spark, write_tables(tmp_path, panel_pages=pages))
    expected = [
        (visit_id, *outcome_fields)
        for visit_id, (*outcome_fields, _) in enumerate(visits)
    ]
    assert_same_rows(
        outcomes_df.select("visit_id", "outcome", "panel_page_id"), expected
    )
