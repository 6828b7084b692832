"""Tests for the outputs of the export, download and portal visit jobs."""

import logging
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from leadmill.plans.exports.archive import raw_export_archive, read_archive
from leadmill.plans.exports.files import (
    csv_export_scan,
    download_retention,
    export_file_validation,
    workbook_scan,
    workbooks_to_csv,
)
from leadmill.plans.exports.rows import lead_rejects
from leadmill.plans.portal import downloads
from leadmill.plans.portal.downloads import keyed_download, scrape_and_download
from leadmill.plans.portal.visits import panel_export_walk
from leadmill.settings import DEFAULT_DOWNLOAD_PREFIX
from leadmill.storage.output_folder import OutputFolder
from tests.plain.files import read_files_by_extension
from tests.plain.grids import csv_grid
from tests.support.files import workbook
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    read_rows,
    to_tuples,
    write_tables,
)

NINE_AM = datetime(2025, 5, 6, 9)


@pytest.mark.parametrize(
    ("scan", "ending"), [(csv_export_scan, ".csv"), (workbook_scan, ".xlsx")]
)
def test_scans_list_unreadable_files(spark, awkward, out, scan, ending):
    scan(spark, awkward, out)
    unreadable_df = (
        OutputFolder(spark, out)
        .read("unreadable_files")
        .filter("reason <> ''")
        .select("file_id")
    )
    assert_same_rows(
        unreadable_df,
        [
            (file["file_id"],)
            for file in read_files_by_extension(awkward, ending)
            if file["grid"] is None
        ],
    )


def test_validation_quarantines_files_without_leads(spark, awkward, out):
    results = to_tuples(
        export_file_validation(spark, awkward, out).select("file_id", "verdict")
    )
    quarantined_df = (
        OutputFolder(spark, out).read("quarantined_files").select("file_id", "verdict")
    )
    assert_same_rows(
        quarantined_df, [row for row in results if row[1] not in ("ok", "ignored")]
    )


def test_rejected_rows_preserve_all_source_columns(spark, awkward, out):
    rejects_df = lead_rejects(spark, awkward, out)
    rejected_rows = to_dicts(
        OutputFolder(spark, out).read("rejected_rows").drop("reason")
    )
    source_rows = read_rows(awkward, "export_rows")
    assert len(rejected_rows) == rejects_df.count() and all(
        row in source_rows for row in rejected_rows
    )


def test_retention_lists_expired_files_without_deleting(spark, awkward, out):
    before = read_rows(awkward, "export_files")
    expired_df = download_retention(spark, awkward, out)
    output = OutputFolder(spark, out)
    assert (
        output.reports["retention"]["expired_files"]
        == output.read("expired_files").count()
        == expired_df.count()
    )
    assert read_rows(awkward, "export_files") == before


def test_conversion_rerun_overwrites_csv_with_latest_readable_workbook(
    spark, tmp_path, out
):
    def convert(subdir: str, *contents: bytes) -> list[list[str]]:
        files = [
            {
                "file_id": file_id,
                "account_id": 5,
                "file_name": "a.xlsx",
                "modified_at": NINE_AM,
                "content": content,
            }
            for file_id, content in enumerate(contents)
        ]
        workbooks_to_csv(
            spark, write_tables(tmp_path / subdir, export_files=files), out
        )
        (csv_path,) = Path(out, "downloads", "5").iterdir()
        return csv_grid(csv_path.read_bytes())

    assert convert("first", workbook([["phone"], ["+0044"], ["more"]])) == [
        ["phone"],
        ["+0044"],
        ["more"],
    ]
    assert convert("second", workbook([["older"]]), workbook([["newer"]]), b"junk") == [
        ["newer"]
    ]


def test_reload_overwrites_only_partitions_for_given_day(spark, awkward, out, stopped):
    def get_partition_dirs() -> set[Path]:
        return set(map(Path, OutputFolder(spark, out).locations("export_archive")))

    day = date(2025, 3, 9)
    counts = to_tuples(raw_export_archive(spark, awkward, out))
    dirs_before = get_partition_dirs()
    assert {path.parts[-2:] for path in dirs_before} == {
        (f"source_type={row[0]}", f"fetch_day={row[1]}") for row in counts
    }
    with stopped():
        raw_export_archive(spark, awkward, out, day=day)
    assert_same_rows(raw_export_archive(spark, awkward, out, day=day), counts)
    assert {path.name for path in dirs_before ^ get_partition_dirs()} == {
        "fetch_day=2025-03-09"
    }

    archived_rows = to_dicts(
        read_archive(OutputFolder(spark, out), day).drop("source_type", "fetch_day")
    )
    source_rows = [
        row
        for row in read_rows(awkward, "export_rows")
        if row["fetched_at"].date() == day
    ]
    assert sorted(map(repr, archived_rows)) == sorted(set(map(repr, source_rows)))


def test_reload_drops_renamed_and_deleted_exports(spark, tmp_path, out):
    def load(*file_names: str, **options) -> list[tuple]:
        rows = [
            {"export_id": 1, "row_no": 1, "file_name": name, "fetched_at": NINE_AM}
            for name in file_names
        ]
        input_dir = write_tables(tmp_path / "".join(file_names), export_rows=rows)
        return to_tuples(
            raw_export_archive(spark, input_dir, out, **options).select(
                "source_type", "data_rows"
            )
        )

    assert load("leads.csv") == [("Other", 1)]
    assert load("datasheet.csv") == [("Datasheet", 1)]
    assert load(day=NINE_AM.date()) == []


def test_archive_deduplicates_on_all_columns(spark, tmp_path, out):
    row = {
        "export_id": 1,
        "row_no": 1,
        "file_name": "leads.csv",
        "fetched_at": NINE_AM,
        "cells": ["a"],
    }
    variants = [
        row,
        {},
        row | {"account_id": 2},
        row | {"header": []},
        *[row | {name: None} for name in row],
    ]
    variants += [row | {"cells": cells} for cells in ([], [None], [""], ["a", None])]
    input_dir = write_tables(tmp_path, export_rows=variants * 3)
    raw_export_archive(spark, input_dir, out)
    archived_rows = to_dicts(
        read_archive(OutputFolder(spark, out)).drop("source_type", "fetch_day")
    )
    assert sorted(map(repr, archived_rows)) == sorted(
        map(repr, read_rows(input_dir, "export_rows")[: len(variants)])
    )


@pytest.mark.usefixtures("low_limits")
def test_archive_distributes_large_export_across_tasks(spark, tmp_path, out):
    rows = [
        {"export_id": 1, "row_no": n, "file_name": "leads.csv", "fetched_at": NINE_AM}
        for n in range(800)
    ]
    raw_export_archive(spark, write_tables(tmp_path, export_rows=rows * 2), out)
    archive_df = OutputFolder(spark, out).read("export_archive")
    rows_per_file = [
        count
        for _, count in to_tuples(archive_df.groupBy("_metadata.file_path").count())
    ]
    assert sum(rows_per_file) == len(rows) and max(rows_per_file) < len(rows) / 4


@pytest.mark.usefixtures("low_limits")
def test_corrupt_download_falls_back_to_shared_workbook_without_parsing_other_responses(
    spark, tmp_path, out, monkeypatch
):
    # The keys are made up for the test.
    bodies = {
        "GOOD": workbook([["email"]]),
        "BAD": b"<html>",
        "UNASKED": b"never parsed",
    }
    pages = [
        {
            "page_id": 2 * account_id + n,
            "account_id": account_id,
            "html": f'<a href="/leads?key={key}&type=t">',
        }
        | {"fetched_at": NINE_AM, "page_kind": "panel", "http_status": 200}
        for account_id in range(12)
        for n, key in enumerate(("GOOD", "BAD"))
    ]
    responses = [
        {
            "response_id": n,
            "url": DEFAULT_DOWNLOAD_PREFIX + key,
            "fetched_at": NINE_AM,
            "http_status": 200,
            "body": body,
        }
        for n, (key, body) in enumerate(bodies.items())
    ]
    parsed = []
    original_save = downloads.save_workbooks
    monkeypatch.setattr(
        downloads,
        "save_workbooks",
        lambda df, dest: parsed.extend(to_dicts(df)) or original_save(df, dest),
    )
    scrape_and_download(
        spark,
        write_tables(tmp_path, panel_pages=pages, download_responses=responses),
        out,
    )

    assert {file["response_id"] for file in parsed} == {0, 1} and max(
        len(file["targets"]) for file in parsed
    ) < 6
    saved_paths = [
        Path(out, "downloads", path)
        for *_, path in to_tuples(OutputFolder(spark, out).read("saved_files"))
    ]
    assert sorted(saved_paths) == sorted(Path(out).glob("downloads/*/*"))
    assert [path.read_bytes() for path in saved_paths if path.suffix == ".xlsx"] == [
        bodies["GOOD"]
    ] * 12


@pytest.mark.parametrize(
    ("job", "first_wins"), [(scrape_and_download, True), (keyed_download, False)]
)
def test_downloads_are_saved_with_dated_file_names_despite_failures(
    spark, tmp_path, out, job, first_wins
):
    # The keys are made up for the test.
    sheets = [
        [["email"], ["a@a.example"]],
        [["email"], ["a@a.example"], ["b@a.example"]],
    ]
    responses = [
        ("BAD", 200, b"<html>"),
        ("GOOD", 200, workbook(sheets[0])),
        ("GOOD", 200, workbook(sheets[1])),
        ("GOOD", 500, None),
    ]
    keys = {"papers": "BAD", "sheets": "GOOD"}
    html = "".join(
        f'<a href="/leads?key={key}&type={lead_type}"></a>'
        for lead_type, key in keys.items()
    )
    input_dir = write_tables(
        tmp_path,
        lead_keys=[
            {"account_id": 5, "lead_type": lead_type, "download_key": key}
            for lead_type, key in keys.items()
        ],
        panel_pages=[
            {
                "page_id": 1,
                "account_id": 5,
                "fetched_at": NINE_AM,
                "page_kind": "panel",
                "http_status": 200,
                "html": html,
            }
        ],
        download_responses=[
            {
                "response_id": response_id,
                "url": DEFAULT_DOWNLOAD_PREFIX + key,
                "fetched_at": NINE_AM,
                "http_status": status,
                "body": body,
            }
            for response_id, (key, status, body) in enumerate(responses)
        ],
    )
    csv_path = Path(out, "downloads", "5", "sheets_leads_2025-05-06.csv")
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("an earlier download of the same day")
    job(spark, input_dir, out)

    expected_index = 0 if first_wins else 1
    assert sorted(csv_path.parent.iterdir()) == [
        csv_path,
        csv_path.with_suffix(".xlsx"),
    ]
    assert csv_grid(csv_path.read_bytes()) == sheets[expected_index]
    assert (
        csv_path.with_suffix(".xlsx").read_bytes() == responses[expected_index + 1][2]
    )
    assert to_tuples(OutputFolder(spark, out).read("download_summary")) == [
        ("sheets", 1, expected_index + 1)
    ]


def test_download_without_configured_key_writes_nothing(spark, tmp_path, out, caplog):
    with caplog.at_level(logging.WARNING):
        assert keyed_download(
            spark,
            write_tables(tmp_path, lead_keys=[{"account_id": 1, "lead_type": "a"}]),
            out,
        ).isEmpty()
    assert "no download key" in caplog.text and not Path(out).exists()


def test_pages_of_aborted_visits_are_saved_for_debugging(spark, awkward, out):
    aborted_visits = dict(
        to_tuples(
            panel_export_walk(spark, awkward, out)
            .filter("lead_type = ''")
            .select("visit_id", "outcome")
        )
    )
    saved_pages = to_dicts(OutputFolder(spark, out).read("stopped_visit_pages"))
    expected_pages = [
        page
        for page in read_rows(awkward, "panel_pages")
        if page["visit_id"] in aborted_visits
    ]
    assert expected_pages and Counter(
        (page["page_id"], page["html"], page["outcome"]) for page in saved_pages
    ) == Counter(
        (page["page_id"], page["html"], aborted_visits[page["visit_id"]])
        for page in expected_pages
    )
