"""Test that streaming output matches a single-batch run regardless of batching, input order, restarts and replays."""

import os
import shutil
from datetime import datetime

import pytest

from leadmill.fields import CONTACT_PROPERTIES, LEAD_KEY
from leadmill.plans.daily_run import daily_lead_run
from leadmill.settings import BROADCAST_KEYS
from leadmill.storage.output_folder import InputChangedError, OutputFolder
from leadmill.streaming.batches import STATE_STORE_DEFAULTS
from leadmill.streaming.crm import stream_crm_upsert, stream_rate_limit_episodes
from leadmill.streaming.folders import stream_downloads_to_crm, stream_folder_ingest
from leadmill.streaming.leads import (
    stream_daily_source_counts,
    stream_fresh_leads,
    stream_redelivery_dedup,
)
from tests.plain.files import read_files_by_extension
from tests.support.files import csv_file, workbook
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    read_rows,
    to_tuples,
    write_table,
    write_tables,
)


@pytest.fixture
def in_pieces(spark, awkward, tmp_path, out, stopped):
    """Stream a table split into three files, failing the second micro-batch once before and once after its commit."""

    def run_with_restarts(stream, table: str):
        input_dir = tmp_path / "in"
        rows = read_rows(awkward, table)
        shutil.copytree(
            awkward, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        for file_index in (0, 1):
            write_table(
                input_dir / f"{table}.parquet" / f"{file_index}.parquet",
                table,
                rows[file_index::3],
            )
        with stopped(2):
            stream(spark, str(input_dir), out, files_per_batch=1)
        with stopped(after=True):
            stream(spark, str(input_dir), out, files_per_batch=1)
        write_table(input_dir / f"{table}.parquet" / "2.parquet", table, rows[2::3])
        return stream(spark, str(input_dir), out, files_per_batch=1)

    return run_with_restarts


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (stream_redelivery_dedup, "export_rows"),
        (stream_daily_source_counts, "export_rows"),
        (stream_rate_limit_episodes, "crm_calls"),
    ],
)
def test_micro_batches_match_single_batch(spark, awkward, in_pieces, stream, table):
    assert_same_rows(in_pieces(stream, table), stream(spark, awkward))


def test_fresh_leads_are_alerted_once_and_others_are_diverted(
    spark, awkward, in_pieces, out
):
    assert_same_rows(
        in_pieces(stream_fresh_leads, "export_rows"), stream_fresh_leads(spark, awkward)
    )
    diverted_rows = to_tuples(OutputFolder(spark, out).read("diverted_leads"))
    assert len(set(diverted_rows)) == len(diverted_rows)
    assert {row[-1] for row in diverted_rows} == {"undated", "dated_ahead", "old"}


def test_folder_ingest_appends_new_leads_to_master_once(spark, awkward, in_pieces, out):
    appended_df = in_pieces(stream_folder_ingest, "export_files")
    assert_same_rows(
        appended_df.select(*LEAD_KEY),
        stream_folder_ingest(spark, awkward).select(*LEAD_KEY),
    )
    output = OutputFolder(spark, out)
    lead_ids = to_tuples(output.read("master_leads").select("lead_id"))
    assert (
        len(set(lead_ids))
        == len(lead_ids)
        == len(read_rows(awkward, "master_leads")) + appended_df.count()
    )
    unreadable_file_ids = [
        (file["file_id"],)
        for ext in (".csv", ".xlsx")
        for file in read_files_by_extension(awkward, ext)
        if not file["grid"]
    ]
    assert_same_rows(
        output.read("unreadable_files").select("file_id"), unreadable_file_ids
    )


def test_contacts_are_upserted_once_and_never_deleted(spark, awkward, in_pieces, out):
    streamed_df = in_pieces(stream_crm_upsert, "master_leads")
    assert_same_rows(streamed_df, stream_crm_upsert(spark, awkward))
    expected = {
        contact["contact_id"]: contact for contact in read_rows(awkward, "crm_contacts")
    }
    expected |= {
        row["email"] if row["contact_id"] is None else row["contact_id"]: row
        for row in to_dicts(streamed_df)
    }
    contacts_df = OutputFolder(spark, out).read("crm_contacts")
    columns = ("email", *CONTACT_PROPERTIES)
    assert_same_rows(
        contacts_df.select(*columns),
        [tuple(row[name] for name in columns) for row in expected.values()],
    )
    assert contacts_df.select("contact_id").distinct().count() == len(expected)


def test_downloads_to_crm_adds_contacts_and_list_members_once(
    spark, awkward, in_pieces, out
):
    streamed_df = in_pieces(stream_downloads_to_crm, "export_files")
    single_batch_df = stream_downloads_to_crm(spark, awkward)
    assert_same_rows(
        streamed_df.drop(*CONTACT_PROPERTIES), single_batch_df.drop(*CONTACT_PROPERTIES)
    )
    output = OutputFolder(spark, out)
    columns = ("email", *CONTACT_PROPERTIES)
    assert set(to_tuples(streamed_df.select(*columns))) <= set(
        to_tuples(output.read("crm_contacts").select(*columns))
    )
    for table, key_length, is_new in (
        ("crm_contacts", 1, "action = 'created'"),
        ("list_members", 2, "newly_listed"),
    ):
        keys = [row[:key_length] for row in to_tuples(output.read(table))]
        assert (
            len(set(keys))
            == len(keys)
            == len(read_rows(awkward, table)) + streamed_df.filter(is_new).count()
        )


def test_folder_ingest_detects_new_files_after_restart(spark, tmp_path, out):
    download_dir = tmp_path / "in put" / "downloads" / "7"
    download_dir.mkdir(parents=True)
    (download_dir / "a.csv").write_bytes(csv_file([["email"], ["ann@a.example"]]))
    assert stream_folder_ingest(spark, str(tmp_path / "in put"), out).count() == 1
    (download_dir / "b.xlsx").write_bytes(
        workbook([["email"], ["ann@a.example"], ["bo@a.example"]])
    )
    os.utime(download_dir / "b.xlsx", (1e9, 1e9))
    ingested_df = stream_folder_ingest(spark, str(tmp_path / "in put"), out).select(
        "email", "source_file"
    )
    assert_same_rows(
        ingested_df, [("ann@a.example", "a.csv"), ("bo@a.example", "b.xlsx")]
    )


def test_crm_upsert_reads_only_committed_master_leads_from_daily_runs(
    spark, tmp_path, out, stopped
):
    daily_dir = str(tmp_path / "daily, all")

    def run_daily_job(email: str) -> None:
        export = {
            "file_id": 1,
            "account_id": 1,
            "file_name": "a.csv",
            "content": csv_file([["email"], [email]]),
        }
        daily_lead_run(
            spark,
            write_tables(tmp_path / email, export_files=[export]),
            daily_dir,
            publish_sheet=False,
        )

    run_daily_job("ann@a.example")
    stream_crm_upsert(spark, daily_dir, out)
    with stopped():
        run_daily_job("lost@a.example")
    run_daily_job("bo@a.example")
    streamed_df = stream_crm_upsert(spark, daily_dir, out).select("email", "leads")
    assert_same_rows(streamed_df, [("ann@a.example", 1), ("bo@a.example", 1)])

    with OutputFolder(spark, daily_dir) as output:
        output.replace("master_leads", output.read("master_leads"))
    with pytest.raises(InputChangedError):
        stream_crm_upsert(spark, daily_dir, out)


def test_rate_limit_episodes_rewrites_only_affected_runs(
    spark, tmp_path, out, configure
):
    configure({BROADCAST_KEYS.setting: "0"})
    for run_id in (1, 2):
        call = {
            "call_id": run_id,
            "run_id": run_id,
            "called_at": datetime(2025, 1, run_id),
            "http_status": 429,
        }
        write_table(
            tmp_path / "crm_calls.parquet" / f"{run_id}.parquet", "crm_calls", [call]
        )
        assert stream_rate_limit_episodes(spark, str(tmp_path), out).count() == run_id
    rewritten_df = spark.read.parquet(
        OutputFolder(spark, out).locations("rate_limit_episodes")[-1]
    )
    assert to_tuples(rewritten_df.select("run_id")) == [(2,)]


def test_empty_input_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "export_rows.parquet").mkdir()
    assert stream_redelivery_dedup(spark, str(tmp_path)).isEmpty()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)
