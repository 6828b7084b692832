"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from leadmill.cli import build_parser, main
from leadmill.jobs import JOBS
from leadmill.plans.master.audit import source_type_summary
from tests.support.tables import assert_same_rows


@pytest.fixture
def run(spark, awkward, out, capsys):
    def run_cli(*args: str) -> tuple[int, dict]:
        exit_code = main([*args, "--input", awkward, "--output", out])
        return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_cli


def test_parser_lists_all_jobs_and_parses_typed_options():
    parser = build_parser()
    assert all(job.__name__ in parser.format_help() for job in JOBS)
    io_args = ["--input", "in", "--output", "out"]
    assert parser.parse_args(
        ["raw_export_archive", *io_args, "--day", "2025-03-09"]
    ).day == date(2025, 3, 9)
    assert (
        parser.parse_args(["daily_lead_run", *io_args, "--no-sync-crm"]).sync_crm
        is False
    )


def test_report_result_is_saved_under_job_name(spark, awkward, run):
    exit_code, result = run("source_type_summary")
    assert (exit_code, result["status"]) == (0, "success")
    assert_same_rows(
        spark.read.parquet(*result["tables"]["source_type_summary"]),
        source_type_summary(spark, awkward),
    )


def test_options_are_passed_to_job(run):
    _, result = run(
        "download_retention", "--run-time", "2025-03-20T00:00:00", "--keep-days", "365"
    )
    assert result["reports"]["retention"] == {"expired_files": 0, "expired_bytes": 0}


def test_failure_is_reported_with_error_message(run, monkeypatch):
    monkeypatch.setenv("LEADMILL_CRM_URL", "https://crm.example")
    monkeypatch.delenv("LEADMILL_CRM_TOKEN", raising=False)
    exit_code, result = run("crm_live_delivery")
    assert (exit_code, result["status"], result["message"]) == (
        1,
        "error",
        "missing required settings: crm_token",
    )
