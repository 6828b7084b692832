"""Tests for the live jobs against fake services. All credentials, keys and people are made up for the tests."""

import io
import urllib.error
import urllib.request
from functools import partial
from pathlib import Path

import pytest

from leadmill.connectors import spreadsheets, transport
from leadmill.connectors.crm import crm_live_delivery
from leadmill.connectors.portal import portal_live_fetch
from leadmill.connectors.portal_client import Portal
from leadmill.connectors.spreadsheets import (
    SpreadsheetError,
    sheet_live_fetch,
    sheet_live_publish,
)
from leadmill.connectors.transport import (
    Response,
    Request,
    Service,
    send_timed_request,
    http_session,
)
from leadmill.plans.crm.call_log import crm_retry_queue, crm_run_report
from leadmill.plans.master.consolidate import consolidate_master
from leadmill.plans.master.publish import publish_master_sheet
from leadmill.plans.portal.downloads import scrape_and_download
from leadmill.settings import MissingSettingError
from leadmill.storage.output_folder import OutputFolder
from tests.support.files import workbook
from tests.support.services import FakeCrm, FakePortal, FakeSheets, RecordingSession
from tests.support.tables import assert_same_rows, to_tuples, write_tables

EXPECTED_OUTCOMES = {
    "new@a.example": "created",
    "mute@a.example": "updated",
    "moved@a.example": "updated",
}
EXPECTED_OUTCOMES |= {"unlisted@a.example": "unchanged", "no-at-sign": "failed"}


@pytest.fixture
def remote(tmp_path) -> RecordingSession:
    return RecordingSession(tmp_path / "remote")


@pytest.fixture
def crm(remote) -> Service:
    return Service(
        "https://crm.example",
        "test-token",
        connections=2,
        wait_seconds=0,
        connect=partial(FakeCrm, remote.folder),
    )


@pytest.fixture
def crm_tables(tmp_path) -> str:
    existing = {
        "moved@a.example": "Oslo",
        "unlisted@a.example": "Zug",
        "settled@a.example": "Zug",
    }
    return write_tables(
        tmp_path / "in",
        master_leads=[
            {"lead_id": n, "email": email, "city": "Zug"}
            for n, email in enumerate([*EXPECTED_OUTCOMES, *existing])
        ],
        crm_contacts=[
            {"contact_id": n, "email": email, "city": city}
            for n, (email, city) in enumerate(existing.items(), 1)
        ],
        list_members=[
            {"list_id": "101", "contact_id": 3},
            {"list_id": "102", "contact_id": 2},
        ],
    )


def assert_delivered_once(remote: RecordingSession) -> None:
    assert sorted(contact["email"] for contact in remote.noted("created")) == [
        "mute@a.example",
        "new@a.example",
    ]
    assert {"id": "1", "email": "moved@a.example", "city": "Zug"} in remote.noted(
        "updated"
    )
    assert len(set(sum(remote.noted("enrolled"), []))) == 4


def test_delivery_retries_rate_limits_tolerates_failures_and_is_idempotent(
    spark, crm_tables, crm, remote, out
):
    assert (
        dict(
            to_tuples(
                crm_live_delivery(spark, crm_tables, out, crm=crm).select(
                    "email", "outcome"
                )
            )
        )
        == EXPECTED_OUTCOMES
    )
    assert_delivered_once(remote)
    assert to_tuples(crm_retry_queue(spark, out).select("email", "retryable")) == [
        ("no-at-sign", False)
    ]

    events = set(remote.folder.iterdir())
    crm_live_delivery(spark, crm_tables, out, crm=crm)
    assert set(remote.folder.iterdir()) == events
    assert OutputFolder(spark, out).reports["crm_delivery"]["owed"] == 1
    runs_df = crm_run_report(spark, out).selectExpr(
        "run_id", "created", "updated", "list_adds", "rate_limited > 0"
    )
    assert_same_rows(runs_df, [(1, 1, 2, 4, True), (2, 0, 0, 0, True)])


def test_delivery_resumes_after_interruption(
    spark, crm_tables, crm, remote, out, stopped
):
    with stopped(2):
        crm_live_delivery(spark, crm_tables, out, crm=crm, contacts_per_wave=3)
    delivered_count = (
        OutputFolder(spark, out)
        .read("crm_receipts")
        .filter("outcome <> 'failed'")
        .count()
    )
    receipts_df = crm_live_delivery(spark, crm_tables, out, crm=crm)
    assert (
        OutputFolder(spark, out).reports["crm_delivery"]["owed"]
        == len(EXPECTED_OUTCOMES) - delivered_count
    )
    assert receipts_df.filter("enrolled_in = '101'").count() == 4
    assert_delivered_once(remote)


def test_rejected_list_add_counts_as_failure(spark, crm_tables, crm, out):
    receipts_df = crm_live_delivery(spark, crm_tables, out, crm=crm, list_id="locked")
    assert (
        OutputFolder(spark, out).reports["crm_delivery"]["failed"]
        == receipts_df.count()
        > 0
    )


def test_crawl_visits_only_accounts_in_current_input(spark, tmp_path, remote, out):
    portal = Portal(
        "https://panel.portal.example/panel",
        signin_url="https://panel.portal.example/signin",
        credentials={1: ("1", "wrong"), 2: ("2", "wrong")}.get,
        connect=partial(FakePortal, remote.folder, b""),
    )
    for account_id in (1, 2):
        input_dir = write_tables(
            tmp_path / str(account_id),
            lead_keys=[{"account_id": account_id, "lead_type": "datasheet"}],
        )
        responses_df = portal_live_fetch(spark, input_dir, out, portal=portal)
        assert set(to_tuples(responses_df.select("account_id"))) == {(account_id,)}


def test_delivery_without_token_raises_and_writes_nothing(spark, crm_tables, out):
    with pytest.raises(MissingSettingError, match="crm_token"):
        crm_live_delivery(spark, crm_tables, out, crm=Service("https://crm.example"))
    assert not Path(out).exists()


def test_crawl_output_feeds_download_and_consolidation(spark, tmp_path, remote, out):
    portal = Portal(
        "https://panel.portal.example/panel",
        signin_url="https://panel.portal.example/signin",
        credentials={1: ("1", "right"), 2: ("2", "wrong")}.get,
        connect=partial(
            FakePortal, remote.folder, workbook([["email"], ["ann@a.example"]])
        ),
    )
    keys = [
        {"account_id": account_id, "lead_type": "datasheet", "download_key": "OLD"}
        for account_id in (1, 2, 3)
    ]
    responses_df = portal_live_fetch(
        spark, write_tables(tmp_path / "in", lead_keys=keys), out, portal=portal
    )

    signins_df = (
        responses_df.filter("kind = 'signin'")
        .select("account_id", "http_status")
        .distinct()
    )
    assert_same_rows(signins_df, [(1, 200), (2, 403), (3, 401)])
    fetched_df = responses_df.filter("kind <> 'signin'").selectExpr(
        "substring_index(url, '/', -1)", "http_status"
    )
    ok_paths = [
        "panel",
        "dashboard?key=D",
        "overview",
        "leads?key=S1&type=Sheets",
        "download?key=S1",
        "download?key=P1",
    ]
    assert_same_rows(
        fetched_df, [(path, 200) for path in ok_paths] + [("download?key=OLD", 403)]
    )
    assert not any("elsewhere" in url for url in remote.noted("requested"))

    assert to_tuples(
        scrape_and_download(spark, out, out).select("lead_type", "status")
    ) == [("Papers", "saved")]
    assert to_tuples(consolidate_master(spark, out, out).select("email")) == [
        ("ann@a.example",)
    ]


def test_sheet_publish_and_fetch_round_trip(
    spark, awkward, data_dir, remote, monkeypatch
):
    monkeypatch.setattr(spreadsheets, "ROWS_PER_REQUEST", 50)
    sheets = Service(
        "https://sheets.example",
        "test-token",
        connect=partial(FakeSheets, remote.folder),
    )
    for input_dir in (str(data_dir / "sf0.001"), awkward):
        sheet_live_publish(spark, input_dir, sheets=sheets, spreadsheet="leads")
    fetched_rows = to_tuples(
        sheet_live_fetch(spark, sheets=sheets, spreadsheets=["leads"])
    )
    assert_same_rows(
        [(row_no, *cells) for _, row_no, cells in fetched_rows],
        publish_master_sheet(spark, awkward),
    )
    with pytest.raises(SpreadsheetError, match="404"):
        sheet_live_publish(spark, awkward, sheets=sheets, spreadsheet="unknown")


@pytest.mark.parametrize(
    ("statuses", "waits"), [([429, None, 200], 2), ([404], 0), ([500, 500, 503], 2)]
)
def test_retries_only_transient_failures(monkeypatch, statuses, waits):
    sleep_calls = []
    responses = map(Response, statuses)
    monkeypatch.setattr(transport.time, "sleep", sleep_calls.append)
    result = Service("", attempts=3).patiently(
        lambda: send_timed_request(
            lambda request: next(responses), Request("GET", "", {})
        )
    )
    assert (result.status, sleep_calls) == (statuses[-1], [10] * waits)


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            (429, b"slow down"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_errors_are_returned_as_responses(monkeypatch, error, answer):
    def failing_open(opener, request, timeout):
        assert (
            request.unredirected_hdrs == {"Authorization": "Bearer test-token"}
            and not request.headers
        )
        raise error

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", failing_open)
    assert (
        http_session()(
            Request(
                "GET", "https://crm.example", {"Authorization": "Bearer test-token"}
            )
        )
        == answer
    )
