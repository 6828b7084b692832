"""Publish the master table to a live spreadsheet and fetch manually edited spreadsheets for the sheet sync."""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.connectors.transport import Exchange, Service, Session, send_timed_request
from leadmill.fields import LEAD_FIELDS
from leadmill.plans.master.publish import build_sheet_grid
from leadmill.settings import require_settings
from leadmill.sources.tables import read_table
from leadmill.storage.output_folder import OutputFolder

VALUES_PATH = "/v4/spreadsheets/{spreadsheet}/values/{cells}"
SYNCED_COLUMNS = "A:M"
ROWS_PER_REQUEST = 1_000


class SpreadsheetError(RuntimeError):
    """A spreadsheet request was rejected or exhausted its retries. This fails the job, as a partial sheet is unusable."""


def sheet_live_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sheets: Service,
    spreadsheet: str,
    tab: str = "Sheet1",
) -> DataFrame:
    """Overwrite a spreadsheet tab with the master table, newest lead first.

    Each block of rows targets a fixed range, so writes are idempotent and can run in any order. Returns one row per
    block, also saved to `published_blocks`.
    """
    require_settings(
        sheets_url=sheets.url, sheets_token=sheets.token, spreadsheet=spreadsheet
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("row_no", F.array(*LEAD_FIELDS).alias("cells")))
    )["cells"]
    blocks_df = (
        build_sheet_grid(read_table(spark, input_dir, "master_leads"))
        .groupBy(
            F.expr(
                f"(row_no - 1) div {ROWS_PER_REQUEST} * {ROWS_PER_REQUEST} + 1"
            ).alias("first_row")
        )
        .agg(F.count("*").alias("rows"), sorted_rows.alias("values"))
    )
    _call(
        sheets,
        sheets.connect(),
        "POST",
        _path(spreadsheet, tab, SYNCED_COLUMNS) + ":clear",
        {},
    )
    published_df = blocks_df.repartition(sheets.connections, "first_row").mapInArrow(
        partial(_put_blocks, sheets, spreadsheet, tab), "first_row bigint, rows bigint"
    )
    with OutputFolder(spark, output_dir) as output:
        result = output.replace(
            "published_blocks", published_df, grid_rows=F.sum("rows")
        )
        output.report("sheet_publish", spreadsheet=spreadsheet, **result.metrics)
    return result.rows


def sheet_live_fetch(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    sheets: Service,
    spreadsheets: Sequence[str],
    tab: str = "Sheet1",
) -> DataFrame:
    """Fetch each spreadsheet's synced columns into `sheet_rows`; `sheet_id` is its 1-based index in `spreadsheets`."""
    require_settings(sheets_url=sheets.url, sheets_token=sheets.token)
    spreadsheets_df = spark.createDataFrame(
        list(enumerate(spreadsheets, 1)), "sheet_id bigint, spreadsheet string"
    )
    responses_df = spreadsheets_df.repartition(
        sheets.connections, "sheet_id"
    ).mapInArrow(partial(_get_sheets, sheets, tab), "sheet_id bigint, answer string")
    grid = F.from_json("answer", "values array<array<string>>", {"mode": "FAILFAST"})[
        "values"
    ]
    rows_df = responses_df.select(
        "sheet_id", F.posexplode(grid).alias("place", "cells")
    )
    with OutputFolder(spark, output_dir) as output:
        result = output.replace(
            "sheet_rows", rows_df.selectExpr("sheet_id", "place + 1 AS row_no", "cells")
        )
        output.report("sheet_fetch", spreadsheets=list(spreadsheets), rows=result.count)
    return result.rows


def _put_blocks(
    sheets: Service, spreadsheet: str, tab: str, batches: Iterator[pa.RecordBatch]
):
    session = sheets.connect()
    for batch in batches:
        for first_row, values in zip(batch["first_row"], batch["values"]):
            path = (
                _path(spreadsheet, tab, f"A{first_row.as_py()}")
                + "?valueInputOption=RAW"
            )
            _call(sheets, session, "PUT", path, {"values": values.as_py()})
        yield batch.drop_columns(["values"])


def _get_sheets(sheets: Service, tab: str, batches: Iterator[pa.RecordBatch]):
    session = sheets.connect()
    for batch in batches:
        for row in batch.to_pylist():
            response = _call(
                sheets, session, "GET", _path(row["spreadsheet"], tab, SYNCED_COLUMNS)
            )
            yield pa.record_batch(
                {"sheet_id": [row["sheet_id"]], "answer": [response.text]}
            )


def _path(spreadsheet: str, tab: str, cells: str) -> str:
    escaped_tab = tab.replace("'", "''")
    return VALUES_PATH.format(
        spreadsheet=quote(spreadsheet, safe=""),
        cells=quote(f"'{escaped_tab}'!{cells}", safe=""),
    )


def _call(
    sheets: Service,
    session: Session,
    method: str,
    path: str,
    payload: dict | None = None,
) -> Exchange:
    response = sheets.patiently(
        lambda: send_timed_request(session, sheets.json_request(method, path, payload))
    )
    if not response.ok:
        raise SpreadsheetError(f"{method} {path} ended with status {response.status}")
    return response
