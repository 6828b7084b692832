"""Read and convert Excel workbooks stored in a binary `content` column, using Arrow batches."""

import csv
import io
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from leadmill.settings import ALL_EXCEL_DATES_SETTING
from leadmill.sources.xlsx import DateCell, UnreadableWorkbookError, read_first_sheet
from leadmill.storage.named_files import AccountFolders

# Approximate number of sheet rows per output batch, regardless of workbook size.
ROWS_PER_BATCH = 5_000

_CELLS_TYPE = pa.list_(pa.string())
_DATES_TYPE = pa.list_(pa.struct({"form": pa.string(), "moment": pa.string()}))
_SAVED_FILE_TYPE = pa.struct(
    {"account_id": pa.int64(), "file_name": pa.string(), "path": pa.string()}
)
_SUMMARY_FIELDS = {"fault": pa.string(), "data_rows": pa.int64()}
_CHUNK_SCHEMA = pa.schema(
    _SUMMARY_FIELDS
    | {
        "header": _CELLS_TYPE,
        "first_no": pa.int32(),
        "rows": pa.list_(_CELLS_TYPE),
        "dates": pa.list_(_DATES_TYPE),
    }
)
_CONVERSION_SCHEMA = pa.schema(
    _SUMMARY_FIELDS | {"filled_cells": pa.int64(), "csv": pa.binary()}
)
_SAVED_SCHEMA = pa.schema(_SUMMARY_FIELDS | {"saved": pa.list_(_SAVED_FILE_TYPE)})


def parse_workbook_rows(files: DataFrame, with_dates: bool = False) -> DataFrame:
    """Parse `content` into `fault`, `header`, `row_no` and `cells`, with one row per data row of the first sheet.

    A workbook that is unreadable or has no data rows yields one row with a null `row_no`. If `with_dates` is set,
    `dates` holds the `form` and `moment` of each date-formatted numeric cell, and null for all other cells.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    chunks = _map_sheets(files, partial(_chunk_sheet, with_dates), _CHUNK_SCHEMA)
    chunk_rows = F.arrays_zip("rows", "dates") if with_dates else F.col("rows")
    rows = chunks.select("*", F.posexplode_outer(chunk_rows).alias("place", "line"))
    cell_exprs = (
        ["line.rows AS cells", "line.dates"] if with_dates else ["line AS cells"]
    )
    return rows.selectExpr(
        *passthrough_cols, "fault", "header", "first_no + place AS row_no", *cell_exprs
    )


def count_workbook_rows(files: DataFrame) -> DataFrame:
    """Count the data rows in each workbook's first sheet, replacing `content` with `fault` and `data_rows`."""
    return _map_sheets(
        files,
        lambda sheet, file: [{"data_rows": len(sheet) - 1}],
        pa.schema(_SUMMARY_FIELDS),
    )


def convert_workbooks(files: DataFrame) -> DataFrame:
    """Convert the first sheet to UTF-8 CSV, replacing `content` with `fault`, `data_rows`, `filled_cells` and `csv`."""
    return _map_sheets(files, _convert_sheet, _CONVERSION_SCHEMA)


def save_workbooks(files: DataFrame, folder_uri: str) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes each readable workbook and its CSV to all of the row's `targets`.

    A target is `(account_id, workbook_name, csv_name)`. The bytes never leave the task that converts them: `content`
    is replaced with `fault`, `data_rows` and `saved`, a list of `(account_id, file_name, path)`.
    """
    folders = AccountFolders(folder_uri)

    def save(sheet: list[list[str]], file: pa.RecordBatch) -> Iterator[dict]:
        contents = (file["content"][0].as_buffer(), _to_csv_bytes(sheet))
        saved_files = [
            (account_id, name, folders.write(account_id, name, content))
            for account_id, *names in map(dict.values, file["targets"][0].as_py())
            for name, content in zip(names, contents)
        ]
        yield {"data_rows": len(sheet) - 1, "saved": saved_files}

    return _map_sheets(files, save, _SAVED_SCHEMA).drop("targets")


def _chunk_sheet(
    with_dates: bool, sheet: list[list[str]], file: pa.RecordBatch
) -> Iterator[dict]:
    for start_row in range(1, max(len(sheet), 2), ROWS_PER_BATCH):
        rows = sheet[start_row : start_row + ROWS_PER_BATCH]
        dates = [list(map(_get_date_info, row)) for row in rows] if with_dates else None
        yield {
            "data_rows": len(rows),
            "header": sheet[0],
            "first_no": start_row,
            "rows": rows,
            "dates": dates,
        }


def _get_date_info(cell: str) -> tuple[str, str] | None:
    return (cell.form, cell.moment) if isinstance(cell, DateCell) else None


def _convert_sheet(sheet: list[list[str]], file: pa.RecordBatch) -> Iterator[dict]:
    non_empty_count = sum(len(row) - row.count("") for row in sheet[1:])
    yield {
        "data_rows": len(sheet) - 1,
        "filled_cells": non_empty_count,
        "csv": _to_csv_bytes(sheet),
    }


def _to_csv_bytes(sheet: list[list[str]]) -> bytes:
    """Serialize a sheet as CSV. Only the header is padded, as rows may be shorter but not longer. Empty rows are `""`."""
    header, buffer = sheet[0], io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerow(
        header + [""] * (max(1, *map(len, sheet)) - len(header))
    )
    csv.writer(buffer).writerows(row or [""] for row in sheet[1:])
    return buffer.getvalue().encode()


def _map_sheets(files: DataFrame, describe: Callable, added: pa.Schema) -> DataFrame:
    schema = StructType([*files.drop("content").schema, *from_arrow_schema(added)])
    all_dates = (
        files.sparkSession.conf.get(ALL_EXCEL_DATES_SETTING, "false").lower() == "true"
    )
    return files.mapInArrow(
        partial(_process_batches, describe, added, all_dates), schema
    )


def _process_batches(
    describe: Callable,
    added: pa.Schema,
    all_dates: bool,
    batches: Iterator[pa.RecordBatch],
):
    for batch in batches:
        passthrough = batch.drop_columns(["content"])
        indices, results, buffered_rows = [], [], 0
        for index, content in enumerate(batch["content"]):
            try:
                sheet_results = describe(
                    read_first_sheet(content.as_py(), all_dates), batch.slice(index, 1)
                )
            except UnreadableWorkbookError as error:
                sheet_results = [{"fault": str(error)}]
            for result in sheet_results:
                indices.append(index)
                results.append(result)
                buffered_rows += result.get("data_rows", 0) + 1
                if buffered_rows >= ROWS_PER_BATCH:
                    yield _concat_columns(
                        passthrough.take(indices),
                        pa.RecordBatch.from_pylist(results, added),
                    )
                    indices, results, buffered_rows = [], [], 0
        if results:
            yield _concat_columns(
                passthrough.take(indices), pa.RecordBatch.from_pylist(results, added)
            )


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [*left.columns, *right.columns], names=[*left.schema.names, *right.schema.names]
    )
