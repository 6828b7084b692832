"""Parse downloaded CSV and Excel export files into rows of cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.concurrency import repartition_across_cores
from leadmill.functions.links import CSV_EXTENSION, WORKBOOK_EXTENSION
from leadmill.sources.csv_files import parse_csv_rows
from leadmill.sources.workbooks import parse_workbook_rows

FILE_COLUMNS = ("file_id", "account_id", "file_name")


def is_csv() -> Column:
    """Return whether `file_name` ends in '.csv' (case-sensitive)."""
    return F.col("file_name").endswith(CSV_EXTENSION)


def is_workbook() -> Column:
    """Return whether `file_name` ends in '.xlsx' (case-sensitive)."""
    return F.col("file_name").endswith(WORKBOOK_EXTENSION)


def is_first_file_row() -> Column:
    """Flag exactly one row per file, so that files can be counted without a shuffle."""
    return F.expr("coalesce(row_no, 1) = 1")


def csv_file_rows(files: DataFrame) -> DataFrame:
    """Return the rows of all downloaded CSV files; see `parse_csv_rows`."""
    return parse_csv_rows(files.filter(is_csv()).select(*FILE_COLUMNS, "content"))


def workbook_file_rows(files: DataFrame, with_dates: bool = False) -> DataFrame:
    """Return the rows of all downloaded workbooks; see `parse_workbook_rows`."""
    return parse_workbook_rows(
        repartition_across_cores(
            files.filter(is_workbook()).select(*FILE_COLUMNS, "content")
        ),
        with_dates,
    )


def file_rows(files: DataFrame) -> DataFrame:
    """Return the rows of all downloaded CSV files and workbooks."""
    return csv_file_rows(files).unionByName(workbook_file_rows(files))
