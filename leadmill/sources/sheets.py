"""Read manually edited spreadsheets using each sheet's own header row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.text import clean, null_to_empty
from leadmill.operators.joins import lookup_join

# Only columns A to M of a sheet are synced.
SHEET_WIDTH = 13
SHEET_ROW_KEY = ("sheet_id", "row_no")


def sheet_records(sheet_rows: DataFrame, *fields: str) -> DataFrame:
    """Return the raw values of the requested lead fields for every data row, with '' for missing values.

    Each field maps to the rightmost header that matches its name after cleaning and lowercasing. Headers are resolved
    to positions once per sheet, and very large sheets are split across tasks.
    """
    header_names = F.transform(
        F.slice("cells", 1, SHEET_WIDTH), lambda header: F.lower(clean(header))
    )
    headers = sheet_rows.filter("row_no = 1").select(
        "sheet_id", F.reverse(header_names).alias("from_right")
    )
    positions = headers.selectExpr(
        "sheet_id",
        *[
            f"int(size(from_right) - nullif(array_position(from_right, '{name}'), 0)) AS {name}"
            for name in fields
        ],
    )
    joined = lookup_join(
        sheet_rows.filter("row_no > 1"), positions, ["sheet_id"], spread_by=["row_no"]
    )
    return joined.select(
        *SHEET_ROW_KEY,
        *[null_to_empty(F.get("cells", name)).alias(name) for name in fields],
    )
