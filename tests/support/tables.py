"""Helpers for writing small input tables and for reading and comparing rows."""

import csv
import io
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leadmill.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | list[tuple]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write the rows of an input table to a single Parquet file. Columns missing from a row are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns})
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder and return its path. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_csv_parts(folder_uri: str) -> list[list[list[str]]]:
    """Read the records of each CSV part file in a local folder, in file name order, without using Spark."""
    parts = sorted(Path(folder_uri.removeprefix("file:")).glob("part-*.csv"))
    return [
        list(
            csv.reader(io.StringIO(part.read_bytes().decode(), newline=""), strict=True)
        )
        for part in parts
    ]


def to_dicts(rows: DataFrame | pa.Table) -> list[dict]:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_tuples(rows: Rows) -> list[tuple]:
    return (
        rows
        if isinstance(rows, list)
        else [tuple(row.values()) for row in to_dicts(rows)]
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _to_multiset(rows: Rows) -> Counter:
    return Counter(
        tuple(f"{cell:.12g}" if isinstance(cell, float) else cell for cell in row)
        for row in to_tuples(rows)
    )
