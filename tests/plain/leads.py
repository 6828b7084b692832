"""Reference helpers for parsing timestamps and for reading, deduplicating and sorting leads."""

import re
from collections.abc import Callable, Iterable
from datetime import datetime

from leadmill.fields import FIELD_HEADERS, LEAD_FIELDS, NULL_MARKERS
from tests.support.tables import read_rows


def clean(text: str | None) -> str:
    return (text or "").strip()


def parse_timestamp(text: str | None) -> datetime | None:
    for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S"):
        try:
            timestamp = datetime.strptime(clean(text), fmt)
        except ValueError:
            continue
        if timestamp.strftime(fmt) == clean(text) and 1900 <= timestamp.year <= 2099:
            return timestamp
    return None


def key_of(lead: dict) -> tuple[str, str, str]:
    return lead["email"], lead["date"], lead["resource"]


def first_row_per_key(rows: Iterable[dict], key: Callable) -> dict:
    """Map each key to its first row in input order."""
    rows_by_key = {}
    for row in rows:
        rows_by_key.setdefault(key(row), row)
    return rows_by_key


def stored_rows(folder: str) -> list[dict]:
    rows = sorted(read_rows(folder, "master_leads"), key=lambda row: row["lead_id"])
    return [row | {field: row[field] or "" for field in LEAD_FIELDS} for row in rows]


def clean_rows(folder: str) -> list[dict]:
    return [
        row
        | {field: clean(row[field]) for field in LEAD_FIELDS}
        | {"time": parse_timestamp(row["date"])}
        for row in stored_rows(folder)
    ]


def distinct_leads(folder: str) -> list[dict]:
    return list(
        first_row_per_key(
            (row for row in clean_rows(folder) if row["email"]), key_of
        ).values()
    )


def sort_master(leads: list[dict]) -> list[dict]:
    sorted_by_tiebreakers = sorted(
        leads, key=lambda lead: (lead["email"], lead["resource"], lead["date"])
    )
    return sorted(
        sorted_by_tiebreakers,
        key=lambda lead: datetime.max - (parse_timestamp(lead["date"]) or datetime.min),
    )


def source_type(file_name: str) -> str:
    stem = file_name.rsplit(".", 1)[0].lower()
    rules = {
        "data_?sheet": "Datasheet",
        "whitepaper": "Whitepaper",
        "quotation": "Quotation",
        "inquiry|contact": "Contact Inquiry",
    }
    return next(
        (label for pattern, label in rules.items() if re.search(pattern, stem)), "Other"
    )


def grid_to_leads(grid: list[list[str]], file_name: str) -> list[dict]:
    header, leads = grid[0], []
    for cells in grid[1:]:
        lead = dict.fromkeys(FIELD_HEADERS, "")
        for field, aliases in FIELD_HEADERS.items():
            for alias in [alias for alias in aliases if alias in header][:1]:
                cell = dict(enumerate(cells)).get(header.index(alias))
                text = "" if cell in NULL_MARKERS else clean(cell)
                lead[field] = (
                    text.rpartition("/")[2] if alias == "Product Url" else text
                )
        if lead["email"]:
            leads.append(
                lead | {"source_type": source_type(file_name), "source_file": file_name}
            )
    return leads
