"""Column expressions for parsing an export's headers, cells and file name."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.fields import (
    FIELD_HEADERS,
    NULL_MARKERS,
    OTHER_SOURCE,
    SOURCE_TYPE_KEYWORDS,
)
from leadmill.functions.links import file_stem
from leadmill.functions.text import null_to_empty


@cache
def field_index(field: str, header: str = "header") -> Column:
    """Return the zero-based index in the `header` array of the field's first matching alias, or -1 if none match."""
    *preferred, fallback = [
        f"array_position({header}, '{name}')" for name in FIELD_HEADERS[field]
    ]
    when_clauses = " ".join(
        f"WHEN {position} > 0 THEN {position}" for position in preferred
    )
    return F.expr(f"int(CASE {when_clauses} ELSE {fallback} END) - 1")


def is_null_marker(cell: Column) -> Column:
    """Check whether a raw cell is a placeholder for a missing value."""
    return cell.isin(*NULL_MARKERS)


@cache
def unmarked(cell: str) -> Column:
    """Replace nulls and null markers in a raw column with empty strings."""
    return F.when(is_null_marker(F.col(cell)), "").otherwise(null_to_empty(cell))


@cache
def field_of_header(header: str) -> Column:
    """Map a column of header names to lead fields, returning null for unknown headers."""
    return F.coalesce(
        *[
            F.when(F.col(header).isin(*aliases), field)
            for field, aliases in FIELD_HEADERS.items()
        ]
    )


@cache
def source_type(file_name: str = "file_name") -> Column:
    """Infer the `source_type` of a file's leads from keywords in the file stem."""
    stem = F.lower(file_stem(file_name))
    type_by_keyword = {
        word: source
        for source, keywords in SOURCE_TYPE_KEYWORDS.items()
        for word in keywords
    }
    first_match = F.array_position(
        F.array(*map(stem.contains, type_by_keyword)), True
    ).cast("int")
    return F.lit([OTHER_SOURCE, *type_by_keyword.values()])[first_match].alias(
        "source_type"
    )
