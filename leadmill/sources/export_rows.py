"""Extract leads from the `header`, `cells` and `file_name` columns of export rows.

Every row is resolved against its own header, so exports with different layouts can be read in one scan or stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.fields import FIELD_HEADERS, PRODUCT_URL_HEADER
from leadmill.functions.exports import (
    field_index,
    is_null_marker,
    source_type,
    unmarked,
)
from leadmill.functions.text import cleaned
from leadmill.operators.projection import with_computed

EXPORT_ROW_KEY = ("export_id", "row_no")
FETCH_ORDER = ("fetched_at", *EXPORT_ROW_KEY)


def extract_lead_fields(
    rows: DataFrame, fields: Sequence[str], kept: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the passthrough columns `kept` and the requested lead fields for every row. Lead fields are never null.

    Fields are mapped by header alone, so an empty cell does not fall back to a populated one under a later header.
    """
    # Every access to a scanned array decodes its strings again, so copy the header once and search the copy.
    decoded = rows.withColumn(
        "_header", F.expr("coalesce(slice(header, 1, size(header)), array())")
    )
    cells = {
        name: F.get("cells", field_index(name, "_header"))
        for name in fields
        if name in FIELD_HEADERS
    }
    is_url = F.get("_header", field_index("resource", "_header")) == PRODUCT_URL_HEADER
    extracted = decoded.withColumns(
        {**cells, "_is_url": is_url if "resource" in cells else F.lit(False)}
    )
    without_null_markers = with_computed(
        extracted, **{name: unmarked(name) for name in cells}
    )
    leads = without_null_markers.withColumns({name: cleaned(name) for name in cells})
    derived = {
        "resource": F.expr("if(_is_url, substring_index(resource, '/', -1), resource)"),
        "source_type": source_type(),
        "source_file": F.col("file_name"),
    }
    return leads.select(
        *kept,
        *[derived[name].alias(name) if name in derived else name for name in fields]
    )


def extract_leads(
    rows: DataFrame, fields: Sequence[str], kept: Sequence[Column | str] = ()
) -> DataFrame:
    """Apply `extract_lead_fields` and keep the rows with an email. Rows ingested twice are not deduplicated."""
    return extract_lead_fields(rows, fields, kept).filter("email <> ''")


def with_reject_reason(rows: DataFrame) -> DataFrame:
    """Add a `reason` column explaining why a row has no email and is rejected; null for rows with an email."""
    reason = (
        F.when(F.col("_index") < 0, "no_email_column")
        .when(F.isnull("_cell"), "missing_cell")
        .when(is_null_marker(F.col("_cell")), "missing_mark")
        .when(cleaned("_cell") == "", "blank_email")
    )
    with_email_cell = with_computed(
        rows, _index=field_index("email"), _cell=F.get("cells", field_index("email"))
    )
    return with_email_cell.select(*rows.columns, reason.alias("reason"))
