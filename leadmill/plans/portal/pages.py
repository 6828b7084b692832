"""Extract links, buttons, form fields and iframes from saved portal pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import repartition_across_cores
from leadmill.functions.elements import (
    LEAD_LINK_MARK,
    element_text,
    is_anchor,
    is_dashboard_frame,
    is_export_button,
    is_hidden_field,
    is_lead_link,
    is_leads_menu,
    tight_text,
)
from leadmill.functions.links import extract_url_param
from leadmill.functions.text import contains_any, null_to_empty
from leadmill.operators.projection import eval_once, select_with_aliases
from leadmill.sources.html_elements import CLICKABLE_TAGS, page_elements
from leadmill.sources.tables import read_table

# Keywords that identify relevant URLs and buttons, plus a narrower set for styled export buttons.
LINK_KEYWORDS = ("key=", "download", "export", "leads")
BUTTON_KEYWORDS = (
    "export",
    "download",
    "datasheet",
    "whitepaper",
    "quotation",
    "inquiry",
)
STYLED_BUTTON_KEYWORDS = ("export", "download")
# Labels and attributes are truncated to these lengths in the output. Matching always uses the full text.
LINK_LABEL_WIDTH = 50
BUTTON_LABEL_WIDTH = 60
ATTRIBUTE_WIDTH = 100


def read_pages(
    spark: SparkSession, input_dir: str, condition: str = "true"
) -> DataFrame:
    """Read the saved pages that match a SQL condition, with enough partitions to parse them on all cores."""
    return repartition_across_cores(
        read_table(spark, input_dir, "panel_pages").filter(condition)
    )


def explode_elements(
    pages: DataFrame, elements: Column, *page_columns: str
) -> DataFrame:
    """Explode an array of elements into one row per `element`, with its 1-based position as `element_no`."""
    exploded = pages.select(
        *page_columns, F.posexplode(elements).alias("place", "element")
    )
    return exploded.selectExpr(*page_columns, "place + 1 AS element_no", "element")


def deduplicate_elements(elements: Column, key: Callable[[Column], Column]) -> Column:
    """Keep a page's first element for each key, deduplicating within the array to avoid a shuffle."""

    def keep_first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, index - 1)["key"]
            ),
        )

    def add_sort_key(element: Column, index: Column) -> Column:
        return F.struct(
            key(element).alias("key"), index.alias("place"), element.alias("element")
        )

    return eval_once(
        F.sort_array(F.transform(elements, add_sort_key)), keep_first_per_key
    )["element"]


def lead_link_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each page's links to lead types with their download keys, keeping the first labelled link per type."""
    return extract_lead_links(
        read_pages(spark, input_dir), page_elements("html", "a"), "page_id"
    )


def extract_lead_links(
    pages: DataFrame, elements: Column, *page_columns: str
) -> DataFrame:
    """Extract the `label`, `href` and `download_key` of the first labelled link per page and `lead_type`."""
    links = F.filter(elements, lambda link: is_lead_link(link))
    element = F.col("element")
    return select_with_aliases(
        explode_elements(pages, deduplicate_elements(links, _lead_type), *page_columns),
        *page_columns,
        lead_type=_lead_type(element),
        label=element_text(element),
        href=element["href"],
        download_key=_download_key(element),
    )


def extract_panel_keys(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Extract the `download_key` of the last link per control panel page and `lead_type`, even if it has no label."""

    def is_download_link(link: Column) -> Column:
        has_type_and_key = (
            _lead_type(link).isNotNull() & _download_key(link).isNotNull()
        )
        return link["href"].contains(f"/{LEAD_LINK_MARK}") & has_type_and_key

    last_links = deduplicate_elements(
        F.reverse(F.filter(page_elements("html", "a"), is_download_link)), _lead_type
    )
    return select_with_aliases(
        explode_elements(pages, last_links, *page_columns),
        *page_columns,
        lead_type=_lead_type(F.col("element")),
        download_key=_download_key(F.col("element")),
    )


def _lead_type(link: Column) -> Column:
    return extract_url_param(link["href"], "type")


def _download_key(link: Column) -> Column:
    return extract_url_param(link["href"], "key")


def page_keyword_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find links whose URL contains any of `LINK_KEYWORDS`; `anchor_no` is the position among the page's anchors."""
    anchors = F.filter(page_elements("html", "a"), lambda element: is_anchor(element))
    links = explode_elements(read_pages(spark, input_dir), anchors, "page_id")
    return select_with_aliases(
        links.filter(contains_any(F.lower("element.href"), LINK_KEYWORDS)),
        "page_id",
        anchor_no=F.col("element_no"),
        href=F.substring("element.href", 1, ATTRIBUTE_WIDTH),
        label=F.substring(tight_text(F.col("element")), 1, LINK_LABEL_WIDTH),
    )


def page_action_buttons(spark: SparkSession, input_dir: str) -> DataFrame:
    """List buttons and links whose text mentions an export or a lead type, with their `onclick` and `href`."""
    elements = explode_elements(
        read_pages(spark, input_dir), page_elements("html", *CLICKABLE_TAGS), "page_id"
    )
    text = tight_text(F.col("element"))

    def format_attribute(attribute: str) -> Column:
        return F.coalesce(
            F.substring(f"element.{attribute}", 1, ATTRIBUTE_WIDTH), F.lit("N/A")
        )

    return select_with_aliases(
        elements.filter(contains_any(F.lower(text), BUTTON_KEYWORDS)),
        "page_id",
        "element_no",
        "element.tag",
        label=F.substring(text, 1, BUTTON_LABEL_WIDTH),
        onclick=format_attribute("onclick"),
        href=format_attribute("href"),
        styled_export=F.isnotnull("element.class")
        & contains_any(F.lower(text), STYLED_BUTTON_KEYWORDS),
    )


def login_hidden_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the hidden form fields that a sign-in request must send back, keeping the first per page and name."""
    hidden_fields = F.filter(
        page_elements("html", "input"), lambda element: is_hidden_field(element)
    )
    return select_with_aliases(
        explode_elements(
            read_pages(spark, input_dir),
            deduplicate_elements(hidden_fields, lambda field: field["name"]),
            "page_id",
        ),
        "page_id",
        field_name=F.col("element.name"),
        field_value=null_to_empty("element.value"),
    )


def dashboard_iframe_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the dashboard iframe's URL and key from each control panel page, or report which one is missing."""
    return extract_dashboard_frames(
        read_pages(spark, input_dir, "page_kind = 'panel'"), "page_id"
    )


def extract_dashboard_frames(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per page with the `status`, `src` and `dashboard_key` of its first dashboard iframe."""
    frames = F.filter(
        page_elements("html", "iframe"), lambda element: is_dashboard_frame(element)
    )
    key = extract_url_param("frame.src", "key")
    return select_with_aliases(
        select_with_aliases(pages, *page_columns, frame=F.get(frames, 0)),
        *page_columns,
        status=F.when(F.isnull("frame"), "no_iframe")
        .when(key.isNull(), "no_key")
        .otherwise("ok"),
        src=F.col("frame.src"),
        dashboard_key=key,
    )


def page_navigation_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each page's first element that opens the leads section and the first that exports to Excel."""
    return extract_navigation_targets(read_pages(spark, input_dir), "page_id")


def extract_navigation_targets(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return the first matching element per page and `target` ('leads_menu' or 'export_button')."""

    def find_first_match(target: str, predicate: Callable[[Column], Column]) -> Column:
        position = F.array_position(
            F.transform("elements", lambda element: predicate(element)), True
        )
        return F.struct(
            F.lit(target).alias("target"), position.cast("int").alias("element_no")
        )

    targets = F.array(
        find_first_match("leads_menu", is_leads_menu),
        find_first_match("export_button", is_export_button),
    )
    parsed = select_with_aliases(
        pages, *page_columns, elements=page_elements("html", *CLICKABLE_TAGS)
    )
    element = F.get("elements", F.col("element_no") - 1)
    return select_with_aliases(
        parsed.select("*", F.inline(targets)).filter("element_no > 0"),
        *page_columns,
        "target",
        "element_no",
        tag=element["tag"],
        label=element_text(element),
        href=element["href"],
    )
