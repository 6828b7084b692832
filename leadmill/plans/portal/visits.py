"""Replay saved portal visits, from the control panel to the file each export added to the download folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import repartition_across_cores
from leadmill.functions.elements import (
    LEAD_LINK_MARK,
    is_dashboard_frame,
    is_export_button,
    is_lead_link,
    is_leads_menu,
)
from leadmill.functions.links import WORKBOOK_EXTENSION
from leadmill.functions.times import exact_seconds_between
from leadmill.operators.joins import lookup_join
from leadmill.operators.picking import first_per_key
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.portal.pages import extract_lead_links
from leadmill.sources.html_elements import CLICKABLE_TAGS, page_elements
from leadmill.sources.tables import read_table
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import stage

DOWNLOAD_WAIT_SECONDS = 60
CRAWLED_PAGE_KINDS = ("panel", "dashboard", "leads", "lead_type")


def new_download_detection(
    spark: SparkSession, input_dir: str, *, wait_seconds: int = DOWNLOAD_WAIT_SECONDS
) -> DataFrame:
    """Find the workbook that each click on an export button added to the download folder, or report a timeout."""
    return detect_downloads(
        read_table(spark, input_dir, "folder_listings"), wait_seconds
    )


def detect_downloads(
    listings: DataFrame, wait_seconds: int = DOWNLOAD_WAIT_SECONDS
) -> DataFrame:
    """For each clicked page, find the first folder listing with a workbook that was not there before the click.

    Aggregating each file name to its earliest listing avoids comparing listings pairwise.
    """
    workbooks = F.filter("file_names", lambda name: name.endswith(WORKBOOK_EXTENSION))
    # Append a null sentinel to every listing; its first occurrence identifies the pre-click listing.
    listed_files = select_with_aliases(
        listings.filter("file_names IS NOT NULL"),
        "page_id",
        look=F.struct("listed_at", "listing_id"),
        name=F.explode(F.array_append(workbooks, F.lit(None).cast("string"))),
    )
    first_listings = (
        listed_files.groupBy("page_id", "name")
        .agg(F.min("look").alias("look"))
        .groupBy("page_id", "look")
        .agg(
            F.bool_or(F.isnull("name")).alias("before_click"),
            F.min("name").alias("file_name"),
            F.count("name").alias("new_files"),
        )
    )
    clicks = first_listings.groupBy("page_id").agg(
        F.min("look.listed_at").alias("clicked_at"),
        F.min(
            F.when(~F.col("before_click"), F.struct("look", "file_name", "new_files"))
        ).alias("found"),
    )
    found_at = F.col("found.look.listed_at")
    within_timeout = exact_seconds_between(F.col("clicked_at"), found_at) < wait_seconds
    return select_with_aliases(
        clicks,
        "page_id",
        status=F.when(within_timeout, "downloaded").otherwise("timeout"),
        file_name=F.when(within_timeout, F.col("found.file_name")),
        new_files=F.when(within_timeout, F.col("found.new_files")).otherwise(0),
        found_at=F.when(within_timeout, found_at),
    )


def panel_export_walk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace every saved visit to each lead type's downloaded workbook and report the outcome.

    An entire visit can stop with 'no_iframe', 'no_menu' or 'no_links'; its pages are then written to
    `stopped_visit_pages` for inspection. Otherwise each linked lead type gets its own outcome: 'no_button',
    'timeout' or 'downloaded'.
    """
    pages = read_table(spark, input_dir, "panel_pages")
    parsed_pages = stage(_parse_visit_pages(repartition_across_cores(pages)))
    visits = stage(_visit_progress(parsed_pages))
    stopped_visits = visits.filter("outcome IS NOT NULL").select("visit_id", "outcome")
    with OutputFolder(spark, output_dir) as output:
        output.replace(
            "stopped_visit_pages",
            lookup_join(pages, stopped_visits, ["visit_id"], ["page_id"], "inner"),
        )

    links = extract_lead_links(
        visits.filter("outcome IS NULL"), F.col("links"), "visit_id"
    )
    downloads = detect_downloads(
        read_table(spark, input_dir, "folder_listings")
    ).select("page_id", "file_name")
    has_button = F.coalesce("has_button", F.lit(False))
    link_outcomes = select_with_aliases(
        _resolve_links(
            links,
            parsed_pages.filter("step = 'lead_type'").join(
                downloads, "page_id", "left"
            ),
        ),
        "visit_id",
        "lead_type",
        "label",
        outcome=F.when(~has_button, "no_button")
        .when(F.isnull("file_name"), "timeout")
        .otherwise("downloaded"),
        file_name=F.when(has_button, F.col("file_name")),
    )
    return link_outcomes.unionByName(
        stopped_visits.withColumn("lead_type", F.lit("")), allowMissingColumns=True
    )


def _parse_visit_pages(pages: DataFrame) -> DataFrame:
    """Parse each successfully crawled page once for its navigation flags and links. Other pages get a null `step`."""
    is_crawled = (F.col("http_status") == 200) & F.col("page_kind").isin(
        *CRAWLED_PAGE_KINDS
    )
    parsed = select_with_aliases(
        pages,
        "visit_id",
        "page_id",
        "url",
        step=F.when(is_crawled, F.col("page_kind")),
        elements=page_elements(
            F.when(is_crawled, F.col("html")), *CLICKABLE_TAGS, "iframe"
        ),
    )
    navigation_cols = {
        "has_frame": F.exists("elements", lambda element: is_dashboard_frame(element)),
        "has_menu": F.exists("elements", lambda element: is_leads_menu(element)),
        "has_button": F.exists("elements", lambda element: is_export_button(element)),
        "links": F.filter("elements", lambda element: is_lead_link(element)),
    }
    return parsed.withColumns(navigation_cols).drop("elements")


def _visit_progress(parsed_pages: DataFrame) -> DataFrame:
    """Return the `links` on each visit's leads page and its first failed check as `outcome` (null if all pass)."""

    def first_page_value(step: str, col_name: str) -> Column:
        return F.min_by(col_name, F.when(F.col("step") == step, F.col("page_id")))

    links = first_page_value("leads", "links")
    checks = {
        "no_iframe": first_page_value("panel", "has_frame"),
        "no_menu": first_page_value("dashboard", "has_menu"),
        "no_links": F.array_size(links) > 0,
    }
    outcome = F.coalesce(
        *[F.when(~check.eqNullSafe(True), failure) for failure, check in checks.items()]
    )
    return parsed_pages.groupBy("visit_id").agg(
        outcome.alias("outcome"), links.alias("links")
    )


def _resolve_links(links: DataFrame, lead_type_pages: DataFrame) -> DataFrame:
    """Match each link to the first page in the same visit whose URL ends with the link's href.

    A matching URL and href share the text after the last `LEAD_LINK_MARK`, so that suffix serves as an equi-join key.
    """
    page_loads = lead_type_pages.select(
        "visit_id", "url", "page_id", "has_button", "file_name"
    )
    first_loads = first_per_key(page_loads, ["visit_id", "url"], ["page_id"])
    pages = select_with_aliases(
        first_loads.withColumnRenamed("visit_id", "page_visit"),
        "*",
        tail=F.substring_index("url", LEAD_LINK_MARK, -1),
    )
    join_condition = (
        (F.col("visit_id") == F.col("page_visit"))
        & (F.substring_index("href", LEAD_LINK_MARK, -1) == F.col("tail"))
        & F.endswith("url", "href")
    )
    matches = links.join(pages, join_condition, "left")
    candidates = matches.select(
        "visit_id", "lead_type", "label", "page_id", "has_button", "file_name"
    )
    return first_per_key(candidates, ["visit_id", "lead_type"], ["page_id"])
