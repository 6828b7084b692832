"""Crawl the live portal breadth-first for all accounts.

Tasks only sign in and fetch. Between crawl levels, Spark parses the staged pages with the same rules as the jobs
that process saved pages, then shuffles the extracted URLs to the next level's tasks.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadmill.concurrency import run_concurrently
from leadmill.connectors.portal_client import RESPONSE_SCHEMA, Portal, fetch_batches
from leadmill.functions.links import build_download_url
from leadmill.operators.ids import next_id
from leadmill.operators.ordering import number_rows
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.portal.pages import (
    extract_dashboard_frames,
    extract_lead_links,
    extract_navigation_targets,
    extract_panel_keys,
)
from leadmill.settings import require_settings
from leadmill.sources.html_elements import page_elements
from leadmill.sources.tables import read_table, get_or_create_working_copy
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import stage

PAGE_ORDER = ("account_id", "fetched_at", "url")


def portal_live_fetch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    portal: Portal
) -> DataFrame:
    """Sign in to each account in `lead_keys` and fetch its pages and the workbook for each discovered or configured key.

    Every response, including failures, is appended to the working copy of `panel_pages` or `download_responses`, so
    the output folder can be used as input to the jobs that process saved pages and downloads. Returns one row per
    response, without the body.
    """
    require_settings(portal_url=portal.url, signin_url=portal.signin_url)
    with OutputFolder(spark, output_dir) as output:
        responses_df = crawl(read_table(spark, input_dir, "lead_keys"), portal)
        num_pages, num_downloads = run_concurrently(
            spark,
            lambda: _store_pages(
                output, input_dir, responses_df.where("kind <> 'download'")
            ),
            lambda: _store_downloads(
                output, input_dir, responses_df.where("kind = 'download'")
            ),
        )
        output.report("portal_fetch", pages=num_pages, downloads=num_downloads)
    return responses_df.withColumn("size_bytes", F.length("body").cast("bigint")).drop(
        "body", "fetched_at"
    )


def crawl(keys_df: DataFrame, portal: Portal) -> DataFrame:
    """Crawl each account's control panel, dashboard, leads pages and workbooks, and return all responses."""
    page_key = ("account_id", "url")
    panels_df = _fetch_urls(
        select_with_aliases(
            keys_df,
            "account_id",
            kind=F.lit("panel"),
            base=F.lit(""),
            href=F.lit(portal.url),
        ),
        portal,
    )
    dashboards_df = _fetch_urls(
        _select_links_to_follow(
            extract_dashboard_frames(_get_successful_pages(panels_df), *page_key),
            "src",
            "dashboard",
        ),
        portal,
    )
    menus_df = extract_navigation_targets(
        _get_successful_pages(dashboards_df), *page_key
    ).where("target = 'leads_menu'")
    overviews_df = _fetch_urls(
        _select_links_to_follow(menus_df, "href", "leads"), portal
    )

    links_df = extract_lead_links(
        _get_successful_pages(overviews_df), page_elements("html", "a"), *page_key
    )
    key_sources = (
        keys_df,
        extract_panel_keys(_get_successful_pages(panels_df), *page_key),
        links_df,
    )
    workbook_urls_df = select_with_aliases(
        reduce(
            DataFrame.union,
            [df.select("account_id", "download_key") for df in key_sources],
        ),
        "account_id",
        kind=F.lit("download"),
        base=F.lit(""),
        href=build_download_url("download_key", portal.download_prefix),
    )
    leaf_responses_df = _fetch_urls(
        _select_links_to_follow(links_df, "href", "lead_type").unionByName(
            workbook_urls_df
        ),
        portal,
    )
    return reduce(
        DataFrame.unionByName,
        [panels_df, dashboards_df, overviews_df, leaf_responses_df],
    )


def _select_links_to_follow(links_df: DataFrame, href_col: str, kind: str) -> DataFrame:
    return select_with_aliases(
        links_df,
        "account_id",
        kind=F.lit(kind),
        base=F.col("url"),
        href=F.col(href_col),
    )


def _fetch_urls(urls_df: DataFrame, portal: Portal) -> DataFrame:
    """Deduplicate and fetch the links. Each account uses a single session and sends its requests sequentially."""
    partitioned_df = (
        urls_df.where("href IS NOT NULL")
        .distinct()
        .repartition(portal.connections, "account_id")
    )
    sorted_df = partitioned_df.sortWithinPartitions("account_id", "kind", "href")
    return stage(
        sorted_df.mapInArrow(
            partial(fetch_batches, portal), from_arrow_schema(RESPONSE_SCHEMA)
        )
    )


def _responses_to_pages(responses_df: DataFrame) -> DataFrame:
    html = F.make_valid_utf8(F.col("body").cast("string"))
    return (
        responses_df.withColumn("html", html)
        .withColumnRenamed("kind", "page_kind")
        .drop("body")
    )


def _get_successful_pages(responses_df: DataFrame) -> DataFrame:
    return _responses_to_pages(
        responses_df.where("kind <> 'signin' AND http_status = 200")
    )


def _store_pages(output: OutputFolder, input_dir: str, responses_df: DataFrame) -> int:
    """Append this run's pages to `panel_pages` with one `visit_id` per account and return the number appended."""
    existing_df = get_or_create_working_copy(
        output, input_dir, "panel_pages", required=False
    )
    accounts_df = responses_df.select("account_id").distinct()
    pages_df, visits_df = run_concurrently(
        output.spark,
        lambda: number_rows(
            _responses_to_pages(responses_df),
            PAGE_ORDER,
            "page_id",
            next_id("page_id", existing_df),
        ),
        lambda: number_rows(
            accounts_df, ["account_id"], "visit_id", next_id("visit_id", existing_df)
        ),
    )
    return output.append(
        "panel_pages",
        pages_df.join(visits_df, "account_id").select(*existing_df.columns),
    ).count


def _store_downloads(
    output: OutputFolder, input_dir: str, responses_df: DataFrame
) -> int:
    existing_df = get_or_create_working_copy(
        output, input_dir, "download_responses", required=False
    )
    numbered_df = number_rows(
        responses_df,
        ["fetched_at", "account_id", "url"],
        "response_id",
        next_id("response_id", existing_df),
    )
    return output.append(
        "download_responses", numbered_df.select(*existing_df.columns)
    ).count
