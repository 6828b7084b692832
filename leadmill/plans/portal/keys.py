"""Track download key rotation and detect stale configured keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.links import build_download_url
from leadmill.functions.text import clean
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.joins import lookup_join
from leadmill.operators.ordering import RunningAggregate, with_running_aggregates
from leadmill.operators.projection import select_with_aliases
from leadmill.plans.portal.pages import extract_lead_links, read_pages
from leadmill.settings import DEFAULT_DOWNLOAD_PREFIX
from leadmill.sources.html_elements import page_elements
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage

KEY_OWNER_COLUMNS = ("account_id", "lead_type")
# HTTP status codes that the portal returns when it rejects a key.
REJECTED_STATUS_CODES = (401, 403, 404, 410)


def download_key_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each account's SCD Type 2 key history from its leads pages, with one row per consecutive run of a key."""
    pages = read_pages(spark, input_dir, "page_kind = 'leads' AND http_status = 200")
    links = extract_lead_links(
        pages, page_elements("html", "a"), "page_id", "account_id", "fetched_at"
    )
    return build_key_periods(
        stage(links.filter("download_key IS NOT NULL").drop("label", "href"))
    )


def build_key_periods(observations: DataFrame) -> DataFrame:
    """Build validity periods per account and lead type, starting a new version whenever the observed key changes."""
    order_by = ("fetched_at", "page_id")
    hot_keys = find_hot_keys(observations, KEY_OWNER_COLUMNS)
    previous = RunningAggregate(
        F.max, F.struct(*order_by, "download_key"), with_current=False
    )
    with_previous = with_running_aggregates(
        observations, KEY_OWNER_COLUMNS, order_by, hot_keys, previous=previous
    )
    is_change = F.when(
        F.col("previous.download_key") == F.col("download_key"), 0
    ).otherwise(1)
    versioned = with_running_aggregates(
        with_previous,
        KEY_OWNER_COLUMNS,
        order_by,
        hot_keys,
        version=RunningAggregate(F.sum, is_change),
    )
    # Each observation counts toward its own period; the earliest one also sets the previous period's `valid_to`.
    boundaries = versioned.selectExpr(
        *KEY_OWNER_COLUMNS,
        """stack(2,
            int(version), download_key, fetched_at, NULL,
            int(version - 1), NULL, NULL, fetched_at
        ) AS (version, download_key, valid_from, valid_to)""",
    )
    return (
        boundaries.filter("version > 0")
        .groupBy(*KEY_OWNER_COLUMNS, "version")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("download_key", "valid_from", "valid_to")
            ],
            F.count("valid_from").alias("sightings"),
        )
    )


def stale_configured_keys(
    spark: SparkSession,
    input_dir: str,
    *,
    download_prefix: str = DEFAULT_DOWNLOAD_PREFIX
) -> DataFrame:
    """Classify each configured key's health by its latest response and count the failures since its last success."""
    responses = read_table(spark, input_dir, "download_responses")
    response = F.struct("fetched_at", "response_id", "http_status")
    is_http_ok = F.col("http_status").eqNullSafe(200)
    latest_per_url = responses.groupBy("url").agg(
        F.max(response).alias("last"), F.max(F.when(is_http_ok, response)).alias("good")
    )
    failures = (
        lookup_join(
            responses.filter(~is_http_ok),
            latest_per_url,
            ["url"],
            spread_by=["response_id"],
        )
        .groupBy("url")
        .agg(
            F.count_if(F.isnull("good") | (response > F.col("good"))).alias(
                "failures_since"
            )
        )
    )
    url = F.when(
        clean("download_key") != "", build_download_url("download_key", download_prefix)
    )
    keys = read_table(spark, input_dir, "lead_keys").withColumn("url", url)
    last_status = F.col("last.http_status")
    return select_with_aliases(
        lookup_join(
            keys,
            latest_per_url.join(failures, "url", "left"),
            ["url"],
            spread_by=KEY_OWNER_COLUMNS,
        ),
        *KEY_OWNER_COLUMNS,
        health=F.when(F.isnull("url"), "unset")
        .when(F.isnull("last"), "untried")
        .when(last_status == 200, "working")
        .when(last_status.isin(*REJECTED_STATUS_CODES), "refused")
        .otherwise("failing"),
        last_good_at=F.col("good.fetched_at"),
        failures_since=F.coalesce("failures_since", F.lit(0)),
    )
