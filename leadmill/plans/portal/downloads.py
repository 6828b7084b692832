"""Extract each lead type's workbook from the portal responses and save it with a CSV copy under a dated file name."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import (
    repartition_across_cores,
    estimate_partition_count,
    run_concurrently,
)
from leadmill.functions.links import (
    WORKBOOK_EXTENSION,
    dated_file_name,
    build_download_url,
    with_extension,
)
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.joins import lookup_join, prefilter_by_key_hash
from leadmill.operators.ordering import join_next_event
from leadmill.operators.picking import last_per_key
from leadmill.plans.portal.pages import extract_panel_keys, read_pages
from leadmill.settings import DEFAULT_DOWNLOAD_PREFIX
from leadmill.sources.folders import DOWNLOADS_FOLDER
from leadmill.sources.tables import read_table
from leadmill.sources.workbooks import count_workbook_rows, save_workbooks
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import stage, stage_with_metrics

log = logging.getLogger(__name__)

DAY_COLUMNS = ("account_id", "lead_type", "fetch_day", "attempts")
OUTCOME_COLUMNS = ("response_id", "status", "file_name", "data_rows")
KEYED_DOWNLOAD_SCHEMA = (
    "account_id bigint, lead_type string, fetch_day date, attempts bigint, "
    "response_id bigint, status string, file_name string, data_rows bigint"
)


def scrape_and_download(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    download_prefix: str = DEFAULT_DOWNLOAD_PREFIX,
) -> DataFrame:
    """Scrape each lead type's key from the control panel and save the workbook from its next same-day response.

    Files are written to `downloads/<account>/` and row counts per lead type to `download_summary`. Failed downloads
    do not raise; they are recorded with the status 'no_response', 'http_error' or 'unreadable'.
    """
    responses = _read_responses(spark, input_dir)
    downloads = _select_scraped_responses(spark, input_dir, download_prefix)
    with OutputFolder(spark, output_dir) as output:
        return save_downloads(output, downloads, responses).select(
            "page_id", "lead_type", "url", *OUTCOME_COLUMNS
        )


def keyed_download(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    download_prefix: str = DEFAULT_DOWNLOAD_PREFIX,
) -> DataFrame:
    """Save the latest workbook for each configured key and day, and count its leads.

    Files are written to `downloads/<account>/`, where a rerun overwrites that day's files, and lead counts per lead
    type to `download_summary`. If no key is configured, the job logs a warning and writes nothing.
    """
    if _read_configured_keys(spark, input_dir).isEmpty():
        log.warning("no download key is configured, so there is nothing to download")
        return spark.createDataFrame([], KEYED_DOWNLOAD_SCHEMA)
    responses = _read_responses(spark, input_dir)
    downloads = _select_keyed_responses(spark, input_dir, download_prefix)
    with OutputFolder(spark, output_dir) as output:
        outcomes = save_downloads(output, downloads, responses, unanswered="http_error")
    return outcomes.select(*DAY_COLUMNS, *OUTCOME_COLUMNS)


def download_summary(
    spark: SparkSession,
    input_dir: str,
    *,
    download_prefix: str = DEFAULT_DOWNLOAD_PREFIX,
) -> DataFrame:
    """Count downloads, workbooks, failures and data rows per lead type for the 'keyed' and 'scraped' routes.

    Covers the same rows as `keyed_download` and `scrape_and_download` without saving any downloads. A response
    selected by both routes is parsed only once.
    """
    keyed, scraped = run_concurrently(
        spark,
        lambda: _select_keyed_responses(spark, input_dir, download_prefix).selectExpr(
            "'keyed' AS route", "*"
        ),
        lambda: _select_scraped_responses(spark, input_dir, download_prefix).selectExpr(
            "'scraped' AS route", "*"
        ),
    )
    downloads = stage_with_metrics(
        keyed.unionByName(scraped, True).select("route", "lead_type", "response_id")
    )
    bodies = (
        _read_responses(spark, input_dir)
        .filter("http_status = 200")
        .selectExpr("response_id", "body AS content")
    )
    row_counts = stage(
        count_workbook_rows(
            prefilter_by_key_hash(
                repartition_across_cores(bodies), downloads, ["response_id"]
            )
        )
    )
    return (
        downloads.rows.join(row_counts, "response_id", "left")
        .groupBy("route", "lead_type")
        .agg(
            F.count("*").alias("downloads"),
            F.count("data_rows").alias("workbooks"),
            F.count_if(F.isnull("data_rows")).alias("failed"),
            F.coalesce(F.sum("data_rows"), F.lit(0)).alias("data_rows"),
        )
    )


def _select_scraped_responses(
    spark: SparkSession, input_dir: str, download_prefix: str
) -> DataFrame:
    """Select the next same-day response for the key scraped from each control panel page and lead type."""
    panels = read_pages(spark, input_dir, "page_kind = 'panel' AND http_status = 200")
    requests = extract_panel_keys(
        panels, "page_id", "account_id", "fetched_at"
    ).withColumns(
        {
            "url": build_download_url("download_key", download_prefix),
            "fetch_day": F.col("fetched_at").cast("date"),
        }
    )
    responses = _read_responses(spark, input_dir).select(
        "url", "fetch_day", "fetched_at", "response_id", "http_status"
    )
    joined = join_next_event(
        stage(requests), responses, ["url", "fetch_day"], "fetched_at"
    )
    return joined.select(
        "page_id", "account_id", "lead_type", "url", "fetch_day", "next.*"
    )


def _select_keyed_responses(
    spark: SparkSession, input_dir: str, download_prefix: str
) -> DataFrame:
    """Select the latest HTTP 200 response, if any, for each configured key and day with at least one response."""
    successful_response = F.when(
        F.col("http_status") == 200,
        F.struct("fetched_at", "response_id", "http_status"),
    )
    by_url_and_day = _read_responses(spark, input_dir).groupBy("url", "fetch_day")
    daily_responses = by_url_and_day.agg(
        F.count("*").alias("attempts"), F.max(successful_response).alias("latest")
    )
    key_urls = _read_configured_keys(spark, input_dir).withColumn(
        "url", build_download_url("download_key", download_prefix)
    )
    joined = lookup_join(
        key_urls,
        daily_responses,
        ["url"],
        spread_by=["account_id", "lead_type"],
        how="inner",
    )
    return joined.select(*DAY_COLUMNS, "latest.*")


def _read_configured_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "lead_keys").filter("download_key IS NOT NULL")


def _read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "download_responses").withColumn(
        "fetch_day", F.col("fetched_at").cast("date")
    )


def save_downloads(
    output: OutputFolder,
    downloads: DataFrame,
    responses: DataFrame,
    unanswered: str = "no_response",
) -> DataFrame:
    """Convert and save the selected responses, and add `status`, `file_name` and `data_rows` to each download.

    Each row of `downloads` holds an account, a lead type, a day and the response's ID, timestamp and HTTP status.
    File names are assigned and deduplicated first, so that each body is joined once and then converted and written
    by a single task. The written files are listed in `saved_files`.
    """
    staged = stage_with_metrics(
        downloads.withColumn(
            "file_name", dated_file_name(F.col("lead_type"), F.col("fetch_day"))
        )
    )
    is_http_ok = F.col("http_status").eqNullSafe(200)
    is_saved = F.isnotnull("data_rows")
    successful = staged.rows.filter(is_http_ok)
    to_parse = _latest_per_file(successful).unionByName(
        successful.select("response_id").distinct(), allowMissingColumns=True
    )
    parsed = _convert_and_write(output, to_parse, staged.count + 1, responses)

    results = successful.join(
        parsed.select("response_id", "fault", "data_rows").distinct(), "response_id"
    )
    results = results.unionByName(
        staged.rows.filter(~is_http_ok), allowMissingColumns=True
    ).withColumns(
        {
            "status": F.when(is_saved, "saved")
            .when(is_http_ok, "unreadable")
            .when(F.isnull("response_id"), unanswered)
            .otherwise("http_error"),
            "file_name": F.when(is_saved, F.col("file_name")),
        }
    )
    outcomes, files = run_concurrently(
        output.spark,
        lambda: output.replace(
            "download_outcomes", results, saved=F.count_if(is_saved)
        ),
        lambda: output.replace("saved_files", parsed.select(F.inline("saved"))),
    )
    latest_valid = _latest_per_file(outcomes.rows.filter(is_saved))
    summary = latest_valid.groupBy("lead_type").agg(
        F.count("*").alias("workbooks"), F.sum("data_rows").alias("data_rows")
    )

    def save_fallbacks() -> int:
        """Save an earlier download where a day's latest is unreadable, and return the number of files added."""
        fallbacks = latest_valid.join(
            files.rows, ["account_id", "file_name"], "left_anti"
        )
        if fallbacks.isEmpty():
            return 0
        written = _convert_and_write(output, fallbacks, staged.count, responses)
        return output.append("saved_files", written.select(F.inline("saved"))).count

    fallback_count, _ = run_concurrently(
        output.spark,
        save_fallbacks,
        lambda: output.replace("download_summary", summary),
    )
    output.report(
        "downloads",
        requested=outcomes.count,
        **outcomes.metrics,
        files=files.count + fallback_count,
    )
    return outcomes.rows


def _latest_per_file(downloads: DataFrame) -> DataFrame:
    """A later download of the same day overwrites an earlier one."""
    return last_per_key(
        downloads, ["account_id", "file_name"], ["fetched_at", "response_id"]
    )


def _convert_and_write(
    output: OutputFolder, downloads: DataFrame, max_rows: int, responses: DataFrame
) -> DataFrame:
    """Parse the selected responses and write those with a `file_name`, salting hot response IDs across tasks."""
    target = F.struct(
        "account_id",
        with_extension("file_name", WORKBOOK_EXTENSION).alias("workbook"),
        "file_name",
    )
    hot_keys = find_hot_keys(downloads, ["response_id"], max_rows)
    salt = F.pmod(F.hash("account_id", "file_name"), "_pieces").alias("lot")
    salted_groups = hot_keys.with_pieces(downloads, ["response_id"]).groupBy(
        "response_id", salt
    )
    targets = salted_groups.agg(
        F.collect_list(F.when(F.isnotnull("file_name"), target)).alias("targets")
    )

    bodies = hot_keys.with_pieces(
        responses.filter("http_status = 200"), ["response_id"]
    ).selectExpr(
        "response_id", "explode(sequence(0, _pieces - 1)) AS lot", "body AS content"
    )
    # Parsing is expensive relative to the data size, so repartition explicitly to prevent AQE partition coalescing.
    num_partitions = estimate_partition_count(responses)
    join_keys = ["response_id", "lot"]
    files = bodies.repartition(num_partitions, *join_keys).join(
        targets.repartition(num_partitions, *join_keys).hint("shuffle_hash"), join_keys
    )
    return stage(save_workbooks(files.drop("lot"), f"{output.path}/{DOWNLOADS_FOLDER}"))
