"""Jobs that scan, validate and convert downloaded export files and list expired downloads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.concurrency import repartition_across_cores, run_concurrently
from leadmill.functions.exports import field_index, source_type
from leadmill.functions.links import CSV_EXTENSION, with_extension
from leadmill.functions.text import null_to_empty
from leadmill.functions.times import (
    SECONDS_PER_DAY,
    moment,
    parse_time,
    seconds_between,
)
from leadmill.operators.joins import anti_join_keys
from leadmill.operators.picking import last_per_key
from leadmill.operators.projection import select_with_aliases
from leadmill.settings import DEFAULT_RUN_TIME
from leadmill.sources.export_files import (
    FILE_COLUMNS,
    csv_file_rows,
    file_rows,
    is_csv,
    is_workbook,
    workbook_file_rows,
)
from leadmill.sources.export_rows import extract_lead_fields, with_reject_reason
from leadmill.sources.folders import DOWNLOADS_FOLDER
from leadmill.sources.tables import read_table
from leadmill.sources.workbooks import convert_workbooks
from leadmill.storage.named_files import write_account_files
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written, stage, stage_with_metrics


def csv_export_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each CSV export using its own header and return one row per non-empty cell, with values unchanged.

    Files that fail to parse produce no cells and are listed with the failure reason in `unreadable_files`.
    """
    return _scan_cells(
        csv_file_rows(read_table(spark, input_dir, "export_files")), output_dir
    )


def workbook_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the first sheet of each Excel export and return one row per non-empty cell.

    Unreadable workbooks produce no cells and are listed with the failure reason in `unreadable_files`.
    """
    return _scan_cells(
        workbook_file_rows(read_table(spark, input_dir, "export_files")), output_dir
    )


def workbook_lead_dates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve lead timestamps in Excel exports, handling custom date formats and the 1904 date system.

    `date_form` is 'builtin' or 'custom' for numeric cells with a date format. All other cells are 'plain' and are
    parsed as text where possible. Unreadable workbooks are listed with the failure reason in `unreadable_files`.
    """
    parsed_rows = workbook_file_rows(
        read_table(spark, input_dir, "export_files"), with_dates=True
    )
    dated_rows = parsed_rows.withColumn(
        "cell", F.get("dates", field_index("date"))
    ).drop("dates")
    leads = extract_lead_fields(
        dated_rows, ["email", "date"], kept=(*FILE_COLUMNS, "fault", "row_no", "cell")
    )
    return select_with_aliases(
        _record_unreadable_files(leads, output_dir).filter("email <> ''"),
        "file_id",
        "row_no",
        "email",
        date_form=F.coalesce("cell.form", F.lit("plain")),
        lead_at=parse_time(F.coalesce("cell.moment", "date")),
    )


def _scan_cells(parsed_rows: DataFrame, output_dir: str | None) -> DataFrame:
    return explode_non_empty_cells(_record_unreadable_files(parsed_rows, output_dir))


def _record_unreadable_files(
    parsed_rows: DataFrame, output_dir: str | None
) -> DataFrame:
    """Stage the rows so files are parsed only once, and write parse failures to `unreadable_files`."""
    staged_rows = stage(parsed_rows)
    with OutputFolder(staged_rows.sparkSession, output_dir) as output:
        output.replace("unreadable_files", unreadable_files(staged_rows))
    return staged_rows


def explode_non_empty_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its position and column header."""
    cells = rows.select(
        "file_id", "row_no", "header", F.posexplode("cells").alias("place", "cell")
    )
    return select_with_aliases(
        cells.filter("cell <> ''"),
        "file_id",
        "row_no",
        col_no=F.col("place") + 1,
        header=null_to_empty(F.get("header", "place")),
        cell=F.col("cell"),
    )


def unreadable_files(parsed_rows: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with `fault` aliased as `reason`."""
    return parsed_rows.filter("fault IS NOT NULL").selectExpr(
        *FILE_COLUMNS, "fault AS reason"
    )


def export_file_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate downloaded files before import to catch those that would silently produce no leads.

    Files whose verdict is neither 'ok' nor 'ignored' are written to `quarantined_files`.
    """
    with OutputFolder(spark, output_dir) as output:
        verdicts = output.replace(
            "file_verdicts",
            validate_files(read_table(spark, input_dir, "export_files")),
        ).rows
        output.replace(
            "quarantined_files", verdicts.filter("verdict NOT IN ('ok', 'ignored')")
        )
    return verdicts.select(
        "file_id", "file_format", "source_type", "verdict", "data_rows", "leads"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's format, source type, verdict and counts. Content in unsupported formats is never read."""
    file_counts = (
        with_reject_reason(file_rows(files))
        .groupBy(
            *FILE_COLUMNS,
            "fault",
            (field_index("email") >= 0).alias("has_email_column"),
        )
        .agg(
            F.count("row_no").alias("data_rows"),
            F.count_if(F.isnull("reason")).alias("leads"),
        )
    )
    is_ignored = ~is_csv() & ~is_workbook()
    is_readable = F.isnull("fault")
    return select_with_aliases(
        file_counts.unionByName(
            files.filter(is_ignored).select(*FILE_COLUMNS), allowMissingColumns=True
        ),
        *FILE_COLUMNS,
        "fault",
        file_format=F.when(is_csv(), "csv")
        .when(is_workbook(), "xlsx")
        .otherwise("other"),
        source_type=source_type(),
        verdict=F.when(is_ignored, "ignored")
        .when(~is_readable, "unreadable")
        .when(~F.col("has_email_column"), "no_email_column")
        .when(F.col("data_rows") == 0, "no_rows")
        .when(F.col("leads") == 0, "no_leads")
        .otherwise("ok"),
        data_rows=F.when(is_readable, F.col("data_rows")),
        leads=F.when(is_readable, F.col("leads")),
    )


def workbooks_to_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each downloaded workbook to `downloads/<account>/<stem>.csv`, skipping unreadable ones.

    Failures are listed with their reason in `failed_workbooks`. Written files are listed with their `path` in
    `saved_files`, since unsafe or overlong names are sanitized. A rerun overwrites files with the same name.
    """
    with OutputFolder(spark, output_dir) as output:
        conversions = convert_downloads(read_table(spark, input_dir, "export_files"))
        save_conversions(output, conversions)
    status = F.when(F.isnull("fault"), "converted").otherwise("failed").alias("status")
    return conversions.rows.select(
        "file_id", "account_id", status, "csv_name", "data_rows", "filled_cells"
    )


def convert_downloads(files: DataFrame) -> Written:
    """Convert each workbook and stage its CSV name and content, or its error, so it is parsed only once."""
    csv_name = F.when(F.isnull("fault"), with_extension("file_name", CSV_EXTENSION))
    return stage_with_metrics(
        convert_workbooks(
            repartition_across_cores(files.filter(is_workbook()))
        ).withColumn("csv_name", csv_name)
    )


def converted_files(conversions: DataFrame) -> DataFrame:
    """Return the successfully converted CSV files in the same schema as the downloads."""
    return conversions.filter("fault IS NULL").selectExpr(
        "file_id",
        "account_id",
        "csv_name AS file_name",
        "modified_at",
        "csv AS content",
    )


def save_conversions(output: OutputFolder, conversions: Written) -> None:
    """Write the latest CSV per account and file name, and record the saved files and failed workbooks.

    Deduplication uses only file metadata, so content goes directly from the staged table to the output files.
    """
    files = converted_files(conversions.rows)
    latest_metadata = last_per_key(
        files.drop("content"), ["account_id", "file_name"], ["modified_at", "file_id"]
    )
    latest_files = anti_join_keys(
        files,
        files.join(latest_metadata, "file_id", "left_anti"),
        "file_id",
        conversions.count,
    )
    saved_files, failed_workbooks = run_concurrently(
        output.spark,
        lambda: output.replace(
            "saved_files",
            write_account_files(latest_files, f"{output.path}/{DOWNLOADS_FOLDER}"),
        ),
        lambda: output.replace("failed_workbooks", unreadable_files(conversions.rows)),
    )
    output.report(
        "conversion",
        csv_files=saved_files.count,
        failed_workbooks=failed_workbooks.count,
    )


def download_retention(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    keep_days: int = 7,
) -> DataFrame:
    """List downloads older than `keep_days` days in `expired_files`. Deleting them is left to the user."""
    cutoff = moment(run_time - timedelta(days=keep_days))
    expired = select_with_aliases(
        read_table(spark, input_dir, "export_files").filter(
            F.col("modified_at") < cutoff
        ),
        *FILE_COLUMNS,
        "modified_at",
        size_bytes=F.length("content").cast("bigint"),
        age_days=F.floor(
            seconds_between(F.col("modified_at"), moment(run_time)) / SECONDS_PER_DAY
        ).cast("int"),
    )
    with OutputFolder(spark, output_dir) as output:
        written = output.replace(
            "expired_files",
            expired,
            expired_bytes=F.coalesce(F.sum("size_bytes"), F.lit(0)),
        )
        output.report("retention", expired_files=written.count, **written.metrics)
    return written.rows
