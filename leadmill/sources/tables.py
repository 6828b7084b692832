"""Read the input tables with explicit schemas.

An input folder stores each table as `<name>.parquet`, either a file or a folder of files. Instead of `export_files`,
it may contain the raw files under `downloads/<account id>/`. The output folder of one job is also a valid input folder
for a downstream job.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadmill.fields import CONTACT_PROPERTIES, LEAD_FIELDS, SHEET_SYNC_PROPERTIES
from leadmill.sources.folders import DOWNLOADS_FOLDER, read_download_folder
from leadmill.storage.output_folder import OutputFolder, Table
from leadmill.storage.paths import SharedPath


def _string_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "master_leads": f"lead_id bigint, {_string_columns_ddl(LEAD_FIELDS)}",
    "export_rows": (
        "export_id bigint, row_no int, account_id bigint, file_name string, fetched_at timestamp_ntz, "
        "header array<string>, cells array<string>"
    ),
    "export_files": "file_id bigint, account_id bigint, file_name string, modified_at timestamp_ntz, content binary",
    "panel_pages": (
        "page_id bigint, visit_id bigint, account_id bigint, fetched_at timestamp_ntz, page_kind string, "
        "url string, http_status int, html string"
    ),
    "folder_listings": "listing_id bigint, page_id bigint, listed_at timestamp_ntz, file_names array<string>",
    "lead_keys": "account_id bigint, lead_type string, download_key string",
    "download_responses": "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, body binary",
    "sheet_rows": "sheet_id bigint, row_no int, cells array<string>",
    "crm_contacts": (
        f"contact_id bigint, email string, {_string_columns_ddl(CONTACT_PROPERTIES + SHEET_SYNC_PROPERTIES)}, updated_at timestamp_ntz"
    ),
    "list_members": "list_id string, contact_id bigint, added_at timestamp_ntz",
    "crm_calls": (
        "call_id bigint, run_id bigint, called_at timestamp_ntz, email string, operation string, "
        "http_status int, latency_ms int, response string"
    ),
    "match_reviews": (
        "review_id bigint, lead_id_a bigint, lead_id_b bigint, same_person int, reviewed_at timestamp_ntz"
    ),
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing from an input folder."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from an input folder."""
    parquet_path = SharedPath(spark, f"{folder}/{name}.parquet")
    if parquet_path.exists():
        return spark.read.schema(SCHEMAS[name]).parquet(parquet_path.uri)
    if (
        name == "export_files"
        and SharedPath(spark, f"{folder}/{DOWNLOADS_FOLDER}").exists()
    ):
        return read_download_folder(spark, f"{folder}/{DOWNLOADS_FOLDER}")
    upstream_output = OutputFolder(spark, folder)
    if name not in upstream_output:
        raise MissingTableError(f"{folder} has no table {name}")
    return upstream_output.read(name)


def get_or_create_working_copy(
    output: OutputFolder, input_dir: str, name: str, required: bool = True
) -> DataFrame:
    """Return a table that a job maintains in its output folder, initializing it from the input table on first use.

    The copy is a shallow clone that references the input files, so no data is rewritten regardless of table size.
    If those files change later, reading the copy raises `InputChangedError` instead of returning different rows.
    A table that is not `required` starts empty if it is missing from the input folder.
    """
    if name not in output:
        table = _locate_table(output.spark, input_dir, name)
        if required and not table.folders:
            raise MissingTableError(f"{input_dir} has no table {name}")
        output.adopt(name, table)
    return output.read(name)


def _locate_table(spark: SparkSession, folder: str, name: str) -> Table:
    schema = StructType.fromDDL(SCHEMAS[name]).jsonValue()
    parquet_path = SharedPath(spark, f"{folder}/{name}.parquet")
    if parquet_path.exists():
        return Table([parquet_path.uri], schema)
    upstream_output = OutputFolder(spark, folder)
    if name in upstream_output:
        return dataclasses.replace(
            upstream_output.tables[name], folders=upstream_output.locations(name)
        )
    return Table([], schema)
