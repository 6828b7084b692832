"""Read raw files on shared storage as the input tables that the jobs expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from leadmill.operators.projection import select_with_aliases

# The subfolder of an input or output folder that holds each account's downloaded and converted files.
DOWNLOADS_FOLDER = "downloads"


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<folder>/<account id>/<name>` files as `export_files`. Files outside an account folder get account 0."""
    return _as_export_files(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def stream_download_folder(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the same files as `read_download_folder`, processing each path once."""
    file_reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _as_export_files(
        file_reader.option("recursiveFileLookup", "true").load(folder)
    )


def _as_export_files(files: DataFrame) -> DataFrame:
    account_id = F.regexp_extract("path", r"/(-?[0-9]+)/[^/]*\z", 1).try_cast("bigint")
    return select_with_aliases(
        files,
        file_id=F.xxhash64("path"),
        account_id=F.coalesce(account_id, F.lit(0)),
        file_name=F.substring_index("path", "/", -1),
        modified_at=F.col("modificationTime").cast("timestamp_ntz"),
        content=F.col("content"),
    )
