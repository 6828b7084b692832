"""Read the input tables as streaming file sources."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadmill.sources.folders import DOWNLOADS_FOLDER, stream_download_folder
from leadmill.sources.tables import SCHEMAS, MissingTableError
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.paths import SharedPath


class TableStream(NamedTuple):
    """A table's streaming DataFrame. For a table in an output folder, `folders` lists its committed locations."""

    rows: DataFrame
    folders: tuple[str, ...] = ()


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> TableStream:
    """Stream an input table, resolving its location like `read_table`. Uncommitted files are never read."""
    # Override maxFileAge: by default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    parquet_path = SharedPath(spark, f"{folder}/{name}.parquet")
    if parquet_path.exists():
        return TableStream(
            reader.schema(SCHEMAS[name]).parquet(
                _build_glob_pattern([parquet_path.uri])
            )
        )
    if (
        name == "export_files"
        and SharedPath(spark, f"{folder}/{DOWNLOADS_FOLDER}").exists()
    ):
        return TableStream(
            stream_download_folder(reader, f"{folder}/{DOWNLOADS_FOLDER}")
        )

    upstream_output = OutputFolder(spark, folder)
    if name not in upstream_output or upstream_output.tables[name].key:
        raise MissingTableError(f"{folder} has no table {name} that only grows")
    locations = upstream_output.locations(name)
    return TableStream(
        reader.schema(SCHEMAS[name]).parquet(
            _build_glob_pattern(locations or [parquet_path.uri])
        ),
        tuple(locations),
    )


def _build_glob_pattern(uris: list[str]) -> str:
    """Build a glob matching exactly the given URIs, since a file stream accepts only one folder or pattern."""
    roots, paths = zip(
        *[re.fullmatch(r"([^/]*(?://[^/]*)?/)(.*)", uri).groups() for uri in uris]
    )
    if len(set(roots)) > 1:
        raise ValueError(
            f"one stream cannot read from several stores: {sorted(set(roots))}"
        )
    escaped_paths = [re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path) for path in paths]
    return f"{roots[0]}{{{','.join(escaped_paths)}}}"
