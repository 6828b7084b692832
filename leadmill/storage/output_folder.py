"""A job's output folder, in which all writes from a run are committed atomically.

Each write goes to a new folder `<table>/<commit number>-<id>`. Once all writes finish, a small manifest
`_commits/<commit number>.json` lists the folders that make up each table. A run that fails before committing is
invisible to readers, and a retry starts from the same state. Nothing is overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.storage.paths import SharedPath
from leadmill.storage.scratch import Written, new_scratch_path, write_with_metrics

log = logging.getLogger(__name__)

# Standard CSV that round-trips every value, including surrounding whitespace, quotes and line breaks.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An upserted table is compacted into one folder once it has more than this many.
MAX_UPSERT_FOLDERS = 16


class ConcurrentRunError(RuntimeError):
    """Another run committed to the same output folder while this one was in progress."""


class InputChangedError(RuntimeError):
    """Source files that a table or stream depends on have changed."""


@dataclass
class Table:
    """A table's manifest entry. With a `key`, rows in later folders supersede earlier rows with the same key.

    `shared` maps each externally owned folder to its fingerprint. `facts` holds statistics recorded by the last
    writer so that the next can avoid a table scan; any other write clears them.
    """

    folders: list[str]
    schema: dict
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    shared: dict[str, str] = field(default_factory=dict)
    facts: dict[str, int] = field(default_factory=dict)


class OutputFolder:
    """The tables and reports of an output folder. As a context manager, it commits when the block succeeds."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the latest commit under `path`. Without a path, a new folder on shared storage is used."""
        self.spark = spark
        self._root = SharedPath(spark, path or new_scratch_path(spark, "output"))
        self.path = self._root.uri
        commits = sorted(
            name for name in (self._root / "_commits").names() if name.endswith(".json")
        )
        manifest = (
            json.loads((self._root / f"_commits/{commits[-1]}").read_text())
            if commits
            else {}
        )
        self._number: int = manifest.get("number", 0)
        self._changed = False
        self._intact: set[tuple[str, str]] = set()
        self.tables = {
            name: Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self.reports: dict[str, dict] = manifest.get("reports", {})

    def __enter__(self) -> "OutputFolder":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def locations(self, name: str) -> list[str]:
        """Return a table's folders, oldest first. Raises `InputChangedError` if a shared folder was modified."""
        for folder, fingerprint in self.tables[name].shared.items() - self._intact:
            if SharedPath(self.spark, folder).stamp() != fingerprint:
                raise InputChangedError(
                    f"{folder} has changed since {name} in {self.path} was begun from it"
                )
            self._intact.add((folder, fingerprint))
        return [
            folder if ":/" in folder else f"{self.path}/{folder}"
            for folder in self.tables[name].folders
        ]

    def read(self, name: str, partition: str | None = None) -> DataFrame:
        """Read a table, including this run's uncommitted writes, optionally pruned to a `column=value` partition."""
        table = self.tables[name]
        folders = [
            folder
            for folder in self.locations(name)
            if partition is None or partition in folder.split("/")
        ]
        reader = (
            self.spark.read.format(table.format)
            .options(**table.options)
            .schema(StructType.fromJson(table.schema))
        )
        if not table.key or len(folders) == 1:
            return reader.load(folders)
        return _latest_per_key([reader.load(folder) for folder in folders], table.key)

    def adopt(self, name: str, table: Table) -> None:
        """Shallow-clone an external table as a working copy. Its files are shared and must not be modified."""
        fingerprints = {
            folder: SharedPath(self.spark, folder).stamp() for folder in table.folders
        }
        self._intact.update(fingerprints.items())
        self._set(name, replace(table, shared=fingerprints))

    def note(self, name: str, /, **facts: int) -> None:
        """Record statistics for the current version of a table."""
        self._set(
            name, replace(self.tables[name], facts=self.tables[name].facts | facts)
        )

    def replace(self, name: str, rows: DataFrame, **metrics: Column) -> Written:
        """Replace the table's contents with `rows`."""
        return self._write(name, rows, [], [], metrics)

    def append(self, name: str, rows: DataFrame, **metrics: Column) -> Written:
        """Append rows to a table without rewriting existing data."""
        table = self.tables.get(name)
        return self._write(
            name,
            rows,
            table.folders if table else [],
            table.key if table else [],
            metrics,
        )

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> Written:
        """Upsert `rows` by `key`, writing only those rows unless the table needs compaction."""
        written = self._write(
            name, rows, self.tables[name].folders if name in self else [], list(key), {}
        )
        if len(self.tables[name].folders) > MAX_UPSERT_FOLDERS:
            self.replace(name, self.read(name))
        return written

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_cols: Sequence[str],
        also: Sequence = (),
        are_sorted: bool = False,
    ) -> None:
        """Write `column=value` partitions, replacing all existing ones that match on the last partition column.

        Partition values in `also` are replaced even if no row has them. Set `are_sorted` to skip the shuffle when the
        rows are already sorted by the partition columns within each task.
        """
        folder = self._new_folder(name)
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        distributed = rows if are_sorted else rows.hint("rebalance", *partition_cols)
        distributed.write.partitionBy(*partition_cols).parquet(f"{self.path}/{folder}")
        new_paths = [
            f"{folder}/{partition}"
            for partition in (self._root / folder).names(depth=len(partition_cols))
        ]
        replaced = {path.rpartition("/")[2] for path in new_paths} | {
            f"{partition_cols[-1]}={value}" for value in also
        }
        existing_paths = self.tables[name].folders if name in self else []
        retained_paths = [
            path for path in existing_paths if path.rpartition("/")[2] not in replaced
        ]
        self._set(
            name,
            Table(
                [*retained_paths, *new_paths],
                rows.drop(*partition_cols).schema.jsonValue(),
            ),
        )

    def export_csv(self, name: str, rows: DataFrame, header: bool = True) -> None:
        """Replace the table's contents with `rows`, written as CSV part files numbered in row order."""
        folder = self._new_folder(name)
        options = {**CSV_OPTIONS, "header": str(header).lower()}
        rows.write.options(**options).csv(f"{self.path}/{folder}")
        self._set(name, Table([folder], rows.schema.jsonValue(), "csv", options))

    def report(self, name: str, /, **metrics: object) -> None:
        """Log a step's metrics and record them in the commit."""
        log.info("%s: %s", name, metrics)
        self.reports[name] = metrics
        self._changed = True

    def commit(self) -> None:
        """Atomically publish all writes since the last commit."""
        if not self._changed:
            return
        version = self._number + 1
        tables = {name: asdict(table) for name, table in self.tables.items()}
        temp_path = self._root / f"_commits/{uuid.uuid4().hex}.draft"
        temp_path.write_text(
            json.dumps(
                {"number": version, "reports": self.reports, "tables": tables}, indent=1
            )
        )
        if not temp_path.rename_to_new(self._root / f"_commits/{version:08d}.json"):
            raise ConcurrentRunError(
                f"another run has committed to {self.path}; start this one again"
            )
        self._number, self._changed = version, False
        log.info("committed %s to %s", sorted(tables), self.path)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by earlier commits and failed runs, which can be deleted once no reader uses them."""
        referenced = {
            tuple(folder.split("/")[:2])
            for table in self.tables.values()
            for folder in table.folders
        }
        return [
            f"{self.path}/{name}/{folder}"
            for name in self.tables
            for folder in sorted((self._root / name).names())
            if (name, folder) not in referenced and folder < f"{self._number + 1:08d}"
        ]

    def _write(
        self, name: str, rows: DataFrame, kept: list[str], key: list[str], metrics: dict
    ) -> Written:
        folder = self._new_folder(name)
        written = write_with_metrics(rows, f"{self.path}/{folder}", **metrics)
        if written.count or not kept:
            shared = self.tables[name].shared if kept else {}
            self._set(
                name,
                Table([*kept, folder], rows.schema.jsonValue(), key=key, shared=shared),
            )
        return written

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._number + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _set(self, name: str, table: Table) -> None:
        self.tables[name] = table
        self._changed = True


def _latest_per_key(layers: list[DataFrame], key: list[str]) -> DataFrame:
    base, *deltas = layers
    changes = reduce(
        DataFrame.unionByName,
        [delta.withColumn("_layer", F.lit(i)) for i, delta in enumerate(deltas)],
    )
    recency_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_layer")))
    latest_changes = (
        changes.withColumn("_age", recency_rank)
        .filter(F.col("_age") == 1)
        .select(*base.columns)
    )
    return latest_changes.unionByName(base.join(changes.select(*key), key, "left_anti"))
