"""Detect hot keys, which have too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.broadcasts import broadcast_if_small
from leadmill.settings import HOT_KEY_ROWS
from leadmill.storage.scratch import Written, stage_with_metrics

# Number of salt buckets for a key at the hot-key threshold. Larger keys get more buckets of the same size.
SALT_BUCKETS_AT_THRESHOLD = 4


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for hot keys, indexed by key hash. They affect partition balance only, never results."""

    table: Written | None = None

    def __bool__(self) -> bool:
        return self.table is not None and self.table.count > 0

    def with_pieces(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add `_pieces`, the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        if not self:
            return df.withColumn("_pieces", F.lit(1))
        hot_keys = broadcast_if_small(self.table.rows, self.table.count)
        joined = df.join(hot_keys, F.xxhash64(*keys) == F.col("_hot_hash"), "left")
        return joined.drop("_hot_hash").fillna({"_pieces": 1})


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None = None
) -> HotKeys:
    """Find keys whose row count exceeds the threshold, reading only the key columns and shuffling only their hashes.

    The count is skipped if the known upper bound `max_rows_per_key` is within the threshold.
    """
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    if max_rows_per_key is not None and max_rows_per_key <= threshold:
        return HotKeys()
    hot_key_counts = (
        df.groupBy(F.xxhash64(*keys).alias("_hot_hash"))
        .count()
        .filter(F.col("count") > threshold)
    )
    num_buckets = (
        F.ceil(F.col("count") * SALT_BUCKETS_AT_THRESHOLD / threshold)
        .cast("int")
        .alias("_pieces")
    )
    return HotKeys(stage_with_metrics(hot_key_counts.select("_hot_hash", num_buckets)))
