"""Skew-resistant joins that avoid shuffling the large table where possible."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.broadcasts import broadcast_if_small
from leadmill.operators.hot_keys import HotKeys, find_hot_keys
from leadmill.settings import BROADCAST_KEYS, HOT_KEY_ROWS
from leadmill.storage.scratch import Written, stage, stage_with_metrics


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, as an inner, left, semi or anti join.

    Rows with a hot key are salted by a hash of the `spread_by` columns, and only that key's lookup rows are
    replicated per salt. Adaptive execution cannot handle this skew when the lookup is itself aggregated on the key.
    Pass `hot` if the hot keys are already known, or are cheaper to compute from a source other than `df`.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, list(keys), how)
    _require_same_types(df, lookup, keys)
    salted = (
        hot.with_pieces(df, keys)
        .withColumn("_salt", F.pmod(F.hash(*spread_by), "_pieces"))
        .drop("_pieces")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    replicated = (
        hot.with_pieces(lookup, keys).withColumn("_salt", all_salts).drop("_pieces")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salt_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `tile`, to both sides of a many-to-many join, for use as an additional join key.

    On each side, the rows of a hot key are split into blocks by a hash of `spread_by`, and each pair of left and
    right blocks gets its own salt. Every matching pair of rows is still joined exactly once, and the number of
    pairs per salt is roughly bounded by the hot-key threshold.
    """
    rows_per_block = isqrt(HOT_KEY_ROWS.of(left.sparkSession)) + 1
    tagged_keys = left.select(*keys, F.lit("left").alias("_side")).union(
        right.select(*keys, F.lit("right"))
    )
    block_aggs = {
        f"_{side}": F.ceil(F.count_if(F.col("_side") == side) / rows_per_block)
        for side in ("left", "right")
    }
    block_counts = tagged_keys.groupBy(*keys).agg(
        *[count.alias(name) for name, count in block_aggs.items()]
    )
    hot_keys = stage_with_metrics(block_counts.filter("_left * _right > 1"))

    def add_salt(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        joined = df.join(
            broadcast_if_small(hot_keys.rows, hot_keys.count), list(keys), "left"
        ).fillna(1, list(block_aggs))
        own_block = F.pmod(F.xxhash64(spread_by), F.col(own_col)).alias(own_col)
        other_blocks = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other_col) - 1)
        ).alias(other_col)
        replicated = joined.select(*df.columns, own_block, other_blocks)
        return replicated.select(
            *df.columns, (F.shiftleft("_left", 32) + F.col("_right")).alias("tile")
        )

    return add_salt(left, "_left", "_right"), add_salt(right, "_right", "_left")


def prefilter_by_key_hash(
    df: DataFrame, lookup: Written, keys: Sequence[str], are_distinct: bool = False
) -> DataFrame:
    """Keep only rows whose key hash occurs in `lookup`, to reduce the input to a join or other expensive operation."""
    _require_same_types(df, lookup.rows, keys)
    hashes = lookup.rows.select(F.xxhash64(*keys).alias("_wanted"))
    hashes = broadcast_if_small(
        hashes if are_distinct else hashes.distinct(), lookup.count
    )
    return df.join(hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def anti_join_keys(
    df: DataFrame, excluded: DataFrame, key: str, max_excluded: int
) -> DataFrame:
    """Anti join on `key`, broadcasting the excluded keys when there are few enough to avoid shuffling wide rows.

    The excluded keys are counted first, unless the upper bound `max_excluded` is within the broadcast threshold.
    """
    excluded_keys = excluded.select(key)
    if max_excluded > BROADCAST_KEYS.of(df.sparkSession):
        staged = stage_with_metrics(excluded_keys)
        excluded_keys = staged.rows
        max_excluded = staged.count
    return df.join(
        broadcast_if_small(excluded_keys, max_excluded), key, "left_anti"
    ).select(*df.columns)


def filter_new_keys(
    batch: Written, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing`. The batch is expected to have one row per key."""
    existing_keys = prefilter_by_key_hash(
        existing.select(*keys), batch, keys, are_distinct=True
    ).distinct()
    return batch.rows.join(existing_keys, list(keys), "left_anti").select(
        *batch.rows.columns
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like an unordered window but without moving a whole group to one task."""
    staged = stage(df)
    aggregated = staged.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return lookup_join(staged, aggregated, keys, spread_by)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if join key types differ, since equal values would hash differently and matches would be silently lost."""
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"the key {key} must have the same type on both sides")
