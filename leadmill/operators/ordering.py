"""Row numbers and running aggregates that never process a whole table, or a whole hot key, in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.operators.hot_keys import HotKeys, find_hot_keys
from leadmill.storage.scratch import pin

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Sort the rows and number them consecutively from `start`. The result preserves the sort order.

    Rows are numbered within each range partition; only one count per partition is collected to compute the offsets.
    """
    partitioned = pin(
        rows.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        )
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(name, partition_offset + F.col("_place")).drop(
        "_range", "_place"
    )


def range_partition_distinct(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Deduplicate rows into evenly sized partitions, each sorted by `keys`, with a single shuffle.

    A small key stays in one partition, and a hot key is split into ranges of `spread_by`, which should be nearly
    unique within the key. Keys are ordered by hash so that many consecutive small keys do not end up in one task.
    """
    partitioned = rows.withColumn("_key_hash", F.xxhash64(*keys)).repartitionByRange(
        "_key_hash", *spread_by
    )
    # Unlike `distinct`, a window deduplicates using the sort that is already required and needs no hash table.
    dedup_window = Window.partitionBy(*keys, *partitioned.drop(*keys).columns).orderBy(
        *keys
    )
    return (
        partitioned.withColumn("_copy", F.row_number().over(dedup_window))
        .filter("_copy = 1")
        .select(*rows.columns)
    )


class RunningAggregate(NamedTuple):
    """A running `F.sum`, `F.min` or `F.max` of a value, including or excluding the current row."""

    combine: Callable[[str], Column]
    value: Column
    with_current: bool = True


def running_count() -> RunningAggregate:
    """Return a running aggregate that gives the 1-based row number within each key."""
    return RunningAggregate(F.sum, F.lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot: HotKeys | None = None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows in the given order.

    A regular key uses one window partition. A hot key is range-partitioned by `order`, and each range is a separate
    window partition that starts with a seed row holding the aggregate of all preceding ranges.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    inputs = rows.withColumns({name: agg.value for name, agg in aggs.items()})
    if not hot:
        return _apply_window_aggregates(
            inputs, Window.partitionBy(*keys).orderBy(*order), aggs
        )

    tagged = hot.with_pieces(inputs, keys)
    hot_df, regular_df = (
        tagged.filter(condition).drop("_pieces")
        for condition in ("_pieces > 1", "_pieces = 1")
    )
    partitioned = pin(
        hot_df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        partitioned.groupBy(*keys, "_range")
        .agg(*[agg.combine(name).alias(name) for name, agg in aggs.items()])
        .withColumns(
            {
                name: agg.combine(name).over(preceding_ranges)
                for name, agg in aggs.items()
            }
        )
        .withColumn("_seed", F.lit(True))
    )
    seeded = seeds.unionByName(partitioned, allowMissingColumns=True).unionByName(
        regular_df, allowMissingColumns=True
    )
    seeded_window = Window.partitionBy(*keys, "_range").orderBy(
        F.asc_nulls_last("_seed"), *order
    )
    return (
        _apply_window_aggregates(seeded, seeded_window, aggs)
        .filter(F.isnull("_seed"))
        .select(*inputs.columns)
    )


def _apply_window_aggregates(rows, window, aggs) -> DataFrame:
    def get_frame(agg: RunningAggregate):
        return window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if agg.with_current else -1
        )

    return rows.withColumns(
        {name: agg.combine(name).over(get_frame(agg)) for name, agg in aggs.items()}
    )


def join_next_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Forward as-of join: add a `next` struct with the key's earliest event at or after each row's time.

    Both sides must have the `keys` and `time` columns. Ties between events are broken by their other columns. Rows
    and events are unioned and scanned in reverse time order, so no row is ever matched to more than one event.
    """
    payload_cols = [
        name for name in events.columns if name != time and name not in keys
    ]
    tiebreak_cols = [name for name in rows.columns if name != time and name not in keys]
    deduped_events = events.groupBy(*keys, time).agg(
        F.min(F.struct(time, *payload_cols)).alias("_event")
    )
    timeline = rows.unionByName(deduped_events, allowMissingColumns=True)
    reverse_order = [F.desc(time), F.isnull("_event"), *tiebreak_cols]
    matched = with_running_aggregates(
        timeline,
        keys,
        reverse_order,
        hot,
        next=RunningAggregate(F.min, F.col("_event")),
    )
    return matched.filter(F.isnull("_event")).drop("_event")
