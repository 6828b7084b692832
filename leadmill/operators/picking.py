"""Select the first or last row or value per key. Partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the first row per key in ascending `order`, with optional aggregates over all of the key's rows."""
    return _pick_per_key(F.min_by, df, keys, order, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the last row per key in ascending `order`, with optional aggregates over all of the key's rows."""
    return _pick_per_key(F.max_by, df, keys, order, aggs)


def _pick_per_key(select_fn, df, keys, order, aggs) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        select_fn(F.struct(*value_cols), F.struct(*order)).alias("_picked"),
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    return aggregated.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns], *aggs
    )


def first_filled(column: str, order: str) -> Column:
    """Aggregate a string column to its first non-null, non-empty value, ordered by the `order` column."""
    return F.expr(f"min_by(`{column}`, `{order}`) FILTER (WHERE `{column}` <> '')")


def last_filled(column: str, order: str) -> Column:
    """Aggregate a string column to its last non-null, non-empty value, ordered by the `order` column."""
    return F.expr(f"max_by(`{column}`, `{order}`) FILTER (WHERE `{column}` <> '')")
