"""Broadcast hints based on known row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.settings import BROADCAST_KEYS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most `max_rows` rows. Above the threshold, the join shuffles.

    The threshold assumes a single column, so the row count is multiplied by the number of columns.
    """
    return (
        F.broadcast(df)
        if max_rows * len(df.columns) <= BROADCAST_KEYS.of(df.sparkSession)
        else df
    )
