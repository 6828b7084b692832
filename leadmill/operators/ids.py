"""Find unused ID ranges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each run gets a contiguous range of at least 2**40 unused IDs.
_BLOCK_OFFSET_BITS = 40
_MAX_BLOCK_ID = (1 << (63 - _BLOCK_OFFSET_BITS)) - 1


def next_id(column: str, *tables: DataFrame, highest: int | None = None) -> int:
    """Return the smallest positive ID above the maximum of `column` in all tables. Pass `highest` if that is known.

    If too few IDs remain before 64-bit overflow, return the start of the first large unused range instead.
    """
    used_ids = reduce(DataFrame.union, [table.select(column) for table in tables])
    highest = max(
        (used_ids.agg(F.max(column)).first()[0] if highest is None else highest) or 0, 0
    )
    if highest >> _BLOCK_OFFSET_BITS < _MAX_BLOCK_ID:
        return highest + 1

    non_negative_ids = used_ids.filter(F.col(column) > 0).union(
        used_ids.sparkSession.range(1)
    )
    blocks = non_negative_ids.groupBy(
        F.shiftright(column, _BLOCK_OFFSET_BITS).alias("block")
    ).agg(F.max(column).alias("highest"))
    blocks_before_gap = blocks.join(
        blocks.selectExpr("block - 1 AS block"), "block", "left_anti"
    )
    last_id_before_gap = (
        blocks_before_gap.filter(F.col("block") < _MAX_BLOCK_ID)
        .agg(F.min("highest"))
        .first()[0]
    )
    if last_id_before_gap is None:
        raise OverflowError(f"the values of {column} leave no stretch of free ids")
    return last_id_before_gap + 1
