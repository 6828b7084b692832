"""Deterministic pseudorandom numbers hashed from row values, so task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )
