"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = "the of and to a in is that it for".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "document rank count key row lost good place digest parts size depth number".split()
)


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate text with about 40% common words and the rest sampled from a long-tailed vocabulary."""
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.4
            else f"w{int(20_000 ** rng.random())}"
        )
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random edits, each of which replaces, deletes or duplicates a word."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        deletion = [] if len(words) > 1 else ["x"]
        words[i : i + 1] = rng.choice(
            [[f"new{rng.randrange(5)}"], deletion, [words[i]] * 2]
        )
    return " ".join(words)


def table(spark: SparkSession, rows, *columns: str) -> DataFrame:
    """Build a multi-partition DataFrame of an id and text columns, plus extra columns to expose name collisions."""
    columns = columns or ("doc_id", "text")
    schema = pa.schema(
        {columns[0]: pa.int64()} | dict.fromkeys(columns[1:], pa.string())
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        {name: F.lit("clash") for name in CLASHING_COLUMNS}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
