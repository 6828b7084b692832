"""Link strings at edit distance 1 without pairwise comparison.

Two distinct strings differ by one substitution if and only if deleting that position from both makes them equal,
and by one insertion if and only if deleting a character from one gives the other. Each string is therefore indexed
by all its single-deletion variants, and strings in the same group are linked to one representative.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.concurrency import repartition_across_cores
from leadmill.storage.scratch import stage


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest to use as a fixed-size key for the text in shuffles."""
    return F.unhex(F.md5(text))


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges `(a, b)` between digests of distinct `text` values, with the connectivity of all one-edit pairs."""
    nodes = repartition_across_cores(
        stage(texts.select("text", text_digest("text").alias("a")))
    )
    # Position 0 deletes nothing and yields the original string.
    positions = nodes.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length("text")))
    )
    variants = positions.select(
        "a",
        "gap",
        text_digest(F.expr("left(text, gap - 1) || substr(text, gap + 1)")).alias(
            "rest"
        ),
    )
    # Window partitions stay small: a variant is shared by at most one string per position and deleted character.
    exact_match = F.max(F.when(F.col("gap") == 0, F.col("a"))).over(
        Window.partitionBy("rest")
    )
    representative = F.min("a").over(Window.partitionBy("rest", "gap"))
    matches = variants.withColumn("shorter", exact_match).withColumn(
        "same_length", representative
    )
    return matches.select(
        "a", F.explode(F.array("shorter", "same_length")).alias("b")
    ).filter("a <> b")
