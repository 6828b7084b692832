"""Suffix array and longest common prefix (LCP) construction by prefix doubling (Manber and Myers, 1993) in Spark SQL.

A suffix's rank is the sorted position of the first suffix with the same prefix so far. Each iteration doubles the
prefix length by pairing a suffix's rank with the rank that many symbols later. Because ranks are positions, a group
that splits only re-ranks its own members and no global sort is needed. A sequence is finished as soon as the prefix
length exceeds its own, so later iterations process only the few long sequences. All joins are between
plain tables, so adaptive query execution can split the skewed partition of a very common symbol.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.ordering import RunningAggregate, with_running_aggregates
from leadmill.storage.scratch import stage, stage_with_metrics

# The rank of the empty suffix beyond the end of a sequence.
_END_SENTINEL = -1


@dataclass(frozen=True)
class SuffixArray:
    """`suffixes` holds the input rows with their `rank`, which increases in suffix order. Equal suffixes share a rank.

    `lcp` holds rows `(rank, lcp)`: the length of the common prefix with the previous rank. Zero lengths are omitted.
    """

    suffixes: DataFrame
    lcp: DataFrame


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Sort the suffixes of sequences given as rows `(sequence, position, symbol)`; other columns are passed through.

    Each `symbol` must be a non-negative integer whose gap to the next larger symbol is at least its occurrence count.
    The output also includes each suffix's `length` in symbols.
    """
    window = Window.partitionBy("sequence").orderBy("position")
    seq_length = (
        F.count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .cast("int")
    )
    initial_columns = {
        "rank": F.col("symbol"),
        "span": seq_length,
        "length": seq_length - F.row_number().over(window) + 1,
    }
    paired = stage_with_metrics(
        symbols.withColumns(
            {**initial_columns, "next": F.lead("symbol", 1, _END_SENTINEL).over(window)}
        )
    )

    ranked = paired.rows
    max_group_size = paired.count
    finished = []
    levels = []
    while True:
        pair_ranks = stage_with_metrics(
            _rank_pairs(ranked, max_group_size),
            largest=F.max("suffixes"),
            splits=F.count("previous"),
        )
        # The ranks have converged: if this iteration splits no group, no later one can.
        if not pair_ranks.metrics["splits"]:
            break
        levels.append(pair_ranks.rows)
        prefix_length = 1 << len(levels)
        max_group_size = pair_ranks.metrics["largest"]
        new_ranks = pair_ranks.rows.select("rank", "next", "name")
        reranked = (
            ranked.join(new_ranks, ["rank", "next"])
            .drop("rank")
            .withColumnRenamed("name", "rank")
        )
        staged = stage(
            reranked.withColumn(
                "next", F.lead("rank", prefix_length, _END_SENTINEL).over(window)
            )
        )
        finished.append(staged.filter(F.col("span") < prefix_length))
        ranked = staged.filter(F.col("span") >= prefix_length)

    suffixes = reduce(DataFrame.unionByName, [*finished, ranked]).drop("span", "next")
    empty_lcp = symbols.sparkSession.range(0).selectExpr("id AS rank", "0 AS lcp")
    return SuffixArray(suffixes, _compute_lcp(levels) if levels else empty_lcp)


def _rank_pairs(paired: DataFrame, max_group_size: int) -> DataFrame:
    """Return each `(rank, next)` pair with its new rank as `name` and the preceding pair's `next` as `previous`."""
    pairs = paired.groupBy("rank", "next").agg(F.count("*").alias("suffixes"))
    with_offsets = with_running_aggregates(
        pairs,
        ["rank"],
        ["next"],
        find_hot_keys(pairs, ["rank"], max_group_size),
        before=RunningAggregate(F.sum, F.col("suffixes"), with_current=False),
        previous=RunningAggregate(F.max, F.col("next"), with_current=False),
    )
    return with_offsets.selectExpr(
        "rank", "next", "previous", "suffixes", "rank + coalesce(before, 0) AS name"
    )


def _compute_lcp(levels: list[DataFrame]) -> DataFrame:
    """Compute the LCP of adjacent suffixes. A pair that splits when prefix length w is doubled has an LCP in [w, 2w).

    Binary search finds the remainder: look up the two halves of the differing ranks that follow, and continue with the
    second halves if the first match, otherwise with the first. The end sentinel has no halves and never matches.
    """
    adjacent_pairs = None
    for level, pair_ranks in reversed(list(enumerate(levels))):
        split_pairs = pair_ranks.dropna(subset="previous").selectExpr(
            "name AS rank", f"{1 << level} AS lcp", "previous AS lower", "next AS upper"
        )
        if adjacent_pairs is not None:
            for side in ("lower", "upper"):
                halves = pair_ranks.select("name", "rank", "next").toDF(
                    side, f"{side}_first", f"{side}_second"
                )
                adjacent_pairs = adjacent_pairs.join(halves, side, "left")
            refined = adjacent_pairs.withColumn(
                "agree", F.col("lower_first") == F.col("upper_first")
            ).selectExpr(
                "rank",
                f"lcp + if(agree, {1 << level}, 0) AS lcp",
                *[
                    f"if(agree, {side}_second, {side}_first) AS {side}"
                    for side in ("lower", "upper")
                ],
            )
            split_pairs = split_pairs.unionByName(refined)
        adjacent_pairs = split_pairs
    return adjacent_pairs.select("rank", "lcp")
