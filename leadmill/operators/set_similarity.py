"""Exact Jaccard similarity join of token sets using prefix filtering (Wang, Li and Feng, SIGMOD 2012).

With tokens in a global order, rarest first, the first few tokens shared by two similar sets must fall in a short
prefix of both. Candidate pairs are generated by joining on a signature of two such tokens, pruned with two cheap
upper bounds on their overlap, and then verified in full. There are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.concurrency import repartition_across_cores
from leadmill.operators.joins import salt_many_to_many
from leadmill.settings import BROADCAST_KEYS
from leadmill.storage.scratch import stage, stage_with_metrics

# A set's tokens are hashed into buckets of about this size, and both tokens of a signature come from the same bucket.
# This keeps the number of signatures linear in the set size.
TOKENS_PER_BUCKET = 16


def jaccard_join(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all left-right pairs of sets with Jaccard similarity at or above `threshold`, which must be at least 1/8.

    `sets` has the columns `name`, `tokens` (distinct) and `is_right`. The result has `left`, `right` and `similarity`.
    """
    if not 2 / TOKENS_PER_BUCKET <= threshold <= 1:
        raise ValueError(f"no join is possible for a similarity of {threshold}")
    staged = stage_with_metrics(
        sets.withColumn("id", F.monotonically_increasing_id()),
        tokens=F.sum(F.size("tokens")),
    )
    ranked = stage(
        _sort_tokens_by_frequency(
            repartition_across_cores(staged.rows), staged.metrics["tokens"] or 0
        )
    )
    candidates = meetings(
        ranked, Fraction(threshold).limit_denominator(1_000)
    ).distinct()

    for side in ("left", "right"):
        full_sets = staged.rows.select("id", "name", "tokens").toDF(
            f"{side}_id", side, f"{side}_tokens"
        )
        candidates = candidates.join(full_sets, f"{side}_id")
    overlap = F.size(F.array_intersect("left_tokens", "right_tokens"))
    similarity = overlap / (F.size("left_tokens") + F.size("right_tokens") - overlap)
    return candidates.select("left", "right", similarity.alias("similarity")).filter(
        F.col("similarity") >= threshold
    )


def meetings(ranked: DataFrame, share: Fraction) -> DataFrame:
    """Return candidate `(left_id, right_id)` pairs with a common signature whose similarity may reach `share`.

    Hot signatures are salted: their sets are split into blocks on both sides, with one join key per pair of blocks.
    """
    size = F.col("size")
    left = _build_signatures(ranked.filter("NOT is_right"), share, size, size)
    right = _build_signatures(
        ranked.filter("is_right"),
        share,
        size * float(share) - 1,
        size / float(share) + 1,
    )
    left, right = salt_many_to_many(left, right, ["signature"], spread_by="id")
    candidates = (
        left.alias("a").hint("merge").join(right.alias("b"), ["signature", "tile"])
    )
    return candidates.filter(_may_reach_threshold(share)).selectExpr(
        "a.id AS left_id", "b.id AS right_id"
    )


def _sort_tokens_by_frequency(sets: DataFrame, total_tokens: int) -> DataFrame:
    """Return each set's token hashes by ascending frequency, its `size`, and a 64-bit XOR bitmap of tokens (`bits`).

    To bound the broadcast size, counts are broadcast only for tokens that make up a minimum fraction of the total.
    The rest are treated as equally rare; any order is correct as long as all sets use the same one.
    """
    tokens = sets.select(
        "id", "is_right", F.explode("tokens").alias("token")
    ).withColumn("token", F.xxhash64("token"))
    counts = tokens.groupBy("token").count()
    frequent_tokens = counts.filter(
        F.col("count") * float(BROADCAST_KEYS.of(sets.sparkSession)) >= total_tokens
    )
    return (
        tokens.join(F.broadcast(frequent_tokens), "token", "left")
        .groupBy("id", "is_right")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "ordered"
            ),
            F.count("*").alias("size"),
            F.expr("bit_xor(shiftleft(1L, int(token & 63)))").alias("bits"),
        )
    )


def _build_signatures(
    sets: DataFrame, share: Fraction, min_left_size: Column, max_left_size: Column
) -> DataFrame:
    """Build a signature for each token pair that could be the first same-bucket pair shared with a similar set.

    `misses` is the minimum number of unmatched tokens up to that pair. The left set's size determines the number of
    buckets (`colours`); with n buckets, two of any n + 1 shared tokens fall in the same one. A null after the last
    token acts as the second token when a single shared token is enough.
    """

    def get_bucket_bits(size: Column) -> Column:
        return (
            F.length(F.bin(F.floor(F.greatest(size / TOKENS_PER_BUCKET, F.lit(1))))) - 1
        )

    max_misses = (
        f"int(size * {share.denominator - share.numerator} div {share.denominator})"
    )
    same_bucket = "first -> nvl(pmod(first, colours) = pmod(second, colours), true)"
    return (
        sets.withColumn(
            "colour_bits",
            F.explode(
                F.sequence(
                    get_bucket_bits(min_left_size), get_bucket_bits(max_left_size)
                )
            ),
        )
        .selectExpr("*", "shiftleft(1, colour_bits) AS colours")
        .selectExpr("*", f"explode(sequence(1, {max_misses} + colours)) AS place")
        .selectExpr(
            "*",
            "get(ordered, place) AS second",
            "greatest(place - colours, 0) AS misses",
        )
        .selectExpr(
            "*", f"explode(filter(slice(ordered, 1, place), {same_bucket})) AS first"
        )
        .select(
            F.xxhash64("colours", "first", "second").alias("signature"),
            "is_right",
            "id",
            "size",
            "misses",
            "bits",
        )
    )


def _may_reach_threshold(share: Fraction) -> Column:
    """Check whether an upper bound on the overlap meets the similarity threshold.

    The overlap cannot exceed either set's size minus its misses, and each differing bit implies a differing token.
    """
    max_overlap = "least(a.size - a.misses, b.size - b.misses, (a.size + b.size - bit_count(a.bits ^ b.bits)) div 2)"
    return F.expr(
        f"{max_overlap} * {share.numerator + share.denominator} >= (a.size + b.size) * {share.numerator}"
    )
