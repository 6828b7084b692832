"""Exact co-occurrence counts for item pairs in baskets of any size.

Three optimisations limit pair explosion in very large baskets while keeping the counts exact:

- Items in fewer than `min_shared` baskets cannot be part of a frequent pair and are pruned.
- A frequent pair occurs in at least one basket outside the `min_shared - 1` largest, so those generate no candidate
  pairs. Each item has a bitmask of its membership in them, and the bits set for both items add to a pair's count.
- Any other large basket is split into blocks, and each pair of blocks is counted as a separate unit of work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.projection import select_with_aliases
from leadmill.storage.scratch import stage, stage_with_metrics

BLOCK_ITEMS = 256
MAX_LARGE_BASKETS = 62


def frequent_pairs(
    basket_items: DataFrame, min_shared: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the item pairs that occur in at least `min_shared` baskets, given `(basket, item)` rows.

    The output columns are `item_a`, `item_b`, `shared`, `baskets_a`, `baskets_b` and `lift`, with `item_a < item_b`.
    """
    basket_items = stage(basket_items.distinct())
    basket_sizes = stage_with_metrics(
        basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    )
    basket_bit = _large_basket_bitmask(
        basket_sizes.rows, min(min_shared - 1, MAX_LARGE_BASKETS)
    )
    frequent_items = stage(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("giants"))
        .filter(F.col("baskets") >= min_shared)
        .withColumn("id", F.monotonically_increasing_id())
    )
    large_baskets = basket_sizes.rows.filter(F.col("size") > block_items)
    pruned = (
        basket_items.filter(basket_bit == 0)
        .join(large_baskets, "basket", "left")
        .join(frequent_items, "item")
    )
    block = F.pmod(
        F.hash("item"), F.coalesce(F.ceil(F.col("size") / block_items), F.lit(1))
    )
    counts = _count_pairs(
        pruned.groupBy("basket", block.alias("block")).agg(
            F.collect_list("id").alias("ids")
        )
    )

    details = frequent_items.select("id", F.struct("item", "baskets", "giants"))
    counts = counts.join(details.toDF("low_id", "low"), "low_id").join(
        details.toDF("high_id", "high"), "high_id"
    )
    support = F.col("ordinary") + F.bit_count(
        F.col("low.giants").bitwiseAND(F.col("high.giants"))
    )
    pairs = select_with_aliases(
        counts, shared=support, a=F.least("low", "high"), b=F.greatest("low", "high")
    )
    return pairs.filter(F.col("shared") >= min_shared).selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "shared",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        f"double(shared) * {basket_sizes.count} / (double(a.baskets) * b.baskets) AS lift",
    )


def _large_basket_bitmask(basket_sizes: DataFrame, num_baskets: int) -> Column:
    """Map each of the `num_baskets` largest baskets to a unique bit, and all other baskets to 0."""
    largest = (
        basket_sizes.orderBy(F.desc("size"), "basket").limit(num_baskets).collect()
    )
    bits = [
        F.when(F.col("basket") == row.basket, 1 << index)
        for index, row in enumerate(largest)
    ]
    return F.coalesce(*bits, F.lit(0)).cast("bigint")


def _count_pairs(blocks: DataFrame) -> DataFrame:
    """Count the baskets for each pair of item IDs, covering pairs both within and across a basket's blocks."""
    within_block = blocks.selectExpr("ids", "ids AS other_ids", "true AS same_block")
    other_blocks = blocks.filter("block > 0").toDF("basket", "other_block", "other_ids")
    block_pairs = blocks.join(other_blocks, "basket").filter("block < other_block")
    cross_block = block_pairs.repartition("basket", "block", "other_block").selectExpr(
        "ids", "other_ids", "false AS same_block"
    )
    pairs = (
        within_block.unionByName(cross_block)
        .selectExpr("explode(ids) AS one", "other_ids", "same_block")
        .selectExpr("one", "explode(other_ids) AS other", "same_block")
        .filter("one < other OR NOT same_block")
    )
    pair_key = (
        F.least("one", "other").alias("low_id"),
        F.greatest("one", "other").alias("high_id"),
    )
    return pairs.groupBy(*pair_key).agg(F.count("*").alias("ordinary"))
