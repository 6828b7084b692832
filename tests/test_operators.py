"""Tests comparing operators with brute-force results, including on skewed keys and high-diameter graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadmill.operators import set_similarity
from leadmill.operators.co_occurrence import frequent_pairs
from leadmill.operators.components import connected_components
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.ids import next_id
from leadmill.operators.joins import (
    salt_many_to_many,
    lookup_join,
    prefilter_by_key_hash,
    filter_new_keys,
)
from leadmill.operators.near_spellings import one_edit_links, text_digest
from leadmill.operators.ordering import (
    RunningAggregate,
    join_next_event,
    number_rows,
    with_running_aggregates,
    running_count,
)
from leadmill.operators.set_similarity import TOKENS_PER_BUCKET, jaccard_join
from leadmill.settings import HOT_KEY_ROWS
from leadmill.storage.scratch import stage_with_metrics
from tests.plain.companies import find_components, similar_pairs, within_one_edit
from tests.support.tables import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("low_limits")


def create_df(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has two thirds of the rows and every other key has one row."""
    return spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key", "id * 7919 % 1009 AS value"
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in to_tuples(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_find_hot_keys_detects_only_frequent_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert to_tuples(
        hot_keys.with_pieces(skewed, ["key"])
        .filter("_pieces > 1")
        .select("key")
        .distinct()
    ) == [(0,)]
    assert not find_hot_keys(skewed, ["id"])


def test_find_hot_keys_does_not_limit_key_count(spark):
    assert (
        find_hot_keys(
            spark.range(12_000).selectExpr("id % 3000 AS key"), ["key"]
        ).table.count
        == 3_000
    )


def test_prefilter_applies_above_broadcast_limit(spark, skewed):
    assert_same_rows(
        prefilter_by_key_hash(skewed, stage_with_metrics(spark.range(40)), ["id"]),
        skewed.filter("id < 40"),
    )


def test_next_id_avoids_int64_overflow(spark):
    assert next_id("id", create_df(spark, [(-5,), (7,), (2**63 - 1,)], "id")) == 8
    assert next_id("id", create_df(spark, [(2**63 - 1,)], "id")) == 1


def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered_df = number_rows(skewed, [F.desc("value"), "id"], "number", start=10)
    sorted_rows = sorted(to_tuples(skewed), key=lambda row: (-row[2], row[0]))
    assert to_tuples(numbered_df) == [
        (*row, number) for number, row in enumerate(sorted_rows, 10)
    ]
    assert largest_task_share(numbered_df) < 0.25


def test_running_aggregates_match_window_functions_without_partition_skew(skewed):
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        [F.desc("value"), "id"],
        number=running_count(),
        least=RunningAggregate(F.min, F.expr("if(id % 500 = 1, id, NULL)")),
        greatest_before=RunningAggregate(F.max, F.col("id"), with_current=False),
    )
    window = Window.partitionBy("key").orderBy(F.desc("value"), "id")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.min(F.expr("if(id % 500 = 1, id, NULL)")).over(window),
        F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(actual_df, expected_df)
    assert largest_task_share(actual_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.range(0, 3_000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.25


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            skewed,
            spark.range(3).selectExpr("int(id) AS key"),
            ["key"],
            spread_by=["id"],
        )


@pytest.mark.parametrize("batch_size", [4, 40])
def test_filter_new_keys_below_and_above_broadcast_limit(spark, skewed, batch_size):
    new_keys_df = filter_new_keys(
        stage_with_metrics(spark.range(batch_size).toDF("key")), skewed, ["key"]
    )
    assert_same_rows(new_keys_df, [(key,) for key in range(batch_size) if key % 3])


def test_next_event_is_the_earliest_at_or_after_the_row(spark):
    randrange = random.Random(1).randrange
    rows, events = (
        [(randrange(3), randrange(40), number) for number in range(size)]
        for size in (200, 60)
    )
    matched_df = join_next_event(
        create_df(spark, rows, "key", "at", "row"),
        create_df(spark, events, "key", "at", "event"),
        ["key"],
        "at",
    )
    expected = [
        (
            *row,
            min(
                [e for e in events if e[0] == row[0] and e[1] >= row[1]], default=[None]
            )[-1],
        )
        for row in rows
    ]
    assert_same_rows(matched_df.select("key", "at", "row", "next.event"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    randrange = random.Random(2).randrange
    edges = [(node, node + 1) for node in range(500)] + [
        (1_000, 1_001 + leaf) for leaf in range(300)
    ]
    edges += [(randrange(2_000, 2_300), randrange(2_300, 2_600)) for _ in range(250)]
    nodes_by_component = defaultdict(set)
    for node, component in to_tuples(
        connected_components(
            create_df(spark, edges + [(9, 9), (9_999, 9_999)], "a", "b")
        )
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        find_components(
            {endpoint for edge in edges for endpoint in edge}, edges
        ).values()
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_one_edit_links_produce_same_components_as_pairwise_comparison(spark):
    all_texts = [
        "".join(chars)
        for length in range(3, 7)
        for chars in product("ab😀", repeat=length)
    ]
    texts = random.Random(3).sample(all_texts, 120)
    texts_df = create_df(spark, [(text,) for text in texts], "text")
    text_by_digest = dict(to_tuples(texts_df.select(text_digest("text"), "text")))
    edges = [
        (text_by_digest[a], text_by_digest[b])
        for a, b in to_tuples(one_edit_links(texts_df))
    ]
    assert all(within_one_edit(*edge) for edge in edges)
    assert find_components(texts, edges) == find_components(
        texts, [pair for pair in combinations(texts, 2) if within_one_edit(*pair)]
    )


@pytest.mark.parametrize("threshold", [0.7, 0.5, 1.0])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    sizes = [
        (3, 1),
        (3, 2),
        (4, 3),
        (5, 4),
        (11, 7),
        (12, 10),
        *[
            (2 * TOKENS_PER_BUCKET + 6, 2 * TOKENS_PER_BUCKET + offset)
            for offset in (-3, 0)
        ],
        *[
            (4 * TOKENS_PER_BUCKET + 14, 4 * TOKENS_PER_BUCKET + offset)
            for offset in (-14, 0, 1, 9)
        ],
    ]
    left_sets, right_sets = (
        {
            f"{side}{n}": set(rng.sample(range(vocab_size), size))
            for n, (vocab_size, size) in enumerate(sizes * 12)
        }
        for side in "lr"
    )
    rows = [
        (name, list(tokens), name in right_sets)
        for name, tokens in (left_sets | right_sets).items()
    ]
    joined_df = jaccard_join(
        create_df(spark, rows, "name", "tokens", "is_right"), threshold
    )
    assert_same_rows(joined_df, similar_pairs(left_sets, right_sets, threshold))


def test_salted_join_emits_each_pair_once_and_limits_bucket_size(spark):
    key_sizes = ([60, 1, 9], [40, 2])
    left_rows, right_rows = (
        [(key, n) for key, size in enumerate(sizes) for n in range(size)]
        for sizes in key_sizes
    )
    left_df, right_df = salt_many_to_many(
        create_df(spark, left_rows, "key", "id"),
        create_df(spark, right_rows, "key", "id"),
        ["key"],
        "id",
    )
    joined_rows = to_tuples(
        left_df.join(right_df.withColumnRenamed("id", "other"), ["key", "tile"])
    )
    expected = [
        (key, left_id, right_id)
        for key, left_id in left_rows
        for right_key, right_id in right_rows
        if key == right_key
    ]
    assert (
        sorted((key, left_id, right_id) for key, _, left_id, right_id in joined_rows)
        == expected
    )
    assert max(Counter(row[:2] for row in joined_rows).values()) < len(joined_rows) / 20


def test_jaccard_join_distributes_skewed_candidates_across_partitions(
    spark, configure, monkeypatch
):
    configure({HOT_KEY_ROWS.setting: "10000"})
    candidate_dfs = []
    original_fn = set_similarity.meetings
    monkeypatch.setattr(
        set_similarity,
        "meetings",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    left_sets, right_sets = (
        {f"{side}{n}": {1, 2, 3} for n in range(count)}
        for side, count in (("l", 4_000), ("r", 5))
    )
    rows = [
        (name, list(tokens), name in right_sets)
        for name, tokens in (left_sets | right_sets).items()
    ]
    joined_df = jaccard_join(create_df(spark, rows, "name", "tokens", "is_right"), 0.7)
    assert_same_rows(joined_df, similar_pairs(left_sets, right_sets, 0.7))
    assert largest_task_share(candidate_dfs[0]) < 0.35


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_frequent_pair_counts_are_exact_for_oversized_and_multi_block_baskets(
    spark, min_shared
):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [60, 55, 40, 30, 30] + [1, 2, 3, 6] * 10
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in basket_items)
    expected = [
        (
            a,
            b,
            pair_count,
            item_counts[a],
            item_counts[b],
            pair_count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), pair_count in Counter(
            pair for items in baskets for pair in combinations(items, 2)
        ).items()
        if pair_count >= min_shared
    ]
    assert_same_rows(
        frequent_pairs(
            create_df(spark, basket_items * 2, "basket", "item"),
            min_shared,
            block_items=8,
        ),
        expected,
    )
