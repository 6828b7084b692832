"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from leadmill.llm import jaccard_join, partenum
from leadmill.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from leadmill.llm.partenum import PartEnum
from leadmill.storage.scratch import stage
from tests.llm import plain
from tests.llm.samples import (
    apply_random_edits,
    get_executed_plan,
    generate_prose,
    table,
)
from tests.support.tables import assert_same_rows


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate variants straddling the threshold and size bands, a transitive chain, and boilerplate-heavy texts."""
    rng = Random(seed)
    texts = [None, "", " \t\n", "One", "one", "one two", "É", "é"]
    for num_words in (5, 7, 8, 9, 12, 19, 21, 36, 66, 70, 130, 260):
        original = generate_prose(rng, num_words)
        texts += [
            original,
            original.upper(),
            f"{original} {generate_prose(rng, max(1, (num_words - 4) // 3))}",
        ]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 1 + num_words // 25))
            for _ in range(12)
        ]
    chain = generate_prose(rng, 400).split()
    boilerplate = generate_prose(rng, 100)
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 300, 14)]
    texts += [
        f"{generate_prose(rng, rng.randint(5, 80))}\n{boilerplate}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(min_partitions=1), PartEnum(40, 2, 4), PartEnum(90, 1, 2)],
)
def test_signature_overlap_of_similar_sets_exceeds_slack(scheme):
    texts = generate_near_duplicates(1)
    bands = list(scheme.signatures(scheme.shingle_sets(pa.array(texts))))
    band_signatures = [
        {doc_id: (set(lists.of(i)), slack[i]) for i, doc_id in enumerate(ids)}
        for _, ids, lists, slack in bands
    ]
    sets = {
        doc_id: plain.shingles(text, scheme.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    for a, b in plain.similar(sets, scheme.min_percent):
        shared_bands = [
            (*band[a], *band[b]) for band in band_signatures if a in band and b in band
        ]
        assert any(
            len(sigs_a & sigs_b) > max(slack_a, slack_b)
            for sigs_a, slack_a, sigs_b, slack_b in shared_bands
        )


@pytest.fixture
def small_parts(low_limits, monkeypatch):
    monkeypatch.setattr(partenum, "SHARD_SHINGLES", 2_000)
    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", 6_000)


@pytest.mark.usefixtures("small_parts")
def test_groups_match_brute_force_with_null_and_duplicate_ids(spark):
    long_text = generate_prose(Random(0), 150_000)
    texts = dict(
        enumerate([*generate_near_duplicates(2), long_text, long_text[9_000:]], -50)
    )
    sets = {doc_id: plain.shingles(text) for doc_id, text in texts.items()}
    components = plain.label_components(sets, list(plain.similar(sets)))
    edge_cases = [
        (None, "one two"),
        (7, texts[7]),
        (900, "p q"),
        (901, "r s"),
        (902, "p q"),
        (902, "r s"),
    ]
    expected = [
        (None, 1, None),
        (7, len(sets[7]), components[7]),
        *[(doc_id, 1, 900) for doc_id in (900, 901, 902, 902)],
    ]
    expected += [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in texts]
    assert_same_rows(
        find_near_duplicate_groups(table(spark, [*texts.items(), *edge_cases])).drop(
            "class_id"
        ),
        expected,
    )


@pytest.mark.usefixtures("small_parts")
def test_finds_all_similar_class_pairs_with_jaccard_scores(spark):
    texts = dict(enumerate(generate_near_duplicates(3)))
    sets = {doc_id: plain.shingles(text) for doc_id, text in texts.items()}
    class_ids = {
        doc_id: (
            min(other for other in sets if sets[other] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in sets.items()
    }
    membership, edges = find_similar_pairs(table(spark, texts.items()))
    assert_same_rows(membership.drop("n_shingles"), list(class_ids.items()))
    expected = plain.similar({doc_id: sets[doc_id] for doc_id in class_ids.values()})
    assert 0.75 in expected.values()
    assert_same_rows(edges, [(*pair, jaccard) for pair, jaccard in expected.items()])


def test_postings_size_is_independent_of_shard_count(spark):
    rng = Random(4)
    texts = table(
        spark, [(10**15 + i, generate_prose(rng, 200)) for i in range(60)]
    ).select("doc_id", "text")
    no_salted_keys = spark.sparkContext.broadcast(
        np.full((3, 1), np.iinfo(np.int64).max)
    )

    def count_posting_bytes(num_shards: int) -> int:
        postings = partenum._build_postings(
            texts, PartEnum(), [num_shards] * 33, no_salted_keys
        ).collect()
        return sum(
            len(value)
            for row in postings
            for value in row
            if isinstance(value, bytes | bytearray)
        )

    assert count_posting_bytes(5_000) == count_posting_bytes(1) > 0


def test_exact_duplicates_emit_no_signatures(spark, monkeypatch):
    indexed_ids = []

    def record_indexed_ids(texts, *args):
        indexed_ids.extend(row.doc_id for row in texts.collect())
        return partenum.meeting_places(texts, *args)

    monkeypatch.setattr(jaccard_join, "meeting_places", record_indexed_ids)
    groups = find_near_duplicate_groups(
        table(spark, [(1, "p q"), (2, "P  Q"), (3, "p q"), (3, "r s"), (4, "r s")])
    )
    assert set(indexed_ids) == {1, 3}
    assert_same_rows(
        groups.select("doc_id", "component_id"),
        [(doc_id, 1) for doc_id in (1, 2, 3, 3, 4)],
    )


def test_finds_pairs_regardless_of_id_gap(spark):
    rng = Random(5)
    pairs = [
        (1, 2),
        (3, 3 + 2**8),
        (4, 4 + 2**16),
        (5, 5 + 2**32),
        (-(2**63), 2**63 - 1),
    ]
    # Each pair falls in its own size band.
    texts = [generate_prose(rng, 20 << band) for band in range(len(pairs))]
    rows = [
        row
        for (a, b), text in zip(pairs, texts)
        for row in ((a, text), (b, f"{text} more"))
    ]
    _, edges = find_similar_pairs(table(spark, rows).coalesce(1))
    assert_same_rows(edges.select("a", "b"), pairs)


def test_candidate_clusters_scan_corpus_once_and_pair_each_distinct_text_once(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plans = []
    monkeypatch.setattr(
        jaccard_join,
        "stage",
        lambda df: plans.append(get_executed_plan(df)) or stage(df),
    )
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, ""),
        (2, "b"),
        (2, ""),
        (3, "b"),
        (4, "apart"),
        (None, "a"),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, corpus_text string").toDF(
        "doc_id", "text"
    )
    buckets = spark.createDataFrame(
        [(1, 1, 9), (1, 2, 0), (1, 3, 0)], "place long, doc_id long, centrality long"
    )

    clusters = jaccard_join._build_candidate_clusters(buckets, texts).select(
        "centre", "centre_text", "doc_id", "text"
    )
    assert_same_rows(clusters, [(1, "a", 2, "b"), (1, "a", 2, ""), (1, "a", 3, "b")])
    plans.append(get_executed_plan(clusters))
    assert sum("corpus_text" in plan for plan in plans) == 1
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(doc_id#\d+L, text#", "".join(plans))
        )
        == 1
    )
    assert (
        plans[-1].count("Exchange hashpartitioning") == plans[-1].count("Sort [") == 4
    )
