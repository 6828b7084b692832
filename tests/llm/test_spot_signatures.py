"""Tests for spot signatures and fingerprint matching against a pure-Python reference."""

from random import Random

import pytest
from pyspark.sql import functions as F

from leadmill.llm import spot_signatures as matching
from leadmill.llm.spot_signatures import (
    find_fingerprint_groups,
    likeness,
    match_fingerprints,
    spot_signatures,
    with_fingerprints,
)
from leadmill.settings import HOT_KEY_ROWS
from tests.llm import plain
from tests.llm.samples import apply_random_edits, generate_prose, table
from tests.support.tables import assert_same_rows, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "the",
    "the the the",
    "no anchors here at all",
    "Der Bär und die Öse",
    "x the",
]


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signature_similarity_matches_reference(spark, chain, distance):
    rng = Random(1)
    texts = [generate_prose(rng, num_words) for num_words in range(1, 80)]
    pairs = [(text, apply_random_edits(rng, text, 2)) for text in texts] + [
        (a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS
    ]
    sigs_a, sigs_b = (
        spot_signatures(F.col(name), chain=chain, distance=distance) for name in "ab"
    )
    pairs_df = table(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "id", "a", "b"
    )
    sets = [[plain.spots(text, chain, distance) for text in pair] for pair in pairs]
    assert_same_rows(
        pairs_df.select("id", F.size(sigs_a), likeness(sigs_a, sigs_b)),
        [
            (i, len(a), len(a & b) / len(a | b) if a | b else 1.0)
            for i, (a, b) in enumerate(sets)
        ],
    )


def test_fingerprint_ignores_boilerplate_but_changes_with_article_ending(spark):
    article = f"The {generate_prose(Random(2), 100_000)} the very end"
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}.\n© Example Ltd",
        article.replace(" end", " start"),
    ]
    result_df = with_fingerprints(
        table(spark, enumerate(texts)).withColumn("signatures", F.lit(1))
    )
    fingerprints = dict(to_tuples(result_df.select("doc_id", "fingerprint")))
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


@pytest.mark.parametrize("tile_pairs", ["4", "20000"])
def test_similar_class_pairs_match_brute_force(spark, configure, tile_pairs):
    configure({HOT_KEY_ROWS.setting: tile_pairs})
    rng = Random(3)
    originals = [
        generate_prose(rng, num_words)
        for num_words in (8, 12, 20, 30, 45, 70, 100, 150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            apply_random_edits(rng, text, edits % 5)
            for text in originals
            for edits in range(15)
        ],
    ]
    texts += [f"{text} {generate_prose(rng, len(text) // 18)}" for text in originals]
    sets = dict(enumerate(map(plain.spots, texts)))
    class_ids = {
        doc_id: min(other for other in sets if sets[other] == sigs)
        for doc_id, sigs in sets.items()
    }
    membership, edges = match_fingerprints(
        table(spark, [*enumerate(texts), (None, texts[9])])
    )
    assert_same_rows(membership.drop("fingerprint"), list(class_ids.items()))
    expected = plain.similar({doc_id: sets[doc_id] for doc_id in class_ids.values()})
    assert_same_rows(
        edges, [(*pair, similarity) for pair, similarity in expected.items()]
    )


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the row count of each inverted-index join, before any pruning."""
    counts, original_join = [], matching._meetings

    def count_and_join(probes, index):
        counts.append(original_join(probes, index).count())
        return original_join(probes, index)

    monkeypatch.setattr(matching, "_meetings", count_and_join)
    return counts


def test_groups_match_brute_force_with_null_and_duplicate_ids(spark, meetings):
    rng = Random(4)
    originals = [generate_prose(rng, num_words) for num_words in (12, 30, 45, 70, 100)]
    chain = generate_prose(rng, 260).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            apply_random_edits(rng, text, edits % 7)
            for text in originals
            for edits in range(40)
        ],
    ]
    texts += [" ".join(chain[start : start + 120]) for start in range(0, 140, 7)]
    sets = dict(enumerate(map(plain.spots, texts)))
    identical_pairs = [(a, b) for a in sets for b in sets if sets[a] == sets[b]]
    components = plain.label_components(sets, [*plain.similar(sets), *identical_pairs])
    edge_cases = [
        (None, texts[9]),
        (9, texts[9]),
        (900, "p q"),
        (901, "r s"),
        (902, "p q"),
        (902, "r s"),
    ]
    expected = [
        *components.items(),
        (9, components[9]),
        *[(doc_id, 900) for doc_id in (900, 901, 902, 902)],
    ]
    groups = find_fingerprint_groups(table(spark, [*enumerate(texts), *edge_cases]))
    assert_same_rows(groups.select("doc_id", "component_id"), expected)
    assert all(meetings)


def test_large_near_duplicate_group_avoids_all_pairs_join(spark, meetings):
    num_copies = 5_000
    original = generate_prose(Random(5), 100)
    groups = find_fingerprint_groups(
        table(
            spark,
            [
                (doc_id, f"the copy n{doc_id} {original}")
                for doc_id in range(num_copies)
            ],
        )
    )
    assert_same_rows(
        groups.select("class_id", "component_id"),
        [(doc_id, 0) for doc_id in range(num_copies)],
    )
    assert sum(meetings) < 20 * num_copies


def test_empty_table_has_no_matches(spark):
    empty_df = table(spark, [])
    assert all(
        df.isEmpty()
        for df in (*match_fingerprints(empty_df), find_fingerprint_groups(empty_df))
    )
