"""Tests for the latent space against a dense SVD, and for detecting benchmark leaks injected among clean documents."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.decontamination import lcs_length, find_contamination
from leadmill.llm.latent_space import NUM_COLUMNS, PASSAGE, NUM_TERMS, fit_latent_space
from leadmill.llm.words import tokenize_alphanumeric
from tests.llm import plain
from tests.llm.samples import generate_prose, table
from tests.support.tables import to_dicts, to_tuples

WORDS = st.lists(st.integers(0, 4), max_size=90)


@settings(database=None, deadline=None, derandomize=True)
@given(WORDS, WORDS)
def test_lcs_length_matches_reference(item, words):
    assert lcs_length(item, words) == plain.subsequence_length(item, words)


def test_singular_values_match_dense_svd(spark):
    rng = Random(1)
    texts = [
        text
        for copies in range(5, 25)
        for text in [generate_prose(rng, PASSAGE)] * copies
    ]
    space = fit_latent_space(
        table(spark, enumerate(texts)), rank=16, power_iterations=1
    )
    matrix = np.zeros((len(texts), NUM_COLUMNS))
    for row, words in enumerate(
        tokenize_alphanumeric(pa.array(texts)).values.reshape(-1, PASSAGE)
    ):
        terms = np.unique(words % NUM_TERMS)
        weights = space.weights[terms]
        np.add.at(matrix[row], terms % NUM_COLUMNS, weights / np.linalg.norm(weights))
    np.testing.assert_allclose(
        space.singular_values, np.linalg.svd(matrix, compute_uv=False)[:16], rtol=1e-3
    )


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        f"other{i}" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def test_flags_copies_and_paraphrases_but_not_clean_documents(spark):
    rng = Random(2)
    items = [
        (item_id, generate_prose(rng, 14 + 2 * item_id), None) for item_id in range(40)
    ]
    question = generate_prose(rng, 45)
    items += [
        (40, question, "forty two apples"),
        (41, None, None),
        (42, "", None),
        (43, "of the", None),
        items[3],
    ]

    def embed_in_prose(text: str) -> str:
        return f"{generate_prose(rng, rng.randrange(100))} {text} {generate_prose(rng, rng.randrange(100))}"

    leaks = [
        (item_id, embed_in_prose(text.upper().replace(" ", ", ")))
        for item_id, text, _ in items[:40]
    ]
    leaks += [
        (item_id, embed_in_prose(replace_every_nth_word(text, 7)))
        for item_id, text, _ in items[8:40]
    ]
    leaks += [(5, items[5][1]), (9, f"{generate_prose(rng, 150_000)} {items[9][1]}")]
    leaks += [
        (
            40,
            embed_in_prose(f"{replace_every_nth_word(question, 3)}? Forty-two apples."),
        )
    ]
    clean = [
        None,
        "",
        "of the",
        embed_in_prose(replace_every_nth_word(question, 3)),
        " ".join(sorted(items[20][1].split())),
    ]
    cases = leaks + [
        (None, text) for text in clean + [generate_prose(rng, 200) for _ in range(200)]
    ]

    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    documents = table(spark, [*rows, rows[0], (None, items[1][1])])
    benchmark = table(spark, items, "item_id", "text", "solution")
    results = to_dicts(
        find_contamination(documents, benchmark, "solution", block_bytes=8_000)
    )
    assert len(results) == len(rows) + 1
    expected = {doc_id: item_id for doc_id, (item_id, _) in enumerate(cases)}
    assert {row["doc_id"]: row["item_id"] for row in results} == expected | {None: 1}
    assert all(
        row["contaminated"] == row["n_items"] == (row["item_id"] is not None)
        for row in results
    )


def test_detects_excerpts_reordered_sentences_and_copies_padded_with_repeated_words(
    spark,
):
    rng = Random(3)
    items = [
        generate_prose(rng, 16 if item_id % 2 else 60).split() for item_id in range(20)
    ]
    # Synthetic text, deliberately corrupted for this test.
    leaks = [
        (item_id, ["again"] * (40 + item_id) + items[item_id] + ["again"] * 40)
        for item_id in range(1, 20, 2)
    ]
    for item_id in range(0, 20, 2):
        words = items[item_id]
        leaks += [
            (item_id, words[:28]),
            (item_id, words[40:] + words[20:40] + words[:20]),
            (None, words[20:31]),
        ]
    leaks += [(None, [])] * 200
    texts = [
        " ".join(
            [generate_prose(rng, rng.randrange(100)), *words, generate_prose(rng, 90)]
        )
        for _, words in leaks
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), "item_id", "text")
    results = to_dicts(find_contamination(table(spark, enumerate(texts)), benchmark))
    assert {row["doc_id"]: row["item_id"] for row in results} == {
        doc_id: item_id for doc_id, (item_id, _) in enumerate(leaks)
    }


def test_detects_all_13_word_excerpts_and_full_copies_of_shorter_items(spark):
    rng = Random(4)
    items = [
        generate_prose(rng, size).split() for size in [*range(32, 92, 2), *range(6, 13)]
    ]
    leaks = [(item_id, items[item_id]) for item_id in range(30, len(items))]
    for item_id, words in enumerate(items[:30]):
        for length in (12, 13, 16, 20):
            start = rng.choice(
                [0, rng.randrange(len(words) - length), len(words) - length]
            )
            leaks += [
                (item_id if length >= 13 else None, words[start : start + length])
            ]

    def generate_filler() -> list[str]:
        return [f"other{rng.randrange(5_000)}" for _ in range(rng.randrange(80))]

    texts = [
        " ".join(generate_filler() + words + generate_filler()) for _, words in leaks
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), "item_id", "text")
    results = to_dicts(find_contamination(table(spark, enumerate(texts)), benchmark))
    assert {row["doc_id"]: row["item_id"] for row in results} == {
        doc_id: item_id for doc_id, (item_id, _) in enumerate(leaks)
    }


def test_short_items_match_by_characters_or_are_logged_as_too_short(spark, caplog):
    # The questions and their surrounding texts are synthetic.
    items = [
        (0, "小明有三个苹果，又买了5个，一共有几个？", "八个"),
        (1, "Define electroencephalographic artefact rejection", None),
        (2, "日本でいちばん高い山は何ですか。", "富士山"),
        (3, "of the", None),
    ]
    cases = [
        ("请看题目小明有三个苹果, 又买了５个, 一共有几个答案是八个", 0, True),
        (
            "Task: DEFINE electro-encephalographic\nartefact rejection, briefly.",
            1,
            True,
        ),
        ("問題日本でいちばん高い山は何ですか次へ", 2, False),
        ("小明有三个苹果，又买了5个梨。", None, None),
        ("Define electroencephalographic noise of the scalp", None, None),
        (None, None, None),
    ]
    documents = table(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    result_df = find_contamination(
        documents, table(spark, items, "item_id", "text", "solution"), "solution"
    )
    assert to_tuples(result_df.orderBy("doc_id").select("item_id", "has_answer")) == [
        case[1:] for case in cases
    ]
    assert "too short to be searched for: [3]" in caplog.text
