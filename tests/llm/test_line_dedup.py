"""Tests for the suffix array against a naive sort, and for line deduplication against a brute-force search."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from leadmill.llm.line_dedup import remove_repeated_lines
from leadmill.llm.suffix_array import build_suffix_array
from tests.llm import plain
from tests.llm.samples import CLASHING_COLUMNS, generate_prose, table
from tests.support.tables import assert_same_rows, to_tuples


@pytest.mark.usefixtures("low_limits")
def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = Random(1)
    sequences = [
        [rng.choice((0, 0, 1_000)) for _ in range(rng.randint(1, 9))] for _ in range(25)
    ]
    sequences += [[0] * length for length in (4, 8, 9, 13)]
    rows = [
        (seq_id, *entry)
        for seq_id, symbols in enumerate(sequences)
        for entry in enumerate(symbols)
    ]
    suffix_array = build_suffix_array(
        spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), ["sequence", "position", "symbol"])
        )
    )
    actual = to_tuples(suffix_array.suffixes.select("rank", "sequence", "position"))
    ranked = sorted(
        {(rank, tuple(sequences[seq_id][pos:])) for rank, seq_id, pos in actual}
    )
    assert len(actual) == len(rows) and len(dict(ranked)) == len(ranked)
    assert [suffix for _, suffix in ranked] == sorted(
        {tuple(sequences[seq_id][pos:]) for seq_id, pos, _ in rows}
    )
    expected_lcp = [
        (rank, len(commonprefix([previous, suffix])))
        for (_, previous), (rank, suffix) in pairwise(ranked)
    ]
    assert_same_rows(suffix_array.lcp, [row for row in expected_lcp if row[1]])


@pytest.mark.parametrize(
    "min_documents", [3, 60, 1_000], ids=["all common", "some common", "none common"]
)
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_documents):
    rng = Random(2)
    lines = ["a", "b", "c", "", " ", "d" * 24, "e" * 26, "f" * 49, "é" * 50, "x\r"]
    texts = [
        "\n".join(
            rng.choice(lines) if rng.random() < 0.85 else generate_prose(rng, 6)
            for _ in range(size % 14)
        )
        for size in range(150)
    ]
    article = "\n".join(generate_prose(rng, 400) for _ in range(300))
    texts = dict(enumerate([None, "\n", *texts, article, article, "again\n" * 20]))
    removed = plain.find_repeated_lines(texts, min_documents=min_documents)

    def build_expected_row(doc_id: int) -> tuple:
        kept_lines = [
            line
            for i, line in enumerate((texts[doc_id] or "").split("\n"))
            if i not in removed[doc_id]
        ]
        return doc_id, texts[doc_id] and "\n".join(kept_lines), str(removed[doc_id])

    documents = table(
        spark, [*texts.items(), (40, texts[40]), (None, f"mine\n{'é' * 50}")]
    )
    cleaned = remove_repeated_lines(documents, min_documents=min_documents)
    assert cleaned.columns == ["doc_id", "text", *CLASHING_COLUMNS, "removed_lines"]
    assert_same_rows(
        cleaned.selectExpr("doc_id", "text", "string(removed_lines)"),
        [*map(build_expected_row, [*texts, 40]), (None, "mine", "[1]")],
    )


def test_removes_frequent_short_footer_and_keeps_rare_short_repeats(spark):
    footer = "Subscribe to our weekly letter"
    bodies = {doc_id: f"Story {doc_id}" for doc_id in range(300)}
    bodies |= {
        5: "Story 5\nThanks.",
        6: "Story 6\nThanks.",
        7: "Yes.\nWhy?\nYes.\nHow?\nYes.",
    }
    rows = [(doc_id, f"{body}\n{footer}") for doc_id, body in bodies.items()]
    cleaned = remove_repeated_lines(table(spark, [*rows, rows[6]]))
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        [rows[0], *list(bodies.items())[1:], (6, bodies[6])],
    )
