"""Tests for the packing plan against an exhaustive search, and for the round trip from texts to packed sequences."""

import os
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadmill.llm.packing import assemble_sequences, minimum_slack_plan, pack_sequences
from leadmill.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.llm.samples import generate_prose, table
from tests.support.tables import assert_same_rows, to_dicts

EDGE_CASE_CHARS = [*"   \n\n\t\r'\xa0\x85\u2003\u3000\x1c<>.7é×ßΩя\u0301中😀"]
EDGE_CASE_CHARS += ["'s", "'ll", "word", "<|endoftext|>", "x" * 70]


@pytest.fixture
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "set TOKENIZER_DIR to the folder of tokenizer files"
    )


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_sequence_packs_longest_remaining_piece_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for combination, repeats in minimum_slack_plan(Counter(lengths), 20):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            sums = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert combination <= remaining and combination[longest]
            assert sum(combination.elements()) == max(
                total for total in sums if total <= 20
            )
            remaining -= combination
    assert not remaining


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_round_trips_tokens_of_every_row(spark, tokenizer_dir, file_name):
    rng = Random(1)
    path = os.path.join(tokenizer_dir, file_name)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(25))) for _ in range(1_500)
    ]
    texts += [None, "", " a" * 63, " a" * 64, " a" * 127, generate_prose(rng, 30_000)]
    rows = [*enumerate(texts), (None, "no id"), (9_000, "twice"), (9_000, "twice")]
    packed = pack_sequences(
        tokenize_into_pieces(table(spark, rows), path, 64).selectExpr(
            "*", "1 AS offset", "2 AS first"
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], ID_TYPE)
        for row in to_dicts(assemble_sequences(packed))
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert sum(map(len, sequences.values())) > 0.98 * 64 * len(sequences)

    restored = defaultdict(list)
    for piece in sorted(to_dicts(packed), key=lambda piece: piece["piece"]):
        copies = restored[piece["doc_id"]]
        copies += [[]] if piece["piece"] == 0 else []
        assert piece["start"] == len(copies[-1]) and (
            piece["piece"] == 0 or piece["length"] == 64
        )
        copies[-1] += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert_same_rows(
        [(doc_id, *ids) for doc_id, copies in restored.items() for ids in copies],
        [
            (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
            for doc_id, text in rows
        ],
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            spark.sql("VALUES (0), (5), (11), (NULL) AS pieces (length)"), 10, order=()
        )
