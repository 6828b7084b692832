"""Compare the hashing tokenizers with pure-Python tokenization."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.partenum import PartEnum
from leadmill.llm.words import (
    tokenize_alphanumeric,
    slice_batches,
    tokenize_whitespace,
    tokenize_with_punctuation,
)
from tests.llm import plain

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "abcdefgh",
        "é",
        "É",
        "😀",
        "\0",
        " ",
        " ",
        "\n",
        "\x0b",
        "\xa0",
        ".",
        "“",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    hashed = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    words = [
        re.findall(r"[^ \t-\r]+", (text or "").translate(plain.LOWER_ASCII))
        for text in texts
    ]
    assert hashed.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashed.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values.tolist()))


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    sizes = PartEnum().shingle_sets(pa.array(texts, pa.string())).sizes
    assert sizes.tolist() == [len(plain.shingles(text)) for text in texts]


def test_only_alphanumeric_tokenizer_ignores_case_and_punctuation():
    texts = pa.array(["“Été”—is\xa0HERE!!", "été is here"])
    assert (
        tokenize_alphanumeric(texts).of(0).tolist()
        == tokenize_alphanumeric(texts).of(1).tolist()
    )
    assert tokenize_with_punctuation(texts).sizes.tolist() == [7, 3]


def test_slice_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["x" * 30, None, "", "y" * 4, "z" * 9]})
    chunks = [
        chunk["text"].to_pylist() for chunk in slice_batches([batch, batch[:0]], 10)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == batch["text"].to_pylist()
