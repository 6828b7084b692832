"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadmill.llm.corpus import text_or_empty
from leadmill.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    slice_batches,
    to_utf8_bytes,
)

ID_TYPE = np.dtype("<u4")
# One space or line feed, then up to 64 visible Latin, Greek or Cyrillic characters. Cannot contain a special token.
_ORDINARY_WORD = r"\A[ \n][!-;=-~\x{C0}-\x{4FF}]{1,64}\z"
# The byte-level BPE pre-tokenizer pattern, reduced to the cases that apply to these words.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n"
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id` and return `(doc_id, piece, start, length, ids)`.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit integers. Only documents longer than
    `max_tokens` are split: the first piece takes the remainder and all others are full. A null or empty text yields
    just `eos_id`. Every row is tokenized, including those with a null or duplicate id. The tokenizer file is read on
    the driver and serialized with the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ranks = _merge_ranks(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _DeduplicatingEncoder(tokenizer_json, ranks)
        for batch in slice_batches(batches, 4 << 20):
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), max_tokens, eos_id
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, tokens.bounds[1:], eos_id)
    piece_counts = tokens.sizes // max_tokens + 1
    first_lengths = tokens.sizes % max_tokens + 1
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    lengths = np.where(piece_index == 0, first_lengths[doc_index], max_tokens)
    offsets = (sizes_to_bounds(lengths) * ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": np.where(
                piece_index == 0,
                0,
                first_lengths[doc_index] + (piece_index - 1) * max_tokens,
            ),
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(piece_index),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }
    )


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the tokenizer is a plain byte-level BPE with ids in merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(_is_tag(token) for token in config.get("added_tokens", []))
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(ids):
        return None
    # Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from U+0100.
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(visible_bytes)), 0x100)
    )
    tokens = [*map(chr, [*visible_bytes, *unicode_to_byte]), *merged_tokens]
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _is_tag(added_token: dict) -> bool:
    return (
        bool(re.fullmatch(r"<[!-~]*>", added_token["content"]))
        and not added_token["lstrip"] | added_token["rstrip"]
    )


class _DeduplicatingEncoder:
    """Encoder that tokenizes each distinct word in a batch only once, since most words in a corpus are repeats.

    This is exact for byte-level BPE, which never merges across the start of whitespace. Ordinary words use the same
    merges in tiktoken, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.encode = self._word_by_word if ranks else self._whole
        if ranks:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _whole(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return RaggedArray(
            np.concatenate([np.empty(0, ID_TYPE), *ids]),
            sizes_to_bounds([len(part) for part in ids]),
        )

    def _word_by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = to_utf8_bytes(texts)
        word_bounds = _find_word_boundaries(text_bytes)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(text_bytes.values)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_bounds) - 1, buffers
        ).dictionary_encode()
        is_ordinary = pc.match_substring_regex(
            words.dictionary, _ORDINARY_WORD
        ).to_numpy(zero_copy_only=False)
        ordinary_ids = self._in_one_go(words.dictionary.filter(is_ordinary))
        other_ids = self._whole(words.dictionary.filter(~is_ordinary))

        starts, sizes = np.empty((2, len(is_ordinary)), np.int64)
        starts[is_ordinary], sizes[is_ordinary] = (
            ordinary_ids.bounds[:-1],
            ordinary_ids.sizes,
        )
        starts[~is_ordinary], sizes[~is_ordinary] = (
            other_ids.bounds[:-1] + len(ordinary_ids.values),
            other_ids.sizes,
        )
        indices = words.indices.to_numpy()
        ids = np.concatenate([ordinary_ids.values, other_ids.values])[
            concat_ranges(starts[indices], sizes[indices])
        ]
        return RaggedArray(
            ids,
            sizes_to_bounds(sizes[indices])[
                np.searchsorted(word_bounds, text_bytes.bounds)
            ],
        )

    def _in_one_go(self, words: pa.Array) -> RaggedArray:
        """Encode all words in one tiktoken call, then recover the word boundaries from each token's byte length."""
        word_bytes = to_utf8_bytes(words)
        ids = self._merger.encode_to_numpy(
            word_bytes.values.tobytes().decode(), disallowed_special=()
        )
        return RaggedArray(
            ids.astype(ID_TYPE),
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), word_bytes.bounds),
        )


def _find_word_boundaries(text_bytes: RaggedArray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed after a known non-whitespace character."""
    data = text_bytes.values
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)
