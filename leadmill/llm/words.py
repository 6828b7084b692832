"""Tokenize Arrow batches of text into word hashes without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP, _LETTER, _MARK = range(3)
_WHITE_SPACE = b" \t\n\v\f\r"
_WHITE_SPACE_TABLE = bytes(
    _GAP if byte in _WHITE_SPACE else _LETTER for byte in range(256)
)
_BYTE_CLASS_TABLE = bytes(
    _GAP if byte <= 32 else _LETTER if byte > 127 or chr(byte).isalnum() else _MARK
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """One variable-length numeric array per text, with text `i` stored at `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `text` each, to limit memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // target_bytes)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def tokenize_whitespace(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and return the token hashes."""
    text_bytes = to_utf8_bytes(pc.ascii_lower(texts))
    return _hash_tokens(
        text_bytes,
        np.frombuffer(
            text_bytes.values.tobytes().translate(_WHITE_SPACE_TABLE), np.uint8
        ),
    )


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Return the hashes of the lowercased alphanumeric tokens."""
    text_bytes = to_utf8_bytes(pc.utf8_lower(texts))
    return _hash_tokens(text_bytes, _classify_bytes(text_bytes.values) & _LETTER)


def tokenize_with_punctuation(texts: pa.Array) -> RaggedArray:
    """Return the hashes of the alphanumeric tokens and punctuation runs, preserving case."""
    text_bytes = to_utf8_bytes(texts)
    return _hash_tokens(text_bytes, _classify_bytes(text_bytes.values))


def hash_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash every n-gram. A non-empty text with fewer than `ngram_size` words gets a single hash of all its words."""
    sizes = words.sizes
    padded_starts = words.bounds[:-1] + np.arange(len(sizes)) * ngram_size
    padded = np.zeros(len(words.values) + (len(sizes) + 1) * ngram_size, np.uint64)
    padded[concat_ranges(padded_starts, sizes)] = words.values
    hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset - ngram_size]
    counts = np.maximum(sizes - ngram_size + 1, sizes > 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(padded_starts, counts)]), sizes_to_bounds(counts)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), np.uint8)
    # The lead bytes of U+0080 to U+00BF and of U+2000 to U+2FFF: typographic quotes, dashes, spaces and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        byte_classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            _MARK
        )
    return byte_classes


def _hash_tokens(text_bytes: RaggedArray, byte_classes: np.ndarray) -> RaggedArray:
    """Hash each run of bytes of the same class in 8-byte chunks, skipping separators."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bytes.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[bounds[:-1]] != _GAP)
    starts = bounds[token_runs]
    lengths = bounds[token_runs + 1] - starts

    padded = np.concatenate([text_bytes.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(text_bytes.values), "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_tokens = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_tokens] - 1) // 8
    token_index = np.repeat(long_tokens, extra_chunk_counts)
    offset = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[token_index] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[token_index] - offset, 8)]
    )
    np.add.at(hashes, token_index, mix64(mix64(chunks) + offset.view(np.uint64)))
    return RaggedArray(hashes, np.searchsorted(starts, text_bytes.bounds))
