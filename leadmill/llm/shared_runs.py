"""Find all word or byte n-grams that texts share with a set of reference texts."""

from typing import NamedTuple

import numpy as np

from leadmill.llm.words import RaggedArray, hash_ngrams, concat_ranges

_FILTER_SLOTS = 1 << 22


class SharedNgrams(NamedTuple):
    """Parallel arrays with each match's text index and start offset, for both the query and the reference text."""

    texts: np.ndarray
    starts: np.ndarray
    known: np.ndarray
    known_starts: np.ndarray


class NgramIndex:
    """Hash index of the distinct n-grams in each text selected by `mask`, or just its first if `only_first` is set."""

    def __init__(
        self,
        references: RaggedArray,
        ngram_size: int,
        mask: np.ndarray,
        only_first: bool = False,
    ):
        ngrams = hash_ngrams(references, ngram_size)
        text_indices = ngrams.owners
        positions = (
            ngrams.bounds[:-1][mask]
            if only_first
            else np.flatnonzero(mask[text_indices])
        )
        positions = positions[np.argsort(ngrams.values[positions], kind="stable")]
        is_first = np.ones(len(positions), bool)
        is_first[1:] = (np.diff(ngrams.values[positions]) != 0) | (
            np.diff(text_indices[positions]) != 0
        )
        positions = positions[is_first]
        self._width = ngram_size
        self._hashes = ngrams.values[positions]
        self._owners = text_indices[positions]
        self._starts = positions - ngrams.bounds[self._owners]
        # Most query n-grams are not in the index. This prefilter rejects them without a binary search.
        self._filter = np.zeros(_FILTER_SLOTS, bool)
        self._filter[_hash_to_slots(self._hashes)] = True

    def find(self, texts: RaggedArray) -> SharedNgrams:
        """Return one match per n-gram in `texts` and reference text that contains its hash."""
        ngrams = hash_ngrams(texts, self._width)
        positions = np.flatnonzero(self._filter[_hash_to_slots(ngrams.values)])
        start, end = (
            np.searchsorted(self._hashes, ngrams.values[positions], side)
            for side in ("left", "right")
        )
        positions, entries = np.repeat(positions, end - start), concat_ranges(
            start, end - start
        )
        text_indices = np.searchsorted(ngrams.bounds, positions, "right") - 1
        return SharedNgrams(
            text_indices,
            positions - ngrams.bounds[text_indices],
            self._owners[entries],
            self._starts[entries],
        )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_FILTER_SLOTS - 1)
