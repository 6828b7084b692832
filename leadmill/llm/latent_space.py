"""Latent semantic analysis of a corpus using a distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The rows of the matrix A are the TF-IDF vectors of all passages. A is never materialised: each task adds its passages'
contribution to AᵀAΩ, whose size is independent of the corpus, and only that sum is factorised. Term
frequencies are binary so that a word repeated many times near a copied item cannot dominate the passage vector.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadmill.llm.sums import aggregate_arrays
from leadmill.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    tokenize_alphanumeric,
    concat_ranges,
    run_bounds,
    slice_batches,
)

# Passages are sliding windows of words, two strides long and one stride apart.
STRIDE = 16
PASSAGE = 2 * STRIDE
# Words are hashed to this many terms for IDF, then mapped to the columns of A by signed feature hashing.
NUM_TERMS = 1 << 18
NUM_COLUMNS = 1 << 11
_PADDING_TERM = NUM_TERMS
_OVERSAMPLING = 8
_ROWS_PER_BATCH = 64


class LatentSpace(NamedTuple):
    """A fitted LSA model: the signed IDF of each term, the projection basis VΣ⁻¹ and the singular values Σ.

    Dividing by Σ keeps the top components, which mostly separate languages, from dominating cosine similarity.
    """

    weights: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray


class Passages(NamedTuple):
    """Overlapping passages, each with its source text index, starting word offset, word count and unit vector."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    vectors: np.ndarray


def fit_latent_space(
    texts: DataFrame, rank: int = 192, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Fit the latent space on all words in the `text` column, using two passes plus one per power iteration."""
    weights = _signed_idf(texts.select("text"))
    sketch = np.random.default_rng(seed).standard_normal(
        (NUM_COLUMNS, rank + _OVERSAMPLING)
    )
    for _ in range(power_iterations + 1):
        test_matrix = np.linalg.qr(sketch)[0]
        sketch = _gram_product(
            texts.select("text"), weights, test_matrix.astype(np.float32)
        )

    # The Nyström approximation needs no extra pass. The shift (one passage's weight in every direction, plus a margin
    # for rounding error) keeps the space well defined when the corpus has few distinct passages.
    shift = 1 + 1e-4 * np.linalg.norm(sketch)
    sketch += shift * test_matrix
    core = test_matrix.T @ sketch
    factor = np.linalg.solve(np.linalg.cholesky((core + core.T) / 2), sketch.T).T
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    basis = np.ascontiguousarray(vectors[:, :rank] / values[:rank], np.float32)
    return LatentSpace(
        weights, basis, np.sqrt(np.maximum(values[:rank] ** 2 - shift, 0))
    )


def embed_passages(words: RaggedArray, space: LatentSpace) -> Passages:
    """Embed all passages of the texts. Each stride is projected once and reused by both passages that contain it."""
    terms, stride_counts = _term_rows(words, STRIDE, at_least=2)
    stride_vectors = _project(terms, space.weights[terms], space.basis)
    passage_counts = np.maximum(stride_counts - 1, 0)
    first_stride = concat_ranges(sizes_to_bounds(stride_counts)[:-1], passage_counts)
    vectors = stride_vectors[first_stride] + stride_vectors[first_stride + 1]
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
        :, None
    ]
    text_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
    starts = STRIDE * concat_ranges(0, passage_counts)
    return Passages(
        text_idx, starts, np.minimum(words.sizes[text_idx] - starts, PASSAGE), vectors
    )


def _term_rows(
    words: RaggedArray, width: int, at_least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded row of distinct terms for each chunk of `width` words, and the number of rows per text."""
    row_counts = np.maximum(-(-words.sizes // width), at_least * (words.sizes > 0))
    terms = np.full(row_counts.sum() * width, _PADDING_TERM, np.int32)
    terms[concat_ranges(sizes_to_bounds(row_counts)[:-1] * width, words.sizes)] = (
        words.values & np.uint64(NUM_TERMS - 1)
    )
    terms = np.sort(terms.reshape(-1, width))
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _PADDING_TERM
    return terms, row_counts


def _project(terms: np.ndarray, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply sparse rows by a dense matrix, in batches small enough to keep the working set in the CPU cache."""
    columns = terms & (NUM_COLUMNS - 1)
    product = np.empty((len(terms), 1, matrix.shape[1]), np.float32)
    for start in range(0, len(terms), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        np.matmul(
            weights[rows, None], matrix.take(columns[rows], axis=0), out=product[rows]
        )
    return product[:, 0]


def _signed_idf(texts: DataFrame) -> np.ndarray:
    def count_passages(
        passage_counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in slice_batches(batches):
            terms = _term_rows(tokenize_alphanumeric(batch["text"]), PASSAGE)[0]
            np.add.at(passage_counts, terms[terms != _PADDING_TERM], 1.0)
            passage_counts[_PADDING_TERM] += len(terms)

    passage_counts = aggregate_arrays(texts, (NUM_TERMS + 1,), count_passages)
    idf = np.log((passage_counts[_PADDING_TERM] + 2) / (passage_counts + 1))
    idf[_PADDING_TERM] = 0
    return np.where(np.arange(NUM_TERMS + 1) & NUM_COLUMNS, idf, -idf).astype(
        np.float32
    )


def _gram_product(
    texts: DataFrame, weights: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    def accumulate_product(
        total: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in slice_batches(batches, 1 << 20):
            terms = _term_rows(tokenize_alphanumeric(batch["text"]), PASSAGE)[0]
            tfidf = weights[terms]
            tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
            projected = _project(terms, tfidf, test_matrix)
            columns = (terms.ravel() & (NUM_COLUMNS - 1)).astype(np.uint16)
            order = np.argsort(columns, kind="stable")
            rows = order // PASSAGE
            values = tfidf.ravel()[order]
            bounds = run_bounds(columns[order]).tolist()
            for start, end in zip(bounds, bounds[1:]):
                total[columns[order[start]]] += values[start:end] @ projected.take(
                    rows[start:end], axis=0
                )

    return aggregate_arrays(texts, test_matrix.shape, accumulate_product)
