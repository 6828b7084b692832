"""Quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams of words and punctuation runs: a target model on
known high-quality text, and a corpus model on all text. A document's importance weight is its likelihood ratio under
the two. Adding Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.functions.draws import uniform_draw
from leadmill.llm.corpus import select_keyed_texts
from leadmill.llm.sums import aggregate_arrays
from leadmill.llm.words import mix64, slice_batches, tokenize_with_punctuation
from leadmill.operators.ordering import number_rows
from leadmill.storage.scratch import stage

# Weights are normalised to this many n-grams per document to avoid length bias.
SAMPLE_NGRAMS = 1_024
# The target model uses the corpus model as a prior, with a strength of this many pseudo-counts per bucket.
PRIOR_PER_BUCKET = 8
# Each text is scored by a target model fitted on the other folds to avoid label leakage.
NUM_FOLDS = 5


def resample_by_importance(
    documents: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    num_buckets: int = 1 << 14,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Sample `keep` documents that resemble those labelled `quality = 1`.

    Returns `(document, doc_id, log_weight, draw_rank, keep)` per document. The sample size defaults to the number of
    documents at or above the weight threshold that best separates the labels, so a clean corpus is kept in full.

    At most `max_labels` labels, sampled by hash, are used; the corpus model and resampling cover all documents. Null
    labels are ignored, and an id with conflicting labels is treated as negative. Unless both classes are present,
    every document with text is kept. Null or blank text has a null weight and is never kept. Rows are deduplicated
    by id and text.
    """
    texts = select_keyed_texts(documents).withColumn(
        "fold", F.pmod("document.version", F.lit(NUM_FOLDS))
    )
    sampled_labels = F.broadcast(stage(_sample_labels(labels, max_labels)))
    join_condition = F.col("document.doc_id") == F.col("labelled_id")

    log_ratios = _fit_log_ratios(
        texts.join(sampled_labels, join_condition, "left"), num_buckets
    )
    weights = stage(
        _compute_log_weights(texts, log_ratios)
        .groupBy("document")
        .agg(F.max("log_weight").alias("log_weight"))
    )
    if keep is None:
        keep = weights.filter(
            F.col("log_weight")
            >= _fit_decision_threshold(weights.join(sampled_labels, join_condition))
        ).count()

    gumbel_noise = -F.log(-F.log(uniform_draw(seed, "document")))
    ranked = number_rows(
        weights,
        [F.desc_nulls_last(F.col("log_weight") + gumbel_noise), "document"],
        "draw_rank",
    )
    is_selected = (F.col("draw_rank") <= keep) & F.isnotnull("log_weight")
    return ranked.select(
        "document",
        "document.doc_id",
        "log_weight",
        "draw_rank",
        is_selected.alias("keep"),
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").alias("labelled_id"), "quality"
    ).dropna()
    resolved_labels = valid_labels.groupBy("labelled_id").agg(
        F.bool_and(F.col("quality") == 1).alias("good")
    )
    return resolved_labels.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(
        sample_size
    )


def _hash_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of every unigram and bigram. All repeated-token bigrams share one bucket."""
    tokens = tokenize_with_punctuation(texts)
    hashes = tokens.values
    text_indices = tokens.owners
    bigrams = mix64(mix64(hashes[:-1]) + hashes[1:]) * (hashes[:-1] != hashes[1:])
    is_same_text = text_indices[:-1] == text_indices[1:]
    features = np.concatenate([hashes, bigrams[is_same_text]]) % np.uint64(num_buckets)
    return features.view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][is_same_text]]
    )


def _fit_log_ratios(texts: DataFrame, num_buckets: int) -> np.ndarray:
    """Return target-to-corpus log probability ratios per fold and bucket, fitting the target on the other folds."""

    def count_features(totals: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in slice_batches(batches):
            features, text_indices = _hash_features(batch["text"], num_buckets)
            np.add.at(
                totals.ravel(),
                batch["part"].to_numpy()[text_indices] * num_buckets + features,
                1.0,
            )

    group_index = (
        F.when(F.col("good"), F.col("fold")).otherwise(NUM_FOLDS).alias("part")
    )
    counts = aggregate_arrays(
        texts.select("text", group_index), (NUM_FOLDS + 1, num_buckets), count_features
    )
    corpus_probs = (counts.sum(axis=0) + 1) / (counts.sum() + num_buckets)
    target_counts = (
        counts[:NUM_FOLDS].sum(axis=0)
        - counts[:NUM_FOLDS]
        + PRIOR_PER_BUCKET * num_buckets * corpus_probs
    )
    return np.log(
        target_counts / target_counts.sum(axis=1, keepdims=True) / corpus_probs
    )


def _compute_log_weights(texts: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, text_indices = _hash_features(batch["text"], log_ratios.shape[1])
            ratios = log_ratios[batch["fold"].to_numpy()[text_indices], features]
            counts = np.bincount(text_indices, minlength=len(batch))
            means = np.bincount(text_indices, ratios, len(batch)) / np.maximum(
                counts, 1
            )
            weights = pa.array(SAMPLE_NGRAMS * means, mask=counts == 0)
            yield pa.record_batch(
                {"document": batch["document"], "log_weight": weights}
            )

    return texts.mapInArrow(
        score_batches,
        StructType([texts.schema["document"]]).add("log_weight", "double"),
    )


def _fit_decision_threshold(labelled: DataFrame) -> float:
    """Return the log weight threshold that misclassifies the fewest labelled documents, using unit-width bins."""
    binned = labelled.dropna(subset="log_weight").groupBy(F.floor("log_weight"))
    histogram = sorted(
        binned.agg(F.count_if("good"), F.count_if(~F.col("good"))).collect()
    )
    bins, positives, negatives = np.array(histogram, np.int64).reshape(-1, 3).T
    gains = np.cumsum(negatives - positives)[:-1]
    if not positives.any() or gains.max(initial=0) <= 0:
        return -np.inf
    last_rejected = gains.argmax()
    return float(bins[last_rejected] + 1 + bins[last_rejected + 1]) / 2
