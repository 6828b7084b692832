"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Candidates are found by cosine similarity between document and item passages in the corpus's latent space. The text
around each candidate is verified using its longest common subsequence (LCS) with the item and a search for the item's
answer. N-gram overlap also detects excerpts and items with reordered sentences. A short excerpt barely affects a
passage's similarity, so excerpts are also looked up by hash, which has no false negatives. Documents are never
shuffled: the benchmark is sent to the executors in blocks of bounded size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadmill.llm.corpus import select_keyed_texts, text_or_empty
from leadmill.llm.latent_space import (
    PASSAGE,
    STRIDE,
    LatentSpace,
    Passages,
    embed_passages,
    fit_latent_space,
)
from leadmill.llm.shared_runs import NgramIndex, SharedNgrams
from leadmill.llm.words import (
    RaggedArray,
    tokenize_alphanumeric,
    slice_batches,
    to_utf8_bytes,
)
from leadmill.storage.scratch import stage

log = logging.getLogger(__name__)

_EVIDENCE = "item_id long, cosine double, lcs_share double, has_answer boolean"
_EVIDENCE_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_COSINES_PER_BATCH = 1 << 22
_CJK_CHAR = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_UNSPACED_SCRIPT_CHAR = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document span as a copy of a benchmark item."""

    # Minimum cosine similarity for a full passage to be a candidate. Scaled down for items shorter than a passage.
    min_cosine: float = 0.42
    # Minimum fraction of the item's words that must appear in order. The lower value applies if the answer is present.
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    # Shared n-grams of this length count towards `min_share` regardless of their order.
    moved_run_words: int = 4
    # A single shared n-gram of this length counts as contamination, as in Brown et al. (NeurIPS 2020).
    excerpt_words: int = 13
    # An item without an answer is treated as a completion task, with this many trailing words as the answer.
    closing_words: int = 5
    # Items with fewer words are only checked for exact matches.
    min_item_words: int = 6
    # If they also have fewer alphanumeric characters than this, they would match by chance and are skipped.
    # Chinese and Japanese characters count twice.
    min_item_letters: int = 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return `(document, doc_id, contaminated, n_items, item_id, cosine, lcs_share, has_answer)` per document.

    The last four columns describe the best match, with ties broken by lowest item_id, and are null for clean
    documents. Matching ignores case and punctuation. Null and empty texts are clean, and null and empty items match
    nothing. Rows with the same ID and text are deduplicated. The corpus is scanned once per `block_bytes` of
    benchmark text.

    Items with few words, or in a script without spaces, are matched at character level and have a null cosine.
    Items too short even for that are skipped, and their IDs are logged in a warning.
    """
    texts = select_keyed_texts(documents)
    answer = F.col(answer_column) if answer_column else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.cast("string").alias("answer"),
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 100)
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)

    space = fit_latent_space(texts)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    # Stage each result so that its block can be released before the next one is collected.
    block_results = [
        stage(
            _search_item_block(
                texts, items.filter(block_id == n).toArrow(), space, rule
            )
        )
        for n in range(num_blocks)
    ]
    evidence = F.struct(
        "item_id", F.round("cosine", 3).alias("cosine"), "lcs_share", "has_answer"
    )
    rank_key = F.when(
        F.isnotnull("lcs_share"),
        F.struct("lcs_share", F.bitwise_not("item_id"), "cosine"),
    )
    return (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("document")
        .agg(
            F.count_distinct("item_id").alias("n_items"),
            F.max_by(evidence, rank_key).alias("best"),
        )
        .select(
            "document",
            "document.doc_id",
            F.isnotnull("best").alias("contaminated"),
            "n_items",
            "best.*",
        )
    )


def lcs_length(item: list[int], words: list[int]) -> int:
    """Return the longest common subsequence length, storing one dynamic programming row as a bit vector."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & word_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


def _search_item_block(
    texts: DataFrame, items: pa.Table, space: LatentSpace, rule: ContaminationRule
) -> DataFrame:
    """Return one row per verified match in this block of items, and a row of null evidence per unmatched document."""
    item_words, answers = (
        tokenize_alphanumeric(items[name].combine_chunks())
        for name in ("text", "answer")
    )
    item_ids = items["item_id"].to_pylist()
    queries = embed_passages(item_words, space)
    is_searchable = item_words.sizes[queries.owners] >= rule.min_item_words
    thresholds = np.where(
        is_searchable, rule.min_cosine * np.sqrt(queries.sizes / PASSAGE), np.inf
    ).astype(np.float32)
    # Items shorter than `excerpt_words` are indexed as a single n-gram.
    ngram_sizes = np.where(
        item_words.sizes >= rule.min_item_words,
        np.minimum(item_words.sizes, rule.excerpt_words),
        0,
    )
    item_chars, answer_chars = (
        _normalize_alphanumeric(items[name].combine_chunks())
        for name in ("text", "answer")
    )
    needs_char_search = _needs_character_search(item_chars, item_words, rule)
    if skipped_ids := [
        item_ids[item]
        for item in np.flatnonzero((ngram_sizes == 0) & ~needs_char_search)
    ]:
        log.warning(
            "benchmark items that are too short to be searched for: %s", skipped_ids
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_indexes = [
            NgramIndex(item_words, n, ngram_sizes == n)
            for n in np.unique(ngram_sizes[ngram_sizes > 0]).tolist()
        ]
        item_bytes = to_utf8_bytes(item_chars)
        answer_bytes = to_utf8_bytes(answer_chars)
        char_index = (
            NgramIndex(
                item_bytes, rule.min_item_letters, needs_char_search, only_first=True
            )
            if needs_char_search.any()
            else None
        )
        for batch in slice_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            rows = []
            matches = []
            passages = embed_passages(words, space)
            candidates = _find_cosine_candidates(
                passages, queries, thresholds, item_words
            )
            for index in word_indexes:
                candidates = (
                    _find_excerpt_candidates(
                        index.find(words), passages, queries, item_words
                    )
                    | candidates
                )
            for (row, item, _), (cosine, start, end) in candidates.items():
                span = words.of(row)[start:end].tolist()
                if evidence := _verify_candidate(
                    item_words.of(item).tolist(), answers.of(item).tolist(), span, rule
                ):
                    rows.append(row)
                    matches.append((item_ids[item], cosine, *evidence))
            if char_index:
                exact_matches = _find_exact_matches(
                    to_utf8_bytes(_normalize_alphanumeric(batch["text"])),
                    char_index,
                    item_bytes,
                    answer_bytes,
                )
                rows += [row for row, _ in exact_matches]
                matches += [
                    (item_ids[item], None, 1.0, has_answer)
                    for (_, item), has_answer in exact_matches.items()
                ]
            unmatched_rows = sorted(set(range(len(batch))) - set(rows))
            columns = pa.array(
                matches + [None] * len(unmatched_rows), _EVIDENCE_TYPE
            ).flatten()
            yield pa.record_batch(
                [batch["document"].take(rows + unmatched_rows), *columns], schema.names
            )

    schema = StructType([texts.schema["document"], *StructType.fromDDL(_EVIDENCE)])
    return texts.mapInArrow(search_partition, schema)


def _normalize_alphanumeric(texts: pa.Array) -> pa.Array:
    """Normalize variants such as full-width forms (NFKD), lowercase, and keep only letters, marks and digits."""
    normalized = pc.utf8_lower(pc.utf8_normalize(texts.fill_null(""), "NFKD"))
    return pc.replace_substring_regex(normalized, r"[^\p{L}\p{M}\p{N}]+", "")


def _needs_character_search(
    chars: pa.Array, words: RaggedArray, rule: ContaminationRule
) -> np.ndarray:
    """Return a mask of the items that word-level matching may miss but that are long enough to be distinctive."""
    lengths = sum(
        pc.count_substring_regex(chars, pattern).to_numpy()
        for pattern in (r"\P{M}", _CJK_CHAR)
    )
    is_unspaced = pc.match_substring_regex(chars, _UNSPACED_SCRIPT_CHAR).to_numpy(
        zero_copy_only=False
    )
    return (lengths >= rule.min_item_letters) & (
        is_unspaced | (words.sizes < rule.min_item_words)
    )


def _find_exact_matches(
    texts: RaggedArray, index: NgramIndex, items: RaggedArray, answers: RaggedArray
) -> dict[tuple[int, int], bool]:
    """Map each `(row, item)` pair with an exact byte match to whether the text also contains the answer."""
    matches = {}
    for row, start, item, _ in zip(*(column.tolist() for column in index.find(texts))):
        text = texts.of(row)
        item_bytes = items.of(item).tobytes()
        if (row, item) not in matches and text[
            start : start + len(item_bytes)
        ].tobytes() == item_bytes:
            matches[row, item] = answers.of(item).tobytes() in text.tobytes()
    return matches


def _find_cosine_candidates(
    passages: Passages,
    queries: Passages,
    thresholds: np.ndarray,
    item_words: RaggedArray,
) -> dict:
    """Find candidate spans around document passages that are similar to an item passage in `queries`.

    Passages from the same occurrence imply roughly the same span, so only the most similar one is kept.
    """
    candidates, item_sizes = {}, item_words.sizes
    batch_size = max(_COSINES_PER_BATCH // (len(passages.owners) + 1), 1)
    for offset in range(0, len(thresholds), batch_size):
        batch = slice(offset, offset + batch_size)
        cosines = passages.vectors @ queries.vectors[batch].T
        hits = np.flatnonzero(cosines >= thresholds[batch])
        passage_idx, query_idx = np.divmod(hits, cosines.shape[1])
        items = queries.owners[batch][query_idx]
        item_starts = passages.starts[passage_idx] - queries.starts[batch][query_idx]
        _add_candidate_spans(
            candidates,
            passages.owners[passage_idx],
            items,
            item_starts,
            item_sizes[items],
            cosines.ravel()[hits],
        )
    return candidates


def _find_excerpt_candidates(
    ngrams: SharedNgrams, passages: Passages, queries: Passages, item_words: RaggedArray
) -> dict:
    """Find candidate spans around n-grams shared with an item, regardless of cosine similarity."""
    alignments = np.stack(
        [ngrams.texts, ngrams.known, ngrams.starts - ngrams.known_starts]
    )
    (rows, items, item_starts), first_idx = np.unique(
        alignments, axis=1, return_index=True
    )
    pairs = zip(
        _find_passage_indices(passages, rows, ngrams.starts[first_idx]),
        _find_passage_indices(queries, items, ngrams.known_starts[first_idx]),
    )
    candidates = {}
    cosines = np.array(
        [
            passages.vectors[passage_idx] @ queries.vectors[query_idx]
            for passage_idx, query_idx in pairs
        ]
    )
    _add_candidate_spans(
        candidates, rows, items, item_starts, item_words.sizes[items], cosines
    )
    return candidates


def _find_passage_indices(
    passages: Passages, text_indices: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return the index of the last passage in each text that contains the given word offset."""
    start, end = (
        np.searchsorted(passages.owners, text_indices, side)
        for side in ("left", "right")
    )
    return np.minimum(start + word_offsets // STRIDE, end - 1)


def _add_candidate_spans(
    candidates: dict,
    rows: np.ndarray,
    items: np.ndarray,
    item_starts: np.ndarray,
    sizes: np.ndarray,
    cosines: np.ndarray,
) -> None:
    """Keep the best span per `(row, item, offset bin)`, padded to cover the item from any start offset in that bin."""
    margins = PASSAGE // 2 + sizes // 4
    starts = np.maximum(item_starts - margins, 0)
    ends = item_starts + np.maximum(sizes, PASSAGE) + margins
    keys = zip(rows.tolist(), items.tolist(), (item_starts // margins).tolist())
    for key, span in zip(keys, zip(cosines.tolist(), starts.tolist(), ends.tolist())):
        candidates[key] = max(span, candidates.get(key, span))


def _verify_candidate(
    item: list[int], answer: list[int], span: list[int], rule: ContaminationRule
) -> tuple[float, bool] | None:
    """Return `(lcs_share, has_answer)` if the span is contaminated by the item, otherwise None."""
    overlap = sum(map(set(span).__contains__, item))
    if overlap < rule.excerpt_words and overlap / len(item) < min(
        rule.min_share, rule.min_share_with_answer
    ):
        return None
    lcs_share = lcs_length(item, span) / len(item)
    answer = answer or item[-rule.closing_words :]
    has_answer = any(
        span[i : i + len(answer)] == answer
        for i, word in enumerate(span)
        if word == answer[0]
    )
    is_contaminated = (
        lcs_share >= rule.min_share
        or (has_answer and lcs_share >= rule.min_share_with_answer)
        or _has_ngram_overlap(item, span, rule)
    )
    return (lcs_share, has_answer) if is_contaminated else None


def _has_ngram_overlap(
    item: list[int], span: list[int], rule: ContaminationRule
) -> bool:
    overlap = _count_words_in_shared_ngrams(
        item, span, min(rule.moved_run_words, rule.excerpt_words)
    )
    if overlap / len(item) >= rule.min_share:
        return True
    return (
        overlap >= rule.excerpt_words
        and _count_words_in_shared_ngrams(item, span, rule.excerpt_words) > 0
    )


def _count_words_in_shared_ngrams(item: list[int], span: list[int], n: int) -> int:
    """Count the item's words that are covered by an n-gram shared with the span."""

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[start:] for start in range(n)))

    span_ngrams = set(iter_ngrams(span))
    return len(
        {
            start + i
            for start, ngram in enumerate(iter_ngrams(item))
            if ngram in span_ngrams
            for i in range(n)
        }
    )
