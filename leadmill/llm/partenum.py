"""Candidate generation for similarity joins using PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Two sets with Jaccard similarity at least t differ in at most H = s(1 - t)/t shingles, where s is the smaller size. For
each size band, the shingle domain is hashed into more than H/2 partitions, so some partition contains at most one
difference. Each partition is split into cells, and every leave-one-out subset of its cells produces a signature, so
the two sets share at least one signature.

H differences can change only a bounded number of signatures, so a set can prune its most frequent ones and still share
a signature with every similar set. This stops boilerplate from pairing unrelated documents, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    mix64,
    hash_ngrams,
    run_bounds,
    slice_batches,
    tokenize_whitespace,
)
from leadmill.settings import HOT_KEY_ROWS
from leadmill.storage.scratch import stage

# Approximate shard size for counting signatures, measured in input shingles.
SHARD_SHINGLES = 1_000_000
# Maximum number of hot signatures to count in advance and salt. Every other signature is routed to a single shard.
MAX_SALTED_KEYS = 500_000
_SLICE_BYTES = 2 << 20
_HALF = np.uint64(32)
_LOW_HALF = np.uint64((1 << 32) - 1)


class Signatures(NamedTuple):
    """The 64-bit signatures of the sets in one size band, and the number each set can safely prune."""

    band: int
    members: np.ndarray
    lists: RaggedArray
    spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Similarity threshold and signature parameters for a PartEnum scheme."""

    min_percent: int = 75
    shingle_words: int = 5
    cells: int = 3
    # Using more partitions than the recall guarantee requires gives each set extra signatures to prune.
    headroom: float = 1.4
    min_partitions: int = 16

    def __post_init__(self):
        if not (
            0 < self.min_percent <= 100 and self.shingle_words >= 1 and self.cells >= 2
        ):
            raise ValueError(f"no usable scheme: {self}")

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        shingles = hash_ngrams(tokenize_whitespace(texts), self.shingle_words)
        for text_index in range(len(texts)):
            shingles.of(text_index).sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.bounds] = True
        return RaggedArray(
            shingles.values[is_first[:-1]],
            sizes_to_bounds(is_first[:-1])[shingles.bounds],
        )

    def are_similar(self, size_sum, differences):
        """Check the Jaccard threshold for two sets, given their total size and symmetric difference size."""
        return (100 - self.min_percent) * size_sum >= (
            100 + self.min_percent
        ) * differences

    def signatures(self, sets: RaggedArray) -> Iterator[Signatures]:
        """Yield signatures per size band. Band b covers pairs whose smaller set size has bit length b."""
        sizes = sets.sizes
        min_band = _bit_length(-(-sizes * self.min_percent // 100))
        max_band = _bit_length(sizes)
        for band in range(1, max_band.max(initial=0) + 1):
            in_band = (min_band <= band) & (band <= max_band)
            if in_band.any():
                band_sets = RaggedArray(
                    sets.values[np.repeat(in_band, sizes)],
                    sizes_to_bounds(sizes[in_band]),
                )
                yield Signatures(
                    band,
                    np.flatnonzero(in_band),
                    *self._sign(band_sets, (1 << band) - 1),
                )

    def _most_differences(self, smaller_size):
        return smaller_size * (100 - self.min_percent) // self.min_percent

    def _sign(
        self, sets: RaggedArray, band_max_size: int
    ) -> tuple[RaggedArray, np.ndarray]:
        num_partitions = max(
            ceil(self.headroom * (self._most_differences(band_max_size) + 1) / 2),
            self.min_partitions,
        )
        total_cells = num_partitions * self.cells
        sizes = sets.sizes
        cell_sums = np.zeros(len(sizes) * total_cells, np.uint64)
        cell_indices = ((sets.values >> _HALF) * np.uint64(total_cells) >> _HALF).view(
            np.int64
        )
        np.add.at(cell_sums, sets.owners * total_cells + cell_indices, sets.values)
        cell_sums = cell_sums.reshape(-1, self.cells)
        subset_sums = sum(cell_sums.T)[:, None] - cell_sums

        # The first difference in a partition changes all but one of its subsets; the second can change the last.
        differences = self._most_differences(np.minimum(sizes, band_max_size))
        max_changed = differences + (self.cells - 2) * np.minimum(
            differences, num_partitions
        )
        is_nonempty = (subset_sums != 0).reshape(-1, total_cells)
        prune_budget = is_nonempty.sum(axis=1) - max_changed - 1
        # Empty subsets are identical and share one sentinel signature, emitted only for the rare set that needs it.
        is_used = np.column_stack([is_nonempty, prune_budget < 0])
        tagged_sums = (subset_sums + np.arange(self.cells, dtype=np.uint64)).reshape(
            -1, total_cells
        )
        values = np.column_stack([tagged_sums, np.zeros(len(sizes), np.uint64)])[
            is_used
        ]
        return RaggedArray(
            mix64(values), sizes_to_bounds(is_used.sum(axis=1))
        ), np.maximum(prune_budget, 0)


class CorpusProfile(NamedTuple):
    """Shingle set statistics, pruning budgets and signature frequencies for a corpus.

    `sets` has `(doc_id, n_shingles, digest)` per row, and `spares` has `(doc_id, band, spare)` per row and band.
    `frequent` has partial `(key, holders, lowest_id)` counts.
    """

    sets: DataFrame
    spares: DataFrame
    frequent: DataFrame


def profile_corpus(texts: DataFrame, scheme: PartEnum) -> CorpusProfile:
    """Profile the shingle set of each `(doc_id, text)` row and record signatures that are frequent within a batch."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            sets = scheme.shingle_sets(batch["text"])
            set_stats = {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "digest": compute_set_digests(sets),
            }
            bands = list(scheme.signatures(sets))
            prune_budgets = _build_spare_columns(batch["doc_id"], bands)
            frequent_keys = _find_frequent_keys(
                batch["doc_id"].fill_null(0).to_numpy(), bands
            )
            yield pa.record_batch(
                [
                    _to_single_row_list(columns)
                    for columns in (set_stats, prune_budgets, frequent_keys)
                ],
                CorpusProfile._fields,
            )

    schema = (
        "sets array<struct<doc_id long, n_shingles long, digest struct<sum long, mixed long>>>, "
        "spares array<struct<doc_id long, band long, spare long>>, "
        "frequent array<struct<key long, holders long, lowest_id long>>"
    )
    profile = stage(texts.mapInArrow(profile_batches, schema))
    return CorpusProfile(
        *[profile.select(F.inline(field)) for field in CorpusProfile._fields]
    )


def compute_set_digests(sets: RaggedArray) -> pa.StructArray:
    """Return a 128-bit digest that identifies each set."""
    sums = [
        np.diff(sizes_to_bounds(values.view(np.int64))[sets.bounds])
        for values in (sets.values, mix64(sets.values))
    ]
    return pa.StructArray.from_arrays(sums, ["sum", "mixed"])


def meeting_places(
    texts: DataFrame, profile: CorpusProfile, scheme: PartEnum
) -> DataFrame:
    """Return `(place, doc_id, centrality)` rows, where any two similar documents share a blocking key (`place`).

    A signature's blocking key is the lowest doc_id that has it, so the many signatures of a duplicate group collapse
    to a few keys. `centrality` increases with how often a document's signatures are shared. Ids must not be null.
    """
    size_band = F.length(F.bin("n_shingles"))
    shingles_by_band = dict(
        profile.sets.groupBy(size_band).agg(F.sum("n_shingles")).collect()
    )
    # Each band also includes the smaller sets of the next band.
    shard_counts = [
        ceil(
            (1 + shingles_by_band.get(band, 0) + shingles_by_band.get(band + 1, 0) / 2)
            / SHARD_SHINGLES
        )
        for band in range(33)
    ]
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        _collect_hot_keys(profile.frequent)
    )

    def count_shard_signatures(
        key: tuple[pa.Scalar, ...], postings: pa.Table
    ) -> pa.Table:
        return _find_shared_signatures(key[0].as_py(), postings, hot_keys.value)

    shared_signatures = (
        _build_postings(texts, scheme, shard_counts, hot_keys)
        .groupBy("band", "shard")
        .applyInArrow(
            count_shard_signatures, "doc_id long, band long, rarity long, place long"
        )
        .groupBy("doc_id", "band", "rarity", "place")
        .agg(F.count("*").alias("signatures"))
    )
    # When texts share an id, use the smallest pruning budget so that it is safe for all of them.
    prune_budgets = profile.spares.groupBy("doc_id", "band").agg(
        F.min("spare").alias("spare")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy("rarity", "place")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scored = shared_signatures.join(prune_budgets, ["doc_id", "band"]).withColumns(
        {
            "passed": F.sum("signatures").over(frequency_window),
            "centrality": F.sum(-F.col("rarity") * F.col("signatures")).over(
                unbounded_window
            ),
        }
    )
    return (
        scored.filter("passed > spare")
        .groupBy("place", "doc_id")
        .agg(F.max("centrality").alias("centrality"))
    )


def _bit_length(numbers: np.ndarray) -> np.ndarray:
    return np.frexp(numbers)[1].astype(np.int64)


def _signature_keys(band: int, signatures: np.ndarray) -> np.ndarray:
    """Combine the band with each signature's low 32 bits. Collisions only inflate frequencies and lose no matches."""
    return (signatures & _LOW_HALF).view(np.int64) | band << 32


def _to_single_row_list(columns: dict) -> pa.ListArray:
    entries = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _group_by_signature(
    signatures: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct 32-bit signatures and the row indices for each."""
    packed = np.sort(
        signatures.astype(np.uint64) << _HALF | row_indices.view(np.uint64)
    )
    bounds = run_bounds(packed >> _HALF)
    return packed[bounds[:-1]] >> _HALF, RaggedArray(
        (packed & _LOW_HALF).view(np.int64), bounds
    )


def _build_spare_columns(doc_ids: pa.Array, bands: list[Signatures]) -> dict:
    chunks = [
        np.stack([members, np.full(len(members), band), prune_budget])
        for band, members, _, prune_budget in bands
    ]
    row_indices, band, prune_budget = np.concatenate(
        [np.empty((3, 0), np.int64), *chunks], axis=1
    )
    return {"doc_id": doc_ids.take(row_indices), "band": band, "spare": prune_budget}


def _find_frequent_keys(
    doc_ids: np.ndarray, bands: list[Signatures]
) -> dict[str, np.ndarray]:
    chunks = [np.empty((3, 0), np.int64)]
    for band, members, signature_lists, _ in bands:
        signatures, posting_lists = _group_by_signature(
            signature_lists.values, signature_lists.owners
        )
        frequent_indices = np.flatnonzero(posting_lists.sizes > 2)
        posting_doc_ids = doc_ids[members][
            posting_lists.values[
                np.repeat(posting_lists.sizes > 2, posting_lists.sizes)
            ]
        ]
        min_doc_ids = np.minimum.reduceat(
            posting_doc_ids, sizes_to_bounds(posting_lists.sizes[frequent_indices])[:-1]
        )
        chunks.append(
            np.stack(
                [
                    _signature_keys(band, signatures[frequent_indices]),
                    posting_lists.sizes[frequent_indices],
                    min_doc_ids,
                ]
            )
        )
    return dict(zip(("key", "holders", "lowest_id"), np.concatenate(chunks, axis=1)))


def _collect_hot_keys(frequent_keys: DataFrame) -> np.ndarray:
    """Return a three-row array of sorted hot keys, their frequencies and their blocking keys, ending in a sentinel."""
    totals = frequent_keys.groupBy("key").agg(
        F.sum("holders").alias("holders"), F.min("lowest_id")
    )
    hot_keys = totals.filter(
        F.col("holders") > HOT_KEY_ROWS.of(frequent_keys.sparkSession)
    )
    table = (
        hot_keys.orderBy(F.desc("holders"), "key")
        .limit(MAX_SALTED_KEYS)
        .toArrow()
        .sort_by("key")
    )
    return np.stack(
        [
            np.append(column.to_numpy(), np.iinfo(np.int64).max)
            for column in table.columns
        ]
    )


def _lookup_salted_keys(
    hot_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that are salted, and their indices in the hot key table."""
    indices = np.searchsorted(hot_keys[0], keys)
    is_salted = hot_keys[0][indices] == keys
    return is_salted, indices[is_salted]


def _build_postings(
    texts: DataFrame, scheme: PartEnum, shard_counts: list[int], hot_keys: Broadcast
) -> DataFrame:
    """Return one row per batch, band and shard, with packed signatures and their doc_id offsets from `lowest_id`.

    In a large corpus a document rarely has two signatures in the same shard, so its id is stored once per signature.
    To limit that overhead, offsets use the smallest integer type that fits the batch's id range.
    """

    def encode_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            for band, members, signature_lists, _ in scheme.signatures(
                scheme.shingle_sets(batch["text"])
            ):
                doc_ids = np.repeat(
                    batch["doc_id"].to_numpy()[members], signature_lists.sizes
                )
                shard_hashes = signature_lists.values >> _HALF
                is_salted, _ = _lookup_salted_keys(
                    hot_keys.value, _signature_keys(band, signature_lists.values)
                )
                shard_hashes[is_salted] = (
                    mix64(doc_ids[is_salted].view(np.uint64)) >> _HALF
                )
                shard_ids, index_groups = _group_by_signature(
                    shard_hashes * np.uint64(shard_counts[band]) >> _HALF,
                    np.arange(len(shard_hashes)),
                )
                min_doc_id = doc_ids.min()
                offsets = (doc_ids - min_doc_id).view(np.uint64)
                yield pa.record_batch(
                    {
                        "band": np.full(len(shard_ids), band),
                        "shard": shard_ids.view(np.int64),
                        "lowest_id": np.full(len(shard_ids), min_doc_id),
                        "signatures": _pack_values(
                            signature_lists.values.astype(np.uint32), index_groups
                        ),
                        "offsets": _pack_values(
                            offsets.astype(np.min_scalar_type(offsets.max())),
                            index_groups,
                        ),
                    }
                )

    return texts.mapInArrow(
        encode_postings,
        "band long, shard long, lowest_id long, signatures binary, offsets binary",
    )


def _pack_values(values: np.ndarray, index_groups: RaggedArray) -> pa.Array:
    """Pack the values selected by each group of indices into one binary value."""
    buffers = (index_groups.bounds * values.itemsize).astype(np.int32), values[
        index_groups.values
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(index_groups.sizes), [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode postings into parallel arrays of signatures and document ids."""
    signatures = [
        np.frombuffer(buffer, np.uint32)
        for buffer in postings["signatures"].to_pylist()
    ]
    sizes = [len(chunk) for chunk in signatures]
    packed_offsets = postings["offsets"].to_pylist()
    offsets = [
        np.frombuffer(buffer, f"u{len(buffer) // size}")
        for buffer, size in zip(packed_offsets, sizes)
    ]
    min_doc_ids = np.repeat(postings["lowest_id"].to_numpy(), sizes)
    return np.concatenate(signatures), min_doc_ids + np.concatenate(
        offsets, dtype=np.uint64
    ).view(np.int64)


def _find_shared_signatures(
    band: int, postings: pa.Table, hot_keys: np.ndarray
) -> pa.Table:
    """Return each posting of a shared signature with its blocking key and a `rarity` that falls as frequency doubles."""
    posting_signatures, doc_ids = _unpack_postings(postings)
    signatures, posting_lists = _group_by_signature(
        posting_signatures, np.arange(len(posting_signatures))
    )
    frequency = posting_lists.sizes
    blocking_keys = np.minimum.reduceat(
        doc_ids[posting_lists.values], posting_lists.bounds[:-1]
    )
    is_salted, hot_key_indices = _lookup_salted_keys(
        hot_keys, _signature_keys(band, signatures)
    )
    frequency[is_salted], blocking_keys[is_salted] = hot_keys[1:, hot_key_indices]

    is_shared = np.repeat(frequency > 1, posting_lists.sizes)
    signature_indices = posting_lists.owners[is_shared]
    posting_indices = posting_lists.values[is_shared]
    doc_columns = {
        "doc_id": doc_ids[posting_indices],
        "band": np.full(len(posting_indices), band),
    }
    return pa.table(
        doc_columns
        | {
            "rarity": -_bit_length(frequency[signature_indices]),
            "place": blocking_keys[signature_indices],
        }
    )
