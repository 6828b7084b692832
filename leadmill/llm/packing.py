"""Training sequence packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so planning needs only a length histogram, which has at most `capacity`
entries regardless of corpus size. The plan is therefore computed once for the whole corpus, which avoids underfilled
sequences in each partition. Spark then assigns row numbers to the pieces and joins each one to its slot.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.ordering import number_rows
from leadmill.storage.scratch import stage

_SLOTS_SCHEMA = "length long, first long, pieces long, per_sequence long, sequence_id long, offset long"


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` (consecutive from 0) and an `offset` within that sequence.

    Pieces of equal length are assigned slots by the `order` columns. Duplicate rows each get a slot, and existing
    `sequence_id` and `offset` columns are replaced. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    rows = stage(
        pieces.select(
            F.col("length").cast("long"), F.struct(*passthrough_columns).alias("row")
        )
    )
    counts = dict(
        rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    slots = pieces.sparkSession.createDataFrame(
        _plan_to_slots(minimum_slack_plan(counts, capacity)), _SLOTS_SCHEMA
    )
    numbered = number_rows(
        rows, ["length", *[f"row.{name}" for name in order]], "number", start=0
    )
    slot_index = F.col("number") - F.col("first")
    assigned = numbered.join(F.broadcast(slots), "length").filter(
        (slot_index >= 0) & (slot_index < F.col("pieces"))
    )
    return assigned.select(
        "row.*",
        F.expr("sequence_id + (number - first) DIV per_sequence").alias("sequence_id"),
        (F.col("offset") + slot_index % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into `(sequence_id, ids, doc_ids, offsets)` rows for a data loader."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def minimum_slack_plan(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences that use it.

    Each sequence starts with the longest remaining piece and adds the combination of other pieces that minimises
    slack. A pattern stays optimal while enough of its pieces remain, so all its repeats are allocated at once.
    """
    remaining = Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        pattern = _solve_subset_sum(remaining, capacity - max_length)
        remaining[max_length] += 1
        pattern[max_length] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Solve subset sum with a bitset in which bit `s` is set if some subset of the pieces has total length `s`.

    Lengths arrive in descending order, so short pieces are used only when needed and stay available to fill gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        for _ in range(min(count, capacity // length) if length <= capacity else 0):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_to_slots(plan: Iterator[tuple[Counter, int]]) -> list[tuple[int, ...]]:
    """Map each length in each pattern to its range of row numbers, with pieces sorted by length."""
    allocations, sequence_id = [], 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            allocations.append(
                (length, sequence_id, offset, count, count * num_sequences)
            )
            offset += length * count
        sequence_id += num_sequences

    slots, first_row = [], 0
    for length, sequence_id, offset, per_sequence, num_pieces in sorted(allocations):
        slots.append((length, first_row, num_pieces, per_sequence, sequence_id, offset))
        first_row += num_pieces
    return slots
