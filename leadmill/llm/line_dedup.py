"""Corpus-wide deduplication of runs of consecutive lines, using only built-in DataFrame functions.

Each line is mapped to an id. Unique lines cannot be part of a duplicate run, so they only split documents into
sequences of repeated lines. In the suffix array of those sequences, each longest common prefix (LCP) interval is one
repeated run: its first occurrence is kept and the rest are removed. The texts are shuffled only once, at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.corpus import document_key, select_keyed_texts
from leadmill.llm.suffix_array import SuffixArray, build_suffix_array
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.ordering import RunningAggregate, with_running_aggregates
from leadmill.storage.scratch import stage, stage_with_metrics

# Line ids are assigned in 2**20 independent hash buckets, each with capacity for 2**42 occurrences.
_ID_GROUP_BITS, _ID_PLACE_BITS = 20, 42


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    min_documents: int = 3,
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first occurrence.

    To exclude chance matches, a run qualifies only if it has at least `min_lines` lines or `min_chars` characters,
    or if each of its lines appears in at least `min_documents` documents.

    Occurrences are ordered by doc_id (nulls last), then by position in the text. Lines are split on line feeds and
    compared exactly; blank lines are ignored when matching and removed only if they fall inside a removed run.
    Returns all input rows and columns plus `removed_lines`, the zero-based numbers of the removed lines.
    Null text stays null. Rows with the same id and text are treated as one document and get the same result.
    """
    runs = find_repeated_runs(documents, min_lines, min_chars, min_documents)
    document_window = Window.partitionBy("document").orderBy("first_line", "last_line")
    prev_max_line = F.max("last_line").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_runs = runs.withColumn(
        "first_line", F.greatest("first_line", prev_max_line + 1)
    ).filter("first_line <= last_line")
    line_numbers = F.sort_array(
        F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    )
    removals = stage(disjoint_runs.groupBy("document").agg(line_numbers.alias("lost")))

    rows = documents.drop("removed_lines")
    removed_lines = F.coalesce(removals["lost"], F.array().cast("array<int>")).alias(
        "removed_lines"
    )
    with_removals = rows.join(
        removals, document_key() == removals["document"], "left"
    ).select(rows["*"], removed_lines)
    return with_removals.withColumn(
        "text", _remove_lines(F.col("text"), F.col("removed_lines"))
    )


def find_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    min_documents: int = 3,
) -> DataFrame:
    """Return duplicate runs as `(document, first_line, last_line, original)`; runs may overlap.

    `original` holds the `document` and `line` of the run's first occurrence.
    """
    sequences = _build_repeated_line_sequences(
        stage(_hash_lines(select_keyed_texts(documents))),
        min_lines,
        min_chars,
        min_documents,
    )
    suffix_array = build_suffix_array(sequences)
    occurrences = suffix_array.suffixes.join(
        stage(_lcp_intervals(suffix_array, min_lines)), "rank"
    )
    duplicates = occurrences.filter(_line_location() != F.col("original")).select(
        "sequence",
        F.col("line").alias("first_line"),
        F.expr("position + run_lines - 1 AS position"),
        "original",
    )
    line_numbers = suffix_array.suffixes.select(
        "sequence", "position", F.col("line").alias("last_line")
    )
    return duplicates.join(line_numbers, ["sequence", "position"]).select(
        "sequence.document", "first_line", "last_line", "original"
    )


def _line_location() -> Column:
    return F.struct("sequence.document", "line")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's number, `position` among non-blank lines, 96-bit hash and length."""

    def build_line_struct(text: Column, line_number: Column) -> Column:
        fields = {
            "line": line_number,
            "hash": F.xxhash64(text),
            "check": F.hash(text),
            "chars": F.length(text),
        }
        return F.when(
            text.rlike(r"\S"),
            F.struct(*[column.alias(name) for name, column in fields.items()]),
        )

    lines = F.array_compact(F.transform(F.split("text", "\n"), build_line_struct))
    deduplicated = texts.select("document", lines.alias("lines")).distinct()
    return deduplicated.select(
        "document", F.posexplode_outer("lines").alias("position", "facts")
    ).select("document", "position", "facts.*")


def _build_repeated_line_sequences(
    lines: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Encode repeated lines as symbols, each with the minimum length of a qualifying run starting at that line.

    Shorter runs also qualify up to `common_lines`, the number of consecutive short lines that each appear in at least
    `min_documents` documents.
    """
    content_keys = ["hash", "check", "chars"]
    is_common = (
        F.count_distinct(F.when(F.col("chars") < min_chars, F.col("document")))
        >= min_documents
    )
    counts = (
        lines.dropna(subset="hash")
        .groupBy(*content_keys)
        .agg(F.count("*").alias("count"), is_common.alias("common"))
    )
    repeated = counts.filter(F.col("count") > 1)
    bucket = F.pmod("hash", F.lit(1 << _ID_GROUP_BITS))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(bucket).orderBy(*content_keys)
    ) - F.col("count")
    line_ids = stage(
        repeated.select(
            *content_keys,
            "common",
            (F.shiftleft(bucket, _ID_PLACE_BITS) + bucket_offset).alias("symbol")
        )
    )

    document_window = Window.partitionBy("document").orderBy("position")
    island_id = F.col("position") - F.row_number().over(document_window)
    qualifying_lengths = [
        F.when(
            F.sum("chars").over(document_window.rowsBetween(0, count - 1)) >= min_chars,
            count,
        )
        for count in range(1, min_lines)
    ]
    rare_line_offsets = [
        F.when(~F.lead("common", offset).over(document_window), offset)
        for offset in range(min_lines - 1)
    ]
    return lines.join(line_ids, content_keys).select(
        F.struct("document", island_id.alias("stretch")).alias("sequence"),
        "position",
        "symbol",
        "line",
        F.coalesce(*qualifying_lengths, F.lit(min_lines)).alias("fewest_lines"),
        F.coalesce(*rare_line_offsets, F.lit(min_lines - 1)).alias("common_lines"),
    )


def _lcp_intervals(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """Return `(rank, run_lines, original)` for the runs at the start of each ranked suffix.

    At each qualifying depth, a new interval starts where a suffix's LCP with its predecessor is below that depth.
    The run is the prefix shared by the whole interval, so its length is the minimum LCP. A run that qualifies only
    through its common lines is truncated at the depth, so that it never includes a rare line.
    """
    meets_min_length = F.col("depth") >= F.col("fewest_lines")
    suffix_depths = (
        suffix_array.suffixes.filter("length >= fewest_lines OR common_lines > 0")
        .groupBy("rank", "symbol", "length", "fewest_lines", "common_lines")
        .agg(F.min(_line_location()).alias("original"))
        .join(suffix_array.lcp, "rank", "left")
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(1), F.least("length", F.lit(min_lines)))),
        )
        .filter(meets_min_length | (F.col("depth") <= F.col("common_lines")))
        .withColumn("opens", F.coalesce("lcp", F.lit(0)) < F.col("depth"))
    )
    staged = stage_with_metrics(suffix_depths)
    partition_keys = ["symbol", "depth"]
    hot_keys = find_hot_keys(staged.rows, partition_keys, staged.count)
    interval_start = RunningAggregate(F.max, F.when(F.col("opens"), F.col("rank")))
    members = stage(
        with_running_aggregates(
            staged.rows, partition_keys, ["rank"], hot_keys, opened=interval_start
        )
    )
    prefix_length = (
        F.when(~meets_min_length, F.col("depth"))
        .when(F.col("opens"), F.col("length"))
        .otherwise(F.col("lcp"))
    )
    runs = members.groupBy("depth", "opened").agg(
        F.min(prefix_length).alias("run_lines"), F.min("original").alias("original")
    )
    runs_by_rank = members.select("rank", "depth", "opened").join(
        stage(runs), ["depth", "opened"]
    )
    return runs_by_rank.groupBy("rank", "original").agg(
        F.max("run_lines").alias("run_lines")
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(removed_lines) > 0,
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0],
    ).otherwise(text)
