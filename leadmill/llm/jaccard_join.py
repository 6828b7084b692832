"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, and only its representative is compared. PartEnum
groups candidates into clusters (the `circle` column), each centred on its most central member. Every member is compared
with the centre and then encoded as its symmetric difference from it. When only groups are needed, members already
connected by those edges are not compared with each other, so a large group of near duplicates costs a few comparisons
per document. The remaining pairs are compared in tiles of bounded size, with one matrix product per tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.corpus import text_or_empty
from leadmill.llm.partenum import (
    PartEnum,
    meeting_places,
    compute_set_digests,
    profile_corpus,
)
from leadmill.llm.words import RaggedArray, sizes_to_bounds, slice_batches
from leadmill.operators.broadcasts import broadcast_if_small
from leadmill.operators.components import connected_components
from leadmill.operators.joins import prefilter_by_key_hash
from leadmill.operators.projection import select_with_aliases
from leadmill.storage.scratch import stage, stage_with_metrics

# Approximate number of differences per tile side, with each member adding a fixed overhead of `_MEMBER_WEIGHT`.
TILE_WEIGHT = 1 << 19
_MEMBER_WEIGHT = 1 << 9
_COLUMNS_PER_BATCH = 2_048
_MEMBER_KEY = ["circle", "doc_id", "version", "size"]


def find_near_duplicate_groups(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, class_id)` for every row.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. Each text is represented by its set of distinct
    shingles; a text shorter than a shingle counts as one shingle. `component_id` is the lowest id in the connected
    component, and `class_id` is the lowest id with an identical set. Null or blank texts have an empty set and match
    nothing. Rows with a null id also match nothing. Rows that share an id form one node with all of their edges.
    """
    classes, members = _build_classes_and_members(documents, scheme)
    class_edges = classes.selectExpr("class_id AS a", "doc_id AS b")
    initial_components = connected_components(
        _links_to_centres(members, scheme).select("a", "b").union(class_edges)
    )
    candidates = _drop_isolated_members(
        *_filter_unresolved_clusters(members, initial_components), scheme
    )
    merged_components = connected_components(
        _compare_in_tiles(candidates, scheme, every_link=False)
    )

    labelled = stage(
        _with_component_label(
            _with_component_label(classes, "node", "doc_id", initial_components),
            "group",
            "node",
            merged_components,
        )
    )
    min_ids = stage(
        labelled.groupBy("group")
        .agg(F.min("doc_id").alias("lowest"))
        .filter("lowest != group")
    )
    return labelled.join(min_ids, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("lowest", "group").alias("component_id"),
        "class_id",
    )


def deduplicate_by_group(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Rows without an id or text belong to no group. Rows with the same id and text are deduplicated to one.
    """
    id_counts = (
        find_near_duplicate_groups(documents, scheme)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = stage_with_metrics(
        id_counts.filter(~is_canonical | (F.col("count") > 1)),
        repeated=F.count_if(is_canonical),
    )
    deduplicated = documents.join(
        broadcast_if_small(duplicates.rows.select("doc_id"), duplicates.count),
        "doc_id",
        "left_anti",
    )
    if duplicates.metrics["repeated"]:
        repeated_id_rows = documents.join(
            duplicates.rows.filter(is_canonical), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_id_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)


def find_similar_pairs(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> tuple[DataFrame, DataFrame]:
    """Return class membership `(doc_id, n_shingles, class_id)` and all similar class pairs `(a, b, jaccard)`, a < b.

    Texts are tokenised as in `find_near_duplicate_groups`, which is cheaper when only the groups are needed.
    """
    classes, members = _build_classes_and_members(documents, scheme)
    member_states = members.selectExpr(
        *_MEMBER_KEY, "doc_id AS node", "true AS open"
    ).distinct()
    candidates = _drop_isolated_members(members, member_states, scheme)
    edges = _compare_in_tiles(candidates, scheme, every_link=True).union(
        _links_to_centres(members, scheme)
    )
    pair_key = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return classes, edges.filter("a != b").groupBy(*pair_key).agg(
        F.max("jaccard").alias("jaccard")
    )


def _build_classes_and_members(
    documents: DataFrame, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    profile = profile_corpus(texts, scheme)
    by_digest = profile.sets.filter("n_shingles > 0").groupBy("digest")
    duplicate_sets = by_digest.agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("copies")
    ).filter("copies > 1")
    class_id = F.when(F.isnotnull("doc_id"), F.coalesce("lowest", "doc_id")).alias(
        "class_id"
    )
    classes = stage(
        profile.sets.join(stage(duplicate_sets), "digest", "left").select(
            "doc_id", "n_shingles", class_id
        )
    )

    texts_with_id = texts.dropna(subset="doc_id")
    copy_flags = classes.groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") != F.col("class_id")).alias("is_copy")
    )
    copy_ids = stage_with_metrics(copy_flags.filter("is_copy").select("doc_id"))
    representatives = texts_with_id.join(
        broadcast_if_small(copy_ids.rows, copy_ids.count), "doc_id", "left_anti"
    )
    buckets = stage(meeting_places(representatives, profile, scheme))
    return classes, stage(
        _compare_with_centres(_build_candidate_clusters(buckets, texts_with_id), scheme)
    )


def _links_to_centres(members: DataFrame, scheme: PartEnum) -> DataFrame:
    size_sum = F.col("size") + F.col("centre_size")
    distance = F.size("differences")
    matches = members.filter(scheme.are_similar(size_sum, distance))
    jaccard = (size_sum - distance) / (size_sum + distance)
    return select_with_aliases(
        matches, a=F.col("circle.centre"), b=F.col("doc_id"), jaccard=jaccard
    )


def _with_component_label(
    rows: DataFrame, name: str, node_col: str, components: DataFrame
) -> DataFrame:
    """Add column `name` with the component id of `node_col`. A node without edges is its own component."""
    joined = rows.join(
        components.toDF("_node", "_component"),
        F.col(node_col) == F.col("_node"),
        "left",
    )
    return joined.withColumn(name, F.coalesce("_component", node_col)).drop(
        "_node", "_component"
    )


def _build_candidate_clusters(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `(centre, centre_text, doc_id, text)` rows. Buckets with the same centre are merged into one cluster."""
    most_central = F.max_by(
        "doc_id", F.struct("centrality", F.bitwise_not("doc_id"))
    ).alias("centre")
    centres = stage(buckets.groupBy("place").agg(most_central))
    pairs = stage(
        buckets.join(centres, "place")
        .filter("doc_id != centre")
        .select("centre", "doc_id")
        .distinct()
    )

    def prefilter_texts(*id_cols: str, source: DataFrame) -> DataFrame:
        required_ids = stage_with_metrics(
            pairs.select(F.explode(F.array(*id_cols)).alias("doc_id")).distinct()
        )
        return prefilter_by_key_hash(
            source, required_ids, ["doc_id"], are_distinct=True
        )

    pair_texts = stage(prefilter_texts("centre", "doc_id", source=texts))
    # A member belongs to few clusters, so deduplicating its rows can reuse the shuffle and sort of its join.
    previous_text = F.lag("text").over(Window.partitionBy("doc_id").orderBy("text"))
    member_texts = (
        prefilter_texts("doc_id", source=pair_texts)
        .withColumn("previous", previous_text)
        .filter("NOT text <=> previous")
    )
    # A huge cluster skews the join on its centre, and AQE only splits skewed partitions in a join with a plain table.
    centre_texts = stage(prefilter_texts("centre", source=pair_texts).distinct()).toDF(
        "centre", "centre_text"
    )
    return pairs.join(member_texts.drop("previous"), "doc_id").join(
        centre_texts, "centre"
    )


def _compare_with_centres(clusters: DataFrame, scheme: PartEnum) -> DataFrame:
    """Compute each member's `differences` from its centre: first the `added` shingles, then the missing ones."""

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            member_sets, centre_sets = scheme.shingle_sets(
                batch["text"]
            ), scheme.shingle_sets(batch["centre_text"])
            diffs = [
                np.setdiff1d(left.of(row), right.of(row), assume_unique=True)
                for row in range(len(batch))
                for left, right in (
                    (member_sets, centre_sets),
                    (centre_sets, member_sets),
                )
            ]
            bounds = sizes_to_bounds([len(diff) for diff in diffs])
            cluster_key = pa.StructArray.from_arrays(
                [batch["centre"], compute_set_digests(centre_sets).field(0)],
                ["centre", "version"],
            )
            yield pa.record_batch(
                {
                    "circle": cluster_key,
                    "centre_size": centre_sets.sizes,
                    "doc_id": batch["doc_id"],
                    "version": compute_set_digests(member_sets).field(0),
                    "size": member_sets.sizes,
                    "added": np.diff(bounds)[::2],
                    "differences": pa.ListArray.from_arrays(
                        bounds[::2], np.concatenate(diffs).view(np.int64)
                    ),
                }
            )

    return clusters.mapInArrow(
        compute_differences,
        "circle struct<centre long, version long>, centre_size long, "
        "doc_id long, version long, size long, added long, differences array<long>",
    )


def _filter_unresolved_clusters(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of clusters that have an `open` member, i.e. one not known to be connected to the centre.

    Member states are returned separately to avoid shuffling the `differences` arrays. A state holds the member's
    `open` flag and, in `node`, the component it is known to belong to.
    """
    member_keys = members.select(*_MEMBER_KEY).distinct()
    labelled = _with_component_label(
        _with_component_label(member_keys, "node", "doc_id", components),
        "centre_node",
        "circle.centre",
        components,
    )
    member_states = stage(
        labelled.selectExpr(*member_keys.columns, "node", "node != centre_node AS open")
    )
    clusters = member_states.groupBy("circle").agg(
        (F.bool_or("open") & (F.count("*") > 1)).alias("undecided")
    )
    unresolved = stage_with_metrics(clusters.filter("undecided"))
    return prefilter_by_key_hash(
        members, unresolved, ["circle"], are_distinct=True
    ), member_states.join(unresolved.rows, "circle", "left_semi")


def _drop_isolated_members(
    members: DataFrame, member_states: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Drop members with too many unique shingles to match another in their cluster, and join the rest to their states.

    This prunes documents that merely quote the same passage, at linear cost.
    """
    added = members.select(
        "circle",
        "version",
        F.explode(F.slice("differences", 1, "added")).alias("shingle"),
    )
    doc_freqs = added.groupBy("circle", "shingle").agg(
        F.count("*").alias("holders"), F.min("version").alias("version")
    )
    unique_counts = (
        doc_freqs.filter("holders = 1")
        .groupBy("circle", "version")
        .agg(F.count("*").alias("private"))
    )
    with_counts = member_states.join(
        unique_counts, ["circle", "version"], "left"
    ).fillna({"private": 0})
    candidates = with_counts.filter(
        100 * (F.col("size") - F.col("private")) >= scheme.min_percent * F.col("size")
    )
    return stage(members.join(candidates, _MEMBER_KEY))


def _compare_in_tiles(
    members: DataFrame, scheme: PartEnum, every_link: bool
) -> DataFrame:
    """Compare each cluster's `open` members (tile rows) with all of its members (tile columns)."""
    weight = F.size("differences") + _MEMBER_WEIGHT
    grid_sizes = members.groupBy("circle").agg(
        F.ceil(F.sum(F.when(F.col("open"), weight)) / TILE_WEIGHT).alias("rows"),
        F.ceil(F.sum(weight) / TILE_WEIGHT).alias("columns"),
        F.count("*").alias("members"),
    )
    with_grid = members.join(
        stage(grid_sizes.filter("rows > 0 AND members > 1")), "circle"
    )

    def assign_tiles(
        rows: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return rows.selectExpr(
            "circle",
            f"pmod(xxhash64(doc_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replication_axis}s - 1)) AS {replication_axis}",
            f"{hash_axis == 'row'} AS is_row",
            "node",
            "size",
            "differences",
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_row = tile["is_row"].to_numpy()
        return _compute_tile_links(
            tile.filter(is_row), tile.filter(~is_row), scheme, every_link
        )

    tiled = assign_tiles(with_grid.filter("open"), "row", "column").unionByName(
        assign_tiles(with_grid, "column", "row")
    )
    tile_key = ["circle", "row", "column"]
    return (
        tiled.repartition(*tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, "a long, b long, jaccard double")
    )


def _compute_tile_links(
    rows: pa.Table, columns: pa.Table, scheme: PartEnum, every_link: bool
) -> pa.Table:
    """Return the similarity edges `(a, b, jaccard)` of one tile.

    The distance between two members is the size of the symmetric difference of their `differences` lists.
    """
    row_ids = rows["node"].to_numpy()
    column_ids = columns["node"].to_numpy()
    left = _get_difference_lists(rows)
    right = _get_difference_lists(columns)
    distances = (
        left.sizes[:, None]
        + right.sizes
        - 2 * _intersection_sizes(left, row_ids, right, column_ids)
    )
    size_sums = rows["size"].to_numpy()[:, None] + columns["size"].to_numpy()
    is_similar = scheme.are_similar(size_sums, distances)
    row_idx, col_idx = (
        np.nonzero(is_similar) if every_link else _spanning_links(is_similar)
    )
    size_sum = size_sums[row_idx, col_idx]
    distance = distances[row_idx, col_idx]
    jaccard = (size_sum - distance) / (size_sum + distance)
    return pa.table(
        {"a": row_ids[row_idx], "b": column_ids[col_idx], "jaccard": jaccard}
    )


def _get_difference_lists(members: pa.Table) -> RaggedArray:
    differences = members["differences"].combine_chunks()
    return RaggedArray(
        differences.flatten().to_numpy(),
        sizes_to_bounds(differences.value_lengths().to_numpy()),
    )


def _intersection_sizes(
    left: RaggedArray, left_ids: np.ndarray, right: RaggedArray, right_ids: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right lists. Only valid for pairs with different ids."""
    values, inverse = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    owner_ids = np.concatenate([left_ids[left.owners], right_ids[right.owners]])
    owner_by_value = np.empty_like(values)
    owner_by_value[inverse] = owner_ids
    is_shared = (
        np.bincount(
            inverse[owner_ids != owner_by_value[inverse]], minlength=len(values)
        )
        > 0
    )
    col_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[inverse]
    row_idx = np.concatenate([left.owners, right.owners + len(left_ids)])

    counts = np.zeros((len(left_ids), len(right_ids)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, is_shared.sum() - start)
        in_batch = (col_idx >= start) & (col_idx < start + width)
        incidence = np.zeros((len(left_ids) + len(right_ids), width), np.float32)
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        counts += (incidence[: len(left_ids)] @ incidence[len(left_ids) :].T).astype(
            np.int64
        )
    return counts


def _spanning_links(adjacency: np.ndarray) -> np.ndarray:
    """Return the row and column indices of the edges in a spanning forest of the bipartite graph."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    edges = []
    while unvisited_rows.any():
        queue = [unvisited_rows.argmax()]
        unvisited_rows[queue] = False
        for row in queue:
            for column in np.flatnonzero(adjacency[row] & unvisited_columns):
                neighbours = np.flatnonzero(adjacency[:, column] & unvisited_rows)
                unvisited_columns[column] = unvisited_rows[neighbours] = False
                edges += [(adjacent_row, column) for adjacent_row in (row, *neighbours)]
                queue.extend(neighbours)
    return np.array(edges, np.int64).reshape(-1, 2).T
