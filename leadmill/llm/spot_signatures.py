"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008), using only DataFrame functions.

Stop words are frequent in prose and rare in menus and adverts. Each one anchors a signature, consisting of the stop
word and a chain of the content words after it, so the signature set ignores the boilerplate around an article.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.operators.components import connected_components
from leadmill.operators.joins import salt_many_to_many
from leadmill.operators.picking import first_per_key
from leadmill.operators.projection import eval_once
from leadmill.storage.scratch import stage

# Articles, forms of "to be" and other common stop words in English, German, French and Spanish.
ANCHORS = (
    *"a an the is are was were be of and to in that it for with".split(),
    *"der die das den dem ein eine ist sind und von zu mit nicht".split(),
    *"le la les un une des du est sont et de que dans pour".split(),
    *"el los las una del es son y en por con para se".split(),
)
# A posting list holds the sets in one length partition that contain a given signature.
_POSTING_LIST_KEY = ["spot", "partition"]


def spot_signatures(
    text: Column, anchors: Sequence[str] = ANCHORS, chain: int = 2, distance: int = 1
) -> Column:
    """Return the sorted, distinct hashes of each anchor plus `chain` following content words, at stride `distance`.

    Words are lowercased alphanumeric sequences. Chains are truncated at the end of the text. If a text contains no
    anchor, every word is used as one. Null texts and texts without words have no signatures.
    """

    def hash_chain(anchor: Column, content: Column, offset: Column) -> Column:
        return F.xxhash64(
            anchor,
            *[
                F.get(content, offset + step * distance - 1)
                for step in range(1, chain + 1)
            ],
        )

    def build_signatures(words: Column, positions: Column, content: Column) -> Column:
        # The anchor at position `pos` is preceded by `i` anchors, and therefore by `pos - i` content words.
        anchored = F.transform(
            positions, lambda pos, i: hash_chain(words[pos], content, pos - i)
        )
        fallback = F.transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )
        return F.when(F.size(positions) > 0, anchored).otherwise(fallback)

    def extract_signatures(words: Column) -> Column:
        positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(*anchors), pos))
        )
        content = F.filter(words, lambda word: ~word.isin(*anchors))
        return eval_once(
            positions,
            lambda positions: eval_once(
                content, lambda content: build_signatures(words, positions, content)
            ),
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )
    return F.sort_array(F.array_distinct(eval_once(words, extract_signatures)))


def fingerprint_digest(signatures: Column) -> Column:
    """Hash a signature set to 32 hex digits. Equal sets have equal digests."""
    return F.format_string(
        "%016x%016x", F.xxhash64(signatures), F.xxhash64(F.lit(1), signatures)
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    size_sum = F.size(left) + F.size(right)
    similarity = eval_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.try_divide(overlap, size_sum - overlap),
    )
    return F.coalesce(similarity, F.lit(1.0))


def with_fingerprints(
    documents: DataFrame, column: str = "text", prefix: str = ""
) -> DataFrame:
    """Add `signatures` and their digest `fingerprint` to every row, replacing existing columns with those names."""
    with_signatures = documents.withColumn(
        f"{prefix}signatures", spot_signatures(F.col(column))
    )
    return with_signatures.withColumn(
        f"{prefix}fingerprint", fingerprint_digest(F.col(f"{prefix}signatures"))
    )


def find_fingerprint_groups(documents: DataFrame, min_percent: int = 75) -> DataFrame:
    """Return `(doc_id, fingerprint, class_id, component_id)` per row, where `component_id` is the lowest connected id.

    Finds the connected components of the `match_fingerprints` graph without enumerating all pairs in large groups of
    near-duplicates. Each set is first compared with one representative per posting list. Then only the members outside
    a list's largest group are compared with the rest, which preserves connectivity. Null texts and texts without words
    form one class, rows that share an id are one node with all their edges, and rows with a null id are dropped.
    """
    membership, classes = _build_equivalence_classes(documents)
    probes, index = _build_inverted_index(classes, min_percent)
    representatives = stage(first_per_key(index, _POSTING_LIST_KEY, ["fingerprint"]))
    initial_edges = _links(_meetings(probes, representatives), classes, min_percent)
    initial_components = connected_components(
        initial_edges.select("a", "b").union(membership.select("class_id", "doc_id"))
    )

    remaining_edges = _links(
        _find_unresolved_pairs(probes, index, initial_components), classes, min_percent
    )
    components = connected_components(
        remaining_edges.select("a", "b").union(initial_components)
    )
    min_ids = stage(components.groupBy("component").agg(F.min("node").alias("lowest")))
    labels = components.join(min_ids, "component").selectExpr(
        "node AS doc_id", "lowest"
    )
    labelled = membership.join(labels, "doc_id", "left")
    return labelled.select(
        *membership.columns, F.coalesce("lowest", "doc_id").alias("component_id")
    )


def match_fingerprints(
    documents: DataFrame, min_percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return the membership `(doc_id, fingerprint, class_id)` and all edges `(a, b, likeness)` between classes, a < b.

    Equal fingerprints form a class, identified by its lowest id, and are compared once. Sets are partitioned by length
    and joined on their rarest signatures, within the same or an adjacent partition. A pair is pruned only when its
    remaining signatures cannot reach the threshold, so no edge is lost. Texts without words match no other class, and
    rows with a null id are dropped. If only the groups are needed, `find_fingerprint_groups` is far cheaper.
    """
    membership, classes = _build_equivalence_classes(documents)
    candidates = _meetings(*_build_inverted_index(classes, min_percent))
    return membership, _links(
        candidates.filter(_probe_is_longer()), classes, min_percent
    )


def _build_equivalence_classes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the class membership, and one row `(fingerprint, signatures, class_id)` per distinct signature set."""
    valid_documents = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    fingerprints = stage(with_fingerprints(valid_documents).drop("text"))
    classes = stage(
        fingerprints.groupBy("fingerprint", "signatures").agg(
            F.min("doc_id").alias("class_id")
        )
    )
    return (
        fingerprints.join(classes, "fingerprint").select(
            "doc_id", "fingerprint", "class_id"
        ),
        classes,
    )


def _build_inverted_index(
    classes: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and the index. Each set probes its own length partition and the one below for shorter sets."""
    prefixes = stage(_select_prefix_signatures(classes, min_percent))
    partition = F.floor(F.log(101 / min_percent, F.col("length")))
    in_index_prefix = (100 + min_percent) * F.col("left") >= 2 * min_percent * F.col(
        "length"
    )
    return (
        prefixes.withColumn("partition", F.explode(F.array(partition - 1, partition))),
        prefixes.filter(in_index_prefix).withColumn("partition", partition),
    )


def _select_prefix_signatures(classes: DataFrame, min_percent: int) -> DataFrame:
    """Apply prefix filtering: keep each set's rarest signatures while enough remain (`left`) to reach the threshold."""
    postings = classes.withColumns(
        {"length": F.size("signatures"), "spot": F.explode("signatures")}
    ).drop("signatures")
    frequencies = stage(postings.groupBy("spot").count().filter(F.col("count") > 1))
    frequency_window = Window.partitionBy("fingerprint").orderBy(
        F.desc("count"), "spot"
    )
    ranked = postings.join(frequencies, "spot").withColumn(
        "left", F.row_number().over(frequency_window)
    )
    return ranked.filter(100 * F.col("left") >= min_percent * F.col("length")).drop(
        "count"
    )


def _meetings(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join the probes to the index on the posting list key and return candidate pairs as `probe` and `entry` structs.

    Large posting lists are salted to spread their pairs over many tasks.
    """
    probe_rows = probes.select(
        *_POSTING_LIST_KEY,
        "fingerprint",
        F.struct(*probes.drop(*_POSTING_LIST_KEY).columns).alias("probe"),
    )
    entries = index.select(
        *_POSTING_LIST_KEY,
        "fingerprint",
        F.struct(*index.drop(*_POSTING_LIST_KEY).columns).alias("entry"),
    )
    probe_rows, entries = salt_many_to_many(
        probe_rows, entries, _POSTING_LIST_KEY, spread_by="fingerprint"
    )
    return probe_rows.join(entries, [*_POSTING_LIST_KEY, "tile"]).select(
        "probe", "entry"
    )


def _probe_is_longer() -> Column:
    return F.expr(
        "(entry.length, entry.fingerprint) < (probe.length, probe.fingerprint)"
    )


def _find_unresolved_pairs(
    probes: DataFrame, index: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidate pairs that are not yet connected. A posting list's largest group is never self-joined."""

    def with_group(postings: DataFrame) -> DataFrame:
        joined = postings.join(components.toDF("class_id", "group"), "class_id", "left")
        return joined.withColumn("group", F.coalesce("group", "class_id"))

    group_sizes = with_group(index).groupBy(*_POSTING_LIST_KEY, "group").count()
    largest_groups = stage(
        group_sizes.groupBy(*_POSTING_LIST_KEY).agg(
            F.max(F.struct("count", "group"))["group"].alias("largest")
        )
    )
    probes, index = (
        stage(with_group(side).join(largest_groups, _POSTING_LIST_KEY))
        for side in (probes, index)
    )
    not_in_largest = F.col("group") != F.col("largest")
    other_group_pairs = _meetings(probes.filter(not_in_largest), index)
    largest_group_pairs = _meetings(
        probes.filter(~not_in_largest), index.filter(not_in_largest)
    )
    return (
        other_group_pairs.union(largest_group_pairs)
        .filter("probe.group != entry.group")
        .filter(_probe_is_longer())
    )


def _links(candidates: DataFrame, classes: DataFrame, min_percent: int) -> DataFrame:
    """Prune candidates whose remaining signatures cannot reach the threshold; verify the rest by Jaccard similarity."""

    def meets_threshold(overlap: Column, size_sum: Column) -> Column:
        return (100 + min_percent) * overlap >= min_percent * size_sum

    filtered = candidates.filter(
        meets_threshold(
            F.least("probe.left", "entry.left"), F.expr("probe.length + entry.length")
        )
    )
    pairs = stage(
        filtered.selectExpr(
            "entry.fingerprint AS a_key", "probe.fingerprint AS b_key"
        ).distinct()
    )
    for side in "ab":
        pairs = pairs.join(
            classes.toDF(f"{side}_key", f"{side}_set", side), f"{side}_key"
        )
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    matches = pairs.filter("a != b").filter(
        meets_threshold(overlap, F.size("a_set") + F.size("b_set"))
    )
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return matches.groupBy(*endpoints).agg(
        F.max(likeness(F.col("a_set"), F.col("b_set"))).alias("likeness")
    )
