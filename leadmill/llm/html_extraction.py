"""Main text extraction from HTML using shallow text features (Kohlschütter, Fankhauser and Nejdl, WSDM 2010).

Each page is flattened into text blocks. A block's features are its word count and link density, those of its
neighbours, and a few structural attributes. A decision tree, trained on a small table of labelled pages, is compiled
into a single `CASE` expression over the page's array of blocks, so extraction needs no shuffle.
"""

from collections import Counter
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadmill.llm.html_blocks import extract_text_blocks
from leadmill.llm.html_examples import generate_synthetic_pages
from leadmill.operators.projection import eval_once, select_with_aliases
from leadmill.storage.scratch import stage

BLOCK_SEPARATOR = "\n\n"

_FLAGS = ("is_heading", "is_prose", "is_beside_title")
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {"text": pa.string()}
        | {name: pa.int32() for name in ("words", "link_words", "zone")}
        | {name: pa.bool_() for name in _FLAGS}
        | {name: pa.int32() for name in ("container_words", "family_words")}
    )
)


class Split(NamedTuple):
    """An internal decision tree node. Leaves are booleans: True for main text, False for boilerplate."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Replace the `html` column with `text` (main blocks in page order, separated by blank lines) and `n_chars`.

    The default tree is trained on the synthetic pages. Null HTML and pages without main text produce an empty
    string. All rows are kept, and existing `text` and `n_chars` columns are overwritten.
    """
    tree = (
        fit_block_tree(build_default_training_set(pages.sparkSession))
        if tree is None
        else tree
    )
    main_blocks = F.filter(
        compute_block_features(F.col("html")),
        lambda block: _predict_with_tree(tree, block),
    )
    extracted = pages.withColumn("html", extract_page_blocks(F.col("html")))
    extracted = extracted.withColumn(
        "text", F.array_join(main_blocks["text"], BLOCK_SEPARATOR)
    ).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def build_default_training_set(spark: SparkSession) -> DataFrame:
    """Build the default `(html, main_text)` training set from synthetic pages."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*generate_synthetic_pages()))), ["html", "main_text"]
        )
    )


def fit_block_tree(
    train_df: DataFrame, max_pages: int = 5_000, max_depth: int = 8
) -> Split | bool:
    """Train the block classifier on at most `max_pages` `(html, main_text)` rows, sampled by hash.

    A block is labelled positive if it matches one of the blocks in `main_text`.
    """
    sample = (
        train_df.select("html", "main_text")
        .dropna()
        .orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    blocks = select_with_aliases(
        sample,
        blocks=extract_page_blocks(F.col("html")),
        main=F.split("main_text", BLOCK_SEPARATOR),
    )
    features = blocks.select(
        "main", F.inline_outer(compute_block_features(F.col("blocks")))
    ).dropna()
    feature_cols = [name for name in features.columns if name not in ("main", "text")]
    examples = stage(
        features.select(
            *feature_cols,
            F.array_contains("main", F.col("text")).cast("int").alias("label"),
        )
    )
    is_outranked = F.col("zones_above") > 1
    branches = sorted(
        examples.groupBy(is_outranked, "zone")
        .agg(F.min("label"), F.max("label"))
        .collect()
    )
    if not branches:
        raise ValueError("the labelled pages hold no text")
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=8, weightCol="weight", seed=0
    )

    def fit_subtree(
        outranked: bool, zone: int, min_label: int, max_label: int
    ) -> Split | bool:
        if min_label == max_label:
            return bool(min_label)
        branch_vectors = vectors.where(
            (is_outranked == outranked) & (F.col("zone") == zone)
        )
        model = classifier.fit(branch_vectors.withColumn("weight", F.sqrt("words")))
        return _convert_tree_node(model._call_java("rootNode"), feature_cols)

    def build_zone_splits(outranked: bool) -> Split | bool:
        zone_branches = [branch for branch in branches if branch[0] == outranked]
        tree = fit_subtree(*zone_branches.pop()) if zone_branches else False
        for branch in reversed(zone_branches):
            tree = Split("zone", branch.zone, fit_subtree(*branch), tree)
        return tree

    # Split on zones first so that rules learned from bare markup cannot override a page's semantic tags or classes.
    return Split(
        "zones_above",
        1,
        build_zone_splits(outranked=False),
        build_zone_splits(outranked=True),
    )


def extract_page_blocks(html: Column) -> Column:
    """Parse HTML into an array of blocks, each with the non-link word counts of its container and its family."""

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([_block_rows(page.as_py() or "")], _BLOCKS_TYPE)
                for page in pages
            ]
        )

    return parse_pages(html)


def compute_block_features(blocks: Column) -> Column:
    """Return each block's text and features. Missing neighbours at either end of the page count as empty blocks."""
    context_fields = ("container_words", "family_words")

    def build_shallow_features(prefix: str, block: Column) -> list[Column]:
        return [
            F.coalesce(block["words"], F.lit(0)).alias(f"{prefix}words"),
            F.coalesce(block["link_words"] / block["words"], F.lit(0.0)).alias(
                f"{prefix}link_density"
            ),
        ]

    def featurize(page_max: Column, block: Column, index: Column) -> Column:
        return F.struct(
            block["text"].alias("text"),
            *build_shallow_features("", block),
            *build_shallow_features("previous_", F.get(blocks, index - 1)),
            *build_shallow_features("next_", F.get(blocks, index + 1)),
            *[
                block[name].cast("int").alias(name)
                for name in ("zone", *_FLAGS, "container_words")
            ],
            (block["container_words"] == 0).cast("int").alias("among_links_only"),
            (page_max["zone"] - block["zone"]).alias("zones_above"),
            *[
                (block[name] / F.greatest(page_max[name], F.lit(1))).alias(
                    f"relative_{name}"
                )
                for name in context_fields
            ],
        )

    maxima = F.struct(
        *[F.array_max(blocks[name]).alias(name) for name in ("zone", *context_fields)]
    )
    return eval_once(
        maxima,
        lambda page_max: F.transform(
            blocks, lambda block, i: featurize(page_max, block, i)
        ),
    )


def _block_rows(html: str) -> list[tuple]:
    blocks = extract_text_blocks(html)
    container_words = Counter()
    family_words = Counter()
    for block in blocks:
        container_words[block.container] += block.free_words
        family_words[block.family] += block.free_words
    titles = [block for block in blocks if block.tag == "h1" and block.free_words]
    # A title that is alone in its container also counts as the title of the parent container.
    title_containers = {title.container for title in titles}
    title_containers |= {
        title.family
        for title in titles
        if container_words[title.container] == title.free_words
    }
    get_fields = attrgetter(
        "text", "words", "link_words", "zone", "is_heading", "is_prose"
    )
    return [
        (
            *get_fields(block),
            block.container in title_containers,
            container_words[block.container],
            family_words[block.family],
        )
        for block in blocks
    ]


def _convert_tree_node(node, feature_cols: list[str]) -> Split | bool:
    """Convert a JVM tree node to a `Split` or a leaf. PySpark exposes tree nodes only as JVM objects."""
    if node.numDescendants() == 0:
        return node.prediction() == 1
    children = [
        _convert_tree_node(child, feature_cols)
        for child in (node.leftChild(), node.rightChild())
    ]
    return Split(
        feature_cols[node.split().featureIndex()], node.split().threshold(), *children
    )


def _predict_with_tree(tree: Split | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    goes_left = block[tree.feature] <= tree.threshold
    return F.when(goes_left, _predict_with_tree(tree.at_most, block)).otherwise(
        _predict_with_tree(tree.above, block)
    )
