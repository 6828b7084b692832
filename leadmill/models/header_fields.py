"""Classify an export column's lead field from its cell values, using naive Bayes built from aggregations and a join."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadmill.fields import FIELD_HEADERS
from leadmill.functions.exports import field_of_header, unmarked
from leadmill.functions.text import cleaned, null_to_empty
from leadmill.functions.times import moment
from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.joins import lookup_join
from leadmill.operators.projection import select_with_aliases, with_computed
from leadmill.sources.export_rows import EXPORT_ROW_KEY
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage

COLUMN_KEY = ("export_id", "col_no", "header")
OTHER_LABEL = "other"
# Number of hash buckets per feature type. This bounds the size of the broadcast model.
NUM_BUCKETS = 1 << 16


def header_field_model(
    spark: SparkSession, input_dir: str, *, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict each export column's lead field, or 'other', so that exports with renamed headers can be recovered.

    The model is trained on columns with an accepted header. Exports fetched on or after `cutoff` are held out for
    evaluation. Predictions use all of a column's cells, but not its header or position.
    """
    cells = stage(
        _get_non_empty_cells(read_table(spark, input_dir, "export_rows"), cutoff)
    )
    features = cells.select("*", F.posexplode("clues").alias("kind", "bucket"))
    scores = [
        F.expr(f"struct(sum({name}) AS total, '{name}' AS field)")
        for name in (*FIELD_HEADERS, OTHER_LABEL)
    ]
    predictions = (
        features.join(
            F.broadcast(_compute_log_likelihoods(features)), ["kind", "bucket"], "left"
        )
        .groupBy(*COLUMN_KEY, "known_field", "held_out")
        .agg(
            F.count_if(F.col("kind") == 0).alias("filled_cells"),
            F.greatest(*scores)["field"].alias("predicted_field"),
        )
    )
    return predictions.select(
        *COLUMN_KEY, "filled_cells", "known_field", "held_out", "predicted_field"
    )


def _get_non_empty_cells(df: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per non-empty cell under a header, with its column metadata and hashed features (`clues`)."""
    holdout_exports = (
        df.filter(F.col("fetched_at") >= moment(cutoff))
        .selectExpr("export_id", "true AS is_late")
        .distinct()
    )
    deduped = df.select(
        *EXPORT_ROW_KEY, F.col("header").alias("headers"), "cells"
    ).distinct()
    flagged = lookup_join(
        deduped,
        holdout_exports,
        ["export_id"],
        ["row_no"],
        hot=find_hot_keys(df, ["export_id"]),
    )
    cells = flagged.select("*", F.posexplode("headers").alias("place", "header"))
    cells = cells.withColumn("cell", F.get("cells", "place")).withColumn(
        "cell", unmarked("cell")
    )
    return select_with_aliases(
        with_computed(cells, text=cleaned("cell")).filter("text <> ''"),
        "export_id",
        col_no=F.col("place") + 1,
        header=null_to_empty("header"),
        known_field=field_of_header("header"),
        held_out=F.isnotnull("is_late"),
        clues=_cell_features(F.col("text")),
    )


def _cell_features(text: Column) -> Column:
    """Hash a cell's full text, shape (such as 'Aa Aa' or '9-9-9'), length, prefix and suffix into feature buckets."""
    masked_text = F.translate(text, "012345678", "999999999")
    shape = F.regexp_replace(
        F.regexp_replace(masked_text, r"[\p{L}&&\P{Lu}]+", "a"), r"\p{Lu}+", "A"
    )
    affixes = [F.lower(F.substring(masked_text, start, 3)) for start in (1, -3)]
    features = [text, shape, F.floor(F.log2(F.length(text)) * 3), *affixes]
    return F.array(*[F.pmod(F.hash(feature), NUM_BUCKETS) for feature in features])


def _compute_log_likelihoods(features: DataFrame) -> DataFrame:
    """Compute the log-likelihood of every observed `(kind, bucket)` under each field and under 'other'.

    Witten-Bell smoothing estimates a field's probability of unseen features from how often its training features
    were new. The 'other' class has no training labels, so it is modelled as an equal mixture of a uniform
    distribution and the average over all fields.
    """
    counts = features.groupBy("kind", "bucket").agg(
        *[
            F.expr(f"count_if(known_field = '{name}' AND NOT held_out)").alias(name)
            for name in FIELD_HEADERS
        ]
    )
    kind_window = Window.partitionBy("kind")
    probs = {}
    for name in FIELD_HEADERS:
        unseen_weight = F.count_if(F.col(name) > 0).over(kind_window) + 1
        probs[name] = (F.col(name) + unseen_weight / NUM_BUCKETS) / (
            F.sum(name).over(kind_window) + unseen_weight + 1
        )
    other_prob = F.expr(
        f"({' + '.join(FIELD_HEADERS)}) / {2 * len(FIELD_HEADERS)} + 0.5D / {NUM_BUCKETS}"
    )
    likelihoods = counts.withColumns(probs).withColumn(OTHER_LABEL, other_prob)
    return likelihoods.withColumns(
        {name: F.log(name) for name in (*FIELD_HEADERS, OTHER_LABEL)}
    )
