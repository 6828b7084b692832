"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input directory containing the labels and the
benchmark. Every stage except the last returns the retained rows with the same columns as its input. Each result is
materialized to shared storage and read back, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.corpus import read_corpus, exclude_documents
from leadmill.llm.decontamination import find_contamination
from leadmill.llm.jaccard_join import deduplicate_by_group
from leadmill.llm.line_dedup import remove_repeated_lines
from leadmill.llm.quality import resample_by_importance
from leadmill.llm.queries import packing_manifest
from leadmill.storage.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not selected by importance resampling, including all documents without text."""
    return exclude_documents(
        docs,
        resample_by_importance(docs, read_corpus(spark, sf_dir, "labels")).filter(
            "NOT keep"
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and drop documents this leaves blank."""
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct(docs["*"]).alias("given"))
    )
    retained_df = deduped_df.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return retained_df.select(
        [
            updated_cols.get(name, F.col("given")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return deduplicate_by_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs,
        find_contamination(docs, read_corpus(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing manifest."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
