"""Corpus table schemas and the join key that links operator results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.broadcasts import broadcast_if_small
from leadmill.storage.scratch import stage_with_metrics

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the input directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Build a composite key that identifies documents even when IDs are null or duplicated.

    Rows with the same ID and text share a key. Keys sort by doc_id, with nulls last.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `(document, text)` to avoid name collisions between input and operator columns."""
    return documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the `document` column of `rejected`."""
    staged_keys = stage_with_metrics(rejected.select("document").distinct())
    rejected_keys = broadcast_if_small(staged_keys.rows, staged_keys.count)
    return documents.join(
        rejected_keys, document_key() == rejected_keys["document"], "left_anti"
    )
