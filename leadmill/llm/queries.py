"""Queries that apply the operators, with production parameters, to the tables in an input directory."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.corpus import read_corpus
from leadmill.llm.credentials import STRONG_KINDS, find_credentials
from leadmill.llm.decontamination import find_contamination
from leadmill.llm.html_extraction import extract_main_text
from leadmill.llm.jaccard_join import find_near_duplicate_groups
from leadmill.llm.licenses import scan_licenses
from leadmill.llm.line_dedup import remove_repeated_lines
from leadmill.llm.packing import pack_sequences
from leadmill.llm.quality import resample_by_importance
from leadmill.llm.tokens import tokenize_into_pieces
from leadmill.llm.url_filter import apply_url_rules
from leadmill.settings import require_settings

URL_RULES = """VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block') AS rules (host, path, verdict)"""
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def load_corpus_sql(query: Callable) -> str:
    """Load the query's equivalent DuckDB SQL from this module's directory."""
    return Path(__file__).with_name(f"{query.__name__}.sql").read_text(encoding="utf-8")


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_corpus(spark, input_dir, "pages"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and return the supporting evidence."""
    documents, benchmark = (
        read_corpus(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).drop("document")


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove runs of lines that already appeared earlier in the corpus from each document."""
    deduplicated = remove_repeated_lines(
        read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    return scan_licenses(read_corpus(spark, input_dir, "documents")).drop("document")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the allow or block decision and the matching crawl rule for each page."""
    return apply_url_rules(
        read_corpus(spark, input_dir, "pages").drop("html"), spark.sql(URL_RULES)
    ).drop("url")


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's high-confidence credential counts by kind, a digest of those spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    findings = find_credentials(read_corpus(spark, input_dir, "documents"))
    return findings.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_draw(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled for training."""
    documents, labels = (
        read_corpus(spark, input_dir, name) for name in ("documents", "labels")
    )
    return resample_by_importance(documents, labels).drop("document")


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus(spark, input_dir, "documents"))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read_corpus(spark, input_dir, "documents"), tokenizer_dir)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require_settings(tokenizer_dir=tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, os.path.join(tokenizer_dir, TOKENIZER_FILE), SEQUENCE_TOKENS
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
