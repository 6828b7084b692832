"""Query tests on sample and empty tables, and end-to-end pipeline tests."""

import os
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadmill.concurrency import run_concurrently
from leadmill.llm import queries
from leadmill.llm.corpus import SCHEMAS
from leadmill.storage.scratch import stage
from tests.llm.samples import generate_prose, table
from tests.support.tables import assert_same_rows, to_dicts

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.near_duplicate_components]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    dataset_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'")
        expected = conn.sql(queries.load_corpus_sql(query))
        result = query(spark, str(dataset_dir))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@needs_tokenizer
def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    standalone_jobs = (
        queries.page_main_texts,
        queries.document_licenses,
        queries.url_verdicts,
        queries.secret_spans,
    )
    actions = [
        lambda job=job: job(spark, str(tmp_path)).count()
        for job in (*standalone_jobs, corpus_pipeline.run)
    ]
    assert not any(run_concurrently(spark, *actions))


@needs_tokenizer
def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(1)
    item = generate_prose(rng, 40)
    footer = generate_prose(rng, 20)
    texts = {doc_id: generate_prose(rng, 150) for doc_id in range(200)}
    # Synthetic text, deliberately corrupted for this test.
    corrupted = {
        doc_id: generate_prose(rng, 150).replace(" ", " ### ")
        for doc_id in range(200, 240)
    }
    texts |= (
        {1: f"{texts[1]}\n{footer}", 2: f"{texts[2]}\n{footer}"}
        | corrupted
        | {300: None, 301: ""}
    )
    texts |= {
        302: texts[3],
        303: f"{texts[4]} and more",
        304: f"{generate_prose(rng, 90)} {item}",
        None: generate_prose(rng, 150),
    }
    table(spark, [(1, item)], "item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    labels = spark.range(0, 240, 2).selectExpr(
        "id AS doc_id", "int(id < 200) AS quality"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    docs = table(spark, [*texts.items(), (5, texts[5])]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes, expected_ids = docs.dtypes, set(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, apply_filter), removed_ids in zip(
        filters, [{*corrupted, 300, 301}, {302}, {303}, {304}], strict=True
    ):
        docs, expected_ids = (
            stage(apply_filter(spark, docs, str(tmp_path))),
            expected_ids - removed_ids,
        )
        rows_by_id = {row["doc_id"]: row for row in to_dicts(docs)}
        assert docs.dtypes == expected_dtypes and set(rows_by_id) == expected_ids
    assert (
        footer in rows_by_id[1]["text"]
        and footer not in rows_by_id[2]["text"]
        and rows_by_id[2]["n_chars"] == len(rows_by_id[2]["text"])
    )
    assert_same_rows(
        pack(spark, docs, str(tmp_path)).select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )
