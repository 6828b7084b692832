"""Tests for importance resampling on held-out documents."""

from random import Random

import pytest

from leadmill.llm.quality import resample_by_importance
from tests.llm.samples import generate_prose, table
from tests.support.tables import to_dicts

# Transformations that deliberately corrupt the synthetic test texts.
CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:12] for _ in range(9)),
)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    texts = [generate_prose(rng, rng.randint(40, 400)) for _ in range(600)] + [
        generate_prose(rng, 100_000)
    ]
    rows = [
        (doc_id, CORRUPTIONS[doc_id % 3](text) if doc_id % 5 == 1 else text)
        for doc_id, text in enumerate(texts)
    ]
    return table(
        spark, [*rows, rows[0], (700, None), (701, ""), (702, " \n"), (None, texts[2])]
    )


@pytest.fixture(scope="module")
def labels(spark):
    labels_df = spark.range(300).selectExpr(
        "id AS doc_id", "int(id % 5 != 1) AS quality"
    )
    return labels_df.union(labels_df).union(
        spark.sql("VALUES (NULL, 1), (301, NULL), (9999, 0)")
    )


def test_rejects_unlabelled_corrupted_text_and_keeps_clean_text(corpus, labels):
    results = to_dicts(resample_by_importance(corpus, labels))
    assert sorted(row["draw_rank"] for row in results) == list(range(1, 606))
    assert {row["doc_id"] for row in results if not row["keep"]} == {
        *range(1, 600, 5),
        700,
        701,
        702,
    }


def test_sample_has_requested_size_follows_weights_and_depends_only_on_seed(
    corpus, labels
):
    def draw_sample(documents, seed: int) -> dict:
        rows = to_dicts(
            resample_by_importance(
                documents, labels, keep=100, max_labels=200, seed=seed
            ).filter("keep")
        )
        return {row["doc_id"]: row["draw_rank"] for row in rows}

    sample = draw_sample(corpus, 1)
    assert len(sample) == 100 and sample.keys().isdisjoint(range(1, 600, 5))
    assert draw_sample(corpus.repartition(5), 1) == sample != draw_sample(corpus, 2)


def test_keeps_all_non_blank_texts_without_labels(corpus, labels):
    rejected = to_dicts(
        resample_by_importance(corpus, labels.limit(0)).filter("NOT keep")
    )
    assert {row["doc_id"] for row in rejected} == {700, 701, 702}
