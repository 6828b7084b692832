"""Model tests: deterministic columns against brute-force results, quality on held-out data, and data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from leadmill.fields import FIELD_HEADERS, NULL_MARKERS
from leadmill.models.audiences import engagement_clusters
from leadmill.models.contact_match import contact_match_model
from leadmill.models.header_fields import header_field_model
from leadmill.models.propensity import quote_propensity
from leadmill.models.recommendations import resource_recommendations
from tests.plain.leads import clean, distinct_leads, parse_timestamp
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    read_rows,
    to_tuples,
    write_tables,
)

CUTOFF = datetime(2025, 10, 1)


@pytest.fixture
def realistic(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def history_only(realistic, tmp_path) -> str:
    historical_leads = [
        lead
        for lead in read_rows(realistic, "master_leads")
        if (parse_timestamp(lead["date"]) or CUTOFF) < CUTOFF
    ]
    return write_tables(tmp_path, master_leads=historical_leads)


def get_used_resources(folder: str, before_cutoff: bool) -> dict[str, set[str]]:
    resources = defaultdict(set)
    for lead in distinct_leads(folder):
        if (
            lead["resource"]
            and lead["time"]
            and (lead["time"] < CUTOFF) == before_cutoff
        ):
            resources[lead["email"]].add(lead["resource"])
    return resources


def test_propensity_scores_every_historical_contact(spark, any_input):
    leads = [lead for lead in distinct_leads(any_input) if lead["time"]]
    quotes = [lead for lead in leads if lead["source_type"] == "Quotation"]
    past_lead_counts, past_quote_counts = (
        Counter(lead["email"] for lead in subset if lead["time"] < CUTOFF)
        for subset in (leads, quotes)
    )
    quoted_emails = {
        lead["email"]
        for lead in quotes
        if CUTOFF <= lead["time"] < datetime(2026, 1, 1)
    }
    predictions = to_tuples(quote_propensity(spark, any_input))
    assert_same_rows(
        [row[:-1] for row in predictions],
        [
            (email, n, past_quote_counts[email], email in quoted_emails)
            for email, n in past_lead_counts.items()
        ],
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_propensity_meets_auc_threshold_without_leakage(spark, realistic, history_only):
    predictions = to_dicts(quote_propensity(spark, realistic))
    positive_scores, negative_scores = (
        np.array([row["score"] for row in predictions if row["quoted"] == label])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85
    history_only_scores = dict(
        to_tuples(quote_propensity(spark, history_only).select("email", "score"))
    )
    assert {row["email"]: row["score"] for row in predictions} == pytest.approx(
        history_only_scores, abs=1e-9
    )


def test_recommends_up_to_five_unused_resources_per_contact(spark, any_input):
    history = get_used_resources(any_input, True)
    recommendations = defaultdict(dict)
    rows = to_tuples(resource_recommendations(spark, any_input))
    for email, rank, resource in rows:
        recommendations[email][resource] = rank
    catalogue = set().union(*history.values())
    assert set(recommendations) <= set(history) and sum(
        map(len, recommendations.values())
    ) == len(rows)
    for email, used in history.items():
        assert set(recommendations[email]) <= catalogue - used
        assert sorted(recommendations[email].values()) == list(
            range(1, min(5, len(catalogue - used)) + 1)
        )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, realistic, history_only
):
    history = get_used_resources(realistic, True)
    future = get_used_resources(realistic, False)
    resource_counts = Counter(
        resource for used in history.values() for resource in used
    )
    popular = sorted(
        resource_counts, key=lambda resource: (-resource_counts[resource], resource)
    )
    baseline_hits = sum(
        bool(future[email] & set([r for r in popular if r not in used][:5]))
        for email, used in history.items()
    )
    recommendations = to_tuples(resource_recommendations(spark, realistic))
    assert (
        len(
            {
                email
                for email, _, resource in recommendations
                if resource in future[email]
            }
        )
        >= 1.5 * baseline_hits
        > 0
    )
    assert_same_rows(resource_recommendations(spark, history_only), recommendations)


def test_match_model_scores_every_review_outside_training_set(spark, any_input):
    lead_ids = {lead["lead_id"] for lead in read_rows(any_input, "master_leads")}
    expected = [
        tuple(review.values())[:-1]
        for review in read_rows(any_input, "match_reviews")
        if {review["lead_id_a"], review["lead_id_b"]} <= lead_ids
        and not (
            review["same_person"] in (0, 1)
            and (review["reviewed_at"] or CUTOFF) < datetime(2025, 9, 1)
        )
    ]
    predictions = to_tuples(contact_match_model(spark, any_input))
    assert_same_rows([row[:-2] for row in predictions], expected)
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in predictions
    )


def test_match_model_is_symmetric_and_accurate_on_held_out_labels(
    spark, realistic, tmp_path
):
    predictions = to_dicts(contact_match_model(spark, realistic))
    assert (
        np.mean(
            [
                row["predicted"] == row["same_person"]
                for row in predictions
                if row["same_person"] is not None
            ]
        )
        >= 0.9
    )
    swapped_reviews = [
        row | {"lead_id_a": row["lead_id_b"], "lead_id_b": row["lead_id_a"]}
        for row in read_rows(realistic, "match_reviews")
    ]
    folder = write_tables(
        tmp_path,
        match_reviews=swapped_reviews,
        master_leads=read_rows(realistic, "master_leads"),
    )
    swapped_probabilities = dict(
        to_tuples(contact_match_model(spark, folder).select("review_id", "probability"))
    )
    assert {
        row["review_id"]: row["probability"] for row in predictions
    } == pytest.approx(swapped_probabilities, abs=1e-9)


def test_header_model_predicts_field_for_every_non_empty_column(spark, any_input):
    rows = {
        (row["export_id"], row["row_no"]): row
        for row in read_rows(any_input, "export_rows")
    }.values()
    held_out_ids = {row["export_id"] for row in rows if row["fetched_at"] >= CUTOFF}
    field_by_header = {
        header: field for field, headers in FIELD_HEADERS.items() for header in headers
    }
    non_empty_counts = Counter(
        (row["export_id"], col_no, header or "")
        for row in rows
        for col_no, (header, cell) in enumerate(
            zip(row["header"], row["cells"] or []), 1
        )
        if clean(cell) and cell not in NULL_MARKERS
    )
    predictions = to_tuples(header_field_model(spark, any_input))
    expected = [
        (*column, count, field_by_header.get(column[2]), column[0] in held_out_ids)
        for column, count in non_empty_counts.items()
    ]
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert {row[-1] for row in predictions} <= {*FIELD_HEADERS, "other"}


def test_held_out_columns_are_classified_from_cell_values_only(
    spark, realistic, tmp_path
):
    predictions_df = header_field_model(spark, realistic)
    held_out = to_dicts(predictions_df.filter("held_out"))
    assert (
        np.mean(
            [
                row["predicted_field"] == row["known_field"]
                for row in held_out
                if row["known_field"]
            ]
        )
        >= 0.95
    )
    assert {row["predicted_field"] for row in held_out if row["header"] == "Role"} == {
        "other"
    }
    masked_rows = [
        (
            row | {"header": ["?"] * len(row["header"])}
            if row["fetched_at"] >= CUTOFF
            else row
        )
        for row in read_rows(realistic, "export_rows")
    ]
    masked_predictions_df = header_field_model(
        spark, write_tables(tmp_path, export_rows=masked_rows)
    ).filter("held_out")
    assert_same_rows(
        *[
            df.select("export_id", "col_no", "predicted_field")
            for df in (masked_predictions_df, predictions_df.filter("held_out"))
        ]
    )


def test_every_contact_is_clustered_by_engagement_counts(spark, any_input):
    counts_by_email = defaultdict(Counter)
    for lead in distinct_leads(any_input):
        counts_by_email[lead["email"]][lead["source_type"]] += 1
    contacts = to_tuples(engagement_clusters(spark, any_input))
    source_types = ("Datasheet", "Whitepaper", "Quotation", "Contact Inquiry")
    assert_same_rows(
        [row[:-1] for row in contacts],
        [
            (email, *[counts[source_type] for source_type in source_types])
            for email, counts in counts_by_email.items()
        ],
    )
    assert len({row[1:] for row in contacts}) == len({row[1:-1] for row in contacts})


def test_six_audiences_explain_most_of_the_variance(spark, realistic):
    rows = np.array(
        [row[1:] for row in to_tuples(engagement_clusters(spark, realistic))]
    )
    features = np.log1p(rows[:, :-1])
    audiences = rows[:, -1]
    assert set(audiences) == set(range(6))
    within_cluster_variance = sum(
        features[audiences == audience].var(axis=0).sum()
        * (audiences == audience).mean()
        for audience in range(6)
    )
    assert within_cluster_variance <= 0.45 * features.var(axis=0).sum()
