"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from leadmill.plans.master.estimates import (
    approx_import_lag,
    approx_segment_reach,
    frequent_lead_values,
)
from tests.plain.leads import clean_rows, distinct_leads, parse_timestamp
from tests.support.tables import to_tuples, write_tables


def check_reach(spark, folder: str) -> None:
    segment_emails = defaultdict(list)
    for row in clean_rows(folder):
        if row["email"] and (timestamp := row["time"]):
            for period in (
                f"{timestamp:%Y-%m}",
                f"{timestamp.year}-Q{(timestamp.month + 2) // 3}",
                "all",
            ):
                segment_emails[row["source_type"], period].append(row["email"].lower())
    estimates = to_tuples(approx_segment_reach(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*segment, len(emails)) for segment, emails in segment_emails.items()
    )
    for source_type, period, _, approx_reach in estimates:
        exact_reach = len(set(segment_emails[source_type, period]))
        assert abs(approx_reach - exact_reach) <= max(2, 0.05 * exact_reach)


def check_lags(spark, folder: str) -> None:
    lags_by_source = defaultdict(list)
    for lead in distinct_leads(folder):
        if lead["time"] and (imported_at := parse_timestamp(lead["imported_at"])):
            lags_by_source[lead["source_type"]].append(
                (imported_at - lead["time"]).total_seconds()
            )
    estimates = to_tuples(approx_import_lag(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (source, len(lags), max(lags)) for source, lags in lags_by_source.items()
    )
    for source_type, count, _, *quantiles in estimates:
        sorted_lags = sorted(lags_by_source[source_type])
        tolerance = 0.002 * count + 1
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(sorted_lags)
        for q, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(sorted_lags, lag) + 1 - tolerance
                <= q * count
                <= bisect_right(sorted_lags, lag) + tolerance
            )


def check_frequent_values(spark, folder: str) -> None:
    rows = clean_rows(folder)
    exact_counts = Counter(
        (field, row[field])
        for row in rows
        for field in ("email", "phone", "company", "resource")
        if row[field]
    )
    estimates = {
        (field, value): count
        for field, value, count in to_tuples(frequent_lead_values(spark, folder))
    }
    assert {
        value for value, count in exact_counts.items() if 200 * count >= len(rows)
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert 250 * exact_counts[value] >= len(rows) and 1_000 * abs(
            estimate - exact_counts[value]
        ) <= len(rows)


def test_estimates_are_within_error_bounds(spark, any_input):
    for check in (check_reach, check_lags, check_frequent_values):
        check(spark, any_input)


def test_estimates_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    leads = [
        {
            "lead_id": n,
            "email": f"p{n}@a.example",
            "phone": "exactly at the share" if n % 200 == 0 else str(n),
            "company": "just too rare" if n % 251 == 0 else str(n),
            "resource": "a third" if n % 3 == 0 else str(n),
            "date": "2025-01-01",
            "imported_at": f"2025-01-02 {n // 3_600:02}:{n // 60 % 60:02}:{n % 60:02}",
        }
        for n in range(60_000)
    ]
    input_dir = write_tables(tmp_path, master_leads=leads)
    for check in (check_reach, check_lags, check_frequent_values):
        check(spark, input_dir)
