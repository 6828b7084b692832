"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from leadmill.plans.crm.master_sync import contact_properties
from leadmill.plans.crm.profiles import contact_latest_profile
from leadmill.plans.daily_run import daily_lead_run
from leadmill.plans.exports.archive import raw_export_archive
from leadmill.plans.exports.files import workbooks_to_csv
from leadmill.plans.exports.rows import header_census, lead_normalize
from leadmill.plans.marketing.engagement import contact_cohorts, quote_attribution
from leadmill.plans.marketing.segments import resource_co_interest
from leadmill.plans.master.audit import master_key_conflicts, sheet_master_drift
from leadmill.plans.master.consolidate import consolidation_report
from leadmill.plans.master.dedup import lead_dedup_exact
from leadmill.plans.matching.companies import similar_company_names
from leadmill.plans.portal.downloads import keyed_download, scrape_and_download
from leadmill.plans.portal.pages import (
    dashboard_iframe_keys,
    page_action_buttons,
    page_keyword_links,
)
from leadmill.plans.portal.visits import panel_export_walk
from leadmill.settings import BROADCAST_KEYS

# The JVM does not JIT-compile larger methods. They are interpreted, which is about ten times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan(spark, awkward, configure, capsys):
    def explain(job, mode: str = "formatted") -> str:
        job(spark, awkward).explain(mode)
        return capsys.readouterr().out

    configure({"spark.sql.adaptive.enabled": "false"})
    return explain


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (header_census, {"export_id", "fetched_at", "header"}),
        (contact_cohorts, {"lead_id", "email", "date", "resource", "source_type"}),
    ],
)
def test_scans_prune_unused_columns(plan, job, columns):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan(job))
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_page_kind_filter_is_pushed_down(plan):
    assert "EqualTo(page_kind,panel)" in plan(dashboard_iframe_keys)


@pytest.mark.parametrize(
    "job",
    [
        contact_properties,
        dashboard_iframe_keys,
        page_action_buttons,
        page_keyword_links,
    ],
)
def test_row_wise_jobs_do_not_shuffle_and_parse_each_page_at_most_once(
    plan, configure, job
):
    # Force more input splits than cores so the small table gets the same plan as a large one.
    configure({"spark.sql.files.maxPartitionBytes": "128"})
    plan_text = plan(job, "simple")
    assert "Exchange" not in plan_text and plan_text.count("elements(") <= 1


@pytest.fixture
def written_plans(configure, monkeypatch) -> list:
    """Capture the physical plan of every Parquet write during the test, with all broadcasts disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({BROADCAST_KEYS.setting: "0"})
    return plans


def shuffles_of_bytes(plan) -> int:
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    has_binary_content = bool(
        re.search("(body|content|csv):binary", plan.schema().catalogString())
    )
    return (plan.nodeName() == "Exchange" and has_binary_content) + sum(
        map(shuffles_of_bytes, children)
    )


@pytest.mark.parametrize("job", [workbooks_to_csv, keyed_download, scrape_and_download])
def test_binary_file_content_is_shuffled_at_most_once(
    spark, data_dir, configure, written_plans, job
):
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    job(spark, str(data_dir / "sf0.001"))
    assert sum(map(shuffles_of_bytes, written_plans)) <= 1


def test_archived_rows_are_shuffled_and_sorted_once(spark, awkward, written_plans):
    raw_export_archive(spark, awkward)
    (plan_text,) = [plan.toString() for plan in written_plans]
    assert plan_text.count("Exchange ") == plan_text.count("Sort [") == 1


def test_second_run_skips_master_duplicate_check(spark, awkward, out, written_plans):
    for expected_checks in (1, 0):
        written_plans.clear()
        daily_lead_run(spark, awkward, out, publish_sheet=False, sync_crm=False)
        assert (
            sum("partial_max(lead_id" in plan.toString() for plan in written_plans)
            == expected_checks
        )


def test_csv_files_are_parsed_without_python_udfs(plan):
    assert not re.search("Python|Arrow", plan(consolidation_report))


@pytest.mark.parametrize(
    "job",
    [panel_export_walk, quote_attribution, resource_co_interest, similar_company_names],
)
def test_matching_jobs_use_equi_joins(plan, job):
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan(job))


@pytest.mark.parametrize(
    "job",
    [
        consolidation_report,
        contact_latest_profile,
        lead_dedup_exact,
        lead_normalize,
        master_key_conflicts,
        sheet_master_drift,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(plan, job):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(job, "codegen"))))
        < MAX_COMPILED_METHOD_BYTES
    )
