"""Classify the sign-in outcome of each portal visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.projection import select_with_aliases
from leadmill.sources.tables import read_table


def visit_signin_outcome(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each visit's sign-in outcome, so that bad credentials are not mistaken for a page change.

    The outcome is based on the first control panel load with HTTP 200, falling back to the last load. A visit is
    'signed_in' if that load returned 200. Otherwise it is 'signin_unavailable' if no sign-in page was served,
    'no_answer' if the panel has no HTTP status, and 'refused' in all other cases.
    """
    is_panel = F.col("page_kind") == "panel"
    status = F.col("http_status")
    page_load = F.struct("page_id", "http_status")
    visits = (
        read_table(spark, input_dir, "panel_pages")
        .groupBy("visit_id")
        .agg(
            F.min(F.struct("page_id", "account_id", "fetched_at")).alias("first"),
            F.coalesce(
                F.min(F.when(is_panel & (status == 200), page_load)),
                F.max(F.when(is_panel, page_load)),
            ).alias("panel"),
            F.count_if((F.col("page_kind") == "signin") & (status < 400)).alias(
                "signin_pages"
            ),
        )
    )
    panel_status = F.col("panel.http_status")
    return select_with_aliases(
        visits,
        "visit_id",
        "first.account_id",
        started_at=F.col("first.fetched_at"),
        outcome=F.when(panel_status == 200, "signed_in")
        .when(F.col("signin_pages") == 0, "signin_unavailable")
        .when(panel_status.isNull(), "no_answer")
        .otherwise("refused"),
        panel_page_id=F.col("panel.page_id"),
        panel_status=panel_status,
    )
