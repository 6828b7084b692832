"""Export the master table as a spreadsheet grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import LEAD_FIELDS
from leadmill.operators.ordering import number_rows
from leadmill.sources.master import MASTER_ORDER, lead_age, stored_leads
from leadmill.sources.tables import read_table
from leadmill.storage.output_folder import OutputFolder


def publish_master_sheet(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all master rows, newest lead first, as a grid with the header in row 1.

    The grid is written as CSV to `sheet_export`, fully overwriting the previous export.
    """
    grid = build_sheet_grid(read_table(spark, input_dir, "master_leads"))
    with OutputFolder(spark, output_dir) as output:
        export_sheet(output, grid)
    return grid


def build_sheet_grid(master: DataFrame) -> DataFrame:
    """Return the header followed by the sorted master rows, numbered by `row_no`."""
    leads = number_rows(
        stored_leads(master).select("*", lead_age()), MASTER_ORDER, "row_no", start=2
    )
    header = build_header_row(master.sparkSession).withColumn("row_no", F.lit(1))
    return header.unionByName(leads.select("row_no", *LEAD_FIELDS)).select(
        "row_no", *LEAD_FIELDS
    )


def build_header_row(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame with the lead field names as its values."""
    return spark.range(0, 1, numPartitions=1).select(
        *[F.lit(name).alias(name) for name in LEAD_FIELDS]
    )


def sort_master(master: DataFrame) -> DataFrame:
    """Sort the master table newest first and undated leads last, using a parallel range-partitioned sort."""
    return (
        stored_leads(master).select("*", lead_age()).orderBy(*MASTER_ORDER).drop("age")
    )


def export_sheet(output: OutputFolder, grid: DataFrame) -> None:
    """Write a grid that starts with its header row as CSV. Concatenate the part files in order to get the sheet."""
    output.export_csv("sheet_export", grid.select(*LEAD_FIELDS), header=False)
