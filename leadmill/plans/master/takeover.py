"""Import an existing master table from CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import LEAD_FIELDS
from leadmill.functions.text import null_to_empty
from leadmill.operators.ordering import number_rows
from leadmill.operators.projection import select_with_aliases
from leadmill.sources.csv_files import split_csv_records
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import stage_with_metrics


class UnreadableMasterError(ValueError):
    """Raised when a file is not valid CSV or its header does not match the 13 lead fields."""


def import_master_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV file or a folder of CSV files into `master_leads`, assigning lead IDs in record order.

    All values are kept as strings, and large files are split across tasks. An invalid file fails the job instead of
    being skipped, because the master table must not lose rows.
    """
    validation_error = (
        F.when(F.isnull("cells"), "malformed_record")
        .when(
            (F.col("record_no") == 0) & (F.col("cells") != F.lit(list(LEAD_FIELDS))),
            "other_header",
        )
        .when(F.size("cells") > len(LEAD_FIELDS), "record_longer_than_header")
    )
    records = stage_with_metrics(
        split_csv_records(spark, input_dir),
        fault=F.min(F.concat("path", F.lit(": "), validation_error)),
    )
    if records.metrics["fault"]:
        raise UnreadableMasterError(records.metrics["fault"])
    numbered = number_rows(
        records.rows.filter("record_no > 0"), ["path", "record_no"], "lead_id"
    )
    fields = {
        name: null_to_empty(F.get("cells", index))
        for index, name in enumerate(LEAD_FIELDS)
    }
    with OutputFolder(spark, output_dir) as output:
        master = output.replace(
            "master_leads", select_with_aliases(numbered, "lead_id", **fields)
        )
        output.report("master_import", total=master.count)
    return master.rows
