"""Deduplicate a stream across batches, regardless of how often or how late duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.joins import filter_new_keys
from leadmill.storage.output_folder import OutputFolder
from leadmill.storage.scratch import Written, stage_with_metrics


def append_new_rows(output: OutputFolder, table: str, rows: DataFrame) -> Written:
    """Append and return the distinct rows not already in the table, using null-safe comparison.

    The committed table is the only deduplication state, so neither expiry nor replay can introduce duplicates.
    Duplicates are combined before the shuffle, whereas a streaming `dropDuplicates` sends all copies to one task.
    """
    if table not in output:
        return output.append(table, rows.distinct())
    row_struct = F.struct(*rows.columns).alias("row")
    batch = stage_with_metrics(rows.distinct().select(row_struct))
    return output.append(
        table,
        filter_new_keys(batch, output.read(table).select(row_struct), ["row"]).select(
            "row.*"
        ),
    )
