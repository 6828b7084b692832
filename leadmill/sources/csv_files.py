"""Parse CSV files stored in a binary column into rows of cells using built-in Spark functions.

Spark's CSV source reads from paths, applies one header to all files and silently repairs malformed records. Exports
need the opposite: each file has its own header, and any parse error must reject the whole file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.hot_keys import find_hot_keys
from leadmill.operators.ordering import RunningAggregate, with_running_aggregates
from leadmill.operators.projection import with_computed
from leadmill.storage.scratch import stage

# All repetition is possessive, so matching takes linear time and constant stack regardless of field or file length.
_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?>{_OPEN_QUOTED}"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:\r?\n|\z)"
_SKIPPED_PREFIX = r"(?:\A\ufeff)?+(?:\r?\n)*+"


def parse_csv_rows(files: DataFrame) -> DataFrame:
    """Parse `content` into `fault`, `header`, `row_no` and `cells`, with one output row per data row.

    A file that is unreadable or has no data rows yields one row with a null `row_no`, so no file is silently dropped.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    text = F.col("text")
    decoded = with_computed(
        files,
        fetched=F.isnotnull("content"),
        text=F.expr("try_validate_utf8(string(content))"),
    )
    with_header = with_computed(
        decoded,
        first_record=F.regexp_extract(text, rf"\A{_SKIPPED_PREFIX}({_RECORD})", 1),
    )
    with_header = with_computed(with_header, header=_split_cells(F.col("first_record")))
    with_records = with_computed(
        with_header, records=_split_records(text, F.size("header"))
    )
    validated = with_computed(
        with_records,
        fault=_parse_error_reason(F.col("fetched"), text, F.col("records")),
    )
    data_records = F.when(F.isnull("fault"), F.slice("records", 2, F.size("records")))
    rows = validated.select(
        *passthrough_cols,
        "fault",
        "header",
        F.posexplode_outer(data_records).alias("place", "record"),
    )
    return rows.select(
        *passthrough_cols,
        "fault",
        "header",
        (F.col("place") + 1).alias("row_no"),
        _split_cells(F.col("record")).alias("cells"),
    )


def split_csv_records(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files of any size in input splits, as `(path, record_no, cells)`; malformed records have null cells.

    `record_no` is zero-based. A line starts a record if an even number of quotes precede it in its file, which holds
    as long as the writer quotes every field that contains a quote.
    """
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    ).alias("place")
    raw_lines = spark.read.text(location, lineSep="\n")
    lines = stage(
        raw_lines.select(F.col("_metadata.file_path").alias("path"), position, "value")
    )
    hot_keys = find_hot_keys(lines, ["path"])
    preceding_quotes = RunningAggregate(
        F.sum, F.regexp_count("value", F.lit('"')), with_current=False
    )
    is_outside_quotes = F.expr("nvl(quotes, 0) % 2 = 0")
    is_empty_line = is_outside_quotes & F.col("value").isin("", "\r")
    non_empty_lines = with_running_aggregates(
        lines, ["path"], ["place"], hot_keys, quotes=preceding_quotes
    ).filter(~is_empty_line)
    numbered = with_running_aggregates(
        stage(non_empty_lines),
        ["path"],
        ["place"],
        hot_keys,
        begun=RunningAggregate(F.sum, is_outside_quotes.cast("long")),
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "\n"
    )
    records = numbered.groupBy("path", (F.col("begun") - 1).alias("record_no")).agg(
        record_text.alias("text")
    )
    record = F.regexp_replace(F.try_validate_utf8("text"), r"\r\z", "")
    return records.withColumn(
        "cells", F.when(record.rlike(rf"\A{_RECORD}\z"), _split_cells(record))
    ).drop("text")


def _split_records(text: Column, num_columns: Column) -> Column:
    """Split a file into records. The array ends with '' at the first record that is malformed or has extra fields."""
    pattern = F.format_string(
        rf"\G{_SKIPPED_PREFIX}(?!\z)(?:({_FIELD}(?:,{_FIELD}){{0,%d}}+){_RECORD_END}|(?s:.++))",
        F.greatest(num_columns - 1, F.lit(0)),
    )
    return F.regexp_extract_all(text, pattern, 1)


def _split_cells(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _parse_error_reason(is_fetched: Column, text: Column, records: Column) -> Column:
    valid_prefix = rf"\A{_SKIPPED_PREFIX}(?:{_FIELD}(?:,|\r?\n))*+"
    return (
        F.when(~is_fetched, "not_fetched")
        .when(text.isNull(), "invalid_utf8")
        .when(F.size(records) == 0, "no_header")
        .when(F.try_element_at(records, F.lit(-1)) != "", None)
        .when(text.rlike(rf"{valid_prefix}{_FIELD}\z"), "record_longer_than_header")
        .when(text.rlike(rf"{valid_prefix}{_OPEN_QUOTED}\z"), "unclosed_quote")
        .otherwise("text_after_closing_quote")
    )
