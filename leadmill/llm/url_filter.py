"""Match URLs against allow and block rules, using a sort-merge range join that scales to rule lists of any size.

A rule's key is its reversed host followed by its path, so all keys with that prefix form one interval in sort order,
and any two intervals are nested or disjoint. Each URL emits one probe per domain level of its host. Rules and probes
are range-partitioned and sorted together, and one sweep per partition tracks the open rule intervals on a stack.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.llm.corpus import text_or_empty
from leadmill.storage.scratch import pin, stage

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row's `url` against the rules `(host, path, verdict)` and add `host`, `path`, `rule` and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased; the path runs from there to `?` or
    `#`. Both are empty if the url is null or has no `://`. A rule matches its host and all subdomains by path prefix.
    The longest rule takes precedence, then the one with the longer host, then `block`. If no rule matches, `rule` is
    null and the verdict is `default`. A null rule path matches every path, and rules without a host or a verdict are
    ignored. All rows are kept, and existing columns with the four output names are replaced.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": _lower_ascii(host), "path": path}
    )
    intervals = stage(_rules_to_intervals(rules))
    max_depth = intervals.agg(F.max("labels")).first()[0] or 1

    labels = _reversed_labels(F.col("host"))
    depths = F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth))))
    url_depths = parsed.select("host", "path").distinct().withColumn("depth", depths)
    probes = url_depths.select(
        _host_key(F.slice(labels, 1, F.col("depth"))).alias("key"), "host", "path"
    )
    matches = _sweep_intervals(intervals.unionByName(probes, allowMissingColumns=True))

    best_rule = F.max(F.struct(F.length("rule"), "labels", "rule", "verdict")).alias(
        "best"
    )
    best_matches = stage(
        matches.groupBy("host", "path")
        .agg(best_rule)
        .select("host", "path", "best.rule", "best.verdict")
    )
    joined = parsed.join(best_matches, ["host", "path"], "left")
    return joined.select(
        parsed["*"], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _host_key(labels: Column) -> Column:
    """Build the sort key. `#` never occurs in a host, so `com.example#/en/` is not a prefix of `com.examples#/en/`."""
    return F.concat(F.array_join(labels, "."), F.lit("#"), "path")


def _rules_to_intervals(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    )
    grouped = valid_rules.groupBy(
        _lower_ascii(F.col("host")).alias("host"), text_or_empty("path").alias("path")
    )
    labels = _reversed_labels(F.col("host"))
    return grouped.agg(F.max("verdict").alias("verdict")).select(
        _host_key(labels).alias("key"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.size(labels).alias("labels"),
    )


def _sweep_intervals(events: DataFrame) -> DataFrame:
    """Find the innermost rule interval containing each probe. On equal keys, rules sort first as their host is null."""
    ordered = pin(
        events.orderBy("key", "host").withColumn("range", F.spark_partition_id())
    )
    # Rules still open at the end of a partition are all prefixes of its last key, so there are only a few to collect.
    last_keys = ordered.groupBy("range").agg(F.max("key").alias("last_key"))
    open_rules = (
        ordered.dropna(subset="rule")
        .join(F.broadcast(last_keys), "range")
        .filter(F.startswith("last_key", "key"))
    )
    boundary_rules = sorted(
        map(tuple, open_rules.select("key", "rule", "verdict", "labels").collect())
    )
    output_type = pa.struct(
        {name: pa.string() for name in ("host", "path", "rule", "verdict")}
        | {"labels": pa.int32()}
    )

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, current_range = [], None
        for batch in batches:
            matches = []
            for key, rule, verdict, labels, host, path, key_range in zip(
                *batch.to_pydict().values()
            ):
                if key_range != current_range:
                    stack = [
                        entry for entry in boundary_rules if key.startswith(entry[0])
                    ]
                    current_range = key_range
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict, labels))
                elif stack:
                    matches.append((host, path, *stack[-1][1:]))
            yield pa.RecordBatch.from_struct_array(pa.array(matches, output_type))

    sweep_input = ordered.select(
        "key", "rule", "verdict", "labels", "host", "path", "range"
    )
    return sweep_input.mapInArrow(
        sweep_partition,
        "host string, path string, rule string, verdict string, labels int",
    )
