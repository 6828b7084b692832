"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step assigns new random ranks and merges every node into the lowest-ranked node among itself and its neighbours.
The graph shrinks by a constant fraction per step, so even a long chain needs only a logarithmic number of steps.
The ranking favours high-degree nodes, which contracts a star in one step; a hub is only ever aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.draws import uniform_draw
from leadmill.storage.scratch import stage, stage_with_metrics


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return `(node, component)` rows for the edges `(a, b)`. Each component is identified by one of its nodes.

    Nodes that have only self-loops are omitted.
    """
    edges = stage_with_metrics(_normalize_edges(raw_edges))
    merges = []
    while edges.count:
        merges.append(stage(_merge_targets(edges.rows, step=len(merges))))
        edges = stage_with_metrics(
            _normalize_edges(
                _relabel(_relabel(edges.rows, "a", merges[-1]), "b", merges[-1])
            )
        )

    labels = merges.pop() if merges else edges.rows.toDF("node", "component")
    for merge in reversed(merges):
        labels = _relabel(merge, "component", labels)
    return stage(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, target)")
    rank = -F.log(uniform_draw(step, "target")) / F.pow(F.count("*"), 2)
    ranks = stage(directed_edges.groupBy("target").agg(rank.alias("rank")))
    candidates = directed_edges.join(ranks, "target").unionByName(
        ranks.withColumn("node", F.col("target"))
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "target"))["target"].alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map `column` to its label, if any. Both sides are plain tables, so adaptive execution handles skew from hubs."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
