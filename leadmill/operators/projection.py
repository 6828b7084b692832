"""Projection helpers that do not require a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that they are evaluated once per row, in a separate codegen stage.

    Catalyst inlines a column's expression into every filter that it pushes past a projection, and it fuses a chain
    of projections into one method, which the JVM does not JIT-compile above 8 KB. Passing the columns through a
    single-row generator over a lambda prevents both.
    """
    barrier_expr = (
        f"inline(transform(array(struct({', '.join(columns)})), computed -> computed))"
    )
    return rows.withColumns(columns).selectExpr(
        *[name for name in rows.columns if name not in columns], barrier_expr
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once. Within a lambda, Catalyst would re-evaluate it per use."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def select_with_aliases(
    rows: DataFrame, *kept: Column | str, **aliased: Column
) -> DataFrame:
    """Select the positional columns, followed by the keyword columns aliased to their argument names."""
    return rows.select(*kept, *[column.alias(name) for name, column in aliased.items()])
