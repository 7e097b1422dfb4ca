"""Optimizer barriers that control where expensive expressions are evaluated in a query plan.

Catalyst inlines a projected expression into each downstream filter or join condition and pushes
those predicates below aggregations. This repeats parsing for every predicate on its result, and
runs a regex meant for distinct values on every raw row. Wrapping it in a generator blocks pushdown.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct


def pushdown_barrier(expr: Column) -> Column:
    """Wrap a select expression to block predicate pushdown without changing its value."""
    return explode(array(expr))


def multi_column_pushdown_barrier(**exprs: Column) -> Column:
    """Like ``pushdown_barrier``, but for multiple columns, each aliased to its keyword name."""
    return inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))
