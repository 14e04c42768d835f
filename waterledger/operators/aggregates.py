"""Aggregates with the null rules of the source analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterledger.functions.numbers import col_of


def strict_min(col: Column | str) -> Column:
    """Group minimum that is null as soon as one value of the group is null
    (Spark's ``min`` skips nulls)."""
    c = col_of(col)
    return F.when(F.count(c) == F.count(F.lit(1)), F.min(c))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; null when no row matches (a conditional
    count written as a sum, as the billing summary reports it)."""
    return F.sum(F.when(cond, F.lit(1).cast("long")))


def sum_where(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; null if none."""
    return F.sum(F.when(cond, col_of(value)))


def count_distinct_with_null(col: Column | str) -> Column:
    """Distinct values, with null counted as one value when present."""
    c = col_of(col)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0)).cast("long")


def pivot_sums(
    on: Column | str,
    values: Sequence[int],
    measures: dict[str, Column | str],
) -> list[Column]:
    """Conditional sums laid out side by side: for each value ``v`` and each
    measure ``name -> col``, ``sum(col where on = v)`` named ``{name}_{v}``.
    A cell with no row, or only null values, is null.  Conditional sums
    plan as one aggregation, where ``pivot()`` first needs the value list
    and then a second pass."""
    key = col_of(on)
    cells = []
    for v in values:
        for name, measure in measures.items():
            cells.append(F.sum(F.when(key == F.lit(v), col_of(measure))).alias(f"{name}_{v}"))
    return cells
