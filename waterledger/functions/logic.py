"""Choice and row-total rules with the null behaviour the source analyses rely on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterledger.functions.numbers import col_of


def if_else(cond: Column, yes: Column | str | int, no: Column | str | int) -> Column:
    """Two-way choice in which a null condition gives null (not ``no``)."""
    yes_col = yes if isinstance(yes, Column) else F.lit(yes)
    no_col = no if isinstance(no, Column) else F.lit(no)
    return F.when(cond, yes_col).when(~cond, no_col)


def sum_nulls_as_zero(cols: Sequence[Column | str]) -> Column:
    """Row total in which a null term counts as 0."""
    total = None
    for c in cols:
        term = F.coalesce(col_of(c), F.lit(0))
        total = term if total is None else total + term
    return total


def least_strict(cols: Sequence[Column | str]) -> Column:
    """Row minimum that is null when any input is null (``F.least`` skips nulls)."""
    cs = [col_of(c) for c in cols]
    all_set = cs[0].isNotNull()
    for c in cs[1:]:
        all_set = all_set & c.isNotNull()
    return F.when(all_set, F.least(*cs))
