"""Relational helpers whose semantics differ from Spark's defaults.

Where a step is a single Spark call (a filter, a projection, an inner join)
plans call Spark directly; these cover the cases the source analyses rely
on that Spark spells differently: column ranges, name case with collision
checks, three-way splits that keep null-condition rows visible, suffixed
and null-matching joins, overlays, duplicate rows, positional sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """The inclusive run of adjacent columns from ``first`` to ``last``."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if i > j:
        raise ValueError(f"{first} comes after {last}")
    return df.select(*cols[i:j + 1])


def normalize_names(df: DataFrame, case: str = "lower") -> DataFrame:
    """Every column name lower- or upper-cased; two names that become equal fail."""
    if case not in ("lower", "upper"):
        raise ValueError("case is 'lower' or 'upper'")
    names = [c.lower() if case == "lower" else c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after {case}-casing: {df.columns}")
    return df.toDF(*names)


def literal_column(df: DataFrame, name: str, value, before: str | None = None) -> DataFrame:
    """A constant column placed before column ``before`` (at the end if None)."""
    cols = [F.col(c) for c in df.columns if c != name]
    lit = F.lit(value).alias(name)
    if before is None:
        return df.select(*cols, lit)
    pos = [c for c in df.columns if c != name].index(before)
    return df.select(*cols[:pos], lit, *cols[pos:])


def cast_across(df: DataFrame, cols: Sequence[str], convert) -> DataFrame:
    """One conversion (a function of a column) applied to many columns."""
    return df.withColumns({c: convert(F.col(c)) for c in cols})


def split_by(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows where ``cond`` is true, false, and null.  A plain filter and its
    negation both drop the null rows; the third part keeps them visible."""
    return df.where(cond), df.where(~cond), df.where(cond.isNull())


def suffix_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on same-named ``keys`` keeping both copies of other clashing
    columns, renamed with ``suffixes``."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lx = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    ry = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lx.join(ry, list(keys), how)


def null_matching_join(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join in which null keys match each other (null-safe equality), as
    data-frame libraries outside SQL do by default."""
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def overlay_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    mapping: dict[str, str],
    prefer: str = "right",
) -> DataFrame:
    """Left join, then each ``left column <- right column`` of ``mapping``
    takes the right value where it is not null (``prefer="right"``), or
    only fills the left value where that is null (``prefer="left"``).
    ``right`` must hold one row per key."""
    r = right.select(F.col(right_key).alias("_ov_key"), *[F.col(c).alias(f"_ov_{c}") for c in mapping.values()])
    joined = left.join(r, left[left_key] == r["_ov_key"], "left")
    merged = {
        lc: F.coalesce(F.col(f"_ov_{rc}"), F.col(lc)) if prefer == "right" else F.coalesce(F.col(lc), F.col(f"_ov_{rc}"))
        for lc, rc in mapping.items()
    }
    return joined.withColumns(merged).select(*left.columns)


def full_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on same-named keys with one coalesced copy of each key."""
    return left.join(right, list(keys), "full")


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key (null a value) occurs on more than one row.
    Key counts are aggregated partially and joined back null-safely, so a
    hot key is never gathered in one task."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    renamed = counts.select(*[F.col(k).alias(f"_dk_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_dk_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left_semi")


def partition_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Each row with the size of its key group (null a value)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return null_matching_join(df, counts.withColumnsRenamed({k: f"_pc_{k}" for k in keys}),
                              keys, [f"_pc_{k}" for k in keys]).drop(*[f"_pc_{k}" for k in keys])


def sort_by_position(df: DataFrame, order: Sequence[int | str], descending: Sequence[bool] = ()) -> DataFrame:
    """Sort by 1-based column positions mixed with names; nulls placed as
    the SQL database does: last when ascending, first when descending."""
    cols = []
    for i, key in enumerate(order):
        name = df.columns[key - 1] if isinstance(key, int) else key
        desc = descending[i] if i < len(descending) else False
        cols.append(F.col(name).desc_nulls_first() if desc else F.col(name).asc_nulls_last())
    return df.orderBy(*cols)
