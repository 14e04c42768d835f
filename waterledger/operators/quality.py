"""Data-quality checks that return DataFrames instead of eyeballed printouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterledger.sources.workspace import Workspace


def key_frequency(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; the null key reports 0 (it counts non-null
    values), which separates it from real keys.  Exposes placeholder keys."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias("n"))


def key_uniqueness(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: ``key_name``, rows, distinct keys (null a value), keys on
    more than one row, and whether the key is unique."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.lit(name).alias("key_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_rows") > 1).alias("n_dup_keys"),
    ).withColumn("unique", F.col("n_dup_keys") == 0)


def split_counts(df: DataFrame, cond: Column, name: str, weight: str | None = None) -> DataFrame:
    """One row: how many rows a split sends to each side and how many it
    loses to a null condition.  ``n_true + n_false + n_null = n_total``.
    ``weight`` names a column with the number of rows that each row of an
    already counted ``df`` stands for."""
    rows = F.lit(1) if weight is None else F.col(weight)

    def total(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, rows)), F.lit(0)).cast("long")

    return df.agg(
        F.lit(name).alias("split"),
        total(cond).alias("n_true"),
        total(~cond).alias("n_false"),
        total(cond.isNull()).alias("n_null"),
        total(F.lit(True)).alias("n_total"),
    )


def join_fanout(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, name: str) -> DataFrame:
    """How a left join of ``left`` to ``right`` grows: left rows, output
    rows, distinct non-null left keys with more than one match, and the
    most matches of one key.  Works on per-key counts of both sides, so the
    join itself is never materialised."""
    lk = left.groupBy(left_key.alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rk = right.where(right_key.isNotNull()).groupBy(right_key.alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    joined = lk.join(rk, "_k", "left")
    return joined.agg(
        F.lit(name).alias("join_name"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("n_left"),
        F.coalesce(F.sum(F.col("_l") * F.greatest(F.coalesce("_r", F.lit(0)), F.lit(1))), F.lit(0))
        .cast("long").alias("n_out"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_r") > 1)).alias("n_fan_keys"),
        F.coalesce(F.max("_r"), F.lit(0)).cast("long").alias("max_matches"),
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Key groups (null a value) that occur on more than one row, with their size."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def repeated_rows(df: DataFrame, count_name: str = "n") -> DataFrame:
    """Distinct rows of ``df`` that occur more than once (nulls equal), with their number.

    Counting whole rows would hold every one of them in memory.  Hashes are counted
    first, and only rows whose hash repeats are then compared in all columns.  The
    repeated hashes are written, so that Spark knows their size when it plans the
    join: few of them spare a shuffle of the whole rows."""
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    work = Workspace.for_job(df.sparkSession, "repeated_rows")
    repeated = work.write(duplicate_groups(hashed, ["_hash"]).select("_hash"), "hashes")
    return duplicate_groups(hashed.join(repeated, "_hash", "left_semi"), df.columns, count_name)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column, also of an empty table: rows, non-null values and
    distinct values (null one value when present).  Columns are unpivoted to text once, then
    reduced per (column, value) with partial aggregation, which scales
    better than one distinct aggregate per column."""
    as_text = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in df.columns
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = as_text.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    figures = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))).cast("long").alias("n_non_null"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"))
    return names.join(figures, "column_name", "left").na.fill(0)
