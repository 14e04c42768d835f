"""Data-quality reports over the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterledger.config import BILL_CODE, CUTOVER_MONTH, METERED_CLASSES
from waterledger.functions.dates import day_key_to_date, month_is_valid
from waterledger.operators.quality import column_profile, key_frequency, key_uniqueness, repeated_rows


def rclass_domain(ledger: DataFrame, metered: Sequence[str] = METERED_CLASSES) -> DataFrame:
    """Every rate-class value (exact text, null a value) with its rows and
    whether it is a metered class."""
    return ledger.groupBy("rclass").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "metered", F.col("rclass").isin(list(metered))
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Ledger rows loaded more than once (equal in every column, nulls equal)."""
    return repeated_rows(ledger, "copies").select("prm", "srvcid", "rym", "bld", "copies")


def header_cis_frequency(headers: DataFrame) -> DataFrame:
    """Bill headers per customer-information number (null key reports 0)."""
    return key_frequency(headers, "cihis_cis")


def header_column_profile(headers: DataFrame) -> DataFrame:
    return column_profile(headers)


def table_key_uniqueness(checks: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """One row per (table, table name, key columns) check, named
    ``table(col,col)``."""
    parts = [key_uniqueness(df, keys, f"{name}({','.join(keys)})") for df, name, keys in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_keys(df: DataFrame, key: str, source: str, min_share: float = 0.01) -> DataFrame:
    """Keys (null excluded) holding more than ``min_share`` of all rows of
    ``df``.  Counting is partial per map task, and the table total comes in
    as a scalar subquery, so no key's rows ever meet in one task."""
    total = df.agg(F.count(F.lit(1)).alias("t")).scalar()
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.where(F.col("n") > total * F.lit(min_share)).select(
        F.lit(source).alias("source"),
        F.col(key).cast("long").alias("key_value"),
        "n",
        (F.col("n").cast("double") / total.cast("double")).alias("share"),
    )


def skewed_key_report(ledger: DataFrame, headers: DataFrame, min_share: float = 0.01) -> DataFrame:
    return heavy_keys(ledger, "prm", "ledger.prm", min_share).unionByName(
        heavy_keys(headers, "cihis_cis", "fcihistf.cihis_cis", min_share)
    )


def real_bills(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("cihis_code") == BILL_CODE)


def cycle_billing_totals(headers: DataFrame) -> DataFrame:
    """Bills, distinct customers and amount per billing cycle and month,
    over real bills with a valid bill date."""
    bills = real_bills(headers).where(day_key_to_date("cihis_date").isNotNull())
    return bills.groupBy(
        "cihis_cycle", (F.col("cihis_date") / 100).cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_bills"),
        F.count_distinct("cihis_cust").alias("n_customers"),
        F.sum("cihis_curr_amt").alias("amount"),
    )


def system_overlap_months(
    spark_months: DataFrame,
    ledger: DataFrame,
    headers: DataFrame,
    cutover: int = CUTOVER_MONTH,
) -> DataFrame:
    """For each month of ``spark_months(month)``: legacy ledger rows,
    current-system bills, whether both systems billed it, and which system
    owns it in a unified ledger (legacy before ``cutover``)."""
    months = spark_months.select(F.col("month").cast("int").alias("month"))
    legacy = ledger.join(months.select(F.col("month").alias("rym")), "rym", "left_semi") \
        .groupBy(F.col("rym").alias("month")).agg(F.count(F.lit(1)).alias("legacy_rows"))
    bill_month = (F.col("cihis_date") / 100).cast("int")
    current = (
        real_bills(headers).select(bill_month.alias("month"))
        .join(months, "month", "left_semi")
        .groupBy("month").agg(F.count(F.lit(1)).alias("current_bills"))
    )
    out = months.join(legacy, "month", "left").join(current, "month", "left")
    return out.select(
        "month",
        F.coalesce("legacy_rows", F.lit(0)).cast("long").alias("legacy_rows"),
        F.coalesce("current_bills", F.lit(0)).cast("long").alias("current_bills"),
        ((F.coalesce("legacy_rows", F.lit(0)) > 0) & (F.coalesce("current_bills", F.lit(0)) > 0)).alias("overlap"),
        F.when(F.col("month") < cutover, "legacy").otherwise("current").alias("side"),
    )


def month_grid(spark, first: int, last: int) -> DataFrame:
    """Months ``first``..``last`` (``yyyyMM``) as rows, generated by Spark."""
    start = F.to_date(F.lit(str(first)), "yyyyMM")
    stop = F.to_date(F.lit(str(last)), "yyyyMM")
    days = spark.range(1).select(F.explode(F.sequence(start, stop, F.expr("interval 1 month"))).alias("d"))
    return days.select(F.date_format("d", "yyyyMM").cast("int").alias("month"))


def _month_number(month_key: str) -> Column:
    """Months since year 0 of a ``yyyyMM`` key, so consecutive months differ by one."""
    return (F.floor(F.col(month_key) / 100) * 12 + F.col(month_key) % 100 - 1).cast("int")


def _month_key(number: Column) -> Column:
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def billing_gaps(ledger: DataFrame) -> DataFrame:
    """Runs of months a service went unbilled between its first and last
    billed month: one row per run with its first and last missing month
    (``yyyyMM``) and its length.  A break in a service's billing series
    distorts usage studies and the dating of meter changes.

    The ledger is reduced to distinct (service, month) pairs, partially on
    every map task, before one shuffle by service; each service's window
    then holds at most one row per calendar month, however many ledger rows
    the service has.
    """
    months = ledger.where(month_is_valid("rym")).select("srvcid", _month_number("rym").alias("_m")).distinct()
    previous = F.lag("_m").over(Window.partitionBy("srvcid").orderBy("_m"))
    breaks = months.withColumn("_prev", previous).where(F.col("_m") - F.col("_prev") > 1)
    return breaks.select(
        "srvcid",
        _month_key(F.col("_prev") + 1).alias("gap_start"),
        _month_key(F.col("_m") - 1).alias("gap_end"),
        (F.col("_m") - F.col("_prev") - 1).cast("int").alias("missing_months"),
    )
