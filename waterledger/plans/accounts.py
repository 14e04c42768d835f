"""Account reports: revenue per customer, premise mapping, master accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterledger.functions.dates import day_key_to_date, long_date
from waterledger.functions.numbers import current_to_legacy_premise, exact_long, text_to_long


def customer_revenue(bills: DataFrame) -> DataFrame:
    """Total payments and first and last bill date per customer.  The
    total is a plain sum of ``totpayamt`` (credits count as they are).
    Returned unordered; order by ``total_profit_month`` when presenting."""
    return bills.groupBy("customernumber").agg(
        F.sum("totpayamt").alias("total_profit_month"),
        F.min("billdate").alias("first_bill"),
        F.max("billdate").alias("last_bill"),
    )


def top_customers(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest totals, ranked 1..k.  A customer
    whose payments are all null has a null total and ranks first; ties go
    to the smaller customer number.  Spark plans the order-and-limit as a
    per-partition top-k, and the ranking window then sees only k rows."""
    order = [F.col("total_profit_month").desc_nulls_first(), F.col("customernumber").asc_nulls_last()]
    top = revenue.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "customernumber", "total_profit_month")


def premise_start_dates(premises: DataFrame) -> DataFrame:
    """Each premise's first service date as the raw key, a date and long text."""
    start = day_key_to_date("init_srv_dt")
    return premises.select(
        text_to_long("prm").alias("prm"), "init_srv_dt",
        start.alias("start_date"), long_date(start).alias("long_date"),
    )


def current_premise_mapping(accounts: DataFrame, premises: DataFrame) -> DataFrame:
    """Each current account's premise number mapped back to a legacy
    premise, and whether that premise is in the legacy master."""
    legacy = accounts.select(
        "wacm_cust", "wacm_premise_no",
        current_to_legacy_premise("wacm_premise_no").alias("legacy_prm"),
    ).withColumn("legacy_prm_long", exact_long("legacy_prm"))
    master = premises.select(text_to_long("prm").alias("_m_prm")).where(F.col("_m_prm").isNotNull()).distinct()
    joined = legacy.join(master, legacy["legacy_prm_long"] == master["_m_prm"], "left")
    return joined.select(
        "wacm_cust", "wacm_premise_no", "legacy_prm", "legacy_prm_long",
        F.col("_m_prm").isNotNull().alias("in_master"),
    )
