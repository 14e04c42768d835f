"""Account and premise reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.functions.dates import day_key_to_date
from waterledger.jobs import reference_sql as _sql
from waterledger.operators.links import follow_links
from waterledger.plans import accounts
from waterledger.plans.masters import mailing_addresses as _mailing_addresses
from waterledger.sources.tables import Tables


def bills_from_headers(headers: DataFrame) -> DataFrame:
    """Bill headers in bill-summary layout: customer, amount and bill date."""
    return headers.select(
        F.col("cihis_cust").alias("customernumber"),
        F.col("cihis_curr_amt").alias("totpayamt"),
        day_key_to_date("cihis_date").alias("billdate"),
    )


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total payments and first and last bill date per customer, largest total first."""
    revenue = accounts.customer_revenue(bills_from_headers(Tables(spark, base_dir).fcihistf))
    return revenue.orderBy(F.desc_nulls_last("total_profit_month"), "customernumber")


def top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the largest payment totals."""
    return accounts.top_customers(accounts.customer_revenue(bills_from_headers(Tables(spark, base_dir).fcihistf)), k)


def premise_start_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each premise's first service date as key, date and long text."""
    return accounts.premise_start_dates(Tables(spark, base_dir).uprm)


def current_premise_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current premise numbers mapped back to legacy premises."""
    t = Tables(spark, base_dir)
    return accounts.current_premise_mapping(t.fwacmas, t.uprm)


def master_account_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's top master account and the links followed to reach it."""
    acct = Tables(spark, base_dir).fwacmas
    edges = acct.select(F.col("wacm_cust").alias("node"), F.col("wacm_master").alias("parent"))
    roots = follow_links(edges)
    return roots.select(
        F.col("node").alias("wacm_cust"), F.col("root").alias("root_cust"), "depth"
    )


def mailing_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer name and mailing-address dimension of the current system."""
    t = Tables(spark, base_dir)
    return _mailing_addresses(t.fciaddr, t.fwacmas)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REVENUE_CTE = f"""
WITH revenue AS (
  SELECT cihis_cust AS customernumber, CAST(sum(cihis_curr_amt) AS DECIMAL(28,2)) AS total_profit_month,
         min({_sql.key_to_date('cihis_date')}) AS first_bill, max({_sql.key_to_date('cihis_date')}) AS last_bill
  FROM fcihistf GROUP BY cihis_cust
)"""

CUSTOMER_REVENUE_SQL = _REVENUE_CTE + "\nSELECT * FROM revenue"

TOP_CUSTOMERS_SQL = _REVENUE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_profit_month DESC NULLS FIRST, customernumber) AS INTEGER) AS rank,
       customernumber, total_profit_month
FROM revenue ORDER BY total_profit_month DESC NULLS FIRST, customernumber LIMIT 10
"""

PREMISE_START_DATES_SQL = f"""
SELECT {_sql.text_id('prm')} AS prm, init_srv_dt, {_sql.key_to_date('init_srv_dt')} AS start_date,
       strftime({_sql.key_to_date('init_srv_dt')}, '%B %d, %Y') AS long_date
FROM uprm
"""

CURRENT_PREMISE_MAPPING_SQL = f"""
WITH m AS (
  SELECT wacm_cust, wacm_premise_no, CAST(wacm_premise_no / 10000 AS DECIMAL(20,4)) AS legacy_prm FROM fwacmas
), k AS (
  SELECT *, CASE WHEN wacm_premise_no % 10000 = 0 THEN CAST(wacm_premise_no // 10000 AS BIGINT) END AS legacy_prm_long
  FROM m
)
SELECT wacm_cust, wacm_premise_no, legacy_prm, legacy_prm_long,
       coalesce(legacy_prm_long IN (SELECT {_sql.text_id('prm')} FROM uprm WHERE {_sql.text_id('prm')} IS NOT NULL), false)
         AS in_master
FROM k
"""
