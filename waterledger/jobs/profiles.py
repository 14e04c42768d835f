"""Data-quality and ledger report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.jobs import reference_sql as _sql
from waterledger.plans import profiles, usage
from waterledger.sources.tables import Tables


def rclass_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rate-class value with its rows and whether it is metered."""
    return profiles.rclass_domain(Tables(spark, base_dir).ledger)


def ledger_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows loaded more than once, with copy counts."""
    return profiles.ledger_duplicates(Tables(spark, base_dir).ledger)


def header_cis_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bill headers per customer-information number."""
    return profiles.header_cis_frequency(Tables(spark, base_dir).fcihistf)


def header_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, non-null and distinct values of every bill-header column."""
    return profiles.header_column_profile(Tables(spark, base_dir).fcihistf)


def table_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each table's natural key is unique."""
    t = Tables(spark, base_dir)
    return profiles.table_key_uniqueness([
        (t.uprm, "uprm", ["prm"]),
        (t.uservice, "uservice", ["service_id"]),
        (t.scisban, "scisban", ["scis_an"]),
        (t.fwacmas, "fwacmas", ["wacm_cust"]),
        (t.fcihistf, "fcihistf", ["acc_rn"]),
        (t.ciconsumptionhist, "ciconsumptionhist", ["consumptionhistid"]),
        (t.ledger, "ledger", ["srvcid", "rym"]),
        (t.ciconsumptionhistblock, "ciconsumptionhistblock", ["consumptionhistid", "readsequence", "blocknumber"]),
    ])


def skewed_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premises and customer-information numbers holding over 1% of their table."""
    t = Tables(spark, base_dir)
    return profiles.skewed_key_report(t.ledger, t.fcihistf)


def cycle_billing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills, customers and amount per billing cycle and month."""
    return profiles.cycle_billing_totals(Tables(spark, base_dir).fcihistf)


def system_overlap_months(spark: SparkSession, base_dir: str, first: int = 202101, last: int = 202112) -> DataFrame:
    """Months billed by the legacy ledger and the current system.  The month
    range reaches both scans, so months outside it are skipped in the files."""
    t = Tables(spark, base_dir)
    headers = t.fcihistf.where(F.col("cihis_date").between(first * 100, last * 100 + 99))
    return profiles.system_overlap_months(
        profiles.month_grid(spark, first, last), usage.ledger_period(t.ledger, first, last), headers
    )


def class_usage_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly rows, services, use and revenue per utility and rate class."""
    return usage.class_usage_trend(Tables(spark, base_dir).ledger)


def premise_monthly_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly water use per premise over the usage years."""
    return usage.premise_monthly_usage(Tables(spark, base_dir).ledger)


def ledger_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct premises, services and meters billed per month."""
    return usage.ledger_distinct_counts(Tables(spark, base_dir).ledger)


def approx_billed_premises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct premises and services billed per month."""
    return usage.approx_billed_premises(Tables(spark, base_dir).ledger)


def approx_usage_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of monthly metered use per class."""
    return usage.approx_usage_quantiles(Tables(spark, base_dir).ledger)


def ledger_period(spark: SparkSession, base_dir: str, first: int = 202101, last: int = 202103) -> DataFrame:
    """Legacy ledger rows of a month range."""
    return usage.ledger_period(Tables(spark, base_dir).ledger, first, last)


def billing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of unbilled months inside each service's billing span."""
    return profiles.billing_gaps(Tables(spark, base_dir).ledger)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RCLASS_DOMAIN_SQL = f"""
SELECT rclass, count(*) AS n, rclass IN {_sql.METERED_LIST} AS metered FROM ledger GROUP BY rclass
"""

LEDGER_DUPLICATES_SQL = """
SELECT prm, srvcid, rym, bld, count(*) AS copies FROM ledger GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY prm, srvcid, act, cus, mtr, utl, ssize, rclass, rate_sch, rym, bld, dys, "
            "units, tot_use, tot_rev, t1_use, t2_use, t3_use")

HEADER_CIS_FREQUENCY_SQL = "SELECT cihis_cis, count(cihis_cis) AS n FROM fcihistf GROUP BY cihis_cis"

_HEADER_COLUMNS = ("acc_rn", "cihis_cust", "cihis_cis", "cihis_date", "cihis_reference", "cihis_seq",
                   "cihis_cycle", "cihis_addr_seq", "cihis_curr_amt", "cihis_code")

HEADER_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_non_null, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM fcihistf"
    for c in _HEADER_COLUMNS
)

_KEY_CHECKS = (
    ("uprm", ("prm",)), ("uservice", ("service_id",)), ("scisban", ("scis_an",)), ("fwacmas", ("wacm_cust",)),
    ("fcihistf", ("acc_rn",)), ("ciconsumptionhist", ("consumptionhistid",)), ("ledger", ("srvcid", "rym")),
    ("ciconsumptionhistblock", ("consumptionhistid", "readsequence", "blocknumber")),
)

TABLE_KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}({','.join(k)})' AS key_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, count(*) AS n_keys, "
    f"count(*) FILTER (WHERE c > 1) AS n_dup_keys, count(*) FILTER (WHERE c > 1) = 0 AS \"unique\" "
    f"FROM (SELECT count(*) AS c FROM {t} GROUP BY {', '.join(k)})"
    for t, k in _KEY_CHECKS
)

SKEWED_KEY_REPORT_SQL = """
SELECT 'ledger.prm' AS source, prm AS key_value, count(*) AS n, count(*) / (SELECT count(*) FROM ledger)::DOUBLE AS share
FROM ledger WHERE prm IS NOT NULL GROUP BY prm HAVING count(*) > 0.01 * (SELECT count(*) FROM ledger)
UNION ALL
SELECT 'fcihistf.cihis_cis', cihis_cis, count(*), count(*) / (SELECT count(*) FROM fcihistf)::DOUBLE
FROM fcihistf WHERE cihis_cis IS NOT NULL GROUP BY cihis_cis HAVING count(*) > 0.01 * (SELECT count(*) FROM fcihistf)
"""

CYCLE_BILLING_TOTALS_SQL = f"""
SELECT cihis_cycle, CAST(cihis_date // 100 AS INTEGER) AS month, count(*) AS n_bills,
       count(DISTINCT cihis_cust) AS n_customers, CAST(sum(cihis_curr_amt) AS DECIMAL(28,2)) AS amount
FROM fcihistf WHERE cihis_code = 99 AND {_sql.key_to_date('cihis_date')} IS NOT NULL
GROUP BY 1, 2
"""

SYSTEM_OVERLAP_MONTHS_SQL = """
WITH months AS (SELECT CAST(m AS INTEGER) AS month FROM (VALUES (202101), (202102), (202103), (202104), (202105),
  (202106), (202107), (202108), (202109), (202110), (202111), (202112)) v(m)),
l AS (SELECT rym AS month, count(*) AS n FROM ledger GROUP BY rym),
c AS (SELECT cihis_date // 100 AS month, count(*) AS n FROM fcihistf WHERE cihis_code = 99 GROUP BY 1)
SELECT m.month, coalesce(l.n, 0) AS legacy_rows, coalesce(c.n, 0) AS current_bills,
       coalesce(l.n, 0) > 0 AND coalesce(c.n, 0) > 0 AS overlap,
       CASE WHEN m.month < 202103 THEN 'legacy' ELSE 'current' END AS side
FROM months m LEFT JOIN l ON m.month = l.month LEFT JOIN c ON m.month = c.month
"""

CLASS_USAGE_TREND_SQL = f"""
SELECT CAST(rym // 100 AS INTEGER) AS year, utl, rclass, count(*) AS n_rows, count(DISTINCT srvcid) AS n_services,
       CAST(sum(tot_use) AS DECIMAL(28,3)) AS use, CAST(sum(tot_rev) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT * FROM ledger WHERE {_sql.valid_month('rym')})
GROUP BY 1, 2, 3
"""

PREMISE_MONTHLY_USAGE_SQL = f"""
SELECT prm, rym, count(*) AS n_rows, count(DISTINCT mtr) AS n_meters, CAST(sum(tot_use) AS DECIMAL(28,3)) AS use
FROM ledger WHERE rym BETWEEN 201601 AND 202012 AND {_sql.valid_month('rym')}
GROUP BY prm, rym
"""

LEDGER_DISTINCT_COUNTS_SQL = """
SELECT rym, count(*) AS n_rows, count(DISTINCT prm) AS n_prm, count(DISTINCT srvcid) AS n_srvcid,
       count(DISTINCT mtr) + max(CASE WHEN mtr IS NULL THEN 1 ELSE 0 END) AS n_mtr
FROM ledger GROUP BY rym
"""

APPROX_BILLED_PREMISES_SQL = """
SELECT rym, CAST(count(DISTINCT prm) AS DOUBLE) AS est_prm, CAST(count(DISTINCT srvcid) AS DOUBLE) AS est_srvcid
FROM ledger GROUP BY rym
"""

LEDGER_PERIOD_SQL = "SELECT * FROM ledger WHERE rym BETWEEN 202101 AND 202103"


def premise_usage_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premise months whose use departs from the premise's median of the
    previous twelve months."""
    return usage.premise_usage_anomalies(usage.premise_monthly_usage(Tables(spark, base_dir).ledger))


PREMISE_USAGE_ANOMALIES_SQL = f"""
WITH s AS (
  SELECT prm, rym, use, CAST((rym // 100) * 12 + rym % 100 - 1 AS INTEGER) AS m
  FROM ({PREMISE_MONTHLY_USAGE_SQL})
),
b AS (
  SELECT prm, rym, use,
         CAST(quantile_cont(CAST(use AS DOUBLE), 0.5) OVER w AS DOUBLE) AS baseline, count(use) OVER w AS n_history
  FROM s WINDOW w AS (PARTITION BY prm ORDER BY m RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT prm, rym, use, baseline, n_history,
       CASE WHEN baseline > 0 THEN CAST(use AS DOUBLE) / baseline END AS ratio,
       coalesce(n_history >= 6 AND (use > baseline * 3 OR use * 3 < baseline), false) AS anomaly
FROM b
"""

BILLING_GAPS_SQL = f"""
WITH m AS (
  SELECT DISTINCT srvcid, (rym // 100) * 12 + rym % 100 - 1 AS m
  FROM ledger WHERE {_sql.valid_month('rym')}
),
s AS (SELECT srvcid, m, lag(m) OVER (PARTITION BY srvcid ORDER BY m) AS prev FROM m)
SELECT srvcid,
       CAST(((prev + 1) // 12) * 100 + (prev + 1) % 12 + 1 AS INTEGER) AS gap_start,
       CAST(((m - 1) // 12) * 100 + (m - 1) % 12 + 1 AS INTEGER) AS gap_end,
       CAST(m - prev - 1 AS INTEGER) AS missing_months
FROM s WHERE m - prev > 1
"""
