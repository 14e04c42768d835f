"""Current-system billing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.config import BillingPeriod
from waterledger.jobs import reference_sql as _sql
from waterledger.plans import billing
from waterledger.sources.tables import Tables
from waterledger.sources.workspace import Workspace


def rate_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate kind, description, schedule and utility type of every charge line."""
    t = Tables(spark, base_dir)
    return billing.rate_lookup(t.fcihistv, t.ratemaster)


def rate_utility_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utility type of every current rate."""
    return billing.rate_utility_types(Tables(spark, base_dir).ratemaster)


def bill_charge_summary(spark: SparkSession, base_dir: str, period: BillingPeriod = BillingPeriod()) -> DataFrame:
    """Charge lines of the period's bills rolled up per bill, service, rate and class."""
    t = Tables(spark, base_dir)
    return billing.bill_charge_summary(t.fcihistf, t.fcihistv, t.fwacmas, t.ratemaster, period)


def tier_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price tiers 1 to 5 side by side per meter read."""
    return billing.tier_pivot(Tables(spark, base_dir).ciconsumptionhistblock)


def block_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed meter reads with premise, day keys and tier totals."""
    t = Tables(spark, base_dir)
    return billing.block_usage(t.ciconsumptionhist, t.ciconsumptionhistblock, t.fwacmas)


def billing_transactions(
    spark: SparkSession,
    base_dir: str,
    reads_dir: str | None = None,
    period: BillingPeriod = BillingPeriod(),
    run_id: str | None = None,
) -> DataFrame:
    """The billing-assembly job: the charge summary of the billing system
    joined to the tiered meter reads of the meter-data system on premise
    and bill date.  The two systems are read as separate sources
    (``reads_dir`` defaults to ``base_dir``); the joined table is
    published and returned."""
    bills = Tables(spark, base_dir)
    reads = Tables(spark, reads_dir or base_dir)
    summary = billing.bill_charge_summary(bills.fcihistf, bills.fcihistv, bills.fwacmas, bills.ratemaster, period)
    usage = billing.block_usage(reads.ciconsumptionhist, reads.ciconsumptionhistblock, reads.fwacmas)
    ws = Workspace.for_job(spark, "billing_transactions", run_id)
    return ws.write(billing.billing_transactions(summary, usage), "billing_transactions")


def premise_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """North and east map coordinates of every premise on the map."""
    return billing.premise_coordinates(Tables(spark, base_dir).gisviewnew)


def charge_line_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-first service dates of every charge line, parsed and checked."""
    return billing.charge_line_dates(Tables(spark, base_dir).fcihistv)


def charge_line_orphans(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantine charge lines without a bill header and count them per type.
    The quarantine keeps the lines unchanged; the charge summary never sees
    them because it joins lines to their header."""
    t = Tables(spark, base_dir)
    ws = Workspace.for_job(spark, "charge_line_orphans", run_id)
    orphans = ws.write(billing.orphan_lines(t.fcihistv, t.fcihistf), "quarantine")
    return billing.orphan_counts(orphans)


def work_order_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct work-order charges billed to known customers on their own bills."""
    t = Tables(spark, base_dir)
    return billing.work_order_charges(t.fcihistv, t.fcihistf, t.fwacmas)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UTL_TYPE = """CASE
  WHEN r.ratekindid = 0 AND r.rate BETWEEN 1 AND 2500 THEN 'W'
  WHEN r.ratekindid = 2 AND (r.rate BETWEEN 1 AND 19 OR r.rate = 100) THEN 'U'
  WHEN r.ratekindid = 2 AND (r.rate BETWEEN 20 AND 31 OR r.rate BETWEEN 110 AND 116 OR r.rate BETWEEN 210 AND 260) THEN 'F'
  WHEN r.ratekindid = 2 AND r.rate IN (40, 41) THEN 'D'
  WHEN r.ratekindid = 2 AND r.rate = 50 THEN 'B'
END"""

_RATED_CTE = f"""
rates AS (
  SELECT r.ratekindid AS rk, r.rate AS rr, r.description, r.rsch, {_UTL_TYPE} AS utl_typ
  FROM ratemaster r WHERE r.application = 3
),
kinded AS (
  SELECT v.*, v.cihis_metered_item_rate AS driver_rate, v.cihis_rate1 AS rate,
         CASE WHEN v.cihis_metered_item_rate = 0 AND v.cihis_rate1 = 550 THEN 1
              WHEN v.cihis_metered_item_rate = 0 THEN 0
              WHEN v.cihis_metered_item_rate = 2500 THEN 2 END AS ratekindid
  FROM fcihistv v
),
rated AS (
  SELECT k.*, r.description, r.rsch, r.utl_typ
  FROM kinded k LEFT JOIN rates r ON k.ratekindid = r.rk AND k.rate = r.rr
)"""

RATE_LOOKUP_SQL = "WITH" + _RATED_CTE + """
SELECT cihis_fixedid, driver_rate, rate, ratekindid, description, rsch, utl_typ FROM rated
"""

RATE_UTILITY_TYPES_SQL = f"""
SELECT r.ratekindid, r.rate, r.rsch, {_UTL_TYPE} AS utl_typ FROM ratemaster r WHERE r.application = 3
"""

_SUMMARY_CTE = "WITH" + _RATED_CTE + f""",
summary AS (
  SELECT h.acc_rn, h.cihis_cust, h.cihis_date, h.cihis_cycle AS bill_cycle,
         a.wacm_premise_no AS prm, CAST(a.wacm_premise_no / 10000 AS DECIMAL(20,4)) AS old_prm,
         l.cihis_service AS service_seq, l.driver_rate, l.rate, l.ratekindid, l.description, l.rsch, l.utl_typ,
         l.cihis_class_num1, l.cihis_class_type1,
         CAST(sum(CASE WHEN l.cihis_type_code = 24 THEN 1 END) AS BIGINT) AS typ24,
         CAST(sum(CASE WHEN l.cihis_type_code = 24 THEN l.cihis_amt END) AS DECIMAL(28,2)) AS t0_amt_24,
         CAST(sum(CASE WHEN l.cihis_type_code = 2 THEN 1 END) AS BIGINT) AS typ02,
         min(CASE WHEN l.cihis_type_code = 2 THEN {_sql.mdy_to_date('l.cihis_from_date')} END) AS his_from_date,
         max(CASE WHEN l.cihis_type_code = 2 THEN {_sql.mdy_to_date('l.cihis_to_date')} END) AS his_to_date,
         CAST(sum(CASE WHEN l.cihis_type_code = 2 THEN l.cihis_use END) AS DECIMAL(28,3)) AS t_use,
         CAST(sum(CASE WHEN l.cihis_type_code = 2 THEN l.cihis_amt END) AS DECIMAL(28,2)) AS t_use_amt,
         CAST(sum(CASE WHEN l.cihis_type_code = 34 THEN 1 END) AS BIGINT) AS typ34,
         CAST(sum(CASE WHEN l.cihis_type_code = 34 THEN l.cihis_amt END) AS DECIMAL(28,2)) AS t0_amt_34
  FROM fcihistf h
  JOIN rated l ON l.cihis_fixedid = h.acc_rn
  LEFT JOIN fwacmas a ON a.wacm_cust = h.cihis_cust
  WHERE h.cihis_code = 99 AND h.cihis_date BETWEEN 20210301 AND 20210430
    AND l.cihis_type_code IN (24, 2, 34) AND l.cihis_metered_item_rate IN (0, 2500)
    AND l.cihis_rate1 NOT IN (3999, 550)
  GROUP BY ALL
)"""

BILL_CHARGE_SUMMARY_SQL = _SUMMARY_CTE + "\nSELECT * FROM summary"

_TIER_COLUMNS = ",\n".join(
    f"CAST(sum(CASE WHEN blocknumber = {n} THEN blockusage END) AS DECIMAL(28,3)) AS blkuse_{n}, "
    f"CAST(sum(CASE WHEN blocknumber = {n} THEN blockamount END) AS DECIMAL(28,2)) AS blkamt_{n}, "
    f"CAST(sum(CASE WHEN blocknumber = {n} THEN blockrate END) AS DECIMAL(28,6)) AS blkrate_{n}"
    for n in range(1, 6)
)

TIER_PIVOT_SQL = f"""
SELECT consumptionhistid, readsequence, {_TIER_COLUMNS}
FROM ciconsumptionhistblock GROUP BY consumptionhistid, readsequence
"""

BLOCK_USAGE_CTE = f"""
tiers AS ({TIER_PIVOT_SQL}),
usage AS (
  SELECT c.consumptionhistid, a.wacm_premise_no AS premiseid, c.accountnumber, c.servicenumbersequence, c.device,
         {_sql.day_key('c.billdate')} AS billdate, c.numberofdays,
         {_sql.day_key('c.fromdate')} AS fromdate, {_sql.day_key('c.todate')} AS todate, c.rate1,
         CAST(coalesce(t.blkuse_1, 0) + coalesce(t.blkuse_2, 0) + coalesce(t.blkuse_3, 0)
              + coalesce(t.blkuse_4, 0) + coalesce(t.blkuse_5, 0) AS DECIMAL(28,3)) AS tot_use,
         CAST(coalesce(t.blkamt_1, 0) + coalesce(t.blkamt_2, 0) + coalesce(t.blkamt_3, 0)
              + coalesce(t.blkamt_4, 0) + coalesce(t.blkamt_5, 0) AS DECIMAL(28,2)) AS tot_amt,
         t.blkuse_1, t.blkuse_2, t.blkuse_3, t.blkuse_4, t.blkuse_5, t.blkamt_1, t.blkamt_2, t.blkamt_3, t.blkamt_4, t.blkamt_5
  FROM ciconsumptionhist c
  LEFT JOIN tiers t ON c.consumptionhistid = t.consumptionhistid AND c.readsequence = t.readsequence
  LEFT JOIN fwacmas a ON c.accountnumber = a.wacm_cust
  WHERE c.transactioncode = 102
)"""

BLOCK_USAGE_SQL = "WITH" + BLOCK_USAGE_CTE + "\nSELECT * FROM usage"

BILLING_TRANSACTIONS_SQL = _SUMMARY_CTE + "," + BLOCK_USAGE_CTE + """
SELECT s.acc_rn, s.prm, s.cihis_date, s.service_seq, s.rate, s.utl_typ, s.t0_amt_24, s.t_use,
       u.consumptionhistid, u.servicenumbersequence, u.tot_use AS read_use, u.tot_amt AS read_amt
FROM summary s LEFT JOIN usage u ON s.prm = u.premiseid AND s.cihis_date = u.billdate
"""

CHARGE_LINE_DATES_SQL = f"""
WITH d AS (
  SELECT cihis_fixedid, cihis_from_date, cihis_to_date,
         {_sql.mdy_to_date('cihis_from_date')} AS from_date, {_sql.mdy_to_date('cihis_to_date')} AS to_date
  FROM fcihistv
)
SELECT *, coalesce(from_date <= to_date, false) AS valid FROM d
"""

CHARGE_LINE_ORPHANS_SQL = """
SELECT cihis_type_code, count(*) AS n_lines, CAST(sum(cihis_amt) AS DECIMAL(28,2)) AS amt
FROM fcihistv v WHERE NOT EXISTS (SELECT 1 FROM fcihistf h WHERE h.acc_rn = v.cihis_fixedid)
GROUP BY cihis_type_code
"""

WORK_ORDER_CHARGES_SQL = """
SELECT DISTINCT v.cihis_cust, v.cihis_wo_num, v.cihis_amt, v.cihis_type_code
FROM fcihistv v JOIN fcihistf h ON h.acc_rn = v.cihis_fixedid AND h.cihis_cust = v.cihis_cust
WHERE v.cihis_type_code = 4 AND v.cihis_wo_num IS NOT NULL
  AND v.cihis_cust IN (SELECT wacm_cust FROM fwacmas)
"""
