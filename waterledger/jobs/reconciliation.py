"""Jobs that compare charges with reads, addresses with each other, and the two billing
systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.jobs import reference_sql as _sql
from waterledger.jobs.billing import BLOCK_USAGE_CTE, block_usage
from waterledger.plans import occupancy, reconciliation
from waterledger.sources.schemas import SCHEMAS
from waterledger.sources.tables import Tables, table_path
from waterledger.sources.workspace import Workspace
from waterledger.streaming.read_sessions import run_read_sessions


def billed_read_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water billed against water measured, per account and bill date."""
    t = Tables(spark, base_dir)
    return reconciliation.billed_read_reconciliation(t.fcihistf, t.fcihistv, block_usage(spark, base_dir))


def charge_read_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed water charges with the meter reads whose periods they overlap, so that
    late and corrected bills find their reads."""
    t = Tables(spark, base_dir)
    return reconciliation.charge_read_periods(t.fcihistf, t.fcihistv, block_usage(spark, base_dir))


def premise_billing_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last legacy month against first month in the current system, per premise, to
    find premises that fell out of billing at the migration."""
    t = Tables(spark, base_dir)
    return reconciliation.premise_billing_continuity(t.ledger, t.fcihistf, t.fwacmas)


def owner_occupied_premises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each customer's mail goes to the premise that they are billed for."""
    t = Tables(spark, base_dir)
    return occupancy.owner_occupied_premises(t.fwacmas, t.fciaddr, t.uprmaddr)


def meter_read_sessions(spark: SparkSession, base_dir: str, run_id: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stretches of time that each meter was read without a break, from the reads as a
    stream.  Rerunning with the same ``run_id`` takes in only files that are new."""
    work = Workspace.for_job(spark, "meter_read_sessions", run_id)
    reads = table_path(base_dir, "ciconsumptionhist")
    source, files = (reads, "*.parquet") if work.is_folder(reads) else (base_dir, "ciconsumptionhist.parquet")
    return run_read_sessions(spark, source, files, SCHEMAS["ciconsumptionhist"], work.path("checkpoint"), work.path("stretches"), files_per_batch)


# ---------------------------------------------------------------- reference SQL (DuckDB)

BILLED_READ_RECONCILIATION_SQL = "WITH" + BLOCK_USAGE_CTE + """,
b AS (
  SELECT h.cihis_cust AS account, h.cihis_date AS day, sum(coalesce(v.cihis_use, 0)) AS billed
  FROM fcihistv v JOIN fcihistf h ON v.cihis_fixedid = h.acc_rn WHERE v.cihis_type_code = 2 AND h.cihis_code = 99 GROUP BY ALL
),
r AS (SELECT accountnumber AS account, billdate AS day, sum(tot_use) AS measured FROM usage GROUP BY ALL)
SELECT coalesce(b.account, r.account) AS account, coalesce(b.day, r.day) AS bill_date,
       CASE WHEN measured IS NULL THEN 'no_read' WHEN billed IS NULL THEN 'no_bill' WHEN billed = measured THEN 'match' ELSE 'differs' END AS status,
       CAST(billed AS DECIMAL(28,3)) AS billed_use, CAST(measured AS DECIMAL(28,3)) AS read_use,
       CAST(billed - measured AS DECIMAL(28,3)) AS difference
FROM b FULL JOIN r ON b.account = r.account AND b.day = r.day
"""

CHARGE_READ_PERIODS_SQL = "WITH" + BLOCK_USAGE_CTE + f""",
c AS (
  SELECT h.acc_rn, v.cihis_service AS service_seq, {_sql.mdy_to_date('v.cihis_from_date')} AS charge_from,
         {_sql.mdy_to_date('v.cihis_to_date')} AS charge_to, h.cihis_cust AS account,
         CAST(sum(coalesce(v.cihis_use, 0)) AS DECIMAL(28,3)) AS billed_use
  FROM fcihistv v JOIN fcihistf h ON v.cihis_fixedid = h.acc_rn WHERE v.cihis_type_code = 2 AND h.cihis_code = 99 GROUP BY ALL
),
r AS (
  SELECT *, {_sql.key_to_date('fromdate')} AS read_from, {_sql.key_to_date('todate')} AS read_to FROM usage WHERE fromdate <= todate
)
SELECT acc_rn, service_seq, charge_from, charge_to, consumptionhistid, account, billed_use, read_from, read_to,
       CASE WHEN consumptionhistid IS NOT NULL THEN tot_use END AS read_use,
       CASE WHEN consumptionhistid IS NOT NULL THEN
         CAST(least(charge_to, read_to) - greatest(charge_from, read_from) + 1 AS INTEGER) END AS overlap_days
FROM c LEFT JOIN r ON account = accountnumber AND service_seq = servicenumbersequence AND charge_from <= charge_to
  AND charge_from <= read_to AND read_from <= charge_to
"""

PREMISE_BILLING_CONTINUITY_SQL = f"""
WITH l AS (SELECT prm, max(rym) AS last_rym FROM ledger WHERE {_sql.valid_month('rym')} AND rym < 202103 GROUP BY prm),
c AS (
  SELECT CASE WHEN wacm_premise_no % 10000 = 0 THEN wacm_premise_no // 10000 END AS prm, min(cihis_date // 100) AS first_rym, count(*) AS n
  FROM fcihistf LEFT JOIN fwacmas ON cihis_cust = wacm_cust WHERE cihis_code = 99 AND cihis_date >= 20210301 GROUP BY 1
)
SELECT coalesce(l.prm, c.prm) AS prm, last_rym AS last_legacy_rym, first_rym AS first_current_rym, coalesce(n, 0) AS n_bills,
       CAST((first_rym // 100 - last_rym // 100) * 12 + first_rym % 100 - last_rym % 100 - 1 AS INTEGER) AS gap_months,
       CASE WHEN n IS NULL THEN 'legacy_only' WHEN last_rym IS NULL THEN 'current_only' ELSE 'both' END AS status
FROM l FULL JOIN c ON l.prm IS NOT DISTINCT FROM c.prm
"""

METER_READ_SESSIONS_SQL = """
WITH r AS (
  SELECT device, fromdate, todate, max(todate) OVER (PARTITION BY device ORDER BY fromdate, todate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM ciconsumptionhist WHERE transactioncode = 102 AND device <> '' AND fromdate <= todate
),
s AS (SELECT *, count(*) FILTER (WHERE reach IS NULL OR fromdate > reach + 1) OVER (PARTITION BY device ORDER BY fromdate, todate ROWS UNBOUNDED PRECEDING) AS k FROM r)
SELECT device, min(fromdate) AS first_date, max(todate) AS last_date, count(*) AS n_reads FROM s GROUP BY device, k
"""
