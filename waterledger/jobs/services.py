"""Jobs on billed services over time, from the rows that a ledger load keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.functions.dates import month_is_valid
from waterledger.jobs import reference_sql as _sql
from waterledger.jobs.follow_up import PARCELS_CTE
from waterledger.plans import parcels, service_periods, trend_refresh
from waterledger.plans.ledger_load import loaded_rows
from waterledger.sources.tables import Tables
from waterledger.sources.workspace import Workspace


def active_services_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services billed, and billed for the first time, per month, quarter, year and
    rolling twelve months."""
    return service_periods.active_services_by_period(loaded_rows(Tables(spark, base_dir).ledger))


def retrofit_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of flat-rate services still without a meter after n years, per class."""
    return service_periods.retrofit_survival(service_periods.unmetered_spans(loaded_rows(Tables(spark, base_dir).ledger)))


def subdivision_water_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly water use of every subdivision."""
    t = Tables(spark, base_dir)
    known, _ = parcels.assessor_records(t.assessor)
    rows = loaded_rows(t.ledger, columns=["srvcid", "prm", "rym", "tot_use"])
    return service_periods.subdivision_water_use(rows, t.service_locations, known)


def usage_trend_refresh(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Bring the yearly usage trend from the ledger as delivered to the ledger as
    loaded, reading only the months that differ, and show what changed.

    Repeated rows and months after the cutover are in the first state and not in the
    second.  A run resumed with its ``run_id`` keeps the versions it finished."""
    work, ledger = Workspace.for_job(spark, "usage_trend_refresh", run_id), Tables(spark, base_dir).ledger
    if not work.has("trend_1"):
        trend_refresh.refresh_trend(work, ledger.where(month_is_valid("rym")))
    latest, _ = trend_refresh.refresh_trend(work, loaded_rows(ledger))
    return trend_refresh.compare_trends(work, 1, latest)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOADED = f"loaded AS (SELECT DISTINCT * FROM ledger WHERE {_sql.valid_month('rym')} AND rym <= 202103)"
_NUMBER = "({0} // 100 * 12 + {0} % 100 - 1)"
_KEY = "CAST({0} // 12 * 100 + {0} % 12 + 1 AS INTEGER)"

ACTIVE_SERVICES_BY_PERIOD_SQL = f"""
WITH {_LOADED},
m AS (SELECT DISTINCT srvcid, {_NUMBER.format('rym')} AS m FROM loaded),
first AS (SELECT srvcid, min(m) AS start FROM m GROUP BY srvcid),
months AS (SELECT DISTINCT m FROM m),
periods AS (
  SELECT DISTINCT 'month' AS period, m AS a, m AS b FROM months
  UNION SELECT 'quarter', m // 3 * 3, m // 3 * 3 + 2 FROM months
  UNION SELECT 'year', m // 12 * 12, m // 12 * 12 + 11 FROM months
  UNION SELECT 'rolling_12', m - 11, m FROM months
)
SELECT period, {_KEY.format('b')} AS last_rym, {_KEY.format('a')} AS first_rym, count(DISTINCT srvcid) AS n_services,
       count(DISTINCT srvcid) FILTER (WHERE start >= a) AS n_new
FROM periods JOIN m ON m BETWEEN a AND b JOIN first USING (srvcid) GROUP BY period, a, b
"""

RETROFIT_SURVIVAL_SQL = f"""
WITH {_LOADED},
m AS (
  SELECT srvcid, {_NUMBER.format('rym')} AS m, upper(trim(rclass)) AS rclass, rclass IN {_sql.METERED_LIST} AS metered FROM loaded
),
f AS (SELECT srvcid, m AS start, rclass FROM m WHERE NOT metered QUALIFY row_number() OVER (PARTITION BY srvcid ORDER BY m, rclass) = 1),
s AS (
  SELECT f.srvcid, f.rclass, min(m.m) FILTER (WHERE metered AND m.m > start) - start AS retrofit, max(m.m) - start AS known
  FROM f JOIN m USING (srvcid) GROUP BY f.srvcid, f.rclass, start
),
d AS (SELECT rclass, coalesce(retrofit, known) AS duration, retrofit IS NOT NULL AS event FROM s),
risk AS (
  SELECT k.rclass, k.duration AS k, count(*) AS r, count(*) FILTER (WHERE d.event AND d.duration = k.duration) AS n
  FROM (SELECT DISTINCT rclass, duration FROM d WHERE event) k JOIN d ON d.rclass = k.rclass AND d.duration >= k.duration GROUP BY ALL
),
y AS (SELECT rclass, unnest(range(CAST(ceil(max(duration) / 12) AS BIGINT) + 1)) AS years FROM d GROUP BY rclass)
SELECT rclass, CAST(years AS INTEGER) AS years,
       (SELECT count(*) FROM d WHERE d.rclass = y.rclass AND duration >= 12 * years) AS n_at_risk,
       (SELECT count(*) FROM d WHERE d.rclass = y.rclass AND event AND duration <= 12 * years) AS n_retrofits,
       coalesce((SELECT product(1 - n / r) FROM risk WHERE risk.rclass = y.rclass AND k <= 12 * years), 1.0) AS share_unmetered
FROM y
"""

SUBDIVISION_WATER_USE_SQL = f"""
WITH {_LOADED},{PARCELS_CTE},
places AS (SELECT DISTINCT srvcid, subdivision FROM service_locations JOIN parcels USING (apn))
SELECT subdivision, CAST(rym // 100 AS INTEGER) AS year, count(DISTINCT prm) AS n_premises, count(DISTINCT srvcid) AS n_services,
       CAST(sum(tot_use) AS DECIMAL(28,3)) AS use
FROM loaded LEFT JOIN places USING (srvcid) GROUP BY 1, 2
"""

USAGE_TREND_REFRESH_SQL = f"""
WITH {_LOADED},
delivered AS (SELECT * FROM ledger WHERE {_sql.valid_month('rym')}),
changed AS (
  SELECT rym // 100 AS year, CAST(count(DISTINCT rym) AS INTEGER) AS n FROM (
    (SELECT * FROM delivered EXCEPT ALL SELECT * FROM loaded) UNION ALL (SELECT * FROM loaded EXCEPT ALL SELECT * FROM delivered)
  ) GROUP BY 1
),
sums AS (
  SELECT rym // 100 AS year, utl, rclass, tot_use AS before, NULL AS after FROM delivered
  UNION ALL SELECT rym // 100, utl, rclass, NULL, tot_use FROM loaded
)
SELECT CAST(s.year AS INTEGER) AS year, utl, rclass, CAST(sum(before) AS DECIMAL(28,3)) AS use_before,
       CAST(sum(after) AS DECIMAL(28,3)) AS use_after, coalesce(any_value(n), 0) AS changed_months
FROM sums s LEFT JOIN changed c ON c.year = s.year GROUP BY s.year, utl, rclass
"""
