"""Meter retrofit jobs over the legacy ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.jobs import reference_sql as _sql
from waterledger.jobs.chain import InventoryChain
from waterledger.operators.quality import duplicate_groups
from waterledger.operators.relational import duplicate_rows
from waterledger.plans import retrofit
from waterledger.plans.retrofit import FLAT_COLUMNS, HISTORY_COLUMNS, METERED_COLUMNS
from waterledger.sources.tables import Tables


def _spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return retrofit.ledger_spans(Tables(spark, base_dir).ledger)


def flat_rate_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat-rate billing spans per premise, service, utility, size, class and schedule."""
    return retrofit.flat_rate_spans(_spans(spark, base_dir))


def metered_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metered billing spans per premise, service, utility, size, class and schedule."""
    return retrofit.metered_spans(_spans(spark, base_dir))


def premise_billing_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last billed month and ledger rows per premise."""
    return retrofit.premise_billing_range(_spans(spark, base_dir))


def last_unmetered_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last unambiguous unmetered class and size per service."""
    return retrofit.last_unmetered_class(_spans(spark, base_dir))


def last_flat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active service with the flat-rate span that ends last."""
    chain = InventoryChain(spark, base_dir, job="last_flat_rate")
    return retrofit.last_flat_rate(chain.active, retrofit.flat_rate_spans(chain.spans))


def first_metered_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active service with the metered span that starts first."""
    chain = InventoryChain(spark, base_dir, job="first_metered_rate")
    return retrofit.first_metered_rate(chain.active, retrofit.metered_spans(chain.spans))


def latest_retired_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """One residential retired service per premise with its last unmetered class."""
    chain = InventoryChain(spark, base_dir, job="latest_retired_service")
    return retrofit.latest_retired_service(chain.retired, retrofit.last_unmetered_class(chain.spans))


RETROFIT_OUTPUT = ("prm", "service_id", *HISTORY_COLUMNS, *FLAT_COLUMNS, *METERED_COLUMNS)


def retrofit_history(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Stage three: active services with archive history, last flat rate
    and first meter, overlaid with the premise's retired service.  The
    ledger is summarised once for all span extracts; the history is
    published as a snapshot together with a report of duplicated
    (prm, service_id) rows."""
    chain = InventoryChain(spark, base_dir, job="retrofit_history", run_id=run_id)
    history = chain.retrofit()
    chain.workspace.write(duplicate_groups(history, ["prm", "service_id"]), "duplicate_services")
    return history.select(*RETROFIT_OUTPUT)


def service_retrofit_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month each service switched from flat-rate to metered billing."""
    return retrofit.service_retrofit_month(Tables(spark, base_dir).ledger)


def meter_switches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class, schedule and pipe size of each service before and after it got its meter."""
    return retrofit.meter_switches(Tables(spark, base_dir).ledger)


def meter_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every meter a service has had, with its billed months, in order."""
    return retrofit.meter_history(Tables(spark, base_dir).ledger)


def inventory_duplicates(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Services that appear more than once in the retrofit history."""
    chain = InventoryChain.for_report(spark, base_dir, "inventory_duplicates", run_id)
    return duplicate_groups(chain.retrofit(), ["prm", "service_id"])


def inventory_duplicate_rows(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The retrofit-history rows of services that appear more than once."""
    chain = InventoryChain.for_report(spark, base_dir, "inventory_duplicate_rows", run_id)
    return duplicate_rows(chain.retrofit().select(*RETROFIT_OUTPUT), ["prm", "service_id"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

FLAT_RATE_SPANS_SQL = "WITH" + _sql.SPANS_CTE + """
SELECT prm AS prm_f, srvcid AS srvcid_f, utl AS utl_f, ssize AS ssize_f, rclass AS rclass_f,
       rate_sch AS rate_sch_f, min_rym AS min_rym_f, max_rym AS max_rym_f, rcnt AS rcnt_rym_f, 1 AS loadrec
FROM flat
"""

METERED_SPANS_SQL = "WITH" + _sql.SPANS_CTE + """
SELECT prm AS prm_m, srvcid AS srvcid_m, utl AS utl_m, ssize AS ssize_m, rclass AS rclass_m,
       rate_sch AS rate_sch_m, min_rym AS min_rym_m, max_rym AS max_rym_m, rcnt AS rcnt_rym_m
FROM met
"""

PREMISE_BILLING_RANGE_SQL = """
SELECT prm, min(rym) AS prm_minrym, max(rym) AS prm_maxrym, count(*) AS prm_cntrym FROM ledger GROUP BY prm
"""

_PICK_CTE = _sql.chain_cte()

LAST_FLAT_RATE_SQL = _PICK_CTE + """
SELECT a.prm, a.service_id, f.rclass AS rclass_f, f.min_rym AS min_rym_f, f.max_rym AS max_rym_f
FROM active a LEFT JOIN flat_pick f ON a.prm = f.prm AND a.service_id = f.srvcid
"""

FIRST_METERED_RATE_SQL = _PICK_CTE + """
SELECT a.prm, a.service_id, m.rclass AS rclass_m, m.min_rym AS min_rym_m, m.max_rym AS max_rym_m
FROM active a LEFT JOIN met_pick m ON a.prm = m.prm AND a.service_id = m.srvcid
"""

LAST_UNMETERED_CLASS_SQL = _PICK_CTE + "\nSELECT srvcid, rclass, ssize, max_rym_day FROM unm_last"

LATEST_RETIRED_SERVICE_SQL = _PICK_CTE + """
SELECT prm, service_id, service_type, physical_connect_date, physical_disconnect_date, rclass, ssize, max_rym_day
FROM ret_pick
"""

RETROFIT_HISTORY_SQL = _PICK_CTE + """
SELECT prm, service_id, scis, min_billyr, max_billyr, CAST(min_srv_date AS INTEGER) AS min_srv_date,
       CAST(max_srv_date AS INTEGER) AS max_srv_date, rclass_f, min_rym_f, max_rym_f,
       rclass_m, min_rym_m, max_rym_m
FROM retro
"""

INVENTORY_DUPLICATES_SQL = _PICK_CTE + """
SELECT prm, service_id, count(*) AS n FROM retro GROUP BY prm, service_id HAVING count(*) > 1
"""

INVENTORY_DUPLICATE_ROWS_SQL = RETROFIT_HISTORY_SQL + "QUALIFY count(*) OVER (PARTITION BY prm, service_id) > 1"

SERVICE_RETROFIT_MONTH_SQL = f"""
WITH m AS (
  SELECT DISTINCT srvcid, rym, rclass IN {_sql.METERED_LIST} AS metered
  FROM ledger WHERE rclass IS NOT NULL AND {_sql.valid_month('rym')}
),
s AS (
  SELECT srvcid, max(rym) FILTER (WHERE NOT metered) AS last_flat_rym,
         min(rym) FILTER (WHERE NOT metered) AS first_flat,
         min(rym) FILTER (WHERE metered) AS first_metered_rym
  FROM m GROUP BY srvcid
),
r AS (
  SELECT s.srvcid, min(m.rym) AS retrofit_rym
  FROM s JOIN m ON s.srvcid = m.srvcid AND m.metered AND m.rym > s.first_flat
  GROUP BY s.srvcid
)
SELECT s.srvcid, s.last_flat_rym, s.first_metered_rym, r.retrofit_rym,
       CASE WHEN s.first_metered_rym IS NULL THEN 'flat_only'
            WHEN s.last_flat_rym IS NULL THEN 'metered_only'
            WHEN r.retrofit_rym IS NOT NULL THEN 'retrofit'
            ELSE 'metered_first' END AS status
FROM s LEFT JOIN r ON s.srvcid = r.srvcid
"""

METER_SWITCHES_SQL = f"""
WITH s AS (
  SELECT prm, srvcid, utl, ssize, rclass, rate_sch, min(rym) AS a, max(rym) AS z
  FROM ledger WHERE rclass IS NOT NULL AND {_sql.valid_month('rym')}
  GROUP BY prm, srvcid, utl, ssize, rclass, rate_sch
),
f AS (
  SELECT *, make_date(z // 100, z % 100, 1) AS month FROM s WHERE rclass NOT IN {_sql.METERED_LIST}
  QUALIFY row_number() OVER (PARTITION BY prm, srvcid
    ORDER BY z DESC, rclass, utl NULLS FIRST, ssize NULLS FIRST, rate_sch NULLS FIRST, a) = 1
),
m AS (
  SELECT *, make_date(a // 100, a % 100, 1) AS month FROM s WHERE rclass IN {_sql.METERED_LIST}
  QUALIFY row_number() OVER (PARTITION BY prm, srvcid
    ORDER BY a, rclass, utl NULLS FIRST, ssize NULLS FIRST, rate_sch NULLS FIRST, z) = 1
)
SELECT f.prm, f.srvcid, f.utl AS utl_before, m.utl AS utl_after, f.rclass AS rclass_before, m.rclass AS rclass_after,
       f.ssize AS ssize_before, m.ssize AS ssize_after, f.rate_sch AS rate_sch_before, m.rate_sch AS rate_sch_after,
       f.month AS last_flat_month, m.month AS first_metered_month,
       CAST(date_diff('month', f.month, m.month) - 1 AS INTEGER) AS gap_months,
       f.ssize IS DISTINCT FROM m.ssize AS size_changed
FROM f JOIN m ON f.prm = m.prm AND f.srvcid = m.srvcid
"""

METER_HISTORY_SQL = f"""
WITH g AS (
  SELECT srvcid, mtr, min(rym) AS first_rym, max(rym) AS last_rym, count(DISTINCT rym) AS n_months
  FROM ledger WHERE mtr IS NOT NULL AND mtr <> '' AND {_sql.valid_month('rym')}
  GROUP BY srvcid, mtr
)
SELECT *, CAST(row_number() OVER (PARTITION BY srvcid ORDER BY first_rym, mtr) AS INTEGER) AS seq FROM g
"""


def service_meter_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of meter on a service, with its month."""
    return retrofit.service_meter_changes(retrofit.meter_history(Tables(spark, base_dir).ledger))


SERVICE_METER_CHANGES_SQL = f"""
WITH h AS ({METER_HISTORY_SQL}),
l AS (
  SELECT srvcid, lag(mtr) OVER (PARTITION BY srvcid ORDER BY seq) AS from_mtr, mtr AS to_mtr,
         first_rym AS change_rym, lag(last_rym) OVER (PARTITION BY srvcid ORDER BY seq) AS prev_last
  FROM h
)
SELECT srvcid, from_mtr, to_mtr, change_rym, prev_last >= change_rym AS overlap FROM l WHERE from_mtr IS NOT NULL
"""
