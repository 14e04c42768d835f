"""Lead classification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.config import AS_DOCUMENTED, AS_WRITTEN
from waterledger.jobs import reference_sql as _sql
from waterledger.jobs.chain import InventoryChain
from waterledger.operators.quality import split_counts
from waterledger.plans import classification, inventory, retrofit


def residential_split(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Retrofit-history rows grouped into residential and other."""
    chain = InventoryChain.for_report(spark, base_dir, "residential_split", run_id)
    return classification.residential_split(chain.retrofit())


def archive_presence_status(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Residential services counted by whether the archive knows their premise."""
    chain = InventoryChain.for_report(spark, base_dir, "archive_presence_status", run_id)
    return classification.archive_presence_status(chain.residential())


def date_history_status(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Earliest date evidence per residential service and its status."""
    chain = InventoryChain.for_report(spark, base_dir, "date_history_status", run_id)
    return chain.classified().select("prm", "service_id", "date_history_min", "date_history_status")


def retrofit_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a residential service shows flat billing and a meter, as written."""
    chain = InventoryChain(spark, base_dir, job="retrofit_status")
    return chain.residential().select(
        "prm", "service_id", classification.retrofit_status(AS_WRITTEN).alias("retrofit_status")
    )


def lead_inventory(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The whole lead service-line inventory, rules as written in the
    classification code.  Stages are snapshotted; pass the ``run_id`` of a
    stopped run to resume it.  Publishes the classified table and its
    counts per lead status."""
    return InventoryChain(spark, base_dir, job="lead_inventory", run_id=run_id).publish(AS_WRITTEN)


def lead_inventory_documented(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The inventory under the rules the method's description states."""
    chain = InventoryChain(spark, base_dir, job="lead_inventory_documented", run_id=run_id)
    return chain.publish(AS_DOCUMENTED, name="lead_inventory_documented")


def lead_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residential service lines per final lead status, with shares."""
    chain = InventoryChain(spark, base_dir, job="lead_status_counts")
    return classification.lead_status_counts(chain.classified())


def classification_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every split of the chain accounts for all of its rows.  Ledger
    rows are counted from the span summary, which covers each of them."""
    chain = InventoryChain(spark, base_dir, job="classification_reconciliation")
    retrofitted = chain.retrofit()
    return (
        split_counts(chain.inventory, inventory.is_active(), "active_retired")
        .unionByName(split_counts(retrofitted, classification.is_residential(), "residential"))
        .unionByName(split_counts(chain.spans, retrofit.is_metered(), "flat_metered", weight="rcnt_rym"))
    )


def inventory_stage_counts(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Rows of each inventory stage, with a thousands-separated figure."""
    chain = InventoryChain.for_report(spark, base_dir, "inventory_stage_counts", run_id)
    t = chain.tables
    stages = [
        ("premises", t.uprm),
        ("eligible", inventory.eligible_premises(t.uprm)),
        ("inventory", chain.inventory),
        ("active", chain.active),
        ("retired", chain.retired),
        ("residential", chain.residential()),
        ("classified", chain.classified()),
    ]
    parts = [df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("n")) for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_text", F.format_number(F.col("n"), 0))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLASSIFIED = _sql.classified_cte()

RESIDENTIAL_SPLIT_SQL = _sql.chain_cte() + """
SELECT prm, service_id, prm_typ, CASE WHEN prm_typ IN ('RES', '') THEN 'residential' ELSE 'other' END AS grp
FROM retro WHERE prm_typ IS NOT NULL
"""

ARCHIVE_PRESENCE_STATUS_SQL = _CLASSIFIED + """
SELECT CASE WHEN scis IS NULL THEN 'no lead' ELSE 'unknown' END AS status, count(*) AS n FROM res GROUP BY 1
"""

DATE_HISTORY_STATUS_SQL = _CLASSIFIED + """
SELECT prm, service_id, date_history_min, date_history_status FROM classified
"""

RETROFIT_STATUS_SQL = _CLASSIFIED + "\nSELECT prm, service_id, retrofit_status FROM classified"

LEAD_INVENTORY_SQL = _CLASSIFIED + "\nSELECT * FROM classified"

LEAD_INVENTORY_DOCUMENTED_SQL = _sql.classified_cte(documented=True) + "\nSELECT * FROM classified"

LEAD_STATUS_COUNTS_SQL = _CLASSIFIED + """
SELECT lead_status, count(*) AS n, count(*) / (SELECT count(*) FROM classified)::DOUBLE AS share
FROM classified GROUP BY lead_status
"""

CLASSIFICATION_RECONCILIATION_SQL = _sql.chain_cte() + f""",
parts AS (
  SELECT 'active_retired' AS split, service_id IS NOT NULL AND physical_disconnect_date IS NULL AS c FROM inv
  UNION ALL SELECT 'residential', prm_typ IN ('RES', '') FROM retro
  UNION ALL SELECT 'flat_metered', rclass IN {_sql.METERED_LIST} FROM ledger
)
SELECT split, count(*) FILTER (WHERE c) AS n_true, count(*) FILTER (WHERE NOT c) AS n_false,
       count(*) FILTER (WHERE c IS NULL) AS n_null, count(*) AS n_total
FROM parts GROUP BY split
"""

INVENTORY_STAGE_COUNTS_SQL = _CLASSIFIED + """,
c AS (
  SELECT 'premises' AS stage, (SELECT count(*) FROM uprm) AS n
  UNION ALL SELECT 'eligible', (SELECT count(*) FROM eligible)
  UNION ALL SELECT 'inventory', (SELECT count(*) FROM inv)
  UNION ALL SELECT 'active', (SELECT count(*) FROM active)
  UNION ALL SELECT 'retired', (SELECT count(*) FROM retired)
  UNION ALL SELECT 'residential', (SELECT count(*) FROM res)
  UNION ALL SELECT 'classified', (SELECT count(*) FROM classified)
)
SELECT stage, n, format('{:,}', n) AS n_text FROM c
"""
