"""Jobs that follow the lead inventory: notices, inspections, replaced lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.config import AS_WRITTEN, PREMISE_SCALE
from waterledger.jobs import reference_sql as _sql
from waterledger.jobs.chain import InventoryChain
from waterledger.plans import follow_up, parcels


def _inventory(spark: SparkSession, base_dir: str, job: str, run_id: str | None) -> tuple[InventoryChain, DataFrame]:
    """The lead inventory of run ``run_id``, or one built for this job."""
    chain = InventoryChain.for_report(spark, base_dir, job, run_id)
    return chain, chain.workspace.snapshot("lead_inventory", lambda: chain.classified(AS_WRITTEN))


def lead_notice_mailing(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Whom to write to about a water line that may be lead, those no letter can reach
    included.  Also publishes the affected premises that have no account, and the
    accounts without a mailing address."""
    chain, inventory = _inventory(spark, base_dir, "lead_notice_mailing", run_id)
    work, t = chain.workspace, chain.tables
    affected = work.write(follow_up.affected_premises(inventory), "affected_premises")
    mailing = work.write(follow_up.notice_mailing(affected, t.fwacmas, t.fciaddr), "lead_notice_mailing")
    held = t.fwacmas.select((F.col("wacm_premise_no") / PREMISE_SCALE).alias("_prm")).distinct()
    work.write(affected.join(held, F.col("prm") == F.col("_prm"), "left_anti"), "premises_without_account")
    work.write(mailing.where(F.col("addr_address_1").isNull()), "accounts_without_address")
    return mailing


def subdivision_lead_summary(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Lead status and building age per subdivision, to plan where to inspect first."""
    chain, inventory = _inventory(spark, base_dir, "subdivision_lead_summary", run_id)
    t = chain.tables
    return follow_up.subdivision_summary(inventory, t.service_locations, *parcels.assessor_records(t.assessor))


def nearby_lead_evidence(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The five nearest cleared premises for every premise whose line may be lead."""
    chain, inventory = _inventory(spark, base_dir, "nearby_lead_evidence", run_id)
    return follow_up.nearby_evidence(inventory, chain.tables.gisviewnew)


def service_replacements(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Active lines that replaced an older one of the premise, which speaks against
    lead, and whether the inventory still leaves them open."""
    chain, inventory = _inventory(spark, base_dir, "service_replacements", run_id)
    return follow_up.service_replacements(chain.inventory, inventory)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TIDY = "nullif(trim(regexp_replace({}, '\\s+', ' ', 'g')), '')"

_MAIL_CTE = f""",
mail AS (
  SELECT *, row_number() OVER (PARTITION BY addr_cis_no, addr_seq_no ORDER BY acc_rn DESC) AS place,
         {_TIDY.format('addr_address_1')} AS line, {_TIDY.format('addr_zip_code')} AS zip,
         upper({_TIDY.format('addr_city')}) AS city, upper({_TIDY.format('addr_state')}) AS state,
         coalesce({_TIDY.format('addr_mailing_name')}, nullif(concat_ws(' ', {_TIDY.format('addr_first_name')},
           {_TIDY.format('addr_middle_name')}, {_TIDY.format('addr_last_name')}), '')) AS mail_to
  FROM fciaddr
)"""

LEAD_NOTICE_MAILING_SQL = _sql.classified_cte() + _MAIL_CTE + """
SELECT a.wacm_cust, s.prm, s.n_services, m.mail_to, m.line AS addr_address_1, m.city AS addr_city,
       m.state AS addr_state, m.zip AS addr_zip_code
FROM (SELECT prm, count(DISTINCT service_id) AS n_services FROM classified WHERE lead_status <> 'no lead' GROUP BY prm) s
JOIN fwacmas a ON a.wacm_premise_no = s.prm * 10000
LEFT JOIN mail m ON m.place = 1 AND m.addr_cis_no = a.wacm_occupant_cis_no AND m.addr_seq_no = a.wacm_address_seq_no
"""

PARCELS_CTE = f"""
parcels AS (
  SELECT DISTINCT apn, parcelid, upper({_TIDY.format('subdivision')}) AS subdivision FROM assessor WHERE rectype = 1
)"""

SUBDIVISION_LEAD_SUMMARY_SQL = _sql.classified_cte() + "," + PARCELS_CTE + """,
placed AS (
  SELECT c.service_id, c.lead_status, p.subdivision, b.yearblt
  FROM classified c LEFT JOIN service_locations l ON l.srvcid = c.service_id LEFT JOIN parcels p ON p.apn = l.apn
  LEFT JOIN assessor b ON b.rectype = 2 AND b.parcelid = p.parcelid
)
SELECT subdivision, count(DISTINCT service_id) AS n_services,
       count(DISTINCT service_id) FILTER (WHERE lead_status = 'no lead') AS n_no_lead,
       count(DISTINCT service_id) FILTER (WHERE lead_status = 'unknown') AS n_unknown,
       count(DISTINCT service_id) FILTER (WHERE lead_status = 'other') AS n_other,
       min(yearblt) FILTER (WHERE yearblt > 0) AS first_built, max(yearblt) FILTER (WHERE yearblt > 0) AS last_built
FROM placed GROUP BY subdivision
"""

NEARBY_LEAD_EVIDENCE_SQL = _sql.classified_cte() + """,
premises AS (
  SELECT prm, bool_and(lead_status = 'no lead') AS cleared, min(date_history_min) AS start FROM classified GROUP BY prm
),
map AS (
  SELECT premiseid, min({'n': mapcoordinatesnorth_cmtr, 'e': mapcoordinateseast_cmtr}) AS c FROM gisviewnew
  WHERE isfinite(mapcoordinatesnorth_cmtr) AND isfinite(mapcoordinateseast_cmtr)
    AND (mapcoordinatesnorth_cmtr <> 0 OR mapcoordinateseast_cmtr <> 0)
  GROUP BY premiseid
),
located AS (SELECT p.*, c.n, c.e FROM premises p LEFT JOIN map ON premiseid = prm * 10000),
pairs AS (
  SELECT o.prm, k.prm AS near_prm, sqrt((o.e - k.e) * (o.e - k.e) + (o.n - k.n) * (o.n - k.n)) AS distance, k.start AS near_start
  FROM located o JOIN located k ON NOT o.cleared AND k.cleared AND o.n IS NOT NULL AND k.n IS NOT NULL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY prm ORDER BY distance, near_prm) AS INTEGER) AS rank FROM pairs)
SELECT o.prm, r.rank, r.near_prm, r.distance, r.near_start
FROM located o LEFT JOIN ranked r ON r.prm = o.prm AND r.rank <= 5 WHERE NOT o.cleared
"""

SERVICE_REPLACEMENTS_SQL = _sql.classified_cte() + """,
pairs AS (
  SELECT a.service_id, a.prm, a.physical_connect_date AS connect_date, r.service_id AS replaced_service_id,
         r.physical_disconnect_date AS disconnect_date, r.physical_connect_date AS replaced_connect
  FROM active a JOIN retired r ON a.prm = r.prm AND upper(trim(a.service_type)) = upper(trim(r.service_type))
   AND r.physical_disconnect_date IS NOT NULL AND r.physical_connect_date < a.physical_connect_date
)
SELECT service_id, prm, connect_date, replaced_service_id, disconnect_date, n_replaced,
       service_id IN (SELECT service_id FROM classified WHERE lead_status <> 'no lead') AS newly_cleared
FROM (SELECT *, (SELECT count(DISTINCT q.replaced_service_id) FROM pairs q WHERE q.service_id = p.service_id) AS n_replaced FROM pairs p)
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY disconnect_date DESC, replaced_connect DESC, replaced_service_id) = 1
"""
