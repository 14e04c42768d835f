"""Inventory, archive and early-classifier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.functions.dates import date_to_day_key
from waterledger.jobs import reference_sql as _sql
from waterledger.jobs.chain import InventoryChain, inventory_counts
from waterledger.operators.quality import join_fanout
from waterledger.operators.relational import partition_count
from waterledger.plans import archive, classification, inventory, parcels
from waterledger.plans.masters import archive_date_repair as _archive_date_repair
from waterledger.plans.masters import large_pipe_flags as _large_pipe_flags
from waterledger.plans.masters import service_address_dimension as _service_address_dimension
from waterledger.plans.masters import validate_premise_keys
from waterledger.sources.tables import Tables
from waterledger.sources.workspace import Workspace


def eligible_premises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, not discontinued premises with a known first service date."""
    return inventory.eligible_premises(Tables(spark, base_dir).uprm)


def premise_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible premises with their current service address."""
    t = Tables(spark, base_dir)
    return inventory.premise_addresses(inventory.eligible_premises(t.uprm), t.uprmaddr)


def service_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addressed premises with each of their service lines."""
    t = Tables(spark, base_dir)
    addressed = inventory.premise_addresses(inventory.eligible_premises(t.uprm), t.uprmaddr)
    return inventory.service_inventory(addressed, t.uservice)


def base_inventory(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Stage one: build the inventory from the raw premise, address and
    service tables, publish the active and retired parts (one table
    partitioned by ``split``), and publish their counts, which must add up."""
    chain = InventoryChain(spark, base_dir, job="base_inventory", run_id=run_id)
    inv = chain.inventory
    counts = chain.workspace.write(inventory_counts(inv), "inventory_counts")
    if not counts.first()["reconciled"]:
        raise AssertionError("active and retired rows do not add up to the inventory")
    return inv


def parcel_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active services with parcel number, subdivision and year built, one row per building."""
    t = Tables(spark, base_dir)
    active = InventoryChain(spark, base_dir, job="parcel_enrichment").active.drop("split")
    return parcels.parcel_enrichment(active, t.service_locations, *parcels.assessor_records(t.assessor))


def archive_min_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest archive install and service-start codes per active service's premise."""
    t = Tables(spark, base_dir)
    inv = inventory.build_inventory(t.uprm, t.uprmaddr, t.uservice)
    return archive.archive_min_dates(inventory.active_part(inv), t.scisban, t.bhall)


def date_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per premise archive account, bill years and repaired service dates."""
    t = Tables(spark, base_dir)
    return archive.date_history(t.scisban, t.bhall)


def archive_date_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive dates repaired to day keys with the century rule."""
    return _archive_date_repair(Tables(spark, base_dir).bhall)


def _active(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return inventory.active_part(inventory.build_inventory(t.uprm, t.uprmaddr, t.uservice))


def early_lead_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier classifier: three flags and a label per active service."""
    return classification.early_lead_screen(_active(spark, base_dir))


def early_lead_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label of the earlier classifier, with built-after totals."""
    return classification.early_lead_counts(early_lead_screen(spark, base_dir))


def early_flag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ones, others and total per flag of the earlier classifier."""
    return classification.early_flag_totals(early_lead_screen(spark, base_dir))


def start_date_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The start dates that premise master, connection and archive give each active
    service, and how far they lie apart: those far apart need a look into the records."""
    t = Tables(spark, base_dir)
    return archive.start_date_agreement(_active(spark, base_dir), archive.date_history(t.scisban, t.bhall))


def oldest_known_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest known start of each active service and where it came from."""
    t = Tables(spark, base_dir)
    active = _active(spark, base_dir)
    hist = archive.date_history(t.scisban, t.bhall).select(F.col("prm").alias("_h_prm"), "min_srv_date")
    rows = active.join(hist, active["prm"] == hist["_h_prm"], "left")
    premise = F.when(F.col("init_srv_dt") > 0, F.col("init_srv_dt"))
    connect = date_to_day_key("physical_connect_date")
    arch = F.col("min_srv_date")
    oldest = F.least(premise, connect, arch)
    source = (
        F.when(oldest.isNull(), F.lit(None).cast("string"))
        .when(premise == oldest, "premise")
        .when(connect == oldest, "connect")
        .otherwise("archive")
    )
    return rows.select("prm", "service_id", oldest.alias("oldest_start"), source.alias("source"))


def premise_key_validation(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Validate premise ids: publish the clean premise master and a
    quarantine of rejected rows with their reason."""
    ws = Workspace.for_job(spark, "premise_key_validation", run_id)
    checked = ws.write(validate_premise_keys(Tables(spark, base_dir).uprm), "checked_premises")
    ws.write(checked.where(F.col("reason").isNotNull()), "quarantine")
    accepted = ws.write(checked.where(F.col("reason").isNull()).drop("reason"), "premise_master")
    return accepted


def large_pipe_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed pipe size and two-inch flag of every service line."""
    return _large_pipe_flags(Tables(spark, base_dir).uservice)


def service_address_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current service addresses with tidy text."""
    return _service_address_dimension(Tables(spark, base_dir).uprmaddr)


def join_fanout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of each inventory join: premise to address, address to
    service, archive record to crosswalk."""
    t = Tables(spark, base_dir)
    eligible = inventory.eligible_premises(t.uprm)
    links = inventory.current_service_addresses(t.uprmaddr)
    addressed = inventory.premise_addresses(eligible, t.uprmaddr)
    lines = inventory.service_lines(t.uservice)
    return (
        join_fanout(eligible, links, F.col("prm"), F.col("_addr_prm"), "premise_address")
        .unionByName(join_fanout(addressed, lines, F.col("prm"), F.col("_svc_prm"), "service"))
        .unionByName(join_fanout(t.bhall, t.scisban, F.col("scis_an"), F.col("scis_an"), "archive"))
    )


def inventory_archive_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory services matched with the archive services of their premise, and
    what only one side knows."""
    t = Tables(spark, base_dir)
    return archive.inventory_archive_services(service_inventory(spark, base_dir), t.scisban, t.bhall)


def archive_premise_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of premises that share archive accounts, directly or through others."""
    return archive.archive_premise_groups(Tables(spark, base_dir).scisban)


def duplicate_service_rows(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The active inventory rows of every service listed more than once, in full, to
    show what differs between them."""
    active = InventoryChain.for_report(spark, base_dir, "duplicate_service_rows", run_id).active
    rest = [name for name in inventory.INVENTORY_COLUMNS if name not in ("prm", "service_id")]
    counted = partition_count(active, ["prm", "service_id"], "n_rows")
    return counted.where(F.col("n_rows") > 1).select("prm", "service_id", "n_rows", *rest)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ELIGIBLE_PREMISES_SQL = "WITH" + _sql.ELIGIBLE_CTE + "\nSELECT * FROM eligible"

PREMISE_ADDRESSES_SQL = "WITH" + _sql.ELIGIBLE_CTE + "\nSELECT * FROM addressed"

SERVICE_INVENTORY_SQL = "WITH" + _sql.INVENTORY_CTE + "\nSELECT * EXCLUDE (split) FROM inv"

BASE_INVENTORY_SQL = "WITH" + _sql.INVENTORY_CTE + "\nSELECT * FROM inv"

ARCHIVE_MIN_DATES_SQL = "WITH" + _sql.INVENTORY_CTE + """,
per_premise AS (
  SELECT x.premid,
         CASE WHEN count(*) = count(b.dteinst) THEN min(b.dteinst) END AS min_dteinst,
         CASE WHEN count(*) = count(b.ssdat) THEN min(b.ssdat) END AS min_ssdat
  FROM bhall b JOIN scisban x ON b.scis_an = x.scis_an
  GROUP BY x.premid
)
SELECT a.prm, a.service_id, p.min_dteinst, p.min_ssdat
FROM active a LEFT JOIN per_premise p ON a.prm = p.premid
"""

DATE_HISTORY_SQL = "WITH" + _sql.HISTORY_CTE + """
SELECT CAST(prm AS BIGINT) AS prm, scis, min_billyr, max_billyr,
       CAST(min_srv_date AS INTEGER) AS min_srv_date, CAST(max_srv_date AS INTEGER) AS max_srv_date
FROM hist
"""

ARCHIVE_DATE_REPAIR_SQL = f"""
SELECT scis_an, dteinst, ssdat,
       CAST({_sql.repair_ymd6('dteinst')} AS INTEGER) AS dteinst_key,
       CAST({_sql.repair_ymd6('ssdat')} AS INTEGER) AS ssdat_key
FROM bhall
"""

_SCREEN_CTE = "WITH" + _sql.INVENTORY_CTE + """,
sized AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(regexp_replace(service_size_type, '[TF]', '', 'g'),
            '^\\s+|\\s+$', '', 'g'), '') AS DECIMAL(38,6)) AS size_dec
  FROM active
),
screen AS (
  SELECT prm, service_id,
         CASE WHEN init_srv_dt >= 19900101 THEN 1 WHEN init_srv_dt <= 19891231 THEN 0 END AS bltaftr_1990,
         CASE WHEN physical_connect_date >= DATE '1990-01-01' THEN 1 ELSE 0 END AS connect_aftr_1990,
         CASE WHEN trunc(size_dec) >= 200 THEN 1 ELSE 0 END AS bigger_than_2in
  FROM sized
)"""

EARLY_LEAD_SCREEN_SQL = _SCREEN_CTE + """
SELECT prm, service_id, bltaftr_1990, connect_aftr_1990, bigger_than_2in,
       CASE WHEN bltaftr_1990 + 0 = 0 THEN 'lead' WHEN bltaftr_1990 + 0 > 0 THEN 'non-lead' END AS label
FROM screen
"""

EARLY_LEAD_COUNTS_SQL = _SCREEN_CTE + """
SELECT CASE WHEN bltaftr_1990 + 0 = 0 THEN 'lead' WHEN bltaftr_1990 + 0 > 0 THEN 'non-lead' END AS label,
       count(*) AS n, count(*) FILTER (WHERE bltaftr_1990 = 1) AS built_after
FROM screen GROUP BY 1
"""

EARLY_FLAG_TOTALS_SQL = _SCREEN_CTE + """,
flags AS (
  SELECT 'bltaftr_1990' AS flag, bltaftr_1990 AS v FROM screen
  UNION ALL SELECT 'connect_aftr_1990', connect_aftr_1990 FROM screen
  UNION ALL SELECT 'bigger_than_2in', bigger_than_2in FROM screen
)
SELECT flag,
       CASE WHEN count(v) = count(*) THEN count(*) FILTER (WHERE v = 1) END AS ones,
       CASE WHEN count(v) = count(*) THEN count(*) FILTER (WHERE v <> 1) END AS others,
       CASE WHEN count(v) = count(*) THEN count(*) END AS total
FROM flags GROUP BY flag
"""

OLDEST_KNOWN_START_SQL = "WITH" + _sql.INVENTORY_CTE + "," + _sql.HISTORY_CTE + f""",
cands AS (
  SELECT a.prm, a.service_id,
         CASE WHEN a.init_srv_dt > 0 THEN a.init_srv_dt END AS p,
         {_sql.day_key('a.physical_connect_date')} AS c,
         CAST(h.min_srv_date AS INTEGER) AS h
  FROM active a LEFT JOIN hist h ON a.prm = h.prm
)
SELECT prm, service_id, CAST(least(p, c, h) AS INTEGER) AS oldest_start,
       CASE WHEN least(p, c, h) IS NULL THEN NULL
            WHEN p = least(p, c, h) THEN 'premise'
            WHEN c = least(p, c, h) THEN 'connect'
            ELSE 'archive' END AS source
FROM cands
"""

START_DATE_AGREEMENT_SQL = "WITH" + _sql.INVENTORY_CTE + "," + _sql.HISTORY_CTE + f""",
d AS (
  SELECT a.prm, a.service_id, {_sql.key_to_date('a.init_srv_dt')} AS premise_start,
         CAST(a.physical_connect_date AS DATE) AS connected,
         {_sql.key_to_date('CAST(h.min_srv_date AS INTEGER)')} AS archive_start
  FROM active a LEFT JOIN hist h ON a.prm = h.prm
)
SELECT *, CAST((premise_start IS NOT NULL)::INT + (connected IS NOT NULL)::INT + (archive_start IS NOT NULL)::INT AS INTEGER) AS n_known,
       CASE WHEN premise_start IS NOT NULL AND connected IS NOT NULL AND archive_start IS NOT NULL
            THEN least(premise_start, connected, archive_start) END AS start_if_complete,
       CAST(greatest(premise_start, connected, archive_start) - least(premise_start, connected, archive_start) AS INTEGER) AS spread_days
FROM d
"""

PREMISE_KEY_VALIDATION_SQL = """
WITH parsed AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(prm, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(prm, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS id,
         prm AS raw_prm, init_srv_dt, discont_dt, prm_status, prm_typ
  FROM uprm
)
SELECT id AS prm, raw_prm, init_srv_dt, discont_dt, prm_status, prm_typ
FROM parsed
WHERE id IS NOT NULL AND id IN (SELECT id FROM parsed WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)
"""

LARGE_PIPE_FLAGS_SQL = """
WITH s AS (
  SELECT service_id, service_size_type,
         CAST(trunc(TRY_CAST(NULLIF(regexp_replace(regexp_replace(service_size_type, '[TF]', '', 'g'),
              '^\\s+|\\s+$', '', 'g'), '') AS DECIMAL(38,6))) AS INTEGER) AS size_hundredths
  FROM uservice
)
SELECT service_id, service_size_type, size_hundredths,
       CASE WHEN size_hundredths >= 200 THEN 1 ELSE 0 END AS bigger_than_2in
FROM s
"""

JOIN_FANOUT_REPORT_SQL = "WITH" + _sql.INVENTORY_CTE + """,
pa_r AS (SELECT link_prm AS k, count(*) AS r FROM links WHERE link_prm IS NOT NULL GROUP BY 1),
sv_r AS (SELECT svc_prm AS k, count(*) AS r FROM svc WHERE svc_prm IS NOT NULL GROUP BY 1),
ar_r AS (SELECT scis_an AS k, count(*) AS r FROM scisban WHERE scis_an IS NOT NULL GROUP BY 1),
pa AS (SELECT e.prm AS k, r.r FROM eligible e LEFT JOIN pa_r r ON e.prm = r.k),
sv AS (SELECT a.prm AS k, r.r FROM addressed a LEFT JOIN sv_r r ON a.prm = r.k),
ar AS (SELECT b.scis_an AS k, r.r FROM bhall b LEFT JOIN ar_r r ON b.scis_an = r.k),
parts AS (
  SELECT 'premise_address' AS join_name, * FROM pa
  UNION ALL SELECT 'service', * FROM sv
  UNION ALL SELECT 'archive', * FROM ar
)
SELECT join_name, count(*) AS n_left, CAST(sum(greatest(coalesce(r, 0), 1)) AS BIGINT) AS n_out,
       count(DISTINCT k) FILTER (WHERE r > 1) AS n_fan_keys, coalesce(max(r), 0) AS max_matches
FROM parts GROUP BY join_name
"""

SERVICE_ADDRESS_DIMENSION_SQL = f"""
SELECT {_sql.text_id('premises_id')} AS prm, address_id,
       regexp_replace(regexp_replace(address_line_1, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS address_line_1,
       upper(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city,
       upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS state,
       substr(postal_code, 1, 5) AS zip5
FROM uprmaddr WHERE end_date IS NULL AND premises_address = 1
"""

INVENTORY_ARCHIVE_SERVICES_SQL = "WITH" + _sql.INVENTORY_CTE + """,
a AS (
  SELECT DISTINCT x.premid, b.scis_an, b.meterseq, true AS found FROM bhall b LEFT JOIN scisban x ON b.scis_an = x.scis_an
)
SELECT coalesce(i.prm, a.premid) AS prm, i.service_id, a.scis_an, a.meterseq,
       CASE WHEN a.found IS NULL THEN 'inventory' WHEN i.found IS NULL THEN 'archive' ELSE 'both' END AS side
FROM (SELECT *, true AS found FROM inv) i FULL JOIN a ON i.prm = a.premid
"""

ARCHIVE_PREMISE_GROUPS_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT premid, scis_an FROM scisban WHERE premid IS NOT NULL),
reached AS (
  SELECT premid, premid AS other FROM links
  UNION SELECT r.premid, b.premid FROM reached r JOIN links a ON a.premid = r.other JOIN links b ON a.scis_an = b.scis_an
),
groups AS (SELECT premid, min(other) AS group_id FROM reached GROUP BY premid)
SELECT premid, group_id, n_premises, n_accounts
FROM groups JOIN (
  SELECT group_id, count(DISTINCT premid) AS n_premises, count(DISTINCT scis_an) AS n_accounts
  FROM groups JOIN links USING (premid) GROUP BY group_id
) USING (group_id)
"""

DUPLICATE_SERVICE_ROWS_SQL = "WITH" + _sql.INVENTORY_CTE + """
SELECT prm, service_id, count(*) OVER (PARTITION BY prm, service_id) AS n_rows, init_srv_dt, prm_status, prm_typ,
       address_line_1, city, state, postal_code, service_type, service_size_type, physical_connect_date, physical_disconnect_date
FROM active QUALIFY n_rows > 1
"""
