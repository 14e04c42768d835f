"""Building blocks of the reference SQL that states what the jobs return.

The SQL is written for DuckDB over the source tables registered as views
under their names.  It is an independent statement of each job's result,
used by the tests to check the Spark plans; the fragments here are the
common table expressions of the inventory chain.
"""

from __future__ import annotations

METERED_LIST = (
    "('COM','FSPR','GMWD','GMWS','GOV','IWSC','LVS','MIS','MISD','MISG',"
    "'MMWD','MMWS','NPST','NPSU','RMWD','RMWG','RMWS','TMWA')"
)


def text_id(col: str) -> str:
    """Identifier text as BIGINT: trimmed, optional sign, digits only."""
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({trimmed}, '^[+-]?[0-9]+$') THEN TRY_CAST({trimmed} AS BIGINT) END)"


def day_key(date_col: str) -> str:
    """DATE as yyyyMMdd INTEGER."""
    return f"CAST(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}) AS INTEGER)"


def key_to_date(key_col: str) -> str:
    """yyyyMMdd INTEGER as DATE, null when not a real date."""
    text = f"CAST({key_col} AS VARCHAR)"
    return (
        f"(CASE WHEN {key_col} > 0 AND length({text}) = 8 "
        f"THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END)"
    )


def mdy_to_date(col: str) -> str:
    """MMddyyyy INTEGER as DATE, null for 0, negative, >8 digits or impossible."""
    text = f"lpad(CAST({col} AS VARCHAR), 8, '0')"
    return f"(CASE WHEN {col} > 0 AND {col} <= 99999999 THEN CAST(try_strptime({text}, '%m%d%Y') AS DATE) END)"


def valid_month(col: str) -> str:
    return f"({col} BETWEEN 100001 AND 999912 AND {col} % 100 BETWEEN 1 AND 12)"


def repair_ymd6(col: str, check_calendar: bool = False) -> str:
    """Archive yyMMdd text as a day key with the century rule."""
    full = f"(CASE WHEN substr({col}, 1, 2) = '00' THEN '20' ELSE '19' END || {col})"
    repaired = f"CAST({full} AS INTEGER)"
    if check_calendar:
        repaired = f"(CASE WHEN try_strptime({full}, '%Y%m%d') IS NOT NULL THEN {repaired} END)"
    return (
        f"(CASE WHEN {col} = '000000' THEN 0 "
        f"WHEN regexp_matches({col}, '^[0-9]{{6}}$') THEN {repaired} END)"
    )


ELIGIBLE_CTE = f"""
eligible AS (
  SELECT {text_id('prm')} AS prm, init_srv_dt, prm_status, prm_typ
  FROM uprm
  WHERE prm_status NOT IN ('DU', 'PN', 'VC') AND discont_dt = 0 AND init_srv_dt > 0
),
links AS (
  SELECT {text_id('premises_id')} AS link_prm, address_line_1, city, state, postal_code
  FROM uprmaddr
  WHERE end_date IS NULL AND premises_address = 1
),
addressed AS (
  SELECT e.prm, e.init_srv_dt, e.prm_status, e.prm_typ,
         l.address_line_1, l.city, l.state, l.postal_code
  FROM eligible e LEFT JOIN links l ON e.prm = l.link_prm
)"""

INVENTORY_CTE = ELIGIBLE_CTE + f""",
svc AS (
  SELECT {text_id('premises_id')} AS svc_prm, service_id, service_type, service_size_type,
         physical_connect_date, physical_disconnect_date
  FROM uservice
),
inv AS (
  SELECT a.*, s.service_id, s.service_type, s.service_size_type,
         s.physical_connect_date, s.physical_disconnect_date,
         CASE WHEN s.service_id IS NOT NULL AND s.physical_disconnect_date IS NULL
              THEN 'active' ELSE 'retired' END AS split
  FROM addressed a LEFT JOIN svc s ON a.prm = s.svc_prm
),
active AS (SELECT * FROM inv WHERE split = 'active'),
retired AS (SELECT * FROM inv WHERE split = 'retired')"""

HISTORY_CTE = f"""
hist AS (
  SELECT x.premid AS prm, min(b.scis_an) AS scis, min(b.billyr) AS min_billyr, max(b.billyr) AS max_billyr,
         least(min(nullif({repair_ymd6('b.dteinst', True)}, 0)), min(nullif({repair_ymd6('b.ssdat', True)}, 0))) AS min_srv_date,
         greatest(max(nullif({repair_ymd6('b.dteinst', True)}, 0)), max(nullif({repair_ymd6('b.ssdat', True)}, 0))) AS max_srv_date
  FROM bhall b JOIN scisban x ON b.scis_an = x.scis_an
  WHERE x.premid IS NOT NULL
  GROUP BY x.premid
)"""

SPANS_CTE = f"""
spans AS (
  SELECT prm, srvcid, utl, ssize, rclass, rate_sch, min(rym) AS min_rym, max(rym) AS max_rym, count(*) AS rcnt
  FROM ledger GROUP BY ALL
),
flat AS (SELECT * FROM spans WHERE rclass IS NOT NULL AND rclass NOT IN {METERED_LIST}),
met AS (SELECT * FROM spans WHERE rclass IN {METERED_LIST})"""

RETROFIT_CTE = f"""
flat_pick AS (
  SELECT prm, srvcid, rclass, min_rym, max_rym FROM (
    SELECT *, row_number() OVER (PARTITION BY prm, srvcid
      ORDER BY max_rym DESC, rclass ASC NULLS LAST, min_rym ASC NULLS LAST) AS rn
    FROM flat) WHERE rn = 1
),
met_pick AS (
  SELECT prm, srvcid, rclass, min_rym, max_rym FROM (
    SELECT *, row_number() OVER (PARTITION BY prm, srvcid
      ORDER BY min_rym ASC, rclass ASC NULLS LAST, max_rym ASC NULLS LAST) AS rn
    FROM met) WHERE rn = 1
),
unm AS (
  SELECT prm, srvcid, rclass, ssize, max(rym) AS max_rym FROM ledger WHERE utl = 'U' GROUP BY ALL
),
unm_top AS (
  SELECT * FROM (SELECT *, max(max_rym) OVER (PARTITION BY srvcid) AS top FROM unm) WHERE max_rym = top
),
unm_last AS (
  SELECT srvcid, min(rclass) AS rclass, min(ssize) AS ssize, CAST(min(max_rym) * 100 AS INTEGER) AS max_rym_day
  FROM unm_top GROUP BY srvcid HAVING count(*) = 1
),
ret_pick AS (
  SELECT * FROM (
    SELECT r.prm, r.service_id, r.service_type, r.physical_connect_date, r.physical_disconnect_date,
           u.rclass, u.ssize, u.max_rym_day,
           row_number() OVER (PARTITION BY r.prm ORDER BY r.physical_disconnect_date DESC NULLS LAST,
             r.physical_connect_date ASC NULLS LAST, r.service_id ASC NULLS LAST,
             r.service_type ASC NULLS LAST, u.rclass ASC NULLS LAST, u.ssize ASC NULLS LAST,
             u.max_rym_day ASC NULLS LAST) AS rn
    FROM retired r LEFT JOIN unm_last u ON r.service_id = u.srvcid
    WHERE r.prm_typ IN ('RES', '')
  ) WHERE rn = 1
)"""


def retro_cte(fills_only: bool) -> str:
    if fills_only:
        rf = "coalesce(f.rclass, r.service_type)"
        mn = f"coalesce(f.min_rym, {day_key('r.physical_connect_date')})"
        mx = f"coalesce(f.max_rym, {day_key('r.physical_disconnect_date')})"
    else:
        rf = "coalesce(r.service_type, f.rclass)"
        mn = f"coalesce({day_key('r.physical_connect_date')}, f.min_rym)"
        mx = f"coalesce({day_key('r.physical_disconnect_date')}, f.max_rym)"
    return f"""
retro AS (
  SELECT a.prm, a.init_srv_dt, a.prm_status, a.prm_typ, a.address_line_1, a.city, a.state, a.postal_code,
         a.service_id, a.service_type, a.service_size_type, a.physical_connect_date, a.physical_disconnect_date,
         h.scis, h.min_billyr, h.max_billyr, h.min_srv_date, h.max_srv_date,
         {rf} AS rclass_f, {mn} AS min_rym_f, {mx} AS max_rym_f,
         m.rclass AS rclass_m, m.min_rym AS min_rym_m, m.max_rym AS max_rym_m
  FROM active a
  LEFT JOIN hist h ON a.prm = h.prm
  LEFT JOIN flat_pick f ON a.prm = f.prm AND a.service_id = f.srvcid
  LEFT JOIN met_pick m ON a.prm = m.prm AND a.service_id = m.srvcid
  LEFT JOIN ret_pick r ON a.prm = r.prm
)"""


def chain_cte(fills_only: bool = False) -> str:
    """WITH clause through the retrofit history (``retro``)."""
    return "WITH " + ",".join([INVENTORY_CTE, HISTORY_CTE, SPANS_CTE, RETROFIT_CTE, retro_cte(fills_only)])


def classified_cte(documented: bool = False) -> str:
    """WITH clause through the classified residential rows (``classified``)."""
    dmin = (
        f"least({day_key('physical_connect_date')}, init_srv_dt, min_billyr * 10000, max_billyr * 10000, "
        "min_srv_date, max_srv_date)"
    )
    by_date = "CASE WHEN dmin >= 19900000 THEN 'no lead' WHEN dmin < 19900000 THEN 'unknown' END"
    date_status = f"CASE WHEN scis IS NULL THEN 'no lead' ELSE {by_date} END" if documented else by_date
    present = "rclass_f IS NOT NULL AND rclass_m IS NOT NULL AND min_rym_m IS NOT NULL"
    if documented:
        present += " AND min_rym_m > 199001"
    return chain_cte(documented) + f""",
res AS (SELECT *, {dmin} AS dmin FROM retro WHERE prm_typ IN ('RES', '')),
st AS (
  SELECT *, {date_status} AS date_history_status,
         CASE WHEN {present} THEN 'no lead' ELSE 'unknown' END AS retrofit_status
  FROM res
),
classified AS (
  SELECT prm, service_id, scis, CAST(dmin AS INTEGER) AS date_history_min, date_history_status,
         rclass_f, min_rym_f, max_rym_f, rclass_m, min_rym_m, max_rym_m, retrofit_status,
         CASE WHEN date_history_status = 'no lead' OR retrofit_status = 'no lead' THEN 'no lead'
              WHEN date_history_status = 'unknown' AND retrofit_status = 'unknown' THEN 'unknown'
              ELSE 'other' END AS lead_status
  FROM st
)"""
