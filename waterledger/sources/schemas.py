"""Declared schemas of the raw source tables.

Sources are read with these schemas rather than inferred ones, so a file
with a drifted column type fails at the boundary instead of deep inside a
plan.  Names are lower case, as every plan expects.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
VOLUME = T.DecimalType(18, 3)
UNIT_RATE = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    # Legacy premise master.
    "uprm": _schema(
        ("prm", S), ("init_srv_dt", I), ("discont_dt", I),
        ("prm_status", S), ("prm_typ", S),
    ),
    # Premise-address links joined with their address.
    "uprmaddr": _schema(
        ("premises_id", S), ("address_id", L), ("end_date", D),
        ("mailing_address", I), ("premises_address", I),
        ("address_line_1", S), ("address_line_2", S), ("city", S),
        ("state", S), ("postal_code", S),
    ),
    # Service lines.
    "uservice": _schema(
        ("service_id", L), ("premises_id", S), ("service_type", S),
        ("service_size_type", S), ("physical_connect_date", D),
        ("physical_disconnect_date", D),
    ),
    # Archive account to legacy premise crosswalk.
    "scisban": _schema(("scis_an", S), ("premid", L)),
    # Archive bill records.
    "bhall": _schema(
        ("scis_an", S), ("billyr", I), ("dteinst", S), ("ssdat", S),
        ("meterseq", I), ("rate_cls", S),
    ),
    # Legacy billing ledger, one row per billed service, meter and month.
    "ledger": _schema(
        ("prm", L), ("srvcid", L), ("act", L), ("cus", L), ("mtr", S),
        ("utl", S), ("ssize", S), ("rclass", S), ("rate_sch", S),
        ("rym", I), ("bld", I), ("dys", I), ("units", I),
        ("tot_use", VOLUME), ("tot_rev", MONEY), ("t1_use", VOLUME),
        ("t2_use", VOLUME), ("t3_use", VOLUME),
    ),
    # Current-system accounts.
    "fwacmas": _schema(
        ("wacm_cust", L), ("wacm_ref_acct", L), ("wacm_master", L),
        ("wacm_premise_no", L), ("wacm_occupant_cis_no", L),
        ("wacm_mult_family", I), ("wacm_no_units", I),
        ("wacm_address_seq_no", I),
    ),
    # Current-system bill headers.
    "fcihistf": _schema(
        ("acc_rn", L), ("cihis_cust", L), ("cihis_cis", L), ("cihis_date", I),
        ("cihis_reference", S), ("cihis_seq", I), ("cihis_cycle", I),
        ("cihis_addr_seq", I), ("cihis_curr_amt", MONEY), ("cihis_code", I),
    ),
    # Current-system charge lines.
    "fcihistv": _schema(
        ("cihis_fixedid", L), ("cihis_service", I),
        ("cihis_metered_item_rate", I), ("cihis_rate1", I),
        ("cihis_class_num1", I), ("cihis_class_type1", S),
        ("cihis_type_code", I), ("cihis_amt", MONEY), ("cihis_use", VOLUME),
        ("cihis_from_date", I), ("cihis_to_date", I), ("cihis_wo_num", L),
        ("cihis_cust", L),
    ),
    # Meter reads.
    "ciconsumptionhist": _schema(
        ("consumptionhistid", L), ("accountnumber", L), ("device", S),
        ("billdate", D), ("fromdate", D), ("todate", D),
        ("readsequence", I), ("hasblocks", I), ("numberofdays", I),
        ("rate1", I), ("ratekind1", I), ("servicenumbersequence", I),
        ("transactioncode", I),
    ),
    # Price tiers of a meter read.
    "ciconsumptionhistblock": _schema(
        ("consumptionhistid", L), ("readsequence", I), ("blocknumber", I),
        ("blockusage", VOLUME), ("blockamount", MONEY), ("blockrate", UNIT_RATE),
    ),
    # Customer names and mailing addresses of the current system.
    "fciaddr": _schema(
        ("acc_rn", L), ("addr_comp", I), ("addr_cis_no", L), ("addr_seq_no", I),
        ("addr_first_name", S), ("addr_middle_name", S), ("addr_last_name", S),
        ("addr_mailing_name", S), ("addr_address_1", S), ("addr_city", S),
        ("addr_state", S), ("addr_zip_code", S),
    ),
    # Map position of current-system premises.
    "gisviewnew": _schema(
        ("premiseid", L), ("mapcoordinatesnorth_cmtr", T.DoubleType()),
        ("mapcoordinateseast_cmtr", T.DoubleType()),
    ),
    # Parcel of each service line.
    "service_locations": _schema(("srvcid", L), ("apn", L)),
    # The assessor's parcel (type 1) and building (type 2) records.
    "assessor": _schema(
        ("parcelid", L), ("rectype", I), ("apn", L), ("subdivision", S), ("yearblt", I),
    ),
    # Rate master with rate schedules.
    "ratemaster": _schema(
        ("ratekindid", I), ("rate", I), ("application", I),
        ("description", S), ("rsch", S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
