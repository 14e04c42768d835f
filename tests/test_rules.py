"""Classification and retrofit rules on small rows built by the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from waterledger.config import AS_DOCUMENTED, AS_WRITTEN
from waterledger.plans import classification, retrofit, service_periods
from waterledger.plans.ledger_load import loaded_rows
from waterledger.plans.usage import annual_usage, class_usage_trend

D = datetime.date

ACTIVE_SCHEMA = (
    "prm bigint, init_srv_dt int, prm_typ string, service_id bigint, service_size_type string, "
    "physical_connect_date date, physical_disconnect_date date"
)


def test_early_screen_written_and_documented(spark):
    active = spark.createDataFrame([
        (1, 19800101, "RES", 10, "200", D(1980, 1, 1), None),
        (2, 19800101, "RES", 20, "75", D(1995, 1, 1), None),
        (3, 19891231, "RES", 30, "2X", None, None),
        (4, 19900101, "RES", 40, None, None, None),
        (5, 19900000, "RES", 50, "300T", None, None),
        (6, None, "RES", 60, "200F", None, None),
    ], ACTIVE_SCHEMA)
    written = {r["prm"]: r for r in classification.early_lead_screen(active).collect()}
    documented = {r["prm"]: r for r in classification.early_lead_screen(active, as_written=False).collect()}
    assert [written[p]["bltaftr_1990"] for p in range(1, 7)] == [0, 0, 0, 1, None, None]
    assert [written[p]["bigger_than_2in"] for p in range(1, 7)] == [1, 0, 0, 0, 1, 1]
    assert [written[p]["connect_aftr_1990"] for p in range(1, 7)] == [0, 1, 0, 0, 0, 0]
    assert (written[1]["label"], documented[1]["label"]) == ("lead", "non-lead")
    assert (written[2]["label"], documented[2]["label"]) == ("lead", "non-lead")
    assert written[5]["label"] is None
    totals = {r["flag"]: tuple(r)[1:] for r in classification.early_flag_totals(
        classification.early_lead_screen(active)).collect()}
    assert totals["bltaftr_1990"] == (None, None, None)
    assert totals["bigger_than_2in"] == (3, 3, 6)


RESIDENTIAL_SCHEMA = (
    "prm bigint, service_id bigint, scis string, init_srv_dt int, physical_connect_date date, "
    "min_billyr int, max_billyr int, min_srv_date int, max_srv_date int, "
    "rclass_f string, min_rym_f int, max_rym_f int, rclass_m string, min_rym_m int, max_rym_m int"
)


def test_final_classifier_rules(spark):
    rows = spark.createDataFrame([
        # bill year 1990 and later dates: padded year 19900000 passes the cutoff
        (1, 1, "S1", 19950101, D(1996, 1, 1), 1990, 1999, 19950101, 19990101, None, None, None, None, None, None),
        # an archive date of 0 wins the minimum
        (2, 2, "S2", 19950101, D(1995, 1, 1), None, None, 0, 19950101, None, None, None, None, None, None),
        # unknown to the archive, old premise: written unknown, documented no lead
        (3, 3, None, 19800101, None, None, None, None, None, None, None, None, None, None, None),
        # both classes set but metered before 1990
        (4, 4, "S4", 19800101, None, None, None, None, None, "RFLT", 198001, 198904, "RMWS", 198905, 200001),
        # no evidence at all: null date status
        (5, 5, "S5", None, None, None, None, None, None, None, None, None, None, None, None),
    ], RESIDENTIAL_SCHEMA)
    written = {r["prm"]: r for r in classification.classify(rows, AS_WRITTEN).collect()}
    documented = {r["prm"]: r for r in classification.classify(rows, AS_DOCUMENTED).collect()}
    assert (written[1]["date_history_min"], written[1]["date_history_status"]) == (19900000, "no lead")
    assert (written[2]["date_history_min"], written[2]["date_history_status"]) == (0, "unknown")
    assert (written[3]["date_history_status"], documented[3]["date_history_status"]) == ("unknown", "no lead")
    assert (written[4]["retrofit_status"], documented[4]["retrofit_status"]) == ("no lead", "unknown")
    assert written[5]["date_history_status"] is None
    assert (written[5]["retrofit_status"], written[5]["lead_status"]) == ("unknown", "other")
    assert written[4]["lead_status"] == "no lead"
    assert written[2]["lead_status"] == "unknown"


def test_residential_split_excludes_null_type(spark):
    hist = spark.createDataFrame(
        [(1, 1, "RES"), (2, 2, ""), (3, 3, "COM"), (4, 4, None), (5, 5, "res")], "prm bigint, service_id bigint, prm_typ string"
    )
    got = {r["prm"]: r["grp"] for r in classification.residential_split(hist).collect()}
    assert got == {1: "residential", 2: "residential", 3: "other", 5: "other"}


LEDGER_SCHEMA = "prm bigint, srvcid bigint, utl string, ssize string, rclass string, rate_sch string, rym int, mtr string, tot_use decimal(18,3)"


def test_span_picks_and_unmetered_ties(spark):
    ledger = spark.createDataFrame([
        (1, 10, "U", "075", "RFLT", "R1", 200301, None, None),
        (1, 10, "U", "075", "RFLT", "R1", 200312, None, None),
        (1, 10, "U", "075", "RFL2", "R1", 200806, None, None),
        (1, 10, "W", "075", "RMWS", "R1", 200901, "M1", None),
        (1, 10, "W", "075", "COM", "R1", 200901, "M2", None),
        (2, 20, "U", "075", "RFLT", "R1", 201012, None, None),
        (2, 20, "U", "100", "RFL2", "R1", 201012, None, None),
        (2, 20, "U", "100", None, "R1", 201101, None, None),
    ], LEDGER_SCHEMA)
    spans = retrofit.ledger_spans(ledger)
    flat = {r["srvcid_f"]: (r["rclass_f"], r["max_rym_f"]) for r in retrofit.flat_rate_pick(retrofit.flat_rate_spans(spans)).collect()}
    assert flat[10] == ("RFL2", 200806)
    metered = {r["srvcid_m"]: r["rclass_m"] for r in retrofit.metered_pick(retrofit.metered_spans(spans)).collect()}
    assert metered[10] == "COM"
    last = {r["srvcid"]: (r["rclass"], r["max_rym_day"]) for r in retrofit.last_unmetered_class(spans).collect()}
    assert last == {10: ("RFL2", 20080600), 20: (None, 20110100)}


def test_latest_retired_and_overlay(spark):
    retired = spark.createDataFrame([
        (7, 19700101, "RES", 71, "75", D(1980, 5, 1), D(2005, 1, 1)),
        (7, 19700101, "RES", 72, "75", D(1981, 1, 1), D(2010, 1, 1)),
        (8, 19700101, "COM", 81, "75", D(1981, 1, 1), D(2010, 1, 1)),
    ], ACTIVE_SCHEMA).withColumn("service_type", F.lit("W"))
    empty_class = spark.createDataFrame([], "srvcid bigint, rclass string, ssize string, max_rym_day int")
    picked = {r["prm"]: r["service_id"] for r in retrofit.latest_retired_service(retired, empty_class).collect()}
    assert picked == {7: 72}


def test_annual_usage_years_and_nulls(spark):
    cohort = spark.createDataFrame([(10000, 1), (20000, 2)], "enquesta_p bigint, prm int").selectExpr(
        "enquesta_p", "cast(prm as decimal(20,4)) as prm", "'A' as study_group")
    ledger = spark.createDataFrame([
        (1, 10, "W", "075", "RMWS", "R1", 201512, "M", 5),
        (1, 10, "W", "075", "RMWS", "R1", 201601, "M", 7),
        (1, 10, "W", "075", "RMWS", "R1", 202101, "M", 9),
        (2, 20, "W", "075", "RMWS", "R1", 201605, "N", None),
    ], LEDGER_SCHEMA.replace("tot_use decimal(18,3)", "tot_use int")).withColumn("tot_use", F.col("tot_use").cast("decimal(18,3)"))
    got = {r["prm"]: r for r in annual_usage(cohort, ledger).collect()}
    assert (float(got[1]["use_2016"]), float(got[1]["use_2017"])) == (7.0, 0.0)
    assert got[2]["use_2016"] is None and float(got[2]["use_2018"]) == 0.0


def test_billing_join_by_premise_or_service(spark):
    from waterledger.plans.billing import billing_transactions

    summary = spark.createDataFrame(
        [(1, 7, 20210315, 1, 20, "F", None, None), (2, 7, 20210315, 2, 20, "F", None, None)],
        "acc_rn bigint, prm bigint, cihis_date int, service_seq int, rate int, utl_typ string, "
        "t0_amt_24 decimal(28,2), t_use decimal(28,3)",
    )
    reads = spark.createDataFrame(
        [(10, 7, 20210315, 1, None, None), (11, 7, 20210315, 2, None, None)],
        "consumptionhistid bigint, premiseid bigint, billdate int, servicenumbersequence int, "
        "tot_use decimal(28,3), tot_amt decimal(28,2)",
    )
    assert billing_transactions(summary, reads).count() == 4
    by_service = billing_transactions(summary, reads, match="service").collect()
    assert sorted((r["service_seq"], r["servicenumbersequence"]) for r in by_service) == [(1, 1), (2, 2)]


def test_subdivision_water_use_with_repeats_and_nulls(spark):
    ledger = spark.createDataFrame([
        (1, 10, None, 5, 202001, Decimal(2)), (1, 10, None, 5, 202001, Decimal(2)),  # loaded twice
        (1, 10, 5, None, 202001, Decimal(2)), (2, 10, None, 6, 202002, Decimal(3)), (2, 11, None, 5, 202002, None),
        (None, 12, None, 5, 202003, Decimal(4)), (3, None, None, 5, 202003, Decimal(5)), (3, 11, None, 5, 202013, Decimal(9)),
        (3, 11, None, 5, 201901, None),
    ], "prm bigint, srvcid bigint, dys int, units int, rym int, tot_use decimal(18,3)")
    locations = spark.createDataFrame(
        [(10, "a"), (10, "a"), (10, "b"), (10, "c"), (11, "b"), (12, None), (None, "a")], "srvcid bigint, apn string")
    parcels = spark.createDataFrame([("a", "NORTH"), ("b", "SOUTH"), ("c", "NORTH"), (None, "NORTH")], "apn string, subdivision string")
    expected = {("NORTH", 2020, 2, 1, Decimal(7)), ("SOUTH", 2020, 2, 2, Decimal(7)), ("SOUTH", 2019, 1, 1, None), (None, 2020, 1, 1, Decimal(9))}
    for rows in (loaded_rows(ledger), loaded_rows(ledger, columns=["srvcid", "prm", "rym", "tot_use"])):
        found = service_periods.subdivision_water_use(rows, locations, parcels).collect()
        assert len(found) == 4 and set(map(tuple, found)) == expected


def test_class_usage_trend_with_repeats_and_nulls(spark):
    ledger = spark.createDataFrame([
        (10, None, 5, 202001, "W", "A", Decimal(2), Decimal(1)), (10, None, 5, 202001, "W", "A", Decimal(2), Decimal(1)),  # loaded twice
        (10, 5, None, 202001, "W", "A", Decimal(2), Decimal(1)), (11, None, 5, 202012, "W", "A", None, Decimal(3)),
        (None, None, 5, 202002, None, None, None, None), (12, None, 5, 202002, None, None, None, Decimal(4)),
        (None, None, 5, 202102, "W", None, None, None), (13, None, 5, 202113, "W", "A", Decimal(2), Decimal(1)),
    ], "srvcid bigint, dys int, units int, rym int, utl string, rclass string, tot_use decimal(18,3), tot_rev decimal(18,2)")
    found = class_usage_trend(ledger).collect()
    assert len(found) == 3 and set(map(tuple, found)) == {
        (2020, "W", "A", 3, 2, Decimal(4), Decimal(5)), (2020, None, None, 2, 1, None, Decimal(4)), (2021, "W", None, 1, 0, None, None)}
