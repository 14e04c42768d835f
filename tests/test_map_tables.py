"""Parcels, map positions and customer addresses from their own tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from waterledger.jobs import accounts, billing, inventory, ledger
from waterledger.jobs.chain import InventoryChain
from waterledger.plans.parcels import assessor_records, parcel_enrichment
from waterledger.sources.tables import Tables

COORDINATES = """
SELECT premiseid, min(CASE WHEN surveyed THEN mapcoordinatesnorth_cmtr END) AS north,
       min(CASE WHEN surveyed THEN mapcoordinateseast_cmtr END) AS east
FROM (SELECT *, mapcoordinatesnorth_cmtr != 0 OR mapcoordinateseast_cmtr != 0 AS surveyed FROM gisviewnew)
WHERE premiseid IS NOT NULL GROUP BY premiseid
"""


def test_coordinates_are_those_of_the_map(spark, small_dir):
    out = billing.premise_coordinates(spark, small_dir)
    assert out.count() == out.select("premiseid").distinct().count() > 0
    assert_same(out, duck(small_dir), COORDINATES)


def test_ledger_rows_of_both_systems_have_positions(spark, small_dir):
    rows = ledger.unified_ledger(spark, small_dir).groupBy("source").agg(F.count("lat").alias("n")).collect()
    assert {r.source for r in rows if r.n > 0} == {"legacy", "current"}
    expected = duck(small_dir).execute(f"""
        SELECT count(north) FROM (SELECT DISTINCT * FROM ledger WHERE rym < 202103 AND rym >= 100001 AND rym % 100 BETWEEN 1 AND 12) l
        JOIN ({COORDINATES}) c ON c.premiseid = l.prm * 10000""").fetchone()[0]
    assert {r.source: r.n for r in rows}["legacy"] == expected


def test_parcel_enrichment_one_row_per_building(spark, small_dir):
    out = inventory.parcel_enrichment(spark, small_dir)
    t = Tables(spark, small_dir)
    parcels, buildings = assessor_records(t.assessor)
    active = InventoryChain(spark, small_dir, job="test_parcels").active.drop("split")
    # every active row appears once per building of its parcels, once for a parcel without one
    per_parcel = buildings.groupBy("parcelid").count()
    located = active.join(t.service_locations, active["service_id"] == t.service_locations["srvcid"], "left").join(
        parcels.select("apn", "parcelid"), "apn", "left")
    expected = located.join(per_parcel, "parcelid", "left").select(F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert out.count() == expected > active.count()
    earliest = parcel_enrichment(active, t.service_locations, parcels, buildings, earliest_building=True)
    assert earliest.count() == located.count()
    known = duck(small_dir).execute("SELECT DISTINCT parcelid, yearblt FROM assessor WHERE rectype = 2 AND yearblt > 0").fetchall()
    shown = {tuple(r) for r in out.where("yearblt is not null").select("parcelid", "yearblt").collect()}
    assert shown and shown <= set(known)


def test_mailing_addresses_name_the_customer(spark, small_dir):
    out = accounts.mailing_addresses(spark, small_dir)
    assert out.where("wacm_cust is not null and mail_to is not null").count() > 0
    t = Tables(spark, small_dir)
    assert out.where("acc_rn is not null").select("acc_rn").distinct().count() == t.fciaddr.select("acc_rn").distinct().count()
