"""Nearest places, addresses and replaced lines against plain searches."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from waterledger.jobs.reconciliation import owner_occupied_premises
from waterledger.plans import occupancy
from waterledger.plans.follow_up import nearest
from waterledger.plans.occupancy import plain_address
from waterledger.sources.schemas import SCHEMAS
from waterledger.sources.tables import Tables


def made_up_places(rng, count, spread):
    """Places in clusters of very different density, some on one spot."""
    centres = [(rng.uniform(0, spread), rng.uniform(0, spread), rng.choice([0, 0.1, 10, spread])) for _ in range(4)]
    return [(x + rng.uniform(0, r), y + rng.uniform(0, r)) for x, y, r in (rng.choice(centres) for _ in range(count))]


@pytest.mark.parametrize("known,wanted,spread", [(300, 120, 1000.0), (300, 100, 1e-3), (7, 30, 50.0), (3, 20, 50.0), (0, 5, 9.0), (40, 0, 9.0), (30, 9, 0.0)])
def test_nearest_places(spark, known, wanted, spread):
    rng = random.Random(known)
    near = [(k, *place) for k, place in enumerate(made_up_places(rng, known, spread))]
    open_ = list(dict.fromkeys(made_up_places(rng, wanted, spread)))
    got = {(r.east, r.north, r.rank): (r.near, r.distance) for r in nearest(
        spark.createDataFrame(open_, "east double, north double"), spark.createDataFrame(near, "near long, east double, north double")).collect()}
    expected = {}
    for east, north in open_:
        distance = sorted((math.sqrt((east - e) * (east - e) + (north - n) * (north - n)), k) for k, e, n in near)
        expected |= {(east, north, rank + 1): (k, d) for rank, (d, k) in enumerate(distance[:5])}
    assert got == expected


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_owner_occupied_premises(spark, data_dir, extract):
    folder = f"{data_dir}/{extract}"
    t = Tables(spark, folder)
    text = lambda name: plain_address(name).alias("text")
    mail = {(r.addr_cis_no, r.addr_seq_no): r.text for r in t.fciaddr.select("addr_cis_no", "addr_seq_no", "acc_rn", text("addr_address_1")).orderBy("acc_rn").collect()}
    places = {}
    for r in t.uprmaddr.where("end_date is null and premises_address = 1").select(F.trim("premises_id").cast("long").alias("prm"), text("address_line_1")).collect():
        if r.text and r.prm is not None:
            places.setdefault(r.prm * 10000, set()).add(r.text)
    rows = owner_occupied_premises(spark, folder).collect()
    accounts = t.fwacmas.collect()
    expected = []
    for a in accounts:
        own, homes = mail.get((a.wacm_occupant_cis_no, a.wacm_address_seq_no)), places.get(a.wacm_premise_no)
        if not own or not homes:
            expected.append((a.wacm_cust, a.wacm_premise_no, None, "unknown"))
            continue
        found = [(edit_distance(own, home), home) for home in homes]
        alike = any(own.split()[0] == home.split()[0] and 10 * d <= max(len(own), len(home)) for d, home in found)
        expected.append((a.wacm_cust, a.wacm_premise_no, min(found)[0], "resident" if alike else "elsewhere"))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert {r.status for r in rows} >= {"elsewhere", "unknown"}


def test_residents_despite_spelling(spark):
    """Customers and addresses made up for the test."""
    frame = lambda name, rows: spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])
    home, cases = "1200 Long Meadow Road", {
        "1200 LONG-MEADOW  ROAD.": (0, "resident"), "1200 Long Medow Raod": (3, "elsewhere"), "1200 Long Meadow Rod": (1, "resident"),
        "1201 Long Meadow Road": (1, "elsewhere"), "PO Box 7": (17, "elsewhere"), " - ": (None, "unknown"), None: (None, "unknown")}
    accounts = frame("fwacmas", [{"wacm_cust": k, "wacm_premise_no": 50000, "wacm_occupant_cis_no": k, "wacm_address_seq_no": 1} for k in range(len(cases))])
    mail = frame("fciaddr", [{"acc_rn": k, "addr_cis_no": k, "addr_seq_no": 1, "addr_address_1": text} for k, text in enumerate(cases)])
    places = frame("uprmaddr", [{"premises_id": "005", "address_id": k, "premises_address": 1, "address_line_1": text} for k, text in enumerate((home, home, ""))])
    found = {r.wacm_cust: (r.distance, r.status) for r in occupancy.owner_occupied_premises(accounts, mail, places).collect()}
    assert found == dict(enumerate(cases.values()))


def test_plain_address(spark):
    texts = ["12-B  Main St.", " ", None, "é 5 日本", "..."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(plain_address("t")).collect()
    assert [r[0] for r in rows] == ["12 B MAIN ST", None, None, "É 5 日本", None]
