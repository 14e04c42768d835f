"""Linked groups, tables kept per batch, read sessions and the trend's refresh."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pytest

from tests.compare import assert_same, duck
from waterledger.jobs import reconciliation, services
from waterledger.operators.components import full_join, linked_groups
from waterledger.plans.trend_refresh import refresh_trend
from waterledger.sources.schemas import SCHEMAS
from waterledger.sources.tables import Tables
from waterledger.sources.workspace import Workspace
from waterledger.streaming.batch_blocks import covering
from waterledger.streaming.read_sessions import run_read_sessions


@pytest.mark.parametrize("things,ties,links", [(60, 60, 70), (200, 300, 210), (50, 3, 60), (1, 1, 3), (1, 1, 0)])
def test_groups_of_random_links(spark, things, ties, links):
    rng = random.Random(links)
    rows = [(rng.randrange(things), f"t{rng.randrange(ties)}") for _ in range(links)] + [(None, "t0"), (things, None)] * (links > 0)
    group = {thing: thing for thing, _ in rows if thing is not None}
    for _ in group:
        for tie in {tie for _, tie in rows if tie}:
            members = [thing for thing, other in rows if other == tie and thing is not None]
            for thing in members:
                group[thing] = min(group[other] for other in members)
    found = linked_groups(spark.createDataFrame(rows, "thing long, tie string"), "thing", "tie").collect()
    assert sorted(map(tuple, found)) == sorted(group.items())


def test_a_long_chain_is_one_group(spark):
    places = list(range(400))
    random.Random(1).shuffle(places)
    rows = [(places[k + side], k) for k in range(399) for side in (0, 1)]
    found = linked_groups(spark.createDataFrame(rows, "thing long, tie long"), "thing", "tie").collect()
    assert len(found) == 400 and {r.group for r in found} == {0}


def test_full_join_keeps_both_sides(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "w")], "q long, r string")
    split, plain = (sorted(map(tuple, df.collect()), key=str) for df in (full_join(left, right, "k", "q"), left.join(right, left.k == right.q, "full")))
    assert split == plain


def test_blocks_cover_all_batches_once():
    for count in (0, 1, 7, 8, 9, 64, 65, 1000):
        batches = [first + k for first, size in covering(count) for k in range(size)]
        assert sorted(batches) == list(range(count)) and len(covering(count)) <= 28


def test_late_reads_close_gaps_and_count_once(spark, scratch):
    """Reads made up for the test arrive in many small files, the stream stopping in between."""
    rng = random.Random(4)
    day = lambda k: datetime.date(2021, 1, 1) + datetime.timedelta(k)
    reads = [(k, f"m{rng.randrange(4)}", first := rng.randrange(300), first + rng.randrange(-1, 9)) for k in range(250)]
    schema = SCHEMAS["ciconsumptionhist"]

    def add(part, name):
        values = [{"consumptionhistid": k, "accountnumber": 1, "device": device, "fromdate": day(a), "todate": day(b), "transactioncode": 102} for k, device, a, b in part]
        spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema).coalesce(1).write.parquet(f"{scratch}/new{name}")
        return next(Path(f"{scratch}/new{name}").glob("*.parquet"))

    arrived = Path(scratch, "arrived")
    arrived.mkdir()
    run = lambda: run_read_sessions(spark, str(arrived), "*.parquet", schema, f"{scratch}/checkpoint", f"{scratch}/out", files_per_batch=1)
    for name in range(10):
        file = add(reads[25 * name : 25 * name + 25], name)
        (arrived / f"part{name}.parquet").write_bytes(file.read_bytes())
        if name in (3, 9):
            found = run()
    expected = []
    for device in {r[1] for r in reads}:
        covered = sorted({k for _, d, a, b in reads if d == device for k in range(a, b + 1)})
        starts = [k for k in covered if k - 1 not in covered]
        for start, after in zip(starts, [*starts[1:], 10**6]):
            inside = [r for r in reads if r[1] == device and r[2] <= r[3] and start <= r[2] < after]
            expected.append((device, day(start), day(max(r[3] for r in inside)), len(inside)))
    columns = ["device", "first_date", "last_date", "n_reads"]
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(expected)
    assert sorted(map(tuple, run().select(*columns).collect())) == sorted(expected)


def test_a_second_refresh_changes_nothing(spark, small_dir):
    work = Workspace.for_job(spark, "test_trend_refresh")
    ledger = Tables(spark, small_dir).ledger.where("rym between 201001 and 201012")
    version, changed = refresh_trend(work, ledger)
    assert (version, len(changed)) == (1, 12)
    assert refresh_trend(work, ledger.repartition(5)) == (1, [])
    corrected = ledger.where("not (rym = 201003 and srvcid % 2 = 0)")
    assert refresh_trend(work, corrected) == (2, [201003])
    sums = [frame.groupBy("rym").sum("use" if "use" in frame.columns else "tot_use") for frame in (work.read("trend_2"), corrected)]
    assert sorted(map(tuple, sums[0].collect())) == sorted(map(tuple, sums[1].collect()))


def test_jobs_resume(spark, small_dir):
    con = duck(small_dir)
    for job, sql in ((services.usage_trend_refresh, services.USAGE_TREND_REFRESH_SQL), (reconciliation.meter_read_sessions, reconciliation.METER_READ_SESSIONS_SQL)):
        for _ in range(2):
            assert_same(job(spark, small_dir, run_id=f"test-{id(con)}"), con, sql)
