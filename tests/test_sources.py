"""Sources and sinks: exact round trips, reruns and restarts."""

from __future__ import annotations

import datetime
import os
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from waterledger.plans.ledger_load import load_ledger_months
from waterledger.sources.catalog import replace_table, upper_case_columns
from waterledger.sources.dbf import read_header, register_dbf
from waterledger.sources.files import bundle_export, bundle_read, csv_read, csv_write
from waterledger.sources.schemas import SCHEMAS
from waterledger.sources.tables import read_table
from waterledger.sources.workspace import Workspace
from waterledger.streaming.ledger_usage import add_batch, monthly_usage, run_monthly_usage_stream


def test_csv_round_trip(spark, scratch):
    schema = "enquesta_p bigint, prm decimal(20,4), study_group string"
    rows = [(10000, Decimal("1.0000"), "A"), (20001, Decimal("2.0001"), None), (30000, Decimal("3.0000"), ""),
            (40000, None, 'say "hi", twice'), (50000, Decimal("5.0000"), "line\nbreak")]
    df = spark.createDataFrame(rows, schema)
    csv_write(df, f"{scratch}/c")
    back = csv_read(spark, f"{scratch}/c", df.schema)
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])
    header = next(open(os.path.join(f"{scratch}/c", f)) for f in sorted(os.listdir(f"{scratch}/c")) if f.endswith(".csv"))
    assert header.readline().strip() == "enquesta_p,prm,study_group"


def test_bundle_by_name_and_position(spark, scratch):
    a = spark.range(3).withColumnRenamed("id", "a")
    b = spark.range(5).withColumnRenamed("id", "b")
    manifest = bundle_export(spark, [("first", a), ("second", b)], f"{scratch}/bundle")
    assert [tuple(r) for r in manifest.orderBy("position").collect()] == [(1, "first", 3), (2, "second", 5)]
    assert sorted(r[0] for r in bundle_read(spark, f"{scratch}/bundle", 2).collect()) == list(range(5))
    assert bundle_read(spark, f"{scratch}/bundle", "first").count() == 3
    with pytest.raises(KeyError):
        bundle_read(spark, f"{scratch}/bundle", 3)


def _write_dbf(path: str, rows: list[tuple], deleted: set[int]) -> None:
    """A dBase III file with fields NAME C(8), YEAR N(4), AMT N(8,2), DAY D."""
    fields = [("NAME", "C", 8, 0), ("YEAR", "N", 4, 0), ("AMT", "N", 8, 2), ("DAY", "D", 8, 0)]
    header_length = 32 + 32 * len(fields) + 1
    record_length = 1 + sum(f[2] for f in fields)
    out = bytearray(struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), header_length, record_length))
    for name, kind, width, dec in fields:
        out += name.encode().ljust(11, b"\0") + kind.encode() + b"\0" * 4 + bytes([width, dec]) + b"\0" * 14
    out += b"\r"
    for i, (name, year, amt, day) in enumerate(rows):
        out += b"*" if i in deleted else b" "
        out += (name or "").encode().ljust(8)
        out += ("" if year is None else str(year)).encode().rjust(4)
        out += ("" if amt is None else f"{amt:.2f}").encode().rjust(8)
        out += ("" if day is None else day.strftime("%Y%m%d")).encode().ljust(8)
    out += b"\x1a"
    with open(path, "wb") as f:
        f.write(bytes(out))


def test_dbf_reads_in_record_ranges(spark, scratch):
    rows = [(f"N{i}", 1980 + i % 30, i * 1.25, datetime.date(2000, 1, 1 + i % 28)) for i in range(50)]
    rows[3] = (None, None, None, None)
    _write_dbf(f"{scratch}/a.dbf", rows[:30], deleted={5})
    _write_dbf(f"{scratch}/b.dbf", rows[30:], deleted=set())
    assert read_header(f"{scratch}/a.dbf").n_records == 30
    register_dbf(spark)
    df = (spark.read.format("dbf").schema("name string, year int, amt decimal(8,2), day date")
          .option("recordsPerPartition", 7).load(f"{scratch}/*.dbf"))
    assert df.rdd.getNumPartitions() == 5 + 3
    got = sorted((tuple(r) for r in df.collect()), key=str)
    expected = [(n, y, None if a is None else Decimal(f"{a:.2f}"), d) for i, (n, y, a, d) in enumerate(rows) if i != 5]
    assert got == sorted(expected, key=str)
    inferred = spark.read.format("dbf").load(f"{scratch}/a.dbf")
    assert inferred.columns == ["name", "year", "amt", "day"]


def test_replace_table_upper_cases_and_reruns(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "enquesta_p bigint, study_group string")
    first = replace_table(spark, df, "cohort_for_test", f"{scratch}/t")
    again = replace_table(spark, df, "cohort_for_test", f"{scratch}/t")
    assert first.columns == ["ENQUESTA_P", "STUDY_GROUP"]
    assert [tuple(r) for r in again.collect()] == [(1, "a")]
    with pytest.raises(ValueError):
        upper_case_columns(spark.createDataFrame([(1, 2)], "a int, `A` int"))


def test_snapshot_is_reused_by_a_resumed_run(spark):
    ws = Workspace.for_job(spark, "test_snapshot")
    calls = []

    def build():
        calls.append(1)
        return spark.range(4)

    ws.snapshot("stage", build)
    resumed = Workspace.for_job(spark, "test_snapshot", run_id=ws.root.rsplit("/", 1)[1])
    assert resumed.snapshot("stage", build).count() == 4
    assert len(calls) == 1


def test_month_load_is_idempotent_and_replaces_whole_months(spark, small_dir, scratch):
    ledger = read_table(spark, small_dir, "ledger")
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    early = ledger.where(F.col("rym") < 200001)
    load_ledger_months([early, ledger], table, quarantine)
    first = spark.read.schema(SCHEMAS["ledger"]).parquet(table)
    snapshot = sorted(first.collect(), key=str)
    load_ledger_months([ledger], table, quarantine)
    again = spark.read.schema(SCHEMAS["ledger"]).parquet(table)
    assert sorted(again.collect(), key=str) == snapshot
    assert again.count() == ledger.where(
        (F.col("rym") % 100).between(1, 12) & F.col("rym").between(100001, 202103)).distinct().count()
    reasons = {r["reason"] for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert reasons <= {"bad_month", "after_cutover"} and reasons


def test_stream_counts_repeats_once_across_restarts(spark, small_dir, scratch):
    ledger = read_table(spark, small_dir, "ledger")
    source = f"{scratch}/extracts"
    parts = ledger.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(f"{scratch}/p0")
    parts[1].write.parquet(f"{scratch}/p1")
    os.makedirs(source)

    def arrive(folder: str, tag: str) -> None:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(source, f"{tag}-{name}"))

    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    arrive(f"{scratch}/p1", "late")
    run_monthly_usage_stream(spark, source, "*.parquet", SCHEMAS["ledger"], ckpt, out, files_per_batch=1)
    arrive(f"{scratch}/p0", "early")
    arrive(f"{scratch}/p1", "again")
    result = run_monthly_usage_stream(spark, source, "*.parquet", SCHEMAS["ledger"], ckpt, out, files_per_batch=2)
    expected = ledger.distinct().groupBy("rym", "utl").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("tot_use").alias("use"))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_inventory_chain_resumes_from_snapshots(spark, small_dir):
    from waterledger.jobs import classification
    from waterledger.jobs.chain import InventoryChain

    first = classification.lead_inventory(spark, small_dir, run_id="resume-test")
    chain = InventoryChain(spark, small_dir, job="lead_inventory", run_id="resume-test")
    for stage in ("base_inventory", "date_history", "ledger_spans", "retrofit_history", "lead_inventory"):
        assert chain.workspace.has(stage)
    again = classification.lead_inventory(spark, small_dir, run_id="resume-test")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    counts = chain.workspace.read("lead_inventory_status_counts")
    assert counts.agg({"n": "sum"}).first()[0] == first.count()


def test_rows_of_repeated_and_replayed_batches_count_once(spark, scratch):
    schema = "rym int, utl string, tot_use decimal(12,3)"
    hot = [(201801, "W", Decimal("1.500"))] * 3000
    odd = [(None, "W", None), (201801, None, Decimal("1.500")), (None, "W", None), (201802, "S", Decimal("0"))]
    late = [(201712, "W", Decimal("2.000")), (201801, "W", Decimal("4.000"))]
    batches = [(0, hot + odd), (1, late + hot[:5]), (1, late + hot[:5]), (2, odd), (3, []), (4, odd[:1]), (5, late), (6, []),
               (7, hot), (7, hot), (8, odd + late)]  # the first eight are merged, twice
    for batch_id, rows in batches:  # batch 1 comes again, as after a restart
        add_batch(spark.createDataFrame(rows, schema), batch_id, scratch)
    assert sorted(map(tuple, monthly_usage(spark, scratch, 9).collect()), key=str) == sorted([
        (201801, "W", 2, Decimal("5.500")), (201801, None, 1, Decimal("1.500")), (None, "W", 1, None),
        (201802, "S", 1, Decimal("0.000")), (201712, "W", 1, Decimal("2.000"))], key=str)


def test_file_listing_matches_shell_globs(scratch):
    from waterledger.sources.dbf import list_files

    for name in ["a.dbf", "b.dbf", ".hidden.dbf", "c.txt", "sub/d.dbf", "sub/deeper/e.dbf"]:
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        open(f"{scratch}/{name}", "wb").close()
    assert list_files(f"{scratch}/*.dbf") == [f"{scratch}/a.dbf", f"{scratch}/b.dbf"]
    assert list_files(f"{scratch}/.*.dbf") == [f"{scratch}/.hidden.dbf"]
    assert list_files(f"{scratch}/*/*.dbf") == [f"{scratch}/sub/d.dbf"]
    assert list_files(f"file://{scratch}/?.dbf") == [f"file://{scratch}/a.dbf", f"file://{scratch}/b.dbf"]
    assert list_files(f"file:{scratch}/sub/d.dbf") == [f"file:{scratch}/sub/d.dbf"]
    assert list_files(f"{scratch}/missing/*.dbf") == []


def test_month_partitioned_ledger_reads_like_a_flat_one(spark, small_dir, scratch):
    flat = read_table(spark, small_dir, "ledger")
    flat.write.partitionBy("rym").parquet(f"{scratch}/ledger.parquet")
    folders = read_table(spark, scratch, "ledger")
    assert folders.schema == flat.schema
    assert sorted(map(tuple, folders.collect()), key=str) == sorted(map(tuple, flat.collect()), key=str)
    plan = folders.where(F.col("rym") >= 201601)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(rym" in plan


def test_command_line_runs_a_job_and_keeps_existing_output(spark, small_dir, scratch):
    from waterledger.__main__ import find_job, main
    from waterledger.jobs import profiles

    out = f"{scratch}/gaps"
    main(["profiles.billing_gaps", small_dir, out])
    expected = profiles.billing_gaps(spark, small_dir)
    written = spark.read.parquet(out)
    assert written.columns == expected.columns
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(Exception, match="already exists"):
        main(["profiles.billing_gaps", small_dir, out])
    main(["profiles.billing_gaps", small_dir, out, "--mode", "overwrite"])
    for bad in ("billing_gaps", "profiles._private", "profiles.no_such_job"):
        with pytest.raises(ValueError):
            find_job(bad)


def _failing(spark):
    return spark.range(3).select(F.raise_error(F.lit("made up to fail")).cast("long").alias("id"))


def test_failed_replacement_keeps_the_old_table(spark, scratch):
    replace_table(spark, spark.range(2), "kept_table", f"{scratch}/kept")
    with pytest.raises(Exception, match="made up to fail"):
        replace_table(spark, _failing(spark), "kept_table", f"{scratch}/kept")
    assert spark.table("kept_table").count() == 2
    assert replace_table(spark, spark.range(5), "kept_table", f"{scratch}/kept").columns == ["ID"]
    assert spark.table("kept_table").count() == 5


def test_failed_export_leaves_no_readable_bundle(spark, scratch):
    bundle_export(spark, [("a", spark.range(3))], scratch)
    with pytest.raises(Exception, match="made up to fail"):
        bundle_export(spark, [("a", spark.range(9)), ("b", _failing(spark))], scratch)
    with pytest.raises(KeyError):
        bundle_read(spark, scratch, "a")


def test_csv_keeps_outer_spaces(spark, scratch):
    rows = spark.createDataFrame([("RFLT ",), (" 100",), ("  ",), ("",), (None,)], "t string")
    csv_write(rows, f"{scratch}/csv")
    assert sorted(map(tuple, csv_read(spark, f"{scratch}/csv", rows.schema).collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_empty_table_in_partition_folders(spark, scratch):
    empty = spark.range(0).selectExpr("id", "cast(id as string) part")
    assert Workspace(spark, scratch).write(empty, "t", partition_by=["part"]).columns == ["id", "part"]
