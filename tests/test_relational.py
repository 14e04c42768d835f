"""Relational helpers on small rows built by the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from waterledger.functions.dates import iso_to_day_key, month_key_to_date
from waterledger.functions.text import decode_or_keep, format_count
from waterledger.operators import relational as R


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "a", None), (2, "b", 5), (2, "b", 5), (None, "c", 7), (None, "d", 1)], "k int, s string, v int"
    )


def test_column_helpers(spark, people):
    assert R.select_range(people, "s", "v").columns == ["s", "v"]
    with pytest.raises(ValueError):
        R.select_range(people, "v", "k")
    assert R.normalize_names(people, "upper").columns == ["K", "S", "V"]
    with pytest.raises(ValueError):
        R.normalize_names(spark.createDataFrame([(1, 2)], "a int, `A` int"), "lower")
    assert R.literal_column(people, "flag", 1, before="s").columns == ["k", "flag", "s", "v"]
    cast = R.cast_across(people, ["k", "v"], lambda c: c.cast("string"))
    assert dict(cast.dtypes)["k"] == "string" and dict(cast.dtypes)["v"] == "string"


def test_three_way_split_conserves_rows(people):
    yes, no, unknown = R.split_by(people, F.col("v") > 3)
    assert (yes.count(), no.count(), unknown.count()) == (3, 1, 1)


def test_joins(spark, people):
    other = spark.createDataFrame([(2, "x"), (None, "y")], "k int, s string")
    suffixed = R.suffix_join(people, other, ["k"])
    assert suffixed.columns == ["k", "s_x", "v", "s_y"]
    null_safe = R.null_matching_join(people, other, ["k"], ["k"])
    assert null_safe.where(people["k"].isNull() & other["s"].isNotNull()).count() == 2
    over = spark.createDataFrame([(2, 99, None)], "key int, nv int, ns string")
    written = {tuple(r) for r in R.overlay_join(people, over, "k", "key", {"v": "nv", "s": "ns"}).collect()}
    assert (2, "b", 99) in written and (1, "a", None) in written
    filled = {tuple(r) for r in R.overlay_join(people, over, "k", "key", {"v": "nv"}, prefer="left").collect()}
    assert (2, "b", 5) in filled
    full = R.full_join_keys(people.select("k").distinct(), other.select("k", "s"), ["k"])
    assert full.columns == ["k", "s"]


def test_duplicates_and_counts(people):
    dup = sorted(((r["k"], r["s"]) for r in R.duplicate_rows(people, ["k"]).collect()), key=str)
    assert dup == sorted([(2, "b"), (2, "b"), (None, "c"), (None, "d")], key=str)
    counts = {(r["k"], r["s"]): r["n"] for r in R.partition_count(people, ["k"]).collect()}
    assert counts[(1, "a")] == 1 and counts[(None, "c")] == 2


def test_sort_by_position(people):
    rows = R.sort_by_position(people, [3, "s"], descending=[True]).collect()
    assert [r["v"] for r in rows] == [None, 7, 5, 5, 1]


def test_more_expressions(spark):
    df = spark.createDataFrame([("1990-01-02", 199001, 32, 12345), ("19900102", 199013, 7, 5)],
                               "t string, m int, st int, n bigint")
    rows = df.select(iso_to_day_key("t"), month_key_to_date("m"), decode_or_keep("st", {32: "NV"}), format_count("n")).collect()
    assert tuple(rows[0]) == (19900102, datetime.date(1990, 1, 1), "NV", "12,345")
    assert tuple(rows[1]) == (None, None, "7", "5")
