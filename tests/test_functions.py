"""Scalar rules on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from waterledger.functions.dates import (
    date_to_day_key, day_key_to_date, long_date, mdy_to_date, month_is_valid, repair_archive_date,
)
from waterledger.functions.logic import if_else, least_strict, sum_nulls_as_zero
from waterledger.functions.numbers import (
    current_to_legacy_premise, exact_long, size_code_hundredths, text_to_long,
)
from waterledger.functions.text import first_chars, squeeze_space, upper_trimmed
from waterledger.plans.billing import rate_kind, utility_type


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_text_to_long(spark):
    got = one_column(spark, [" 0012 ", "12.7", "200D", "", None, "\t42\n", "-5", "99999999999999999999"],
                     "string", text_to_long)
    assert got == [12, None, None, None, None, 42, -5, None]


def test_text_to_long_unsigned(spark):
    got = one_column(spark, ["+5", "-5", "007"], "string", lambda c: text_to_long(c, signed=False))
    assert got == [None, None, 7]


def test_size_code(spark):
    got = one_column(spark, ["75", "200", "200F", "300T", "2X", None, " 100", "", "TF"], "string",
                     size_code_hundredths)
    assert got == [75, 200, 200, 300, None, None, 100, None, None]


def test_premise_rescale(spark):
    got = one_column(spark, [1230000, 1230001, None], "bigint", current_to_legacy_premise)
    assert got == [Decimal("123.0000"), Decimal("123.0001"), None]
    longs = one_column(spark, [1230000, 1230001], "bigint", lambda c: exact_long(current_to_legacy_premise(c)))
    assert longs == [123, None]


def test_archive_century_rule(spark):
    got = one_column(spark, ["850101", "000315", "010315", "000000", None, "85011", "8501A1", "851399"],
                     "string", repair_archive_date)
    assert got == [19850101, 20000315, 19010315, 0, None, None, None, 19851399]


def test_archive_calendar_check(spark):
    got = one_column(spark, ["851399", "850230", "850228"], "string",
                     lambda c: repair_archive_date(c, check_calendar=True))
    assert got == [None, None, 19850228]


def test_month_first_dates(spark):
    got = one_column(spark, [1152021, 2302021, 0, -1, 123456789, None, 2292021, 12312020], "int", mdy_to_date)
    assert got == [datetime.date(2021, 1, 15), None, None, None, None, None, None, datetime.date(2020, 12, 31)]


def test_day_keys(spark):
    got = one_column(spark, [19620701, 0, 19900000, 20210229, None], "int", day_key_to_date)
    assert got == [datetime.date(1962, 7, 1), None, None, None, None]
    keys = one_column(spark, [datetime.date(1980, 5, 1), None], "date", date_to_day_key)
    assert keys == [19800501, None]
    text = one_column(spark, [datetime.date(1962, 7, 1)], "date", long_date)
    assert text == ["July 01, 1962"]


def test_month_validity(spark):
    got = one_column(spark, [201601, 201613, 201600, 0, 202103], "int", month_is_valid)
    assert got == [True, False, False, False, True]


def test_null_rules(spark):
    df = spark.createDataFrame([(1, None), (2, 3), (None, None)], "a int, b int")
    rows = df.select(
        least_strict(["a", "b"]).alias("strict"),
        F.least("a", "b").alias("skip"),
        sum_nulls_as_zero(["a", "b"]).alias("total"),
        if_else(F.col("a") > 1, "big", "small").alias("choice"),
    ).collect()
    assert [tuple(r) for r in rows] == [(None, 1, 1, "small"), (2, 2, 5, "big"), (None, None, 0, None)]


def test_text_tidying(spark):
    df = spark.createDataFrame([("  12  Main\tSt ", " lake city ", "90210-1234")], "a string, c string, z string")
    row = df.select(squeeze_space("a"), upper_trimmed("c"), first_chars("z", 5)).first()
    assert tuple(row) == ("12 Main St", "LAKE CITY", "90210")


def test_utility_types(spark):
    pairs = [(0, 2500), (0, 2501), (2, 19), (2, 20), (2, 32), (2, 41), (2, 50), (2, 100), (1, 5), (None, 5)]
    df = spark.createDataFrame(pairs, "k int, r int")
    got = [r[0] for r in df.select(utility_type(F.col("k"), F.col("r"))).collect()]
    assert got == ["W", None, "U", "F", None, "D", "B", "U", None, None]


def test_rate_kind(spark):
    df = spark.createDataFrame([(0, 550), (0, 20), (2500, 20), (2501, 20), (None, 1)], "d int, r int")
    got = [r[0] for r in df.select(rate_kind(F.col("d"), F.col("r"))).collect()]
    assert got == [1, 0, 2, None, None]
