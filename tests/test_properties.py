"""Property tests: operators agree with plain Python on generated rows."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waterledger.functions.dates import repair_archive_date
from waterledger.operators.aggregates import pivot_sums
from waterledger.operators.picks import By, first_per_group, unique_latest
from waterledger.operators.quality import split_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))
labels = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))
rows = st.lists(st.tuples(keys, values, labels), min_size=1, max_size=30)


def _sort_key(v, descending=False):
    # nulls last in either direction
    if v is None:
        return (1, 0)
    return (0, -v if descending else v)


@SETTINGS
@given(rows)
def test_first_per_group_matches_python(spark, data):
    df = spark.createDataFrame(data, "k string, v int, s string")
    got = {r["k"]: (r["v"], r["s"]) for r in first_per_group(
        df, ["k"], [By("v", descending=True), By("s")], ["v", "s"]).collect()}
    groups = defaultdict(list)
    for k, v, s in data:
        groups[k].append((v, s))
    expected = {
        k: min(members, key=lambda m: (_sort_key(m[0], True), (1, "") if m[1] is None else (0, m[1])))
        for k, members in groups.items()
    }
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 6)), min_size=1, max_size=25))
def test_unique_latest_matches_python(spark, data):
    df = spark.createDataFrame(list(enumerate(data)), "i int, pair struct<k:int,m:int>").select("i", "pair.*")
    got = sorted((r["k"], r["m"]) for r in unique_latest(df, ["k"], "m").collect())
    by_key = defaultdict(list)
    for k, m in data:
        by_key[k].append(m)
    expected = sorted((k, max(ms)) for k, ms in by_key.items() if ms.count(max(ms)) == 1)
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 7), st.integers(-9, 9)), min_size=1, max_size=30))
def test_pivot_conserves_listed_totals(spark, data):
    df = spark.createDataFrame(data, "k int, t int, v int")
    listed = [1, 2, 3, 4, 5]
    out = df.groupBy("k").agg(*pivot_sums("t", listed, {"v": "v"})).collect()
    total = sum((r[f"v_{n}"] or 0) for r in out for n in listed)
    assert total == sum(v for _, t, v in data if t in listed)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=30))
def test_split_counts_add_up(spark, data):
    df = spark.createDataFrame([(v,) for v in data], "v int")
    row = split_counts(df, F.col("v") > 0, "s").first()
    assert row["n_true"] + row["n_false"] + row["n_null"] == row["n_total"] == len(data)
    assert row["n_null"] == sum(v is None for v in data)


def _repair(text):
    if text is None:
        return None
    if text == "000000":
        return 0
    if len(text) != 6 or not text.isdigit() or not text.isascii():
        return None
    return int(("20" if text[:2] == "00" else "19") + text)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789A ", min_size=0, max_size=7)), min_size=1, max_size=30))
def test_archive_repair_matches_python(spark, data):
    df = spark.createDataFrame([(v,) for v in data], "t string")
    got = [r[0] for r in df.select(repair_archive_date("t")).collect()]
    assert got == [_repair(v) for v in data]


_number_texts = st.one_of(
    st.integers(-10**20, 10**20).map(str),
    st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False).map(str),
    st.from_regex(r"\A[+-]?[0-9]{0,12}(\.[0-9]{0,6})?([eE][+-]?[0-9])?\Z"),
    st.just(""),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(_number_texts, min_size=1, max_size=20))
def test_vectorised_dbf_numbers_match_exact_decoding(texts):
    import decimal

    import pyarrow as pa
    from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

    from waterledger.sources.dbf import _cast_numbers, _decode_values

    blank = [t == "" for t in texts]
    for dtype in (IntegerType(), LongType(), DecimalType(18, 2), DoubleType()):
        try:
            fast = _cast_numbers(pa.array(texts, pa.string(), mask=blank), dtype)
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
            continue
        try:
            exact = _decode_values([None if b else t for t, b in zip(texts, blank)], dtype)
        except (ValueError, ArithmeticError, OverflowError, decimal.InvalidOperation, pa.ArrowInvalid):
            raise AssertionError(f"{dtype}: fast path accepted {texts} that exact decoding rejects")
        assert fast.to_pylist() == exact.to_pylist(), dtype


CP1252_UNDEFINED = bytes.maketrans(b"\x81\x8d\x8f\x90\x9d", b"     ")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=6).map(lambda b: b.translate(CP1252_UNDEFINED)), min_size=1, max_size=20),
       st.sampled_from([b" ", b"\t", b"\x00", b"\x1f", b"a", b"\xe9"]))
def test_dbf_text_fields_match_python_decoding(values, pad):
    import numpy as np
    from pyspark.sql.types import StringType

    from waterledger.sources.dbf import _decode_column

    # Generated field bytes avoid the five byte values cp1252 leaves undefined.
    fields = [v + pad for v in values]
    raw = np.array(fields, dtype=f"S{max(map(len, fields))}")

    def expected(b: bytes):
        text = b.replace(b"\x00", b" ").decode("cp1252")
        return None if text.strip() == "" else text.rstrip()

    assert _decode_column(raw, StringType(), "cp1252").to_pylist() == [expected(b) for b in fields]
