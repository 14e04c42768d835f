"""Operators against brute-force Python on small hand-made inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from waterledger.operators.aggregates import count_distinct_with_null, pivot_sums, strict_min
from waterledger.operators.links import follow_links
from waterledger.operators.picks import By, first_per_group, unique_latest
from waterledger.operators.quality import column_profile, join_fanout, key_uniqueness, repeated_rows, split_counts


def test_first_per_group_orders_and_nulls(spark):
    rows = [
        ("a", 3, "x"), ("a", 5, "y"), ("a", 5, "b"), ("a", None, "z"),
        ("b", None, "q"), ("b", None, "p"),
        (None, 1, "n"), (None, 2, "m"),
    ]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    got = {r["k"]: (r["v"], r["s"]) for r in first_per_group(df, ["k"], [By("v", descending=True), By("s")], ["v", "s"]).collect()}
    assert got == {"a": (5, "b"), "b": (None, "p"), None: (2, "m")}
    asc = {r["k"]: (r["v"], r["s"]) for r in first_per_group(df, ["k"], [By("v"), By("s")], ["v", "s"]).collect()}
    assert asc == {"a": (3, "x"), "b": (None, "p"), None: (1, "n")}


def test_first_per_group_needs_numeric_descending(spark):
    df = spark.createDataFrame([("a", "x")], "k string, s string")
    with pytest.raises(TypeError):
        first_per_group(df, ["k"], [By("s", descending=True)], ["s"])


def test_unique_latest_drops_ties(spark):
    df = spark.createDataFrame(
        [(1, "A", 201012), (1, "B", 201012), (2, "A", 200001), (2, "B", 200512), (3, "C", 199001)],
        "srv int, cls string, m int",
    )
    got = sorted(tuple(r) for r in unique_latest(df, ["srv"], "m").collect())
    assert got == [(2, "B", 200512), (3, "C", 199001)]


def brute_roots(parent: dict[int, int | None]) -> dict[int, tuple[int, int]]:
    def nxt(n):
        p = parent[n]
        return p if p is not None and p != n and p in parent else None

    out = {}
    for start in parent:
        path, seen = [start], {start: 0}
        while True:
            p = nxt(path[-1])
            if p is None:
                out[start] = (path[-1], len(path) - 1)
                break
            if p in seen:
                cycle = path[seen[p]:]
                low = min(cycle)
                out[start] = (low, path.index(low))
                break
            seen[p] = len(path)
            path.append(p)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_follow_links_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(100, 160))
    parent = {}
    for n in nodes:
        roll = rnd.random()
        parent[n] = None if roll < 0.15 else n if roll < 0.3 else 999 if roll < 0.35 else rnd.choice(nodes)
    # a long chain and an explicit cycle with a tail
    parent.update({200: 201, 201: 202, 202: 203, 203: 204, 204: None})
    parent.update({300: 301, 301: 302, 302: 300, 310: 311, 311: 301})
    edges = spark.createDataFrame(list(parent.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["root"], r["depth"]) for r in follow_links(edges).collect()}
    assert got == brute_roots(parent)


def test_split_counts_law(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "v int")
    row = split_counts(df, F.col("v") > 1, "s").first()
    assert (row["n_true"], row["n_false"], row["n_null"], row["n_total"]) == (2, 1, 1, 4)


def test_join_fanout_matches_join(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "rk int")
    row = join_fanout(left, right, F.col("k"), F.col("rk"), "j").first()
    n_out = left.join(right, left["k"] == right["rk"], "left").count()
    assert (row["n_left"], row["n_out"], row["n_fan_keys"], row["max_matches"]) == (5, n_out, 1, 3)


def test_key_uniqueness_counts_null_key(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    row = key_uniqueness(df, ["k"], "t(k)").first()
    assert (row["n_rows"], row["n_keys"], row["n_dup_keys"], row["unique"]) == (5, 3, 2, False)


def test_column_profile(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "")], "n int, s string")
    got = {r["column_name"]: (r["n_rows"], r["n_non_null"], r["n_distinct"]) for r in column_profile(df).collect()}
    assert got == {"n": (3, 2, 2), "s": (3, 2, 3)}


def test_aggregates(spark):
    df = spark.createDataFrame(
        [("a", 1, "x", 5), ("a", 2, None, 7), ("b", 1, "y", None), ("b", 9, "z", 1)], "k string, t int, s string, v int"
    )
    out = {r["k"]: r for r in df.groupBy("k").agg(
        strict_min("s").alias("m"), count_distinct_with_null("s").alias("d"),
        *pivot_sums("t", [1, 2], {"v": "v"}),
    ).collect()}
    assert (out["a"]["m"], out["a"]["d"], out["a"]["v_1"], out["a"]["v_2"]) == (None, 2, 5, 7)
    assert (out["b"]["m"], out["b"]["d"], out["b"]["v_1"], out["b"]["v_2"]) == ("y", 2, None, None)


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from waterledger.operators.broadcast import broadcast_if_small

    rows = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k int, v string")

    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(broadcast_if_small(rows))
    assert not hinted(broadcast_if_small(rows, max_rows=49))
    assert not hinted(broadcast_if_small(rows, max_bytes=50 * 104 - 1))
    assert hinted(broadcast_if_small(rows, max_bytes=50 * 104))


def test_broadcast_bound_counts_nested_values(spark):
    from waterledger.operators.broadcast import broadcast_if_small

    rows = spark.createDataFrame(
        [(1, ["a" * 50, None], {"k": 2.5}, (3, "x")), (2, None, None, None)],
        "k int, tags array<string>, m map<string,double>, s struct<n:int,t:string>",
    )

    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(broadcast_if_small(rows))
    # The 50-character tag alone exceeds a 50-byte bound.
    assert not hinted(broadcast_if_small(rows, max_bytes=50))


def test_repeated_rows_compares_whole_rows_of_repeated_hashes_only(spark):
    # A hash passes over nulls, so (1, null) and (null, 1) share one without being equal.
    rows = [(1, None), (None, 1), (2, 2), (2, 2), (None, None), (None, None), (None, None), (3, None), (3, None), (None, 3)]
    found = repeated_rows(spark.createDataFrame(rows, "a int, b int"), "copies")
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 2, 2), (3, None, 2), (None, None, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined, grouped = (next(i for i, line in enumerate(plan) if node in line) for node in ("Join LeftSemi", "Aggregate ["))
    assert grouped < joined  # whole rows are grouped only once the join has left few of them
