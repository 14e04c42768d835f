"""The three-phase search against scores of all pairs."""

import math
import random

import pytest

from waterledger.llm.vector_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, query_ids, k):
    ints = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in query_ids:
        vector = min((v for i, v in ints if i == q), default=None)
        if vector is not None:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in ints if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("count", [3, 400])
def test_equals_brute_force(spark, count):
    rng = random.Random(count)
    as_float = lambda v: [math.ldexp(round(math.ldexp(x, 12)), -12) for x in v]  # exact as 32-bit floats
    rows = [(i, as_float([rng.gauss(0, 0.2) for _ in range(6)]), None) for i in range(count)]
    rows += [(1000 + i, [0.5] * 6, None) for i in range(12)]  # ties
    rows += [(2000, None, None), (2001, [None] * 6, None), (2002, [float("nan")] * 6, None), (None, [9.0] * 6, None),
             (2003, [float("-inf")] * 6, None), (2004, [1.0, 2.0], None), (2005, [], None), (1001, [0.5] * 6, None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = [0, 1, 2, 1000, 1001, 2000, 2002, 2004, 2005]
    got = sorted(tuple(r) for r in top_matches(vectors, vectors.where(vectors.vec_id.isin(queries)), 5).collect())
    assert got == brute_force(rows, queries, 5)


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0], None), (2, [-1.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in top_matches(vectors, vectors).collect()) == [(1, 1, 2, -65536), (2, 1, 1, -65536)]
    assert top_matches(vectors.limit(0), vectors).collect() == []
    assert top_matches(vectors, vectors.limit(0)).collect() == []


def test_copies_of_the_queries_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0], None) for i in range(100)], SCHEMA)
    found = top_matches(vectors, vectors.where("vec_id % 10 = 0"))
    assert found.count() == 50
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "lane" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
