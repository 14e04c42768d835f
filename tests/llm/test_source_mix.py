"""The source mix: targets, permutations, and what is taken."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from waterledger.llm.source_mix import corpus_mix, mix_texts, mixed_documents, shuffled, source_targets

SCHEMA = "doc_id long, text string, source string, size string, n_chars long"


def brute_force_targets(sizes):
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {name: 1 + i % 3 for i, name in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[n] for n in free)
        over = {n for n in free if level * weight[n] > 3 * sizes[n]}
        if not over:
            return target | {n: level * weight[n] for n in free}
        for n in over:
            target[n] = 3 * sizes[n]
            left -= target[n]
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100}, {"a": 1, "b": 1000, "c": 5, None: 70, "": 3}, {"a": 0, "b": 0}, {"a": 0, "b": 9},
    {f"s{i}": 3**i for i in range(9)}, {f"s{i}": 3 ** (9 - i) for i in range(9)},
])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = brute_force_targets(sizes)
    assert {r.source: pytest.approx(r.target) for r in rows} == expected


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000])
def test_shuffle_is_a_permutation(spark, count):
    places = spark.range(count).select("id", shuffled(F.col("id"), F.lit(count), F.lit(7)).alias("to")).collect()
    assert sorted(r.to for r in places) == list(range(count))
    assert count < 1000 or sum(r.to == r.id for r in places) < 10


def test_taken_words_come_near_targets(spark, data_dir):
    result = corpus_mix(spark, os.path.join(data_dir, "sf0.01"))
    rows = result.collect()
    assert sorted(rows) == sorted(result.collect()) and len(rows) == 1000
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words - target) <= 0.02 * target + 130 for (_, target), words in taken.items())


def test_texts_hold_what_is_taken(spark):
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(40 + 90 * i)), "ab"[i % 2], f"own {i}", 0) for i in range(20)]
    rows += [(30, None, "a", None, None), (31, " \n", None, None, 2), (32, "one\n two ", None, None, 9),
             (33, "same row", "b", None, 8), (33, "same row", "b", None, 8), (None, "x y", "b", None, 3),
             (34, "w " * 50_000, "c", None, 100_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = defaultdict(int)
    for r in mixed_documents(docs).collect():
        expected[r.doc_id] += r.taken
    texts = mix_texts(docs)
    assert texts.columns == docs.columns
    got = defaultdict(int)
    originals = {i: (text or "").split() for i, text, *_ in rows}
    for r in texts.collect():
        words = r.text.split()
        got[r.doc_id] += len(words)
        assert r.n_chars == len(r.text) and (r.doc_id == 34 or set(words) <= set(originals[r.doc_id]))
        if r.doc_id is not None and r.doc_id < 20:  # one unbroken run, and the other column as it was
            first = int(words[0].split("w")[1])
            assert words == originals[r.doc_id][first : first + len(words)] and r["size"] == f"own {r.doc_id}"
    assert {i: n for i, n in expected.items() if n} == dict(got)


def test_empty_tables(spark):
    for rows in ([], [(1, None, None, None, None)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert [tuple(r) for r in mixed_documents(docs).collect()] == [(1, 0, 0, 0.0, 0)] * len(rows)
        assert mix_texts(docs).collect() == []
