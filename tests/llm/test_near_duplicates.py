"""The near-duplicate join against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np

from waterledger.llm.components import connected_components
from waterledger.llm.near_duplicates import _least_difference, _outline, changeover, keep_first, near_duplicate_classes
from waterledger.sources.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts], SCHEMA)


def brute_force(texts):
    """Set size and least reachable id of each document."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []
        sets[i] = set(runs)
    low = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(s), low[i]) for i, s in sets.items()}


def made_up_texts(seed):
    """Groups of edited copies of all sizes over shared passages, made up for the test."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    texts = []
    for size in (3, 5, 8, 12, 20, 30, 60, 150, 400):
        for _ in range(4):
            base = [rng.choice(vocabulary) for _ in range(size)]
            if rng.random() < 0.5:
                base += passage
            for _ in range(rng.choice((1, 2, 9))):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 25))):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                texts.append(" ".join(copy[rng.randint(0, 2) :]))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_equals_brute_force(spark):
    texts = made_up_texts(5) + [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "One two\tthree"),
                                (7, "a " * 50_000), (8, "A\n" * 50_000), (9, "é" * 300_000)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(frame(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_repeated_rows_and_missing_ids(spark):
    texts = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "a b c d e f")]
    rows = [tuple(r) for r in near_duplicate_classes(frame(spark, texts)).collect()]
    assert sorted(rows, key=str) == sorted([(3, 2, 2), (3, 2, 2), (None, 2, 2), (None, 0, None), (2, 2, 2)], key=str)


def test_empty_table(spark):
    assert near_duplicate_classes(frame(spark, [])).collect() == []


def test_keep_first_leaves_one_of_each_group(spark):
    docs = frame(spark, [(5, "x y z"), (1, "X  y z"), (9, "other words"), (8, None), (7, None)])
    docs = docs.withColumn("component_id", docs.doc_id)
    left = keep_first(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 7, 8, 9]


def test_outlines_tell_unlike_sets_apart_and_never_similar_ones():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 8, 9, 60, 500, 3000):
        for other in (size, size + size // 5, 3 * size):
            for shared in {0, size // 2, size - size // 10, size}:
                found = np.unique(rng.integers(0, 1 << 63, size + other, np.uint64))
                x, y = found[:size], found[size - shared : size - shared + other]
                least = _least_difference(_outline(x), _outline(y))
                assert least == _least_difference(_outline(y), _outline(x)) <= len(np.setxor1d(x, y))
                if not shared and size >= 60:
                    assert least > (size + other) / 9  # less than 80 % similar


def test_changeover_grows_with_small_sets():
    assert changeover({}) == 4
    assert 4 < changeover({10: 1000}) < 130


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)] + [(1, 1), (8, 7), (7, 8)]
    work = Workspace.for_job(spark, "llm/test")
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), work, "c").collect()
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, 8, *range(10, 60)]}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
