"""Planted benchmark passages, with substitutions, against a direct search."""

import itertools
import random
import re

import pytest

from tests.test_plans import plan_text
from waterledger.llm import decontamination
from waterledger.llm.decontamination import KEYS, drop_contaminated, passages_found

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def holds(own, item):
    for at in range(-len(item), len(own)):
        same = [[0 <= at + k + move < len(own) and own[at + k + move] == word for k, word in enumerate(item)] for move in (0, -1, 1)]
        least = min(len(item), 13)
        if sum(same[0]) >= 0.8 * least and any(
                sum(same[0][a:b]) >= 0.8 * (b - a) for a in range(len(item)) for b in range(a + least, len(item) + 1)):
            return True
        if 11 <= len(item) <= 25 and any(
                sum(same[0][:k] + moved[k:]) >= 0.8 * len(item) for moved in same[1:] for k in range(len(item) + 1)):
            return True
    return False


def brute_force(docs, items):
    passages = [(item_id, words(text)) for item_id, text, _ in items]
    return {(doc_id, item_id) for doc_id, text, _ in docs for item_id, item in passages if len(item) >= 3 and holds(words(text), item)}


def test_planted_passages(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(n)), None) for i, n in enumerate([3, 5, 12, 15, 20, 30, 60, 200])]
    items += [(20, None, None), (21, "", None), (22, "two words", None), (None, "passage of no known item", None)]
    docs = []
    for i in range(60):
        item = words(items[i % 8][1])
        for k in range(0, len(item), 7 if i % 3 else 10**6):
            item[(k + i) % len(item)] = "changed" if i % 3 and len(item) > 10 else item[(k + i) % len(item)]
        if i % 5 == 0:
            item = item[: len(item) // 2]
        docs.append((i, ", ".join(some(i % 4 * 20) + item).upper() + "\n" + " ".join(some(i % 7 * 10)), None))
    docs += [(100, None, None), (101, "", None), (102, " ".join(some(60_000)), None), (None, items[5][1], None),
             (103, items[4][1] + " " + items[4][1], None), (103, items[4][1] + " " + items[4][1], None)]
    found = passages_found(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    rows = found.collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    docs[62] = (102, "", None)  # too long for the direct search, and random
    assert len(rows) == len(got) and got == brute_force(docs, items)
    frame = spark.createDataFrame(docs, DOCS)
    left = drop_contaminated(frame, spark.createDataFrame(items, ITEMS))
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {d[0] for d in docs} - {d for d, _ in got if d is not None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", None)], DOCS), spark.createDataFrame([(1, "a b c", None)], ITEMS)
    assert passages_found(docs.limit(0), items).collect() == passages_found(docs, items.limit(0)).collect() == []
    assert passages_found(docs, items).count() == 1


def test_parts_and_passages_with_a_word_more_or_less(spark):
    word = lambda n: " ".join(f"w{n}x{k}" for k in range(n)).split()
    items = {n: word(n) for n in (5, 14, 21, 40, 200)}
    docs = [(1, items[200][20:170]), (2, items[40][:20] + ["new"] + items[40][20:]), (3, items[14][:7] + ["new"] + items[14][7:]),
            (4, items[21][:10] + items[21][11:]), (5, items[5][:2] + ["new"] + items[5][3:]), (6, items[200][20:30]),
            (7, [w if k % 5 != 4 and k != 1 else "new" for k, w in enumerate(items[40][:12])]),
            (8, ["new" if k in (3, 8, 12, 17) else w for k, w in enumerate(items[21])])]
    docs = [(i, " ".join(["start"] * 3 + text + ["end"] * 3), None) for i, text in docs]
    frame = spark.createDataFrame([(n if n != 21 else None, " ".join(item), None) for n, item in items.items()], ITEMS)
    found = {(r.doc_id, r.item_id): r for r in passages_found(spark.createDataFrame(docs, DOCS), frame).collect()}
    assert set(found) == {(1, 200), (2, 40), (3, 14), (4, None), (5, 5), (8, None)}
    assert found[3, 14].same_words == 14 and found[1, 200].same_words == 150


@pytest.mark.parametrize("small", [True, False])
def test_no_text_is_shuffled_for_a_small_benchmark(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    items = [(1, "a a a a a a", None), (2, " ".join(f"w{k}" for k in range(40)), None), (None, "x y z", None), (2, "x y z", None)]
    docs = [(1, "a a a a a a a b", None), (1, "x y z", None), (1, "x y z", None), (None, "start " + items[1][1], None),
            (None, None, None), (3, "w0 w1 w2 " + items[1][1][3:], None), (4, "", None), (5, items[1][1][:-4] + " x y z", None)]
    found = passages_found(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, 0, 6, 6), (1, 2, 0, 3, 3), (1, None, 0, 3, 3), (None, 2, 1, 40, 40), (3, 2, 2, 39, 40),
        (5, 2, 0, 39, 40), (5, None, 39, 3, 3)], key=str)
    # An exchange lists its columns in the line below its name.
    lines = plan_text(found).splitlines()
    moved = [after for line, after in zip(lines, lines[1:]) if line.endswith(") Exchange")]
    assert moved and any("words#" in columns for columns in moved) != small


def test_every_stretch_has_a_key():
    """Four in five words agree, and the others fall wherever they like."""
    for n in (*range(3, 21), 25):
        for changed in itertools.combinations(range(n), n // 5):
            keys = [steps for steps, least, most in KEYS if least <= n <= (most or n)]
            assert any(not {at + step for step in steps} & set(changed) for steps in keys for at in range(n - steps[-1])), (n, changed)
