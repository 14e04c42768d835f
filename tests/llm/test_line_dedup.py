"""Repeated lines against a comparison of all pairs of lines."""

import random

from waterledger.llm.line_dedup import drop_repeated_lines, repeated_lines

SCHEMA = "doc_id long, text string, line string"


def near(a, b):
    if min(len(a), len(b)) < 5:
        return a == b
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(docs):
    lines = sorted((doc_id, k, line.split()) for doc_id, text, _ in docs if text is not None
                   for k, line in enumerate(text.split("\n")) if line.split())
    found = {}
    for i, (doc_id, k, own) in enumerate(lines):
        first = next(((d, n) for d, n, other in lines[:i] if near(own, other)), None)
        if first is not None:
            found[doc_id, k] = first
    return found


def test_equals_brute_force(spark):
    rng = random.Random(6)
    bases = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)] for n in (1, 2, 4, 5, 6, 7, 9, 12, 30) for _ in range(3)]

    def edited(line):
        line = list(line)
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            at = rng.randrange(len(line) or 1)
            line[at : at + rng.randint(0, 1)] = rng.choice(([], ["new"], ["other"]))
        return rng.choice((" ", "  ", "\t")).join(line)

    docs = [(i, "\n".join(edited(rng.choice(bases)) for _ in range(rng.randint(0, 6))), None) for i in range(90)]
    docs += [(200, None, None), (201, "\n\n", None), (202, "word " * 30_000, None), (203, "x " + "word " * 30_000, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    got = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in repeated_lines(frame).collect()}
    assert got == brute_force(docs)
    cleaned = drop_repeated_lines(frame)
    assert cleaned.columns == frame.columns
    expected = {i: None if text is None else "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in got)
                for i, text, _ in docs}
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected


def test_empty_table_repeated_rows_and_missing_ids(spark):
    line = "one two three four five"
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(3, line, None), (3, line, None), (None, line, None)]
    assert [tuple(r) for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()] == [(3, 0, None, 0)]
    assert repeated_lines(spark.createDataFrame(rows[:2], SCHEMA)).collect() == []


def test_short_lines_repeat_only_when_equal(spark):
    rows = [(1, "All rights reserved.\n\nHome", None), (2, "All rights  reserved.\n\nHome\nAll rights waived.", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in repeated_lines(frame).collect()} == {(2, 0, 1, 0), (2, 2, 1, 2)}
    assert {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()} == {1: rows[0][1], 2: "\nAll rights waived."}
