"""Runs against a search through all periods, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from waterledger.llm.periodic_runs import periodic_runs, run_digests, runs_of

SCHEMA = "doc_id long, text string, runs string, start int"


def plain_runs(words, least=6, periods=4):
    found, size = {}, len(words)
    for period in range(1, size // periods + 1):
        at = 0
        while at + period < size:
            end = at
            while end + period < size and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, periods * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng):
    """Random words of a small vocabulary, with repeated parts put in."""
    words = [rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        root = [rng.choice("abc") for _ in range(rng.randint(1, 6))]
        at = rng.randint(0, len(words))
        words[at:at] = (root * 8)[: rng.randint(1, 8 * len(root))]
    return words


@pytest.mark.parametrize("periods", [2, 4])
def test_runs_of_random_words(periods):
    rng = random.Random(periods)
    for _ in range(1500):
        words = made_up_words(rng)
        found = runs_of(np.array([ord(w) for w in words]), 2, periods)
        assert [tuple(r) for r in found.tolist()] == plain_runs(words, 2, periods), words


def test_texts(spark):
    rng = random.Random(8)
    gaps = [" ", " ", " ", "\n", "  ", "\t", "\r\n"]
    texts = ["".join(w + rng.choice(gaps) for w in made_up_words(rng)) for _ in range(1500)]
    texts += [None, "", " \n", "a", "a a a a a a", " ha" * 50_000, "É é\xa0é " * 9, texts[0], texts[0],
              " ".join(f"w{i % 701}" for i in range(9000)), " ".join(str(i) for i in range(3000))]
    found = periodic_runs(spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], SCHEMA).repartition(4))
    rows, short = ({r.doc_id: r for r in frame.collect()} for frame in (found, run_digests(found)))
    assert len(rows) == len(short) == len(texts)
    space = str.maketrans("\t\n\v\f\r", "     ")
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate(space).split(" ") if w]
        runs = plain_runs(words) if len(words) < 3000 else {
            50_000: [(0, 50_000, 1)], 9000: [(0, 9000, 701)], 3000: []}[len(words)]
        assert [tuple(r) for r in rows[i].runs] == runs, text
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert rows[i].collapsed == kept
        digest, lines = short[i], "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert (digest.n_runs, digest.runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        assert digest.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (digest.start, digest.length, digest.period) == best
        assert digest.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_empty_table_and_missing_ids(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
    row = periodic_runs(spark.createDataFrame([(None, "la " * 7, None, None)], SCHEMA)).first()
    assert (row.doc_id, [tuple(r) for r in row.runs], row.collapsed) == (None, [(0, 7, 1)], "la")
