"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period (words that many places apart are
equal) that can't be extended on either side.  The longest Lyndon word at each place,
under the order of words and under its reverse, is the root of every run at one place
at least.  Its two copies are extended in both directions by longest common
extensions, which are the depths of lowest common ancestors in two suffix trees: that
of the text to the right, that of the reversed text to the left.  The trees come from
Ukkonen's algorithm, and ancestors from the least depth between two places of an Euler
tour.

Three words in a row that return later mark where a run of at least four periods can
be, so trees are built for these stretches only.  No run is missed by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.llm.wordhash import mix, text_bytes, text_slices, word_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4  # the search for stretches relies on at least four

_RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixTree:
    """Suffix tree of ``symbols`` (1, 2, ...), which a 0 is added to."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols) + 1
        self.width = int(symbols.max(initial=0)) + 1
        self._build([*symbols.tolist(), 0])

    def _build(self, text: list[int]) -> None:
        """Ukkonen's algorithm.  Node 0 is the root and its own suffix link."""
        width, size = self.width, self.size
        start, stop, link, child = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            made = 0  # the inner node that still needs its link
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(at), stop.append(size), link.append(0)
                    if made:
                        link[made], made = node, 0
                else:
                    begin = start[below]
                    if length and length >= stop[below] - begin:
                        edge += stop[below] - begin
                        length -= stop[below] - begin
                        node = below
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        if made:
                            link[made] = node
                        break
                    middle = len(start)
                    start.append(begin), stop.append(begin + length), link.append(0)
                    start.append(at), stop.append(size), link.append(0)
                    start[below] = begin + length
                    child[key] = middle
                    child[middle * width + symbol] = middle + 1
                    child[middle * width + text[begin + length]] = below
                    if made:
                        link[made] = middle
                    made = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.edge = np.array(stop) - np.array(start)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self.above, self.symbol = keys // width, keys % width
        self.below = np.fromiter(child.values(), np.int64, len(child))

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Depths along an Euler tour, and each suffix's place on it.  Children
        come in the order of their symbols or, but for 0, in reverse."""
        rank = np.where(self.symbol, self.width - self.symbol, 0) if reverse else self.symbol
        order = np.argsort(self.above * self.width + rank)
        children = self.below[order].tolist()
        ends = np.cumsum(np.bincount(self.above, minlength=len(self.edge)))
        last, following = ends.tolist(), np.concatenate([[0], ends[:-1]]).tolist()
        parent = np.zeros(len(self.edge), np.int64)
        parent[self.below] = self.above
        parent, visited, node = parent.tolist(), [], 0
        while True:
            visited.append(node)
            at = following[node]
            if at < last[node]:
                following[node] = at + 1
                node = children[at]
            elif node:
                node = parent[node]
            else:
                break
        visited = np.array(visited)
        down = np.zeros(len(visited), np.int64)
        lower = np.zeros(len(self.edge), np.int64)
        lower[self.below] = self.above
        into = lower[visited[1:]] == visited[:-1]
        into &= visited[1:] != 0
        down[1:] = np.where(into, self.edge[visited[1:]], -self.edge[visited[:-1]])
        depth = np.cumsum(down)
        leaves = np.flatnonzero(np.bincount(self.above, minlength=len(self.edge))[visited] == 0)
        places = np.empty(self.size, np.int64)
        places[self.size - depth[leaves]] = leaves
        return depth, places


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair, by ranges of 1, 2, 4... values."""
    out = np.zeros(len(first), np.int64)
    level = np.frexp(last - first + 1)[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(values[first[here]], values[last[here] - (1 << k) + 1])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


def _common(tour: tuple[np.ndarray, np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of suffixes ``one`` and ``other``, pair by pair."""
    depth, places = tour
    one, other = places[one], places[other]
    return _range_minima(depth, np.minimum(one, other), np.maximum(one, other))


def _lyndon_ends(places: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    rank, out, later = places.tolist(), [0] * (len(places) - 1), [len(places) - 1]
    for at in range(len(out) - 1, -1, -1):
        own = rank[at]
        while rank[later[-1]] > own:
            later.pop()
        out[at] = later[-1]
        later.append(at)
    return np.array(out, np.int64)


def runs_of(words: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs of ``words`` with at least ``least`` words and ``periods`` (2 or
    more) periods: rows of start, length and period, in this order."""
    symbols = pd.factorize(words)[0] + 1
    size = len(symbols)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(symbols)
    right = tree.tour()
    ends = np.concatenate([_lyndon_ends(right[1]), _lyndon_ends(tree.tour(reverse=True)[1])])
    begins = np.tile(np.arange(size), 2)
    short = (ends - begins) * periods <= size
    begins, ends = begins[short], ends[short]
    left = SuffixTree(symbols[::-1]).tour()
    begin = begins - _common(left, size - begins, size - ends)
    length = ends + _common(right, begins, ends) - begin
    found = np.column_stack([begin, length, ends - begins])
    return np.unique(found[length >= np.maximum(least, periods * (ends - begins))], axis=0)


def _stretches(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches that hold all runs of four periods and six
    words or more, each with a word to spare on both sides where there is one.

    In a run of period q, every three words but those in its last q + 2 places return
    q places on.  So a run has at least 3q - 2 marked places in a row, three or more,
    and ends at most q + 2 places behind them."""
    count = len(words) - 2
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    factor = np.uint64(0x9E3779B97F4A7C15)
    three = mix(mix(mix(words[:-2]) * factor + words[1:-1]) * factor + words[2:] + mix(text[:-2].astype(np.uint64)))
    place = pd.factorize(three)[0]
    last = np.empty(place.max() + 1, np.int64)
    last[place] = np.arange(count)
    marked = np.concatenate([[False], (last[place] != np.arange(count)) & (text[:-2] == text[2:]), [False]])
    edges = np.flatnonzero(marked[1:] != marked[:-1])
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= 3
    begins, ends = begins[long], ends[long]
    low, high = before[text[begins]], before[text[begins] + 1]
    ends = np.minimum(ends + (ends - begins + 2) // 3 + 3, high)
    begins = np.maximum(begins - 1, low)
    if not len(begins):
        return begins, ends
    reach = np.maximum.accumulate(ends)
    apart = np.concatenate([[True], begins[1:] >= reach[:-1]])
    return begins[apart], reach[np.append(np.flatnonzero(apart)[1:] - 1, len(ends) - 1)]


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, count: int) -> pa.Array:
    """The words ``data[start:end]`` of each text, joined by one space."""
    gap = np.append(text[1:] == text[:-1], False)  # white space follows if the text has another word
    data = np.append(data, np.uint8(32))
    data[ends[gap]] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends + gap, -1)
    data = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(text, ends - starts + gap, minlength=count).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(count, pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch], least: int, periods: int) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for rows in text_slices(batch, "text"):
            data, bounds = text_bytes(rows.column("text"))
            words, starts, ends, before = word_hashes(data, bounds, fold_case=False)
            text = np.repeat(np.arange(len(before) - 1), np.diff(before))
            found, fewer = [np.zeros((0, 3), np.int64)], np.zeros(len(words) + 1, np.int64)
            for low, high in zip(*(side.tolist() for side in _stretches(words, before))):
                runs = runs_of(words[low:high], least, periods)
                runs[:, 0] += low
                found.append(runs)
                np.add.at(fewer, runs[:, 0] + runs[:, 2], 1)
                np.add.at(fewer, runs[:, 0] + runs[:, 1], -1)
            runs = np.concatenate(found)
            of = text[runs[:, 0]]
            offsets = np.searchsorted(of, np.arange(rows.num_rows + 1))
            runs[:, 0] -= before[of]
            kept = np.cumsum(fewer[:-1]) == 0
            listed = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(side) for side in runs.T], fields=list(kind)))
            yield pa.record_batch([rows.column("doc_id"), listed, _texts(data, starts[kept], ends[kept], text[kept], rows.num_rows)],
                                  ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id``, ``runs`` (``start``
    in words from 0, ``length`` and ``period``, by start and period) of at least
    ``least`` words and ``periods`` periods, and ``collapsed``, the text's words joined
    by one space without those that a run repeats after its first period.

    Words are what stands between ASCII white space, compared exactly.  A null text and
    one without words have no runs, and an empty ``collapsed``.  Repeated rows are texts
    of their own, and ``doc_id`` may be null."""
    if least < LEAST_WORDS or periods < LEAST_PERIODS:
        raise ValueError(f"runs have at least {LEAST_WORDS} words and {LEAST_PERIODS} periods")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_search, least=least, periods=periods), _RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """A short row for each one of ``periodic_runs``: ``doc_id``, ``n_runs``, the
    longest run's ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in
    it times 1000; all null without a run; the first one if several are longest), and
    the SHA-256 of all runs (``start,length,period`` a line) and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")]))
    rows = found.withColumn("_longest", longest)
    start, length, period = -F.col("_longest.col2"), F.col("_longest.length"), -F.col("_longest.col3")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
