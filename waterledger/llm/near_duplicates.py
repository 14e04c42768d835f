"""Near-duplicate documents: a size-aware n-gram Jaccard join.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join never compares sets that have nothing
rare in common:

1. Documents with equal sets form a class with one representative.
2. Shingles are put in one order for the whole corpus, rare ones first, by a
   table of counts over hashed shingles (a bounded size; its errors change the
   order, never the result).  Two sets of ``n`` shingles or more can only be
   similar if they share ``c`` of the first ``n - ceil(0.8 n) + c``.
3. Small sets use ``c = 2``: every pair of those first shingles is a key, and
   two small sets are compared only if they share a pair.  For large sets, the
   number of pairs would grow with the square, so they use ``c = 1``: each
   shingle is a key with an inverted list of the sets that have it.  The size
   at which the join changes over is the one of least estimated cost.
4. Each key's list is compared with its smallest set first, which takes one
   comparison a member, however large a group of copies is.  What those links
   connect needs no further comparison; only members of a list that are still
   apart from its first set are then compared with the rest of the list.
5. Candidate pairs are first held against short outlines of their sets, one or two
   bits a shingle, which prove most unlike pairs unlike.  The chance matches of a
   growing corpus end there; only the rest are verified on the whole sets.

Shingles are 64-bit hashes of the words (see ``wordhash``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.llm.components import connected_components
from waterledger.llm.wordhash import mix, shingle_hashes, text_bytes, text_slices, word_hashes
from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
ORDER_BUCKETS = 1 << 20  # hashed shingle counts kept for the rare-first order
CHUNK = 1 << 14  # buckets that travel together
SCAN_COST = 4.0  # scanning one inverted list, in units of storing one key

_PROFILE = "doc_id long, n long, high long, low long, outline binary, chunk int, counts binary"
_KEYS = "doc_id long, n int, common int, keys array<struct<key: long, rest: int>>"


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and sorted distinct shingles."""
    for part in text_slices(batch, "text"):
        words, _, _, before = word_hashes(*text_bytes(part.column("text")))
        shingles, cuts = shingle_hashes(words, before, width)
        for doc_id, lo, hi in zip(part.column("doc_id").to_pylist(), cuts[:-1], cuts[1:]):
            yield doc_id, np.unique(shingles[lo:hi])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _outline(found: np.ndarray) -> bytes:
    """Whether each of as many hash bins as the set has shingles, rounded up to
    a power of two, holds an odd number of them."""
    bins = max(8, 1 << (len(found) - 1).bit_length())
    held = np.bincount((found & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.packbits(held & 1 == 1, bitorder="little").tobytes()


def _least_difference(left: bytes, right: bytes) -> int:
    """A number of shingles that at least are in only one of the two sets with
    these outlines: a bin differs only if such a shingle is in it."""
    x, y = sorted((left, right), key=len)
    short, long = int.from_bytes(x, "little"), int.from_bytes(y, "little")
    for bits in (8 * len(x) << k for k in reversed(range((len(y) // len(x)).bit_length() - 1))):
        long = (long >> bits) ^ (long & ((1 << bits) - 1))  # the outline with half as many bins
    return (short ^ long).bit_count()


def _profile(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row with size, fingerprint and outline of each document's set, and at the end
    the task's counts of hashed shingles in chunks."""
    counts = np.zeros(ORDER_BUCKETS, np.int64)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("high", pa.int64()), ("low", pa.int64()),
                        ("outline", pa.binary()), ("chunk", pa.int32()), ("counts", pa.binary())])
    for batch in batches:
        rows = []
        for doc_id, found in _shingle_sets(batch, width):
            if len(found):
                np.add.at(counts, _bucket(found), 1)
                marks = int(found.sum()), int(mix(found ^ np.uint64(SHINGLE_WORDS)).sum())
            else:  # an empty set equals no other
                marks = (doc_id or 0) % (1 << 64), 0
            outline = _outline(found) if len(found) else None
            rows.append((doc_id, len(found), *(m - (1 << 64) if m >> 63 else m for m in marks), outline))
        ids, sizes, high, low, outlines = zip(*rows) if rows else ((), (), (), (), ())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
                               pa.array(low, pa.int64()), pa.array(outlines, pa.binary()),
                               pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], schema=schema)
    if counts.any():
        chunks = counts.reshape(-1, CHUNK).astype(np.uint32)
        none = pa.nulls(len(chunks), pa.int64())
        yield pa.record_batch([none, none, none, none, pa.nulls(len(chunks), pa.binary()),
                               pa.array(range(len(chunks)), pa.int32()),
                               pa.array([c.tobytes() for c in chunks], pa.binary())], schema=schema)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
            part = np.frombuffer(counts.as_buffer(), np.uint32)
            totals[chunk] = totals.get(chunk, np.zeros(CHUNK, np.int64)) + part
    # Half powers of two are close enough for an order, and fit one byte.
    levels = [np.round(2 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in totals.values()]
    yield pa.record_batch([pa.array(totals.keys(), pa.int32()), pa.array(levels, pa.binary())], ["chunk", "levels"])


def shingle_levels(profile: DataFrame) -> np.ndarray:
    """How frequent hashed shingles are in the corpus: ``ORDER_BUCKETS`` bytes,
    whatever the corpus."""
    levels = np.zeros((ORDER_BUCKETS // CHUNK, CHUNK), np.uint8)
    chunks = profile.where("chunk is not null").select("chunk", "counts").repartition(len(levels), "chunk")
    for row in chunks.mapInArrow(_add_counts, "chunk int, levels binary").collect():
        levels[row.chunk] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def _needed(n: int, percent: int) -> int:
    """Least overlap of a set of ``n`` with any similar set."""
    return -(-n * percent // 100)


def changeover(sizes: dict[int, int], percent: int = SIMILAR_PERCENT) -> int:
    """The set size from which inverted lists are cheaper than pairs, given
    how many sets there are of each size."""
    def cost(limit: int) -> float:
        total = 0.0
        for n, sets in sizes.items():
            first = n - _needed(n, percent)
            if n < limit:
                total += sets * (first + 2) * (first + 1) / 2
            if n * 100 >= limit * percent:
                total += sets * (first + 1) * (1 + SCAN_COST * (n >= limit))
        return total

    return min(range(4, 130), key=cost)


def _keys(batches: Iterator[pa.RecordBatch], width: int, percent: int, limit: int, levels) -> Iterator[pa.RecordBatch]:
    """The keys under which each document's set is looked up, with the largest
    overlap (``rest``) that it can have with a set whose first match is there,
    and how common its shingles are on the whole."""
    for batch in batches:
        ids, sizes, common, keys, rests = [], [], [], [], []
        for doc_id, found in _shingle_sets(batch, width):
            n = len(found)
            if not n or doc_id is None:
                continue
            level = levels.value[_bucket(found)]
            ranked = found[np.argsort(level, kind="stable")]
            first = n - _needed(n, percent)
            own, left = [], []
            if n < limit:
                i, j = np.triu_indices(min(n, first + 2), 1)
                own.append(mix(ranked[i] + mix(ranked[j])))
                left.append(n - j + 1)
            if n * 100 >= limit * percent:
                own.append(ranked[: first + 1])
                left.append(n - np.arange(first + 1))
            ids.append(doc_id)
            sizes.append(n)
            common.append(int(100 * level.mean()))
            keys.append(np.concatenate(own).view(np.int64))
            rests.append(np.concatenate(left))
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        found = pa.StructArray.from_arrays([
            pa.array(np.concatenate(keys) if keys else [], pa.int64()),
            pa.array(np.concatenate(rests).astype(np.int32) if keys else [], pa.int32())], ["key", "rest"])
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(common, pa.int32()),
                               pa.ListArray.from_arrays(pa.array(offsets), found)], ["doc_id", "n", "common", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows = list(_shingle_sets(part, width))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                                   pa.array([r[1].tobytes() for r in rows], pa.binary())], ["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
            both = np.concatenate([x, y])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _perhaps_similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("n", "left", "right")))
        keep = [(100 + percent) * _least_difference(left, right) <= (100 - percent) * n for n, left, right in rows]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _not_unlike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` without those that the outlines of their sets prove
    less similar than asked."""
    outlines = sets.where("n > 0").select("doc_id", "n", "outline")
    return (
        pairs.join(outlines.toDF("a", "n_a", "left"), "a").join(outlines.toDF("b", "n_b", "right"), "b")
        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "left", "right")
        .mapInArrow(partial(_perhaps_similar, percent=percent), "a long, b long").distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = texts.join(named, "doc_id", "left_semi").mapInArrow(
        partial(_sets, width=width), "doc_id long, shingles binary")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        partial(_similar, percent=percent), "a long, b long")


def near_duplicate_classes(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id`` (the smallest
    ``doc_id`` it reaches over links, its own included).

    A text of fewer than ``width`` words has all of them as its one shingle; a
    null text or one without words has none and links with nothing.  Rows that
    repeat a ``doc_id`` count as one document that links through either text.
    Rows without a ``doc_id`` take part in no link but that of equal sets.
    """
    spark = docs.sparkSession
    work = Workspace.for_job(spark, "llm/near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = work.write(texts.mapInArrow(partial(_profile, width=width), _PROFILE), "profile")
    sets = profile.where("chunk is null")
    classes = work.write(sets.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("n").alias("n")),
                         "classes")
    sizes = dict(classes.where("n between 1 and 200").groupBy("n").count().collect())
    levels = spark.sparkContext.broadcast(shingle_levels(profile))
    keys = texts.mapInArrow(
        partial(_keys, width=width, percent=percent, limit=changeover(sizes, percent), levels=levels), _KEYS)
    keys = keys.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    entries = keys.select("doc_id", "n", "common", F.inline("keys")).select(
        "key", F.struct("doc_id", "n", "rest").alias("at"), "common")

    # Most keys belong to one set alone.  They are dropped by a plain count before anything else is known of a key;
    # the count looks at every column, so that Spark makes and shuffles the sets' keys once for both sides.
    whole = F.count_if(F.col("at").isNotNull() & (F.col("at.n") + F.col("at.rest") + F.col("common") >= 0))
    repeated = entries.groupBy("key").agg(whole.alias("members")).where("members > 1")
    shared = work.write(entries.join(repeated, "key", "left_semi"), "shared")
    # The set with the most common shingles comes first: of edited copies, the one edited least.
    heads = shared.groupBy("key").agg(
        F.min_by("at", F.struct(-F.col("common"), "at")).alias("head"), F.count(F.lit(1)).alias("members"))
    lists = work.write(shared.join(heads, "key"), "lists")
    fits = f"least(x.rest, y.rest) * {100 + percent} >= (x.n + y.n) * {percent}"

    def pairs(found: DataFrame) -> DataFrame:
        return found.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()

    to_heads = lists.where("at != head").select(F.col("head").alias("x"), F.col("at").alias("y")).where(fits)
    to_heads = work.write(pairs(to_heads), "to_heads")
    close = work.write(_not_unlike(to_heads, sets, percent), "close_to_heads")
    links = work.write(_verified(close, texts, width, percent), "links_to_heads")
    found = connected_components(links, work, "near_heads")

    # Only members that their list's first set does not reach are compared with the rest.
    labelled = (
        lists.where("members > 2").select("key", "at", "head", F.col("at.doc_id").alias("node"))
        .join(found, "node", "left")
        .select("key", "at", "head", F.coalesce("component", "node").alias("part"))
    )
    labelled = work.write(labelled, "labelled")
    of_head = labelled.where("at = head").select("key", F.col("part").alias("head_part"))
    others = labelled.where("at != head")
    apart = others.join(of_head, "key").where("part != head_part").select("key", F.col("at").alias("x"), F.col("part").alias("x_part"))
    others = others.select("key", F.col("at").alias("y"), F.col("part").alias("y_part"))
    rest = pairs(apart.join(others, "key").where("x_part != y_part").where(fits))
    rest = work.write(_not_unlike(rest.join(to_heads, ["a", "b"], "left_anti"), sets, percent), "close_apart")
    more = work.write(_verified(rest, texts, width, percent), "links_apart")
    found = connected_components(found.toDF("a", "b").union(more), work, "all")

    by_class = classes.join(found, classes["first_id"] == found["node"], "left").select(
        "high", "low", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(by_class, ["high", "low"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: the
    one with the smallest ``doc_id``.  Rows without a ``doc_id`` stay."""
    classes = near_duplicate_classes(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(classes.distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every row of the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(table_path(folder, "documents")))
