"""Removing lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines are near copies when one changed, added or missing word makes them
equal and both have at least five words; shorter lines repeat only when they are
equal.  Near copies are found by their deletion neighbourhoods: a line stands for
all variants of it with one word left out, and two near copies share a variant.
Lines are compared by hashed keys:

1. Lines with equal words are one text with its earliest place.
2. A near copy has the same first or the same second half.  Texts that share no
   half with another text are done; this is most of them.
3. The others emit their variants.  A changed word leaves equal variants of both
   lines at the same position; a missing word makes the shorter line a variant
   of the longer one.
4. Pairs found this way are verified word by word, and a line goes if its text or
   a near copy of it stands earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace

LEAST_WORDS = 5  # in a shorter line, one other word often makes another meaning


def _words(line: Column) -> Column:
    for space in "\t\r\x0b\x0c":  # splitting at one character is much faster than at a pattern
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).select(
        F.struct("doc_id", "line").alias("place"), "content")


def _without(words: Column, at: Column) -> Column:
    return F.concat(F.slice(words, 1, at), F.slice(words, at + 2, F.size(words)))


def _halves(words: Column) -> Column:
    """Keys of both halves of a line, as split for a near copy of its own length
    or longer, and for one a word shorter."""
    keys = []
    for length in (F.size(words), F.size(words) - 1):
        half = F.floor(length / 2).cast("int")
        rest = length - half
        keys += [F.xxhash64(length, F.lit(0), F.slice(words, 1, half)),
                 F.xxhash64(length, F.lit(1), F.slice(words, F.size(words) - rest + 1, rest))]
    return F.array(*keys)


def _near(a: Column, b: Column) -> Column:
    """Whether one changed, added or missing word makes the lines equal."""
    longer, shorter = F.when(F.size(a) > F.size(b), a).otherwise(b), F.when(F.size(a) > F.size(b), b).otherwise(a)
    equal = F.zip_with(F.slice(longer, 1, F.size(shorter)), shorter, lambda x, y: x == y)
    first = F.array_position(equal, F.lit(False))  # 0 if only the last word is added
    at = F.when(first > 0, first - 1).otherwise(F.size(shorter)).cast("int")
    added = (F.size(longer) == F.size(shorter) + 1) & (_without(longer, at) == shorter)
    changed = F.size(F.filter(equal, lambda same: ~same)) == 1
    return F.when(F.size(a) == F.size(b), changed).otherwise(added)


def _variants(worded: DataFrame) -> DataFrame:
    """For each word of each line, a hash ``left`` of the line without it, and
    the line's own hash ``whole``.

    A hash is a sum over words and their places, so all variants of a line come
    from its running sums, at a cost in proportion to its length."""
    def part(seed: int, at: Column) -> Column:  # 40 bits, so no sum leaves 64
        return F.pmod(F.xxhash64(F.lit(seed), "word", at), F.lit(1 << 40))

    rows = worded.select("text", "place", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    line = Window.partitionBy("text")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left, whole = [], []
    for seed in (1, 2):
        here, moved = part(seed, F.col("at")), part(seed, F.col("at") - 1)
        left.append(F.sum(here).over(so_far) - here + F.sum(moved).over(line) - F.sum(moved).over(so_far))
        whole.append(F.sum(here).over(line))
    return rows.select("text", "place", "n", "at", F.xxhash64(*left).alias("left"), F.xxhash64(*whole).alias("whole"))


def _earliest_near(texts: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """``(text, near)``: the place of the earliest near copy of each text that
    stands before the text itself."""
    halves = texts.select("text", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high")
    close = halves.join(shared, "half").select("text").distinct()
    firsts = texts.join(close, "text").select("text", "first.doc_id", "first.line").alias("f")
    # Plain columns sort faster than the struct.
    lines = _lines(docs).select("place.doc_id", "place.line", "content").alias("l")
    same = F.col("l.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("l.line") == F.col("f.line"))
    worded = lines.join(firsts, same).select("text", F.struct("l.doc_id", "l.line").alias("place"), _words(F.col("content")).alias("words"))
    worded = work.write(worded, "candidates").where(F.xxhash64("words") == F.col("text")).dropDuplicates(["text"])
    worded = work.write(worded, "worded")

    variants = work.write(_variants(worded), "variants")
    # Lines with an equal variant at one position differ in that word alone, so the earliest serves all.
    changed = variants.select("text", "place", F.xxhash64("n", "at", "left").alias("key"))
    groups = changed.groupBy("key").agg(F.min("place").alias("near"), F.count(F.lit(1)).alias("lines")).where("lines > 1")
    found = changed.join(groups, "key").select("text", "place", "near")
    # A variant that is a line itself: the longer and the shorter line are near copies.
    longer = variants.select(F.col("text").alias("long"), F.col("place").alias("long_place"), F.col("left").alias("whole")).distinct()
    missing = longer.join(variants.where("at = 0").select("whole", "text", "place"), "whole").drop("whole")
    found = found.union(missing.select("long", "long_place", "place")).union(
        missing.groupBy("text", "place").agg(F.min("long_place")))
    found = found.where("near < place").groupBy("text").agg(F.min("near").alias("near"))
    words = worded.select(F.col("place").alias("near"), F.col("words").alias("near_words"))
    pairs = worded.join(found, "text").join(words, "near")
    return pairs.where(_near(F.col("words"), F.col("near_words"))).select("text", "near").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs(doc_id, text, ...)`` that repeat an earlier one:
    ``doc_id``, ``line`` (from 0), and ``first_doc_id`` and ``first_line``, the
    earliest line that is equal or one word away.

    Earlier means in a smaller ``doc_id``, or above in the same document.  Case
    and signs count, white space does not.  A line of fewer than five words
    repeats only an equal one; blank lines are never repeats, and null and empty
    texts have no lines.  A null ``doc_id`` comes
    before all others; rows that repeat a ``doc_id`` are one document."""
    work = Workspace.for_job(docs.sparkSession, "llm/line_dedup")
    # Choosing lines inside an array keeps Spark from splitting each line twice, for the choice and the hash.
    written = F.filter(F.array(_words(F.col("content"))), lambda words: F.size(words) > 0)
    lines = _lines(docs).select("place", F.explode(written).alias("words"))
    halves = F.when(F.size("words") >= LEAST_WORDS, _halves(F.col("words")))  # none: no near copies
    lines = work.write(lines.select("place", F.xxhash64("words").alias("text"), halves.alias("halves")), "lines")
    texts = work.write(lines.groupBy("text").agg(F.min("place").alias("first"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("copies")),
                       "texts")
    near = _earliest_near(texts, docs, work)
    repeated = texts.join(near, "text", "left").where("copies > 1 or near is not null")
    origins = repeated.select("text", F.least("first", F.coalesce("near", "first")).alias("origin"))
    return lines.select("place", "text").join(origins, "text").where("place > origin").distinct().select(
        "place.doc_id", "place.line", F.col("origin.doc_id").alias("first_doc_id"), F.col("origin.line").alias("first_line"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; a document whose
    lines all go keeps an empty text."""
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_gone", k))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]), "left").withColumn("text", text).select(*docs.columns)


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of all ``documents``."""
    return repeated_lines(spark.read.parquet(table_path(folder, "documents")))
