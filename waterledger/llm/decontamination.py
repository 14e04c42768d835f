"""Finding benchmark passages in documents, word substitutions included.

Words of both sides become hashes.  Documents' keys, hashes of the words that a mask with
gaps leaves at each position, are joined with the keys of the benchmark, and every hit
puts a passage at one place in a document, where all of its words are compared.  A document holds
a passage if at least four in five words agree

* over any stretch of at least 13 words of the passage, or all of a shorter one, or
* over all of a passage of 11 to 25 words, with one word added or left out.

In a longer passage with an added or missing word, a stretch on one side of it
shows.  The keys are chosen so that no such place goes without a hit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.operators.broadcast import broadcast_if_small
from waterledger.sources.tables import table_path

SHARE = 0.8
STRETCH = 13  # words that show a leak, however long the passage
SHIFTED = (11, 2 * STRETCH - 1)  # lengths of passages that are also compared with one word added or left out
SHORTEST = 3
# Masks of word positions that make the keys, and the shortest and longest passages that need them.
# The first one hits every stretch of 13 words or more with one in five changed; the others hit every
# shorter passage, and parts of passages with one word added or left out.
KEYS = (((0, 1, 3, 4), STRETCH, None), ((0, 1, 2), SHORTEST, SHIFTED[1]), ((0, 1, 3), SHORTEST + 1, SHIFTED[1]))


def _word_hashes(text: Column) -> Column:
    words = F.split(F.trim(F.lower(text)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _keys(words: Column, at: Column, needed: Callable[[int, int | None], Column]) -> Column:
    """The keys at a position; null where a passage doesn't need one, or where it would
    go over the end."""
    return F.array(*[
        F.when(needed(least, most) & (at + steps[-1] < F.size(words)),
               F.xxhash64(F.lit(number), *[F.get(words, at + step) for step in steps]))
        for number, (steps, least, most) in enumerate(KEYS)])


def _covered(words: Column, at: Column) -> Column:
    """A hash of all words that the keys at a position cover; null before the first word."""
    return F.when(at >= 0, F.xxhash64(*[F.get(words, at + step) for step in range(max(steps[-1] for steps, *_ in KEYS) + 1)]))


def _longest_stretch(agree: Column) -> Column:
    """Begin and length of the longest stretch of ``agree`` with at least four in
    five true.

    True counts 1 and false -4, so a stretch is good if the running sum ends no
    lower than it began; ``lows`` holds where the sum first fell to 0, -1, -2..."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("at"), F.array(F.lit(0)).alias("lows"),
                     F.lit(0).alias("begin"), F.lit(0).alias("length"))

    def add(x: Column, same: Column) -> Column:
        total, at = x["sum"] + F.when(same, 1).otherwise(-4), x["at"] + 1
        more = -total - F.size(x["lows"]) + 1
        begin = F.when(total >= 0, 0).otherwise(F.coalesce(F.get(x["lows"], -total), at))
        longer = at - begin > x["length"]
        return F.struct(
            total.alias("sum"), at.alias("at"),
            F.when(more > 0, F.concat(x["lows"], F.array_repeat(at, more))).otherwise(x["lows"]).alias("lows"),
            F.when(longer, begin).otherwise(x["begin"]).alias("begin"),
            F.when(longer, at - begin).otherwise(x["length"]).alias("length"))

    return F.aggregate(agree, start, add, lambda x: F.struct(x["begin"], x["length"]))


def _same_shifted(agree: Column) -> Column:
    """The most words that agree if the document's words move by one place, once,
    from some word of the passage on or up to it."""
    names = ["here", "before", "after", "to_before", "to_after", "from_before", "from_after"]
    start = F.struct(*[F.lit(0).alias(name) for name in names])

    def add(x: Column, same: Column) -> Column:
        count = {name: same[name].cast("int") for name in names[:3]}
        totals = [x[name] + count[name] for name in names[:3]]
        totals += [F.greatest(x[f"to_{side}"], x["here"]) + count[side] for side in names[1:3]]
        totals += [F.greatest(x[f"from_{side}"], x[side]) + count["here"] for side in names[1:3]]
        return F.struct(*[total.alias(name) for name, total in zip(names, totals)])

    return F.aggregate(agree, start, add, lambda x: F.greatest(*[x[name] for name in names if name not in names[1:3]]))


def passages_found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: ``doc_id``, ``item_id``, ``first_word``
    (where in the document the shared words begin, in words from 0),
    ``same_words`` (how many agree) and ``item_words``, one row for each document
    and passage at its best place.

    ``docs`` holds ``doc_id`` and ``text``, ``benchmark`` holds ``item_id`` and
    ``text``.  Words are runs of letters and digits, in any case.  A passage of
    fewer than three words, a null text and an empty one match nothing.  Rows
    without a ``doc_id`` or an ``item_id`` are searched like others; repeated rows
    count as one."""
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("passage"))
    items = items.where(F.size("passage") >= SHORTEST).distinct()
    size = F.size("passage")
    places = items.select("item_id", "passage", F.posexplode("passage").alias("item_at", "_"))
    keys = _keys(F.col("passage"), F.col("item_at"), lambda least, most: size >= least if most is None else size.between(least, most))
    seeds = places.select(
        F.col("item_id").alias("_item"), F.xxhash64("passage").alias("_passage"), size.alias("_size"), "item_at",
        _covered(F.col("passage"), F.col("item_at") - 1).alias("_before"), F.explode(keys).alias("key")).where("key is not null").distinct()

    texts = docs.select("doc_id", _word_hashes(F.col("text")).alias("words")).withColumn("_text", F.xxhash64("words"))
    positions = texts.select("doc_id", "_text", "words", F.posexplode("words").alias("at", "_"))
    keyed = positions.select("doc_id", "_text", "words", "at", F.explode(_keys(F.col("words"), F.col("at"), lambda least, most: F.lit(True))).alias("key"))
    begin = (F.col("at") - F.col("item_at")).alias("begin")
    # Only the words in reach of the passage go on: its own, one before and one after.
    reach = F.slice("words", F.greatest("begin", F.lit(1)), F.col("_size") + 2).alias("reach")
    known = broadcast_if_small(seeds)
    if known is seeds:
        # The keys are shuffled, so they go without words; a text's words are fetched for its hits.
        hits = keyed.drop("words").join(seeds, "key").select(
            F.col("doc_id").alias("_doc"), F.col("_text").alias("_of"), begin, "_item", "_passage", "_size").distinct()
        hits = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_of")))
        hits = hits.select("doc_id", "begin", "_item", "_passage", reach)
    else:
        # Hits are found where the text is.  One that follows another of the same place tells nothing new.
        follows = F.coalesce(_covered(F.col("words"), F.col("at") - 1) == F.col("_before"), F.lit(False))
        hits = keyed.join(known, "key").where(~follows).withColumn("begin", begin)
        hits = hits.select("doc_id", "begin", "_item", "_passage", reach).distinct()
    hits = hits.join(broadcast_if_small(items), F.col("_item").eqNullSafe(F.col("item_id")) & (F.col("_passage") == F.xxhash64("passage")))

    def same(word: Column, at: Column) -> Column:
        return F.coalesce(F.get("reach", F.least("begin", F.lit(1)) + at) == word, F.lit(False))

    agree = F.transform("passage", lambda word, k: F.struct(
        same(word, k).alias("here"), same(word, k - 1).alias("before"), same(word, k + 1).alias("after")))
    # Most hits are chance; those with too few words in reach end here, the others are compared once a place.
    compared = hits.select("doc_id", "item_id", "begin", agree.alias("agree"))
    near = F.size(F.filter("agree", lambda x: x["here"] | x["before"] | x["after"]))
    compared = compared.where(near >= SHARE * F.least(F.size("agree"), F.lit(STRETCH))).distinct()

    here = F.transform("agree", lambda x: x["here"])
    size = F.size("agree")
    measured = compared.select(
        "doc_id", "item_id", "begin", size.alias("item_words"), here.alias("here"), _longest_stretch(here).alias("stretch"),
        F.when(size.between(*SHIFTED), _same_shifted(F.col("agree"))).otherwise(0).alias("shifted"))
    long_enough = F.col("stretch.length") >= F.least("item_words", F.lit(STRETCH))
    in_stretch = F.size(F.filter(F.slice("here", F.col("stretch.begin") + 1, F.col("stretch.length")), lambda x: x))
    whole = F.col("shifted") >= SHARE * F.col("item_words")
    found = measured.where(long_enough | whole).select(
        "doc_id", "item_id", "item_words",
        F.greatest(F.when(whole, F.col("shifted")), F.when(long_enough, in_stretch)).alias("same_words"),
        F.greatest(F.col("begin") + F.when(whole, 0).otherwise(F.col("stretch.begin")), F.lit(0)).alias("first_word"))
    best = F.struct("same_words", -F.col("first_word"), "item_words")
    return found.groupBy("doc_id", "item_id").agg(F.max(best).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.same_words", "best.item_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.  Rows that
    share a ``doc_id`` go together; rows without one stay."""
    return docs.join(passages_found(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in all ``documents``."""
    tables = [spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark")]
    return passages_found(*tables)
