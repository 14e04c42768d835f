"""Mixing the sources of a corpus to target weights.

The words of each source, document after document, are packed into blocks of a
fixed length.  The mix is a row of output shards with equally many slots:

1. Each shard draws how many of its slots go to each source: a multinomial draw,
   taken systematically (one random offset a shard), so that every count is
   within one of its mean.  The draw is made from the sources' side, so a source
   meets only the shards that have slots for it, however many sources there are.
2. A source's slots are numbered over all shards.  A number picks a pass over the
   source and a place in it; a pseudorandom permutation of the pass's block
   numbers (a swap-or-not shuffle, for any number of blocks) turns the place into
   a block.  Each block thus comes once before any comes again.
3. Slots and blocks are joined by source and block number.

Everything follows from a seed and the rows, so reruns agree, and no step
holds a source, or any other group that grows with the data, in one task.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 1024
CHUNK_SLOTS = 1 << 16  # slots of a source that are numbered together
MOST_PASSES = 3  # how often the mix may take a word
RUN_DOCUMENTS = 4096  # documents whose places are worked out together
SHUFFLE_ROUNDS = 16


def source_targets(sizes: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """Target words of each source of ``sizes(source, source_size)``.

    Sources in order of code point, null last, weigh 1, 2, 3, 1, 2, 3 and so on,
    and share the total of all sizes.  A target stops at ``passes`` times the
    source's size; the rest is shared again by weight.  All targets are then
    ``min(passes * size, level * weight)`` for one level, which is found by
    going through the sources in the order in which they fill up."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sizes.select("source", "source_size", (F.pmod(F.row_number().over(order) - 1, F.lit(3)) + 1).alias("weight"))
    full = F.col("source_size") * passes
    filling = Window.orderBy(full / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level).withColumn("fills", F.col("level") > full / F.col("weight"))
    # Sources fill in order, so the level that counts is the first that its source does not exceed.
    settled = F.min(F.when(~F.col("fills"), F.struct(full / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(full.cast("double"), F.coalesce(settled * F.col("weight"), full.cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def shuffled(place: Column, count: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``count - 1`` puts ``place``."""
    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*seed, step), count) - x, count)
        pair = F.greatest(x, partner)
        return F.when(F.pmod(F.xxhash64(*seed, step, pair), F.lit(2)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), place.cast("long"), swap)


def _placed(docs: DataFrame, work: Workspace) -> DataFrame:
    """Each document's number of words and place in the words of its source."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = work.write(rows, "sizes")
    runs = max(1, rows.count() // RUN_DOCUMENTS)
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "size"), F.lit(runs)))
    lengths = rows.groupBy("source", "run").agg(F.sum("size").alias("words"))
    starts = lengths.select("source", "run", (F.sum("words").over(Window.partitionBy("source").orderBy("run")) - F.col("words")).alias("run_start"))
    within = Window.partitionBy("source", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    same = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.run") == F.col("s.run"))
    return placed.join(starts.alias("s"), same).select("doc_id", "d.source", "size", (F.col("before") + F.col("run_start")).alias("start"))


def mix_plan(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a mix of ``docs(doc_id, text, source, ...)`` takes.

    Returns the documents with their words' places (``doc_id``, ``source``,
    ``size``, ``start``), the sources (``source``, ``source_size``, ``target``,
    ``blocks``), and the slots (``shard``, ``source``, ``pass``, ``block``)."""
    work = Workspace.for_job(docs.sparkSession, "llm/source_mix")
    placed = work.write(_placed(docs, work), "placed")
    sources = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = sources.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS).cast("long"))
    # A last block may be short, so a source gets slots by the mean length of its blocks.
    slots = F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)
    sources = work.write(sources.withColumn("slots", slots), "sources")
    total = float(sources.agg(F.sum("slots")).first()[0] or 0)
    shards = max(1, round(total / SHARD_SLOTS))
    # Sources share out the numbers from 0 to the total.  Every shard holds one of ``shards`` numbers in a row, a
    # different one of each such row, so it draws as if with one random offset.
    up_to = F.sum("slots").over(Window.orderBy(F.col("source").isNull(), "source")) + random.Random(seed).random()
    numbers = sources.where("slots > 0").withColumn("up_to", up_to).select(
        "source", "blocks", F.ceil(F.col("up_to") - F.col("slots")).alias("from"), F.ceil("up_to").alias("end"))
    chunks = numbers.where(F.col("from") < F.col("end")).select(
        "*", F.explode(F.sequence("from", F.col("end") - 1, F.lit(CHUNK_SLOTS))).alias("low"))
    chunks = chunks.repartition("source", "low")  # from a row a source to many tasks
    last = F.least(F.col("low") + CHUNK_SLOTS, "end") - 1
    numbered = chunks.select("source", "blocks", "from", F.explode(F.sequence("low", last)).alias("number")).select(
        "source", "blocks", (F.col("number") - F.col("from")).alias("slot"),
        shuffled(F.pmod("number", F.lit(shards)), F.lit(shards), F.lit(seed)).alias("shard"))
    numbered = numbered.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).where(F.col("pass") < MOST_PASSES)
    block = shuffled(F.pmod("slot", "blocks"), F.col("blocks"), F.lit(seed), F.coalesce("source", F.lit("")), F.col("pass"))
    slots = work.write(numbered.select("shard", "source", "pass", block.alias("block")), "slots")
    return placed, sources.drop("slots"), slots


def _taken_parts(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """The words of each document that lie in a block of the mix: ``first``
    (from 0), ``words`` and how many ``times`` the mix takes them."""
    times = slots.groupBy("source", "block").agg(F.count(F.lit(1)).alias("times")).alias("t")
    end = F.col("start") + F.col("size")
    parts = placed.where("size > 0").select("*", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block")).alias("p")
    lower = F.greatest(F.col("p.start"), F.col("p.block") * BLOCK_WORDS)
    upper = F.least(F.col("p.start") + F.col("p.size"), (F.col("p.block") + 1) * BLOCK_WORDS)
    same = (F.col("p.block") == F.col("t.block")) & F.col("p.source").eqNullSafe(F.col("t.source"))
    return parts.join(times, same, "left").select(
        "p.doc_id", "p.source", "p.size", "p.start", (lower - F.col("p.start")).alias("first"),
        (upper - lower).alias("words"), F.coalesce("times", F.lit(0)).alias("times"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``size`` in words, its
    source's ``source_size`` and ``target``, and ``taken``, the words that the
    mix takes of it, repeats counted (at most three times its size).

    A null source is a source of its own.  A null text, or one without words,
    has a size of 0 and is taken 0 times."""
    placed, sources, slots = mix_plan(docs, seed)
    taken = _taken_parts(placed, slots).groupBy("doc_id", "source", "size", "start").agg(
        F.sum(F.col("words") * F.col("times")).alias("taken"))
    empty = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    rows = taken.unionByName(empty).alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def _runs(spans: Column) -> Column:
    """Spans in order, with those that follow each other directly made one."""
    def add(runs: Column, span: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["first"].alias("first"), (last["words"] + span["words"]).alias("words"))
        return F.when(last["first"] + last["words"] == span["first"], F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(longer))).otherwise(
            F.concat(runs, F.array(F.struct(span["first"].alias("first"), span["words"].alias("words")))))

    return F.aggregate(spans, F.array().cast("array<struct<first: bigint, words: bigint>>"), add)


def mix_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents with the columns of ``docs``: for each of up to three
    passes over a document, a row for every unbroken run of words that the pass takes,
    with the white space before them.  Distant parts never share a row.  A document that
    the mix leaves out has no row.  All columns but ``text`` and ``n_chars`` stay as they
    are, whatever their names."""
    placed, _, slots = mix_plan(docs, seed)
    spans = _taken_parts(placed, slots).where("times > 0").groupBy("doc_id", "source", "size", "start").agg(
        F.collect_list(F.struct("first", "words", "times")).alias("spans"))
    key = ["doc_id", "source", "size"]
    # Repeated rows are told apart by number, which is 1 for all others.
    spans = spans.withColumn("copy", F.row_number().over(Window.partitionBy(*key).orderBy("start"))).alias("m")
    texts = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    texts = texts.withColumn("copy", F.row_number().over(Window.partitionBy(*key).orderBy("text"))).alias("d")
    same = F.lit(True)
    for name in (*key, "copy"):
        same = same & F.col(f"d.{name}").eqNullSafe(F.col(f"m.{name}"))
    taken = texts.join(spans, same).select("d.row", "d.text", "d.size", F.array_sort("spans").alias("spans"))
    passes = F.sequence(F.lit(1), F.array_max("spans.times").cast("int"))
    runs = F.flatten(F.transform(passes, lambda number: _runs(F.filter("spans", lambda span: span["times"] >= number))))
    taken = taken.select("row", "text", "size", runs.alias("runs"))
    whole = F.forall("runs", lambda run: run["words"] == F.col("size"))
    taken = taken.withColumn("pieces", F.when(~whole, F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))))
    parts = F.transform("runs", lambda run: F.when(run["words"] == F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice("pieces", (run["first"] + 1).cast("int"), run["words"].cast("int")), "")))
    taken = taken.select("row", F.explode(parts).alias("part"))
    new = {"text": F.col("part"), "n_chars": F.char_length("part")}
    return taken.select(*[new[field.name].cast(field.dataType).alias(field.name) if field.name in new else F.col("row")[field.name].alias(field.name)
                          for field in docs.schema])


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document of ``documents``."""
    return mixed_documents(spark.read.parquet(table_path(folder, "documents")))
