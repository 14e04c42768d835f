"""Groups of things that links tie together, and full joins with hot keys.

Components come from alternating star operations: every node is tied to the least
node next to it, first from above and then from below, until nothing changes.  The number
of links never grows, minima are aggregated partially before they are shuffled, and the
number of rounds grows with the logarithm of the longest chain.  Each round is
checkpointed, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.sources.workspace import shared_dir


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of every node to the least one: those above the node
    (``upward``), or those below it and the node itself."""
    if upward:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_least"))
    joined = links.join(least, F.col("high") == F.col("_node")).withColumn("_least", F.least("_least", "_node"))
    if upward:
        tied = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("_least").alias("low"))
    else:
        tied = joined.select(F.explode(F.array("low", "high")).alias("high"), F.col("_least").alias("low"))
    return tied.where(F.col("high") != F.col("low")).distinct()


def linked_groups(links: DataFrame, thing: str, tie: str, max_rounds: int = 64) -> DataFrame:
    """The group of every non-null ``thing`` that shares a ``tie`` with others, directly
    or through further ones: rows of ``thing`` and ``group``, the group's least thing.

    ``links`` has one row per link of a thing to a tie.  Things are numbers.  A null
    tie links nothing.  A tie of many things becomes a star around its least one, not
    all pairs of them."""
    shared_dir(links.sparkSession)
    known = links.where(F.col(thing).isNotNull()).select(F.col(thing).alias("_thing"), F.col(tie).alias("_tie")).distinct()
    centres = known.where(F.col("_tie").isNotNull()).groupBy(F.col("_tie").alias("_t")).agg(F.min("_thing").alias("low"))
    pairs = known.join(centres, F.col("_tie") == F.col("_t")).select(F.col("_thing").alias("high"), "low")
    pairs = pairs.where(F.col("high") != F.col("low")).distinct().checkpoint()
    state = None
    for _ in range(max_rounds):
        pairs = _stars(_stars(pairs, upward=True), upward=False).checkpoint()
        # Links only ever move to lesser nodes, so equal sums mean that none has moved.
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.col("low").cast("decimal(38,0)")), F.sum(F.col("high").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"groups did not settle in {max_rounds} rounds")
    things = known.select("_thing").distinct()
    return things.join(pairs, F.col("_thing") == F.col("high"), "left").select(
        F.col("_thing").alias(thing), F.coalesce("low", "_thing").alias("group"))


def full_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """All columns of both sides: matching rows, and each side's rows without a match.

    Spark can split a hot key's rows over tasks in left joins and anti joins, but not in
    full joins, so this is one of each.  Column names must differ between the sides.  A
    null key matches nothing."""
    matched = left.join(right, left[left_key] == right[right_key], "left")
    keys = left.select(F.col(left_key).alias("_key")).distinct()
    alone = right.join(keys, right[right_key] == F.col("_key"), "left_anti")
    return matched.unionByName(alone, allowMissingColumns=True)
