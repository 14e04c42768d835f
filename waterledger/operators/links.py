"""Following parent links to their end, with pointer jumping.

Each node has at most one parent.  Following parents from a node either
stops at a node without a parent (its root) or enters a cycle.  Pointer
jumping doubles the distance covered by every node's pointer at each
round, so a chain of length d resolves in about log2(d) joins of the node
table with itself instead of d.  Rounds run until nothing changes; lineage
is cut every round with a reliable checkpoint so the plan stays short and
a lost executor recomputes one round only.

Cycles: the least node on a cycle is taken as the root of every node that
reaches the cycle.  Cycle nodes are found as the nodes that stay in the
image of the pointer map when it stops shrinking (a node on a tail cannot
stay there), their least member is found by one more pointer jumping pass
over the cycle nodes alone, and the cycles are then cut at that member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.sources.workspace import shared_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _jump_until_stable(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Resolve ``(node, ptr, dist)`` rows, where ``ptr = node`` marks a root,
    to the root of every node and the links followed to reach it."""
    cur = nodes
    for _ in range(max_rounds):
        step = cur.alias("a").join(
            cur.select(F.col("node").alias("_n"), F.col("ptr").alias("_p"), F.col("dist").alias("_d")),
            F.col("a.ptr") == F.col("_n"),
        ).select(
            F.col("a.node").alias("node"),
            F.col("_p").alias("ptr"),
            (F.col("a.dist") + F.col("_d")).alias("dist"),
            (F.col("_p") != F.col("a.ptr")).alias("_moved"),
        )
        step = _checkpointed(step)
        if step.where("_moved").limit(1).count() == 0:
            return step.drop("_moved")
        cur = step.drop("_moved")
    raise RuntimeError("link following did not settle; are there cycles left?")


def follow_links(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root and depth of every node of ``edges(node, parent)``.

    ``parent`` is null, equal to ``node`` or absent from the node column
    for a root.  Returns ``(node, root, depth)``: depth counts the links
    followed (0 for a root).  A node whose path enters a cycle gets the
    cycle's least node as root and the links followed until first reaching
    it as depth.
    """
    node_ids = edges.select(F.col("node").alias("_id"))
    parent = (
        edges.join(node_ids, edges["parent"] == node_ids["_id"], "left")
        .select(
            "node",
            F.when(F.col("_id").isNotNull() & (F.col("parent") != F.col("node")), F.col("parent"))
            .otherwise(F.col("node")).alias("parent"),
        )
    )
    parent = _checkpointed(parent)

    # 1. Pointer image: shrinks each round until only roots and cycle nodes remain.
    ptr = parent.select("node", F.col("parent").alias("ptr"))
    image_size = ptr.select("ptr").distinct().count()
    for _ in range(max_rounds):
        nxt = ptr.alias("a").join(
            ptr.select(F.col("node").alias("_n"), F.col("ptr").alias("_p")), F.col("a.ptr") == F.col("_n")
        ).select(F.col("a.node").alias("node"), F.col("_p").alias("ptr"))
        nxt = _checkpointed(nxt)
        size = nxt.select("ptr").distinct().count()
        ptr = nxt
        if size == image_size:
            break
        image_size = size
    survivors = ptr.select(F.col("ptr").alias("node")).distinct()
    on_cycle = (
        survivors.join(parent, "node")
        .where(F.col("parent") != F.col("node"))
        .select("node", "parent")
    )

    # 2. Least node of each cycle: pointer jumping with a running minimum.
    ring = on_cycle.select("node", F.col("parent").alias("ptr"), F.least("node", "parent").alias("low"))
    for _ in range(max_rounds):
        nxt = ring.alias("a").join(
            ring.select(F.col("node").alias("_n"), F.col("ptr").alias("_p"), F.col("low").alias("_l")),
            F.col("a.ptr") == F.col("_n"),
        ).select(
            F.col("a.node").alias("node"), F.col("_p").alias("ptr"),
            F.least(F.col("a.low"), F.col("_l")).alias("low"),
            (F.least(F.col("a.low"), F.col("_l")) != F.col("a.low")).alias("_changed"),
        )
        nxt = _checkpointed(nxt)
        if nxt.where("_changed").limit(1).count() == 0:
            ring = nxt.drop("_changed")
            break
        ring = nxt.drop("_changed")
    cycle_roots = ring.where(F.col("node") == F.col("low")).select(F.col("node").alias("_root"))

    # 3. Cut every cycle at its least node, then resolve the forest.
    cut = parent.join(cycle_roots, parent["node"] == cycle_roots["_root"], "left").select(
        "node",
        F.when(F.col("_root").isNotNull(), F.col("node")).otherwise(F.col("parent")).alias("ptr"),
    )
    start = cut.select(
        "node", "ptr", F.when(F.col("ptr") == F.col("node"), 0).otherwise(1).alias("dist")
    )
    resolved = _jump_until_stable(_checkpointed(start), max_rounds)
    return resolved.select("node", F.col("ptr").alias("root"), F.col("dist").cast("int").alias("depth"))
