"""Exact top-k search by inner product, in three phases with a uniform threshold.

Every vector is cut into slices of dimensions, and a score is the sum of one
partial score a slice.  Vectors lie in blocks; every block meets every block of
queries once in each pass:

1. Each block takes the best partial scores of each slice for a query, works out
   those vectors' whole scores, and reports its k-th best.  At least k vectors
   reach the largest of these, so it is a safe cutoff for the query.
2. A vector that reaches the cutoff must reach ``cutoff / slices`` in one slice
   at least.  Each block collects the entries that do.
3. Their whole scores are resolved exactly; those at or above the cutoff are
   ranked, at most k from a block.

Scores are integers, so results are exact and equal on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace

SLICES = 2
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
LANE_BLOCKS = 64  # blocks that meet a tile of queries in one task, about
TILE_GROUPS = 16  # groups of queries that meet a block in one task, about
SCALE = 256
QUERY_STEP = 50
BEST = 5


def scaled(embedding: Column) -> Column:
    """Components as integers: the floor of 256 times each.  Null for a vector
    that is null or has a null or non-finite component."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _matrix(rows: pa.ListArray) -> np.ndarray:
    """Rows of equal length; shorter ones end in zeros."""
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: ids, components and their number in one row."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            matrix = _matrix(part.column("vector"))
            yield pa.record_batch([
                pa.array([part.column("vec_id").to_numpy().tobytes()], pa.binary()),
                pa.array([matrix.tobytes()], pa.binary()), pa.array([matrix.shape[1]], pa.int32()),
            ], ["ids", "vectors", "width"])


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Scores of every query and vector over each slice of dimensions."""
    width = min(queries.shape[1], vectors.shape[1])
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, width)
    kind = np.float64 if largest < 2**53 else np.int64  # floats are exact, and faster, up to there
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T for a, b in zip(cuts, cuts[1:])]


def _meetings(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row in range(batch.num_rows):
            ids = np.frombuffer(batch.column("ids")[row].as_buffer(), np.int64)
            vectors = np.frombuffer(batch.column("vectors")[row].as_buffer(), np.int64)
            queries = batch.column("queries")[row].values
            query_ids = queries.field("query_id").to_numpy()
            scores = _partial_scores(_matrix(queries.field("vector")), vectors.reshape(len(ids), -1))
            yield query_ids, ids, scores, query_ids[:, None] == ids[None, :], queries.field("cutoff")


def _cutoffs(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for query_ids, ids, scores, own, _ in _meetings(batches):
        best = [np.argpartition(np.where(own, np.inf, -s), k, axis=1)[:, :k] if len(ids) > k else
                np.tile(np.arange(len(ids)), (len(query_ids), 1)) for s in scores]
        listed = np.zeros(own.shape, bool)
        for columns in best:
            np.put_along_axis(listed, columns, True, axis=1)
        row, column = np.nonzero(listed & ~own)
        total = sum(s[row, column].astype(np.int64) for s in scores)
        order = np.lexsort((-total, row))
        row, total = row[order], total[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == k - 1
        yield pa.record_batch([pa.array(query_ids[row[last]]), pa.array(total[last])], ["query_id", "cutoff"])


def _entries(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for query_ids, ids, scores, own, cutoffs in _meetings(batches):
        least = np.array([-(2**62) if c is None else c for c in cutoffs.to_pylist()], np.int64)
        enough = np.zeros(own.shape, bool)
        for s in scores:
            enough |= s >= -(-least // SLICES)[:, None]
        row, column = np.nonzero(enough & ~own)
        total = sum(s[row, column].astype(np.int64) for s in scores)
        keep = total >= least[row]
        row, found, total = row[keep], ids[column[keep]], total[keep]
        order = np.lexsort((found, -total, row))
        row, found, total = row[order], found[order], total[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield pa.record_batch([pa.array(query_ids[row[top]]), pa.array(found[top]), pa.array(total[top])],
                              ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored.
    Components count as integers (see ``scaled``).  Equal scores rank by smaller
    ``vec_id``.  Rows of the query's own ``vec_id`` are no match for it; rows
    with a null ``vec_id``, or a vector that is null or has a null or non-finite
    component, take no part.  Missing last components count as 0.  A repeated
    vector can match once a row; queries that share an id are one query, with
    the least of their vectors.  A query with fewer than ``k`` others has fewer
    matches."""
    spark = vectors.sparkSession
    work = Workspace.for_job(spark, "llm/vector_search")

    def usable(df: DataFrame) -> DataFrame:
        vector = df.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding")).alias("vector"))
        return vector.where("vec_id is not null and vector is not null")

    blocks = work.write(usable(vectors).mapInArrow(_pack, "ids binary, vectors binary, width int"), "blocks")
    wanted = usable(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    wanted = work.write(wanted, "queries")
    groups = max(1, -(-wanted.count() // QUERY_ROWS))
    held = max(1, blocks.count())
    spread = max(min(held, LANE_BLOCKS), -(-held // LANE_BLOCKS))
    tiles = -(-groups // TILE_GROUPS)
    tasks = spread * tiles
    blocks = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
                           F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int").alias("lane"))
    blocks = blocks.repartition(tasks, "tile", "lane")

    def meet(asked: DataFrame) -> DataFrame:
        packed = asked.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("group")).agg(
            F.collect_list(F.struct("query_id", "vector", "cutoff")).alias("queries"))
        packed = packed.select("queries", F.pmod("group", F.lit(tiles)).alias("tile"),
                               F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("lane"))
        # Every lane has its copy of the queries: a broadcast, chosen by the size of one, would fill the driver.
        packed = packed.repartition(tasks, "tile", "lane").hint("merge")
        return blocks.join(packed, ["tile", "lane"]).select("ids", "vectors", "queries")

    first = meet(wanted.withColumn("cutoff", F.lit(None).cast("long")))
    cutoffs = first.mapInArrow(partial(_cutoffs, k=k), "query_id long, cutoff long")
    cutoffs = cutoffs.groupBy("query_id").agg(F.max("cutoff").alias("cutoff"))
    second = meet(wanted.join(cutoffs, "query_id", "left"))
    found = second.mapInArrow(partial(_entries, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for every fiftieth id."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
