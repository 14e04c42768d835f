"""Tables kept by a stream as one folder per batch, merged as batches add up.

Every batch writes a folder of its own, which a replay after a restart replaces.  When a
number of batches is complete that is a power of ``MERGED``, their folders are merged into
one, so a reader opens few folders however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED = 8


def covering(batches: int) -> list[tuple[int, int]]:
    """The blocks (first batch, number of batches) that hold the first ``batches``
    batches, latest first."""
    blocks, end = [], batches
    while end:
        size = 1
        while end % (size * MERGED) == 0:
            size *= MERGED
        blocks.append((end - size, size))
        end -= size
    return blocks


def folder(output: str, block: tuple[int, int]) -> str:
    return f"{output}/from={block[0]}/batches={block[1]}"


def add_block(rows: DataFrame, batch_id: int, output: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows of a batch, and merge the blocks that it completes.  ``merge``
    turns the rows of several blocks into those of one."""
    spark, size = rows.sparkSession, 1
    merge(rows).write.mode("overwrite").parquet(folder(output, (batch_id, 1)))
    while (batch_id + 1) % (size * MERGED) == 0:
        first = batch_id + 1 - size * MERGED
        parts = [folder(output, (first + k * size, size)) for k in range(MERGED)]
        size *= MERGED
        merge(spark.read.schema(rows.schema).parquet(*parts)).write.mode("overwrite").parquet(folder(output, (first, size)))


def read_blocks(spark: SparkSession, output: str, batches: int, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table after the first ``batches`` batches."""
    if not batches:
        return merge(spark.createDataFrame([], schema))
    return merge(spark.read.schema(schema).parquet(*[folder(output, block) for block in covering(batches)]))


def committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many batches a stream has finished.  Each of them has written its folder,
    empty ones too."""
    last = spark.read.text(f"{checkpoint}/commits").agg(F.max(F.col("_metadata.file_name").cast("int"))).first()[0]
    return 0 if last is None else last + 1
