"""Monthly billed use per utility, kept current as ledger extracts arrive.

Extract files are read as a file stream, and a row loaded twice - in the same
extract or in a later one - counts once.  What has been counted is kept in a
table, not in streaming state, so memory does not grow with the ledger: each
row's 128-bit fingerprint with its month.  A batch is compared only with
earlier rows of the span of months that it holds; fingerprints are sorted by
month within files, so Parquet skips the rest.

Each batch writes its new rows, and their rows and use per month and utility,
to folders of its own, which are merged as batches add up (see
``batch_blocks``).  A batch replayed after a restart replaces these folders
and is compared with earlier batches only, so it counts once as well.  Monthly
usage is the sum over all batches.  A late month simply adds to its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waterledger.streaming.batch_blocks import add_block, committed_batches, folder, read_blocks

FINGERPRINT = ["_fp1", "_fp2"]

_COUNTED = "rym int, utl string, tot_use decimal(18,3), _fp1 long, _fp2 long"
_USAGE = "rym int, utl string, n_rows long, use decimal(28,3)"


def row_fingerprint(columns: list[str]) -> list[F.Column]:
    """A 128-bit fingerprint of the row: two differently seeded 64-bit
    xxHash values of all columns and a mask of which columns are null
    (hashing skips nulls, so the mask keeps a null from trading places with
    a value).  For 10^12 distinct rows the chance of any collision is about
    10^-15; hashing stays inside generated code."""
    cols = [F.col(c) for c in columns]
    mask = None
    for i, c in enumerate(cols):
        bit = F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0))
        mask = bit if mask is None else mask + bit
    return [
        F.xxhash64(F.lit(1), *cols).alias("_fp1"),
        F.xxhash64(F.lit(2), mask, *cols).alias("_fp2"),
    ]


def _by_month(counted: DataFrame) -> DataFrame:
    return counted.sortWithinPartitions("rym")


def _summed(usage: DataFrame) -> DataFrame:
    return usage.groupBy("rym", "utl").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("use").cast("decimal(28,3)").alias("use"))


def add_batch(rows: DataFrame, batch_id: int, output: str) -> None:
    """Count the rows of batch ``batch_id`` that no earlier batch held."""
    spark = rows.sparkSession
    new = rows.select(
        "rym", "utl", F.col("tot_use").cast("decimal(18,3)").alias("tot_use"), *row_fingerprint(rows.columns),
    ).dropDuplicates(FINGERPRINT)
    if batch_id > 0:
        first, last = rows.agg(F.min("rym"), F.max("rym")).first()
        counted = read_blocks(spark, f"{output}/counted", batch_id, _COUNTED, lambda blocks: blocks)
        counted = counted.where(F.col("rym").between(first, last) | F.col("rym").isNull())
        new = new.join(counted.select(*FINGERPRINT), FINGERPRINT, "left_anti").select("rym", "utl", "tot_use", *FINGERPRINT)
    add_block(new, batch_id, f"{output}/counted", _by_month)
    written = spark.read.schema(_COUNTED).parquet(folder(f"{output}/counted", (batch_id, 1)))
    add_block(written.select("rym", "utl", F.lit(1).cast("long").alias("n_rows"), F.col("tot_use").cast("decimal(28,3)").alias("use")),
              batch_id, f"{output}/usage", _summed)


def monthly_usage(spark: SparkSession, output: str, batches: int) -> DataFrame:
    """Rows and use per (month, utility) over the first ``batches`` batches; nulls are
    group values."""
    return read_blocks(spark, f"{output}/usage", batches, _USAGE, _summed)


def run_monthly_usage_stream(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str,
    schema: StructType,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every extract file in ``source_dir`` whose name matches
    ``file_pattern`` (``availableNow`` trigger) and return the monthly
    usage kept under ``output``.  Calling it again with the same
    ``checkpoint`` only processes files that arrived since."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Month folders put their column last; the declared order gives every layout the same fingerprints.
    stream = reader.parquet(source_dir).select(*schema.names)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch_id: add_batch(rows, batch_id, output))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return monthly_usage(spark, output, committed_batches(spark, checkpoint))
