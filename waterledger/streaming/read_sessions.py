"""Stretches of time that each meter was read without a break, kept as reads arrive.

Stretches that touch are one, in whatever order and batch their reads come, so each
batch's stretches are written as they are and merged with those of other batches when
read.  A late read counts like any other and may close a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waterledger.config import BILLED_READ_CODE
from waterledger.streaming.batch_blocks import add_block, committed_batches, read_blocks

_STRETCHES = "device string, first_date date, last_date date, n_reads long"


def read_periods(reads: DataFrame) -> DataFrame:
    """Billed reads with a device and a valid period, each a stretch of one read."""
    return reads.where(
        (F.col("transactioncode") == BILLED_READ_CODE) & (F.col("device") != "") & (F.col("fromdate") <= F.col("todate"))
    ).select("device", F.col("fromdate").alias("first_date"), F.col("todate").alias("last_date"), F.lit(1).cast("long").alias("n_reads"))


def merge_stretches(stretches: DataFrame) -> DataFrame:
    """Join stretches of a device that share a day or follow each other directly.

    They are summed up per first day before they are ordered, so a device has a row a
    day at most in one task."""
    days = stretches.groupBy("device", "first_date").agg(F.max("last_date").alias("last_date"), F.sum("n_reads").alias("n_reads"))
    order = Window.partitionBy("device").orderBy("first_date")
    reach = F.max("last_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.withColumn("_new", F.when(F.col("first_date") <= F.date_add(reach, 1), 0).otherwise(1))
    numbered = begins.withColumn("_stretch", F.sum("_new").over(order))
    return numbered.groupBy("device", "_stretch").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("n_reads").alias("n_reads")).drop("_stretch")


def run_read_sessions(spark: SparkSession, source_dir: str, file_pattern: str, schema: StructType, checkpoint: str, output: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Process the read files in ``source_dir`` that arrived since the last call with
    this ``checkpoint``, and return all stretches."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        read_periods(reader.parquet(source_dir)).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch_id: add_block(rows, batch_id, output, merge_stretches))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_blocks(spark, output, committed_batches(spark, checkpoint), _STRETCHES, merge_stretches)
