"""File exchange: CSV with a header, and bundles of named results.

A bundle publishes several results together, one dataset per member, plus
a manifest listing members in order.  The manifest is written last, so a
reader that finds members in it knows that every member is complete.  A new
export into the same folder empties the manifest first, so a bundle stopped
half-way lists nothing and is not readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

NULL_TEXT = "NA"


def csv_write(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row, null written as ``NA`` and text
    quoted with double quotes where needed.  An empty string is quoted
    (``""``) so it reads back as empty text, not null."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header under a declared schema; ``NA`` reads as null.
    Quoted fields may hold line breaks, so a file is read whole by one task
    (a folder written by Spark holds one file per task)."""
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


MANIFEST = "_manifest"
MANIFEST_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("member", StringType(), False),
    StructField("n_rows", LongType(), False),
])


def bundle_export(spark: SparkSession, members: Sequence[tuple[str, DataFrame]], path: str) -> DataFrame:
    """Write each ``(name, df)`` member as its own Parquet dataset under
    ``path``, then the manifest (position, member, rows written), and
    return the manifest.  Row counts come from the written datasets."""
    names = [name for name, _ in members]
    if len(set(names)) != len(names) or MANIFEST in names:
        raise ValueError(f"member names must be unique and not {MANIFEST!r}: {names}")
    counts = []
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{path}/{MANIFEST}")
    for position, (name, df) in enumerate(members, start=1):
        target = f"{path}/{name}"
        df.write.mode("overwrite").parquet(target)
        counts.append((position, name, spark.read.parquet(target).count()))
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{path}/{MANIFEST}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST}")


def bundle_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST}")


def bundle_read(spark: SparkSession, path: str, member: str | int) -> DataFrame:
    """Read one member of a bundle by name or by 1-based position."""
    manifest = bundle_manifest(spark, path)
    if isinstance(member, int):
        found = manifest.where(F.col("position") == member).select("member").collect()
    else:
        found = manifest.where(F.col("member") == member).select("member").collect()
    if not found:
        raise KeyError(f"no member {member!r} in bundle {path}")
    return spark.read.parquet(f"{path}/{found[0]['member']}")
