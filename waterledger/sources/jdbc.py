"""Reading from and replacing tables in a billing database over JDBC.

A summarising query can run inside the database and be read in parallel
ranges of a numeric column; a small table (a study cohort) can be replaced
next to the database's own tables.  The JDBC driver of the database must be
on Spark's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.operators.relational import normalize_names


# Rows per round trip; some drivers default to ten, which makes large reads
# latency-bound.
DEFAULT_FETCH_SIZE = 10_000


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` in the database and read its result; with a partition
    column, ``num_partitions`` range queries run in parallel.  Bounds not
    given are taken from the column's minimum and maximum, computed by the
    database."""
    options = {"fetchsize": str(DEFAULT_FETCH_SIZE), **(properties or {})}
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            bounds = read_query(
                spark, url, f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) b",
                properties=properties,
            ).first()
            lower = bounds["lo"] if lower is None else lower
            upper = bounds["hi"] if upper is None else upper
        if lower is not None and upper is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", num_partitions)
            )
    return normalize_names(reader.load(), "lower")


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` with ``df`` (upper-case column names), whether or not it exists."""
    writer = normalize_names(df, "upper").write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
