"""Archive file ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.sources.dbf import register_dbf
from waterledger.sources.schemas import SCHEMAS
from waterledger.sources.workspace import Workspace


def ingest_archive_files(
    spark: SparkSession,
    files: dict[str, str],
    records_per_partition: int = 100000,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Read archive dBase files into tables with declared schemas.

    ``files`` maps a table name (``bhall``, ``uservice``, ...) to a glob of
    its dBase files.  Each table is read in parallel record ranges with the
    table's declared schema and written as Parquet; the returned tables
    are read back from there."""
    register_dbf(spark)
    ws = Workspace.for_job(spark, "archive_file_ingest", run_id)
    out = {}
    for table, pattern in files.items():
        df = (
            spark.read.format("dbf")
            .schema(SCHEMAS[table])
            .option("recordsPerPartition", records_per_partition)
            .load(pattern)
        )
        out[table] = ws.write(df, table)
    return out
