"""Loading legacy ledger extracts into a month-partitioned table.

Extracts may overlap (a month delivered twice) and contain rows loaded
twice.  A load keeps the distinct rows of valid months up to the cutover
and replaces each month it carries *whole*, through dynamic partition
overwrite: months not in the load are left alone, and loading the same
extracts again, or rerunning after a stop at any point, gives the same
table.  Spark commits a job's partitions only when every task finished,
so a stopped load leaves earlier months intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.config import CUTOVER_MONTH
from waterledger.functions.dates import month_is_valid
from waterledger.streaming.ledger_usage import row_fingerprint


def union_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    out = extracts[0]
    for e in extracts[1:]:
        out = out.unionByName(e)
    return out


def load_reason(cutover: int = CUTOVER_MONTH) -> F.Column:
    """Why a row is not loaded: ``bad_month``, ``after_cutover`` or null."""
    return (
        F.when(~F.coalesce(month_is_valid("rym"), F.lit(False)), "bad_month")
        .when(F.col("rym") > cutover, "after_cutover")
    )


def distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each distinct row of ``rows``, so two rows that differ elsewhere
    both count.  The other columns are told apart by the row's fingerprint, which is
    shuffled in their place."""
    return rows.select(*columns, *row_fingerprint(rows.columns)).distinct().select(*columns)


def loaded_rows(ledger: DataFrame, cutover: int = CUTOVER_MONTH, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows that a load of ``ledger`` keeps: distinct rows of valid months up to
    the cutover.  With ``columns`` each of them has only these."""
    kept = ledger.where(load_reason(cutover).isNull())
    return kept.distinct() if columns is None else distinct_rows(kept, columns)


def write_month_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamic partition overwrite: only the partitions present in ``df`` are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def load_ledger_months(
    extracts: Sequence[DataFrame],
    table_path: str,
    quarantine_path: str,
    cutover: int = CUTOVER_MONTH,
) -> None:
    """Load extracts into the month table and the quarantine.

    Loadable rows are deduplicated across all extracts (one shuffle on the
    full row), then rebalanced by month: adaptive execution splits a large
    month into several files of the advisory size and packs small months
    together, so files stay well sized from a laptop extract to a
    cluster-sized ledger.  Rows of bad or post-cutover months go to the
    quarantine as delivered, with their reason; the month filter reaches
    the scan, so that write reads only those rows.
    """
    rows = union_extracts(extracts).withColumn("_reason", load_reason(cutover))
    columns = [c for c in rows.columns if c != "_reason"]
    loadable = rows.where(F.col("_reason").isNull()).select(*columns).distinct().hint("rebalance", "rym")
    write_month_partitions(loadable, table_path, ["rym"])
    rejected = rows.where(F.col("_reason").isNotNull()).select(*columns, F.col("_reason").alias("reason"))
    write_month_partitions(rejected.hint("rebalance", "reason", "rym"), quarantine_path, ["reason", "rym"])
