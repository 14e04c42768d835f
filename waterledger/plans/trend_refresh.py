"""A stored usage trend that is brought up to date month by month.

Beside the trend stands a fingerprint of each month's rows.  After a new load only months
with another fingerprint are read again; a load without changes reads no rows for the
trend at all.  A refresh writes a new version of both small tables, so a stopped one
leaves the last version as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.functions.dates import month_year
from waterledger.sources.workspace import Workspace
from waterledger.streaming.ledger_usage import row_fingerprint

_MARKS = "rym int, n long, fp1 decimal(38,0), fp2 decimal(38,0)"
_TREND = "rym int, utl string, rclass string, use decimal(28,3)"


def month_marks(ledger: DataFrame) -> DataFrame:
    """Row count and summed row fingerprints of each month.  Sums don't depend on row
    order, and tell how often each row occurs."""
    first, second = row_fingerprint(ledger.columns)
    rows = ledger.select("rym", first, second)
    return rows.groupBy("rym").agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(F.col(f"_{name}").cast("decimal(20,0)")).cast("decimal(38,0)").alias(name) for name in ("fp1", "fp2")])


def differing_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months that one of two sets of marks lacks or has otherwise."""
    both = old.withColumn("_side", F.lit(0)).unionByName(new.withColumn("_side", F.lit(1)))
    same = (F.count(F.lit(1)) == 2) & (F.count_distinct("n", "fp1", "fp2") == 1)
    return both.groupBy("rym").agg(same.alias("_same")).where(~F.col("_same")).select("rym")


def refresh_trend(work: Workspace, ledger: DataFrame) -> tuple[int, list[int]]:
    """Bring the trend in ``work`` to the state of ``ledger``; returns its version and
    the months recomputed.  Nothing is written if no month has changed."""
    spark, version = work.spark, 0
    while work.has(f"trend_{version + 1}"):
        version += 1
    old = work.read(f"marks_{version}") if version else spark.createDataFrame([], _MARKS)
    marks = work.write(month_marks(ledger), f"marks_{version + 1}")
    changed = [row.rym for row in differing_months(old, marks).collect()]  # calendar months
    if version and not changed:
        return version, []
    trend = ledger.where(F.col("rym").isin(changed)).groupBy("rym", "utl", "rclass").agg(F.sum("tot_use").cast("decimal(28,3)").alias("use"))
    if version:
        trend = work.read(f"trend_{version}").where(~F.col("rym").isin(changed)).unionByName(trend)
    work.write(trend, f"trend_{version + 1}")
    return version + 1, changed


def compare_trends(work: Workspace, before: int, after: int) -> DataFrame:
    """Yearly use per utility and class in two versions of the trend, and the number
    of months of the year that differ between them."""
    sums = [work.read(f"trend_{version}").select(month_year("rym").alias("year"), "utl", "rclass", F.lit(k).alias("_side"), "use")
            for k, version in enumerate((before, after))]
    marks = [work.read(f"marks_{version}") for version in (before, after)]
    changed = differing_months(*marks).groupBy(month_year("rym").alias("year")).agg(F.count(F.lit(1)).cast("int").alias("changed_months"))
    use = [F.sum(F.when(F.col("_side") == k, F.col("use"))).cast("decimal(28,3)").alias(name) for k, name in enumerate(("use_before", "use_after"))]
    return sums[0].unionByName(sums[1]).groupBy("year", "utl", "rclass").agg(*use).join(changed, "year", "left").select(
        "year", "utl", "rclass", "use_before", "use_after", F.coalesce("changed_months", F.lit(0)).alias("changed_months"))
