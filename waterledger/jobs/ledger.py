"""Legacy ledger loading, streaming aggregation and the unified ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waterledger.config import CUTOVER_MONTH, PREMISE_SCALE, TIERS, BillingPeriod
from waterledger.functions.dates import month_is_valid
from waterledger.functions.logic import sum_nulls_as_zero
from waterledger.functions.numbers import exact_long
from waterledger.jobs import reference_sql as _sql
from waterledger.operators.broadcast import broadcast_if_small
from waterledger.plans import billing
from waterledger.plans.ledger_load import load_ledger_months
from waterledger.sources.schemas import SCHEMAS
from waterledger.sources.tables import Tables, table_path
from waterledger.sources.workspace import Workspace
from waterledger.streaming.ledger_usage import run_monthly_usage_stream

LEDGER_COLUMNS = [f.name for f in SCHEMAS["ledger"].fields]


def ledger_month_load(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Load the ledger extract into a month-partitioned table (distinct rows
    of valid months up to the cutover) with a quarantine for the rest, and
    return the loaded table.  Rerunning with the same ``run_id`` replaces
    the same months and leaves the table unchanged."""
    ws = Workspace.for_job(spark, "ledger_month_load", run_id)
    load_ledger_months([Tables(spark, base_dir).ledger], ws.path("ledger_by_month"), ws.path("quarantine"))
    return spark.read.schema(SCHEMAS["ledger"]).parquet(ws.path("ledger_by_month")).select(*LEDGER_COLUMNS)


def ledger_stream_monthly_usage(
    spark: SparkSession, base_dir: str, run_id: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Monthly billed use per utility from the ledger read as a stream of
    extract files, exact repeats counted once."""
    ws = Workspace.for_job(spark, "ledger_stream_monthly_usage", run_id)
    # A ledger is one file, or a folder of part files, with or without month folders.
    ledger = table_path(base_dir, "ledger")
    source, files = (ledger, "*.parquet") if ws.is_folder(ledger) else (base_dir, "ledger.parquet")
    return run_monthly_usage_stream(
        spark,
        source,
        files,
        SCHEMAS["ledger"],
        ws.path("checkpoint"),
        ws.path("monthly_usage"),
        files_per_batch,
    )


# Columns of the full ledger layout that the legacy extract leaves out: service dates, tiers and charges.
CURRENT_COLUMNS = ["efd", "edt", "t4_use", "t5_use", "t0_amt", *[f"t{n}_amt" for n in TIERS]]
UNIFIED_COLUMNS = LEDGER_COLUMNS + CURRENT_COLUMNS + ["lng", "lat", "source"]


def current_ledger_rows(
    headers: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    reads: DataFrame,
    blocks: DataFrame,
    cutover: int = CUTOVER_MONTH,
) -> DataFrame:
    """Current-system bills from the cutover month on, in the legacy layout.

    One row per bill and service.  It carries the meter read of the same
    account, bill date and service sequence; of several bills for one read,
    the first carries it, so every charge and every read counts once.  Legacy
    columns map as: prm <- legacy premise (current / 10000, when exact),
    srvcid <- current premise * 10 + service sequence, act <- account,
    cus <- customer-information number, units <- the account's dwelling
    units, mtr <- read device,
    utl <- utility type, rate_sch <- schedule, rym/bld <- read bill date
    (the bill's own date without a read), dys <- billed days,
    tot_use <- read total (charged usage without a read), tot_rev <- fixed,
    usage and other charges, t1..t5_use and t1..t5_amt <- the read's tiers,
    efd and edt <- first and last day of the read, t0_amt <- fixed charges.
    premiseid is the current premise, which map positions go by.
    Columns with no counterpart are null.
    """
    period = BillingPeriod(start=cutover * 100 + 1, end=99991231)
    summary = billing.bill_charge_summary(headers, lines, accounts, rates, period)
    service = ["cihis_cust", "cihis_date", "service_seq"]
    first = F.min(F.struct("rate", "utl_typ", "rsch"))
    bills = summary.groupBy("acc_rn", "prm", "old_prm", *service).agg(
        first.alias("rated"), F.sum("t_use").alias("t_use"), F.sum("t0_amt_24").alias("fixed"),
        F.sum(sum_nulls_as_zero(["t0_amt_24", "t_use_amt", "t0_amt_34"])).alias("amount"),
    ).withColumn("carrier", F.row_number().over(Window.partitionBy(*service).orderBy("acc_rn")) == 1)
    usage = billing.block_usage(reads, blocks, accounts).groupBy(
        F.col("accountnumber").alias("_r_cust"), F.col("billdate").alias("_r_date"),
        F.col("servicenumbersequence").alias("_r_seq"),
    ).agg(
        F.min("device").alias("device"), F.sum("numberofdays").cast("int").alias("numberofdays"),
        F.min("fromdate").alias("fromdate"), F.max("todate").alias("todate"), F.sum("tot_use").alias("_r_use"),
        *[F.sum(f"{kind}_{n}").alias(f"{kind}_{n}") for kind in ("blkuse", "blkamt") for n in TIERS],
    )
    joined = bills.join(
        usage,
        (bills["cihis_cust"] == usage["_r_cust"])
        & (bills["cihis_date"] == usage["_r_date"])
        & (bills["service_seq"] == usage["_r_seq"])
        & bills["carrier"],
        "left",
    ).join(accounts.select(
        F.col("wacm_cust").alias("_acct"), F.col("wacm_occupant_cis_no").alias("cus"), F.col("wacm_no_units").alias("units"),
    ), F.col("cihis_cust") == F.col("_acct"), "left")
    # A bill whose read another bill carries has no use of its own.
    elsewhere = F.col("_r_use").isNull() & ~F.col("carrier")
    bill_day = F.coalesce(F.col("_r_date"), F.col("cihis_date"))
    rows = joined.select(
        F.col("prm").cast("long").alias("premiseid"),
        exact_long("old_prm").alias("prm"),
        (F.col("prm") * 10 + F.col("service_seq")).cast("long").alias("srvcid"),
        F.col("cihis_cust").alias("act"),
        F.col("cus").cast("long").alias("cus"),
        F.col("device").alias("mtr"),
        F.col("rated.utl_typ").alias("utl"),
        F.lit(None).cast("string").alias("ssize"),
        F.lit(None).cast("string").alias("rclass"),
        F.col("rated.rsch").alias("rate_sch"),
        (bill_day / 100).cast("int").alias("rym"),
        bill_day.cast("int").alias("bld"),
        F.col("numberofdays").alias("dys"),
        F.col("units").cast("int").alias("units"),
        F.when(~elsewhere, F.coalesce("_r_use", "t_use")).cast("decimal(18,3)").alias("tot_use"),
        F.col("amount").cast("decimal(18,2)").alias("tot_rev"),
        F.col("fromdate").cast("int").alias("efd"),
        F.col("todate").cast("int").alias("edt"),
        F.col("fixed").cast("decimal(18,2)").alias("t0_amt"),
        *[F.col(f"blkuse_{n}").cast("decimal(18,3)").alias(f"t{n}_use") for n in TIERS],
        *[F.col(f"blkamt_{n}").cast("decimal(18,2)").alias(f"t{n}_amt") for n in TIERS],
    )
    return rows.where(F.col("rym") >= cutover).withColumn("source", F.lit("current"))


def unified_ledger(spark: SparkSession, base_dir: str, cutover: int = CUTOVER_MONTH) -> DataFrame:
    """One ledger across the billing-system migration: distinct legacy rows
    of valid months before ``cutover``, then current-system bills mapped to
    the legacy layout from ``cutover`` on.  No month comes from both.  Legacy
    rows have nulls in the columns that their extract leaves out.  ``lng`` and
    ``lat`` are the premise's east and north map coordinates."""
    t = Tables(spark, base_dir)
    legacy = (
        t.ledger.where(month_is_valid("rym") & (F.col("rym") < cutover))
        .distinct()
        .withColumn("source", F.lit("legacy"))
        .withColumn("premiseid", F.try_multiply("prm", F.lit(PREMISE_SCALE)))
    )
    current = current_ledger_rows(
        t.fcihistf, t.fcihistv, t.fwacmas, t.ratemaster, t.ciconsumptionhist, t.ciconsumptionhistblock, cutover
    )
    places = billing.premise_coordinates(t.gisviewnew).withColumnsRenamed({"east": "lng", "north": "lat"})
    places = broadcast_if_small(places)
    return legacy.unionByName(current, allowMissingColumns=True).join(places, "premiseid", "left").select(*UNIFIED_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LEDGER_MONTH_LOAD_SQL = f"""
SELECT DISTINCT * FROM ledger WHERE {_sql.valid_month('rym')} AND rym <= 202103
"""

LEDGER_STREAM_MONTHLY_USAGE_SQL = """
SELECT rym, utl, count(*) AS n_rows, CAST(sum(tot_use) AS DECIMAL(28,3)) AS use
FROM (SELECT DISTINCT * FROM ledger) GROUP BY rym, utl
"""
