"""The unified ledger and the address dimensions on the odd extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from waterledger.config import BillingPeriod
from waterledger.jobs import accounts, ledger
from waterledger.plans import billing
from waterledger.sources.tables import Tables, read_table


def test_unified_ledger_months_come_from_one_system(spark, odd_dir):
    unified = ledger.unified_ledger(spark, odd_dir)
    sides = unified.groupBy("rym").agg(F.count_distinct("source").alias("n")).where("n > 1")
    assert sides.count() == 0
    assert unified.where((F.col("source") == "legacy") & (F.col("rym") >= 202103)).count() == 0
    assert unified.where((F.col("source") == "current") & (F.col("rym") < 202103)).count() == 0
    legacy_expected = duck(odd_dir).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM ledger "
        "WHERE rym BETWEEN 100001 AND 999912 AND rym % 100 BETWEEN 1 AND 12 AND rym < 202103)"
    ).fetchall()[0][0]
    assert unified.where(F.col("source") == "legacy").count() == legacy_expected
    assert unified.where(F.col("source") == "current").count() > 0
    assert unified.columns[:18] == read_table(spark, odd_dir, "ledger").columns


def test_mailing_addresses_keep_every_account(spark, odd_dir):
    out = accounts.mailing_addresses(spark, odd_dir)
    acct = read_table(spark, odd_dir, "fwacmas")
    used = out.where("wacm_cust is not null")  # addresses of no account have rows too
    assert used.select("wacm_cust").distinct().count() == acct.select("wacm_cust").distinct().count()
    assert out.where(F.col("addr_city").isNotNull() & (F.col("addr_city") != F.upper("addr_city"))).count() == 0


def test_unified_ledger_counts_each_charge_and_read_once(spark, odd_dir, data_dir):
    folder = f"{data_dir}/sf0.01"
    current = ledger.unified_ledger(spark, folder).where("source = 'current'")
    t = Tables(spark, folder)
    summary = billing.bill_charge_summary(t.fcihistf, t.fcihistv, t.fwacmas, t.ratemaster, BillingPeriod(20210301, 99991231))
    charged = summary.select(sum(F.coalesce(c, F.lit(0)) for c in ("t0_amt_24", "t_use_amt", "t0_amt_34")).alias("amount"))
    assert current.agg(F.sum("tot_rev")).first()[0] == charged.agg(F.sum("amount")).first()[0]
    billed = summary.select("cihis_cust", "cihis_date", "service_seq").distinct()
    reads = billing.block_usage(t.ciconsumptionhist, t.ciconsumptionhistblock, t.fwacmas)
    measured = reads.join(billed, (reads.accountnumber == billed.cihis_cust) & (reads.billdate == billed.cihis_date)
                          & (reads.servicenumbersequence == billed.service_seq))
    assert current.where("mtr is not null").agg(F.sum("tot_use")).first()[0] == measured.where("device is not null").agg(F.sum("tot_use")).first()[0]
    assert current.where("srvcid is not null").groupBy("srvcid").agg(F.count_distinct("prm").alias("n")).where("n > 1").count() == 0
    assert current.where("cus is not null and units is not null").count() > 0
    read = current.where("mtr is not null and efd is not null")
    assert read.count() > 0 and read.where("efd > edt").count() == 0
    assert current.agg(F.sum("t0_amt")).first()[0] == summary.agg(F.sum("t0_amt_24")).first()[0]
    tiers = read.select(sum(F.coalesce(f"t{n}_use", F.lit(0)) for n in range(1, 6)).alias("tiers"), "tot_use")
    assert tiers.where("tiers != tot_use").count() == 0


@pytest.mark.parametrize("by_month", [False, True])
def test_usage_stream_reads_a_ledger_folder(spark, odd_dir, tmp_path, by_month):
    rows = read_table(spark, odd_dir, "ledger")
    writer = rows.repartition(3).write.partitionBy("rym") if by_month else rows.repartition(3).write
    writer.parquet(f"{tmp_path}/ledger.parquet")
    expected = duck(odd_dir).execute(ledger.LEDGER_STREAM_MONTHLY_USAGE_SQL).fetchall()
    got = ledger.ledger_stream_monthly_usage(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
