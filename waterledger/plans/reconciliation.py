"""Comparing the two source systems of the current billing: charges and meter reads,
and both billing systems across the migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterledger.config import BILL_CODE, CUTOVER_MONTH, USAGE_CHARGE_TYPE
from waterledger.functions.dates import day_key_to_date, mdy_to_date, month_is_valid
from waterledger.functions.numbers import current_to_legacy_premise, exact_long
from waterledger.operators.relational import null_matching_join


def _usage_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Usage charge lines of real bills, with the bill's account and date."""
    bills = headers.where(F.col("cihis_code") == BILL_CODE).select("acc_rn", F.col("cihis_cust").alias("account"), F.col("cihis_date").alias("bill_date"))
    usage = lines.where(F.col("cihis_type_code") == USAGE_CHARGE_TYPE).select("cihis_fixedid", "cihis_service", "cihis_from_date", "cihis_to_date", "cihis_use")
    return usage.join(bills, F.col("cihis_fixedid") == F.col("acc_rn"))


def billed_read_reconciliation(headers: DataFrame, lines: DataFrame, reads: DataFrame) -> DataFrame:
    """Water billed against water measured, per account and bill date.

    Both sides are stacked and summed up in one aggregation instead of joined, so an
    account with many bills is no hot join key.  ``reads`` are those of ``block_usage``.
    Rows without an account or date stay with their own side."""
    use = "decimal(28,3)"
    billed = _usage_lines(headers, lines).select(
        "account", "bill_date", F.lit("billed").alias("side"), F.coalesce("cihis_use", F.lit(0)).cast(use).alias("use"))
    read = reads.select(
        F.col("accountnumber").alias("account"), F.col("billdate").alias("bill_date"), F.lit("read").alias("side"), F.col("tot_use").cast(use).alias("use"))
    apart = F.when(F.col("account").isNull() | F.col("bill_date").isNull(), F.col("side"))
    sums = billed.unionByName(read).groupBy("account", "bill_date", apart.alias("_apart")).agg(
        *[F.sum(F.when(F.col("side") == side, F.col("use"))).cast(use).alias(f"{side}_use") for side in ("billed", "read")])
    status = (F.when(F.col("read_use").isNull(), "no_read").when(F.col("billed_use").isNull(), "no_bill")
              .when(F.col("billed_use") == F.col("read_use"), "match").otherwise("differs"))
    return sums.select("account", "bill_date", status.alias("status"), "billed_use", "read_use",
                       (F.col("billed_use") - F.col("read_use")).cast(use).alias("difference"))


def _month_number(month_key: Column) -> Column:
    return (F.floor(month_key / 100) * 12 + month_key % 100).cast("int")


def premise_billing_continuity(ledger: DataFrame, headers: DataFrame, accounts: DataFrame, cutover: int = CUTOVER_MONTH) -> DataFrame:
    """Each premise's last legacy month and first month in the current system.

    Bills whose account or premise is unknown are counted under a null premise."""
    legacy = ledger.where(month_is_valid("rym") & (F.col("rym") < cutover)).groupBy("prm").agg(F.max("rym").alias("last_legacy_rym"))
    bills = headers.where((F.col("cihis_code") == BILL_CODE) & (F.col("cihis_date") >= cutover * 100 + 1)).groupBy("cihis_cust").agg(
        F.min((F.col("cihis_date") / 100).cast("int")).alias("first_current_rym"), F.count(F.lit(1)).alias("n_bills"))
    premises = accounts.select(F.col("wacm_cust"), exact_long(current_to_legacy_premise("wacm_premise_no")).alias("prm"))
    current = bills.join(premises, F.col("cihis_cust") == F.col("wacm_cust"), "left").select("prm", "first_current_rym", "n_bills")
    both = legacy.unionByName(current, allowMissingColumns=True).groupBy("prm").agg(
        F.max("last_legacy_rym").alias("last_legacy_rym"), F.min("first_current_rym").alias("first_current_rym"),
        F.coalesce(F.sum("n_bills"), F.lit(0)).alias("n_bills"))
    gap = _month_number(F.col("first_current_rym")) - _month_number(F.col("last_legacy_rym")) - 1
    status = F.when(F.col("first_current_rym").isNull(), "legacy_only").when(F.col("last_legacy_rym").isNull(), "current_only").otherwise("both")
    return both.select("prm", "last_legacy_rym", "first_current_rym", "n_bills", gap.alias("gap_months"), status.alias("status"))


PERIOD_COLUMNS = (
    "acc_rn", "service_seq", "charge_from", "charge_to", "consumptionhistid", "account", "billed_use",
    "read_from", "read_to", "read_use", "overlap_days",
)


def _month_of(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _months(first: Column, last: Column) -> Column:
    """Numbers of the months that a period touches; none if it ends before it starts."""
    return F.when(first <= last, F.sequence(_month_of(first), _month_of(last)))


def charge_read_periods(headers: DataFrame, lines: DataFrame, reads: DataFrame) -> DataFrame:
    """Usage charges with the reads of the same account and service whose periods share
    a day, whatever the bill dates.

    Periods meet in the month in which the later one starts, which makes the overlap an
    ordinary join on account, service and month.  ``reads`` are those of ``block_usage``."""
    key = ["acc_rn", "service_seq", "charge_from", "charge_to"]
    charges = _usage_lines(headers, lines).groupBy(
        "acc_rn", "account", F.col("cihis_service").alias("service_seq"),
        mdy_to_date("cihis_from_date").alias("charge_from"), mdy_to_date("cihis_to_date").alias("charge_to"),
    ).agg(F.sum(F.coalesce("cihis_use", F.lit(0))).cast("decimal(28,3)").alias("billed_use"))
    measured = reads.select(
        "consumptionhistid", F.col("accountnumber").alias("_account"), F.col("servicenumbersequence").alias("_seq"),
        day_key_to_date("fromdate").alias("read_from"), day_key_to_date("todate").alias("read_to"),
        F.col("tot_use").cast("decimal(28,3)").alias("read_use"))
    charged_months = charges.withColumn("_m", F.explode(_months(F.col("charge_from"), F.col("charge_to"))))
    read_months = measured.withColumn("_month", F.explode(_months(F.col("read_from"), F.col("read_to"))))
    meets = (F.col("account") == F.col("_account")) & (F.col("service_seq") == F.col("_seq")) & (F.col("_m") == F.col("_month"))
    first, last = F.greatest("charge_from", "read_from"), F.least("charge_to", "read_to")
    matched = charged_months.join(read_months, meets).where((first <= last) & (F.col("_m") == _month_of(first)))
    matched = matched.withColumn("overlap_days", F.datediff(last, first) + 1).select(*PERIOD_COLUMNS)
    found = matched.select(*[F.col(name).alias(f"_{name}") for name in key]).distinct()
    alone = null_matching_join(charges, found, key, found.columns, "left_anti")
    return matched.unionByName(alone, allowMissingColumns=True)
