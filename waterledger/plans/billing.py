"""Current-system billing: rates, charge summaries, tiered meter reads.

Bills (headers) carry charge lines; a line's rate resolves through the rate
master to a description, a rate schedule and a utility type.  Meter reads
carry price tiers.  The two sides meet on premise and bill date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterledger.config import (
    BILL_CODE, BILLED_READ_CODE, CURRENT_RATE_APPLICATION, FIXED_CHARGE_TYPE,
    OTHER_CHARGE_TYPE, TIERS, USAGE_CHARGE_TYPE, WORK_ORDER_TYPE, BillingPeriod,
)
from waterledger.functions.dates import date_to_day_key, mdy_to_date
from waterledger.functions.logic import sum_nulls_as_zero
from waterledger.functions.numbers import current_to_legacy_premise
from waterledger.operators.aggregates import count_where, pivot_sums, sum_where
from waterledger.operators.broadcast import broadcast_if_small

# Utility type of a current rate, by rate kind and inclusive rate range:
# (ratekindid, first rate, last rate, utility type).  W water, U unmetered
# service, F fire service, D dedicated fire line, B backflow.
UTILITY_TYPE_RULES: tuple[tuple[int, int, int, str], ...] = (
    (0, 1, 2500, "W"),
    (2, 1, 19, "U"),
    (2, 100, 100, "U"),
    (2, 20, 31, "F"),
    (2, 110, 116, "F"),
    (2, 210, 260, "F"),
    (2, 40, 41, "D"),
    (2, 50, 50, "B"),
)

# Rates left out of the charge summary, and the driver rates it keeps.
EXCLUDED_RATES: tuple[int, ...] = (3999, 550)
SUMMARY_DRIVER_RATES: tuple[int, ...] = (0, 2500)


def utility_type(kind: Column, rate: Column, rules=UTILITY_TYPE_RULES) -> Column:
    """Utility type of a (rate kind, rate) pair; null when no rule applies."""
    expr = None
    for k, lo, hi, label in rules:
        cond = (kind == k) & rate.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rate_kind(driver_rate: Column, rate: Column) -> Column:
    """Rate kind from a line's driver rate: 1 for driver 0 with rate 550,
    0 for any other driver 0, 2 for driver 2500, else null."""
    return (
        F.when((driver_rate == 0) & (rate == 550), 1)
        .when(driver_rate == 0, 0)
        .when(driver_rate == 2500, 2)
    )


def rate_utility_types(rates: DataFrame) -> DataFrame:
    """Every current rate (application 3) with its utility type."""
    return rates.where(F.col("application") == CURRENT_RATE_APPLICATION).select(
        "ratekindid", "rate", "rsch",
        utility_type(F.col("ratekindid"), F.col("rate")).alias("utl_typ"),
    )


def current_rates(rates: DataFrame) -> DataFrame:
    """Current rates keyed for lookup, with description, schedule and utility type.
    The rate master is a small dimension; it is broadcast after a size check."""
    current = rates.where(F.col("application") == CURRENT_RATE_APPLICATION).select(
        F.col("ratekindid").alias("_rk"), F.col("rate").alias("_rr"), "description", "rsch",
        utility_type(F.col("ratekindid"), F.col("rate")).alias("utl_typ"),
    )
    return broadcast_if_small(current)


def with_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines with driver rate, rate and rate kind, left-joined to the
    current rates on (kind, rate): a line matching two rate rows appears
    twice, one matching none once with null description, schedule and type."""
    keyed = lines.withColumns({
        "driver_rate": F.col("cihis_metered_item_rate"),
        "rate": F.col("cihis_rate1"),
        "ratekindid": rate_kind(F.col("cihis_metered_item_rate"), F.col("cihis_rate1")),
    })
    master = current_rates(rates)
    joined = keyed.join(
        master,
        (keyed["ratekindid"] == master["_rk"]) & (keyed["rate"] == master["_rr"]),
        "left",
    )
    return joined.drop("_rk", "_rr")


def rate_lookup(lines: DataFrame, rates: DataFrame) -> DataFrame:
    return with_rate(lines, rates).select(
        "cihis_fixedid", "driver_rate", "rate", "ratekindid", "description", "rsch", "utl_typ"
    )


SUMMARY_COLUMNS = (
    "acc_rn", "cihis_cust", "cihis_date", "bill_cycle", "prm", "old_prm",
    "service_seq", "driver_rate", "rate", "ratekindid", "description", "rsch",
    "utl_typ", "cihis_class_num1", "cihis_class_type1", "typ24", "t0_amt_24",
    "typ02", "his_from_date", "his_to_date", "t_use", "t_use_amt", "typ34", "t0_amt_34",
)


def bill_charge_summary(
    headers: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: BillingPeriod = BillingPeriod(),
    charge_types: Sequence[int] = (FIXED_CHARGE_TYPE, USAGE_CHARGE_TYPE, OTHER_CHARGE_TYPE),
) -> DataFrame:
    """Charge lines of the period's bills rolled up per bill, service,
    driver rate, rate and class, with counts and sums per charge type.

    Bills are headers with code 99 dated within the period.  Lines are
    fixed (24), usage (2) and other (34) charges on driver rate 0 or 2500,
    except rates 3999 and 550.  Lines are joined to their bill first and
    aggregated while still partitioned by bill; the account (premise) is
    attached to the much smaller summary afterwards.
    """
    bills = headers.where(
        (F.col("cihis_code") == BILL_CODE) & F.col("cihis_date").between(period.start, period.end)
    ).select(
        "acc_rn", F.col("cihis_cust").alias("_bill_cust"), "cihis_date",
        F.col("cihis_cycle").alias("bill_cycle"),
    )
    kept = lines.where(
        F.col("cihis_type_code").isin(list(charge_types))
        & F.col("cihis_metered_item_rate").isin(list(SUMMARY_DRIVER_RATES))
        & ~F.col("cihis_rate1").isin(list(EXCLUDED_RATES))
    ).select(
        "cihis_fixedid", "cihis_service", "cihis_metered_item_rate", "cihis_rate1",
        "cihis_class_num1", "cihis_class_type1", "cihis_type_code", "cihis_amt",
        "cihis_use", "cihis_from_date", "cihis_to_date",
    )
    on_bill = kept.join(bills, kept["cihis_fixedid"] == bills["acc_rn"])
    rated = with_rate(on_bill, rates)
    t = F.col("cihis_type_code")
    usage = t == USAGE_CHARGE_TYPE
    summary = rated.groupBy(
        "acc_rn", "_bill_cust", "cihis_date", "bill_cycle",
        F.col("cihis_service").alias("service_seq"), "driver_rate", "rate", "ratekindid",
        "description", "rsch", "utl_typ", "cihis_class_num1", "cihis_class_type1",
    ).agg(
        count_where(t == FIXED_CHARGE_TYPE).alias("typ24"),
        sum_where(t == FIXED_CHARGE_TYPE, "cihis_amt").alias("t0_amt_24"),
        count_where(usage).alias("typ02"),
        F.min(F.when(usage, mdy_to_date("cihis_from_date"))).alias("his_from_date"),
        F.max(F.when(usage, mdy_to_date("cihis_to_date"))).alias("his_to_date"),
        sum_where(usage, "cihis_use").alias("t_use"),
        sum_where(usage, "cihis_amt").alias("t_use_amt"),
        count_where(t == OTHER_CHARGE_TYPE).alias("typ34"),
        sum_where(t == OTHER_CHARGE_TYPE, "cihis_amt").alias("t0_amt_34"),
    )
    acct = accounts.select(F.col("wacm_cust").alias("_acct"), F.col("wacm_premise_no").alias("prm"))
    with_account = summary.join(acct, summary["_bill_cust"] == acct["_acct"], "left")
    return with_account.select(
        "acc_rn", F.col("_bill_cust").alias("cihis_cust"), "cihis_date", "bill_cycle",
        "prm", current_to_legacy_premise("prm").alias("old_prm"),
        *SUMMARY_COLUMNS[6:],
    )


def tier_pivot(blocks: DataFrame, tiers: Sequence[int] = TIERS) -> DataFrame:
    """Usage, amount and rate of each listed tier side by side, per read.

    Repeated tier rows add up (rates too); tiers outside the list are
    ignored, but a read with only such tiers still gets a row of nulls."""
    return blocks.groupBy("consumptionhistid", "readsequence").agg(
        *pivot_sums("blocknumber", tiers, {
            "blkuse": "blockusage", "blkamt": "blockamount", "blkrate": "blockrate",
        })
    )


def block_usage(
    reads: DataFrame, blocks: DataFrame, accounts: DataFrame, tiers: Sequence[int] = TIERS
) -> DataFrame:
    """Billed reads (transaction 102) with premise, day keys, tier columns
    and tier totals (null tiers as 0, so 0 for a read without tiers)."""
    pivot = tier_pivot(blocks, tiers).withColumnsRenamed(
        {"consumptionhistid": "_t_id", "readsequence": "_t_seq"}
    )
    billed = reads.where(F.col("transactioncode") == BILLED_READ_CODE)
    with_tiers = billed.join(
        pivot,
        (billed["consumptionhistid"] == pivot["_t_id"]) & (billed["readsequence"] == pivot["_t_seq"]),
        "left",
    )
    acct = accounts.select(F.col("wacm_cust").alias("_acct"), F.col("wacm_premise_no").alias("premiseid"))
    joined = with_tiers.join(acct, with_tiers["accountnumber"] == acct["_acct"], "left")
    use_cols = [f"blkuse_{n}" for n in tiers]
    amt_cols = [f"blkamt_{n}" for n in tiers]
    return joined.select(
        "consumptionhistid", "premiseid", "accountnumber", "servicenumbersequence", "device",
        date_to_day_key("billdate").alias("billdate"), "numberofdays",
        date_to_day_key("fromdate").alias("fromdate"), date_to_day_key("todate").alias("todate"),
        "rate1",
        sum_nulls_as_zero(use_cols).cast("decimal(28,3)").alias("tot_use"),
        sum_nulls_as_zero(amt_cols).cast("decimal(28,2)").alias("tot_amt"),
        *use_cols, *amt_cols,
    )


TRANSACTION_COLUMNS = (
    "acc_rn", "prm", "cihis_date", "service_seq", "rate", "utl_typ", "t0_amt_24", "t_use",
    "consumptionhistid", "servicenumbersequence", "read_use", "read_amt",
)


def billing_transactions(summary: DataFrame, usage: DataFrame, match: str = "premise") -> DataFrame:
    """Charge summary rows with the meter reads of the same premise and bill
    date: one row per matching read, or one with null read columns.

    ``match="premise"`` pairs every service of a bill with every read of the
    premise that day; ``match="service"`` also requires the read's service
    sequence to equal the charge's, so each service meets its own reads."""
    if match not in ("premise", "service"):
        raise ValueError("match is 'premise' or 'service'")
    reads = usage.select(
        F.col("premiseid").alias("_r_prm"), F.col("billdate").alias("_r_date"),
        "consumptionhistid", "servicenumbersequence",
        F.col("tot_use").alias("read_use"), F.col("tot_amt").alias("read_amt"),
    )
    cond = (summary["prm"] == reads["_r_prm"]) & (summary["cihis_date"] == reads["_r_date"])
    if match == "service":
        cond = cond & (summary["service_seq"] == reads["servicenumbersequence"])
    return summary.join(reads, cond, "left").select(*TRANSACTION_COLUMNS)


def charge_line_dates(lines: DataFrame) -> DataFrame:
    """Every charge line with its month-first service dates parsed, and
    whether the pair is usable (both known, from not after to)."""
    parsed = lines.select(
        "cihis_fixedid", "cihis_from_date", "cihis_to_date",
        mdy_to_date("cihis_from_date").alias("from_date"),
        mdy_to_date("cihis_to_date").alias("to_date"),
    )
    valid = F.coalesce(F.col("from_date") <= F.col("to_date"), F.lit(False))
    return parsed.withColumn("valid", valid)


def orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Charge lines whose bill header does not exist (an anti join)."""
    return lines.join(headers.select(F.col("acc_rn")), lines["cihis_fixedid"] == F.col("acc_rn"), "left_anti")


def orphan_counts(orphans: DataFrame) -> DataFrame:
    """Orphan lines and their amount per charge type (null a type)."""
    return orphans.groupBy("cihis_type_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("cihis_amt").alias("amt"),
    )


def work_order_charges(lines: DataFrame, headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct work-order charges (type 4 with an order number) billed to a
    known customer on that customer's own bill."""
    wo = lines.where((F.col("cihis_type_code") == WORK_ORDER_TYPE) & F.col("cihis_wo_num").isNotNull())
    known = wo.join(accounts.select(F.col("wacm_cust")), wo["cihis_cust"] == F.col("wacm_cust"), "left_semi")
    bills = headers.select(F.col("acc_rn").alias("_h_id"), F.col("cihis_cust").alias("_h_cust"))
    own = known.join(
        bills,
        (known["cihis_fixedid"] == bills["_h_id"]) & (known["cihis_cust"] == bills["_h_cust"]),
        "left_semi",
    )
    return own.select("cihis_cust", "cihis_wo_num", "cihis_amt", "cihis_type_code").distinct()


def premise_coordinates(gis: DataFrame) -> DataFrame:
    """Premise id with north and east map coordinates, one row per premise
    (the smallest pair when a premise has several).  Both are null for a
    premise not yet surveyed, which the map records as 0, 0."""
    north, east = F.col("mapcoordinatesnorth_cmtr"), F.col("mapcoordinateseast_cmtr")
    surveyed = F.when(north.isNotNull() & east.isNotNull() & ((north != 0) | (east != 0)), F.struct(north, east))
    return gis.where(F.col("premiseid").isNotNull()).groupBy("premiseid").agg(F.min(surveyed).alias("_c")).select(
        "premiseid",
        F.col("_c.mapcoordinatesnorth_cmtr").alias("north"),
        F.col("_c.mapcoordinateseast_cmtr").alias("east"),
    )
