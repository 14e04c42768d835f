"""Ledger usage reports: cohort yearly use, monthly series and class trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterledger.config import METERED_CLASSES, USAGE_YEARS
from waterledger.functions.dates import month_is_valid, month_year
from waterledger.functions.numbers import current_to_legacy_premise, exact_long
from waterledger.operators.aggregates import count_distinct_with_null
from waterledger.operators.relational import normalize_names, null_matching_join
from waterledger.plans.ledger_load import distinct_rows

COHORT_COLUMNS = ("enquesta_p", "prm", "study_group")


def prepare_cohort(raw: DataFrame) -> DataFrame:
    """A study cohort as delivered (any column case) with lower-case names
    and the legacy premise ``prm = enquesta_p / 10000`` as an exact decimal."""
    lowered = normalize_names(raw, "lower")
    others = [c for c in lowered.columns if c not in ("enquesta_p", "prm")]
    return lowered.select(
        F.col("enquesta_p").cast("long").alias("enquesta_p"),
        current_to_legacy_premise("enquesta_p").alias("prm"),
        *others,
    )


def month_range(years: Sequence[int]) -> tuple[int, int]:
    return min(years) * 100 + 1, max(years) * 100 + 12


def ledger_in_years(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Ledger rows of the given years with a valid month.  The raw month
    range reaches the Parquet scan as a pushed filter."""
    lo, hi = month_range(years)
    return ledger.where(F.col("rym").between(lo, hi) & month_is_valid("rym"))


def cohort_premises(cohort: DataFrame) -> DataFrame:
    """Cohort rows keyed by the legacy premise as a long; a premise number
    with a fraction matches no ledger premise and is left out."""
    return cohort.select(exact_long("prm").alias("_c_prm"), "study_group").where(F.col("_c_prm").isNotNull())


def annual_usage(cohort: DataFrame, ledger: DataFrame, years: Sequence[int] = USAGE_YEARS) -> DataFrame:
    """Yearly water use per cohort premise and meter.

    ``use_Y`` sums ``tot_use`` of year Y, with rows of other years adding 0
    (so it is null only when every row of the meter is in Y with a null
    use).  Premises without ledger rows in range do not appear.  Repeated
    ledger rows add again, and a premise listed twice in the cohort counts
    twice: the cohort join is an inner join.
    """
    rows = ledger_in_years(ledger, years).select("prm", "mtr", "rym", "tot_use")
    members = cohort_premises(cohort).select("_c_prm")
    joined = rows.join(members, rows["prm"] == members["_c_prm"])
    year = month_year("rym")
    return joined.groupBy("prm", "mtr").agg(
        *[
            F.sum(F.when(year == y, F.col("tot_use")).otherwise(F.lit(0))).alias(f"use_{y}")
            for y in years
        ]
    )


def usage_report(annual: DataFrame, cohort: DataFrame, ledger: DataFrame) -> DataFrame:
    """Yearly use per meter paired with every (service, class, size) the
    premise has had in any month, then the cohort's study group.

    The attribute sets are deduplicated before the pairing join and only
    for premises of the cohort, so the join never fans out over raw ledger
    rows, and the yearly use is computed once.  A meter's totals repeat per attribute set: sum ``annual_usage``,
    never this report.
    """
    members = cohort_premises(cohort).select(F.col("_c_prm").alias("_a_prm"))
    attrs = (
        ledger.select(F.col("prm").alias("_l_prm"), "srvcid", "rclass", "ssize")
        .join(members, F.col("_l_prm") == F.col("_a_prm"), "left_semi")
        .distinct()
    )
    paired = annual.join(attrs, annual["prm"] == attrs["_l_prm"], "left").drop("_l_prm")
    groups = cohort_premises(cohort)
    out = paired.join(groups, paired["prm"] == groups["_c_prm"], "left").drop("_c_prm")
    return out


def premise_monthly_usage(ledger: DataFrame, years: Sequence[int] = USAGE_YEARS) -> DataFrame:
    """Monthly use per premise: rows, distinct meters (non-null) and use."""
    return ledger_in_years(ledger, years).groupBy("prm", "rym").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("mtr").alias("n_meters"),
        F.sum("tot_use").alias("use"),
    )


def class_usage_trend(ledger: DataFrame) -> DataFrame:
    """Yearly rows, services, use and revenue per utility and class over
    the distinct ledger rows (a double-loaded row counts once)."""
    valid, keys = ledger.where(month_is_valid("rym")), ["year", "utl", "rclass"]
    year = month_year("rym").alias("year")
    sums = distinct_rows(valid, ["rym", "utl", "rclass", "tot_use", "tot_rev"]).groupBy(year, "utl", "rclass").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("tot_use").alias("use"),
        F.sum("tot_rev").alias("revenue"),
    )
    # Repeated rows don't change which services there are, so these are counted from the ledger as it is.
    services = valid.select(year, "utl", "rclass", "srvcid").distinct().groupBy(*keys).agg(F.count("srvcid").alias("n_services"))
    both = null_matching_join(sums, services.withColumnsRenamed({k: f"_{k}" for k in keys}), keys, [f"_{k}" for k in keys], "inner")
    return both.select(*keys, "n_rows", "n_services", "use", "revenue")


def ledger_distinct_counts(ledger: DataFrame) -> DataFrame:
    """Per month (invalid months as they are): rows, distinct premises,
    services and meters (null one meter value, ``""`` another)."""
    return ledger.groupBy("rym").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("prm").alias("n_prm"),
        F.count_distinct("srvcid").alias("n_srvcid"),
        count_distinct_with_null("mtr").alias("n_mtr"),
    )


def approx_billed_premises(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct premises and services per month (HyperLogLog++,
    relative standard deviation ``rsd``); one small sketch per month."""
    return ledger.groupBy("rym").agg(
        F.approx_count_distinct("prm", rsd).cast("double").alias("est_prm"),
        F.approx_count_distinct("srvcid", rsd).cast("double").alias("est_srvcid"),
    )


def approx_usage_quantiles(
    ledger: DataFrame,
    years: Sequence[int] = USAGE_YEARS,
    metered: Sequence[str] = METERED_CLASSES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate median and 95th percentile of monthly metered use per
    class (Greenwald-Khanna sketch, rank error about n / ``accuracy``)."""
    rows = ledger_in_years(ledger, years).where(
        F.col("rclass").isin(list(metered)) & F.col("tot_use").isNotNull()
    )
    use = F.col("tot_use").cast("double")
    return rows.groupBy("rclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(use, 0.5, accuracy).alias("p50"),
        F.percentile_approx(use, 0.95, accuracy).alias("p95"),
    )


def ledger_period(ledger: DataFrame, first: int = 202101, last: int = 202103) -> DataFrame:
    """Ledger rows of months ``first`` to ``last``, all columns, repeats kept."""
    return ledger.where(F.col("rym").between(first, last))


def premise_usage_anomalies(
    monthly: DataFrame,
    lookback_months: int = 12,
    min_history: int = 6,
    factor: float = 3.0,
) -> DataFrame:
    """Months where a premise's use departs from its own recent past.

    ``monthly`` is the monthly series per premise (``premise_monthly_usage``).
    For each premise month, the baseline is the exact median use (as a
    double, the middle two values averaged) of the
    premise's months in the ``lookback_months`` calendar months before it;
    a month is an anomaly when at least ``min_history`` such months exist
    and its use is above ``factor`` times the baseline or below the baseline
    divided by ``factor``.  The window runs over the already aggregated
    series (at most one row per premise and month), so even the largest
    premise contributes a few dozen rows per window partition.
    """
    index = (F.floor(F.col("rym") / 100) * 12 + F.col("rym") % 100 - 1).cast("int")
    series = monthly.select("prm", "rym", "use", index.alias("_m"))
    past = Window.partitionBy("prm").orderBy("_m").rangeBetween(-lookback_months, -1)
    with_base = series.withColumns({
        "baseline": F.percentile(F.col("use"), F.lit(0.5)).over(past),
        "n_history": F.count("use").over(past),
    })
    ratio = F.when(F.col("baseline") > 0, F.col("use").cast("double") / F.col("baseline"))
    anomaly = (
        (F.col("n_history") >= min_history)
        & ((F.col("use") > F.col("baseline") * factor) | (F.col("use") * factor < F.col("baseline")))
    )
    return with_base.select(
        "prm", "rym", "use", "baseline", "n_history", ratio.alias("ratio"),
        F.coalesce(anomaly, F.lit(False)).alias("anomaly"),
    )
