"""Billed services over time: how many are active, how long they stay without a meter,
and how much water each part of the town uses.

All of it starts from the rows that a ledger load keeps.  Figures per service are reduced
to one row per service first; a service has at most one entry per calendar month there,
however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterledger.functions.dates import month_year
from waterledger.functions.text import upper_trimmed
from waterledger.operators.relational import null_matching_join
from waterledger.plans.retrofit import is_metered


def month_number(month_key: Column) -> Column:
    """Months since year 0 of a ``yyyyMM`` key."""
    return (F.floor(month_key / 100) * 12 + month_key % 100 - 1).cast("int")


def month_key(number: Column) -> Column:
    """The ``yyyyMM`` key of a month number."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def active_services_by_period(ledger: DataFrame) -> DataFrame:
    """Services billed, and billed for the first time, per month, quarter, year and
    twelve months ending with each billed month.

    Each service lists the periods it was billed in once, so counts are exact and need
    no distinct count over the ledger."""
    billed = ledger.select("srvcid", month_number(F.col("rym")).alias("m"))
    services = billed.groupBy("srvcid").agg(F.collect_set("m").alias("months"), F.min("m").alias("start"))

    def periods(name: str, length: int, lasts: Column) -> Column:
        return F.transform(F.array_distinct(lasts), lambda last: F.struct(F.lit(name).alias("period"), last.alias("last"), F.lit(length).alias("length")))

    def ends(length: int) -> Column:
        return F.transform("months", lambda m: (F.floor(m / length) * length + length - 1).cast("int"))

    rolling = F.flatten(F.transform("months", lambda m: F.sequence(m, m + 11)))
    listed = F.concat(periods("month", 1, F.col("months")), periods("quarter", 3, ends(3)), periods("year", 12, ends(12)), periods("rolling_12", 12, rolling))
    counts = services.select("start", F.explode(listed).alias("p")).groupBy("p.period", "p.last", "p.length").agg(
        F.count(F.lit(1)).alias("n_services"), F.count_if(F.col("start") > F.col("p.last") - F.col("p.length")).alias("n_new"))
    # Twelve months end with every month that has rows, and with no other.
    months = billed.select(F.col("m").alias("last")).distinct().withColumn("_billed", F.lit(True))
    kept = counts.join(months, "last", "left").where((F.col("period") != "rolling_12") | F.col("_billed"))
    return kept.select("period", month_key(F.col("last")).alias("last_rym"), month_key(F.col("last") - F.col("length") + 1).alias("first_rym"), "n_services", "n_new")


def unmetered_spans(ledger: DataFrame) -> DataFrame:
    """Each service with a flat-rate row: its class then (``rclass``), the months until
    its first meter or else its last row (``duration``), and whether it got one
    (``retrofit``)."""
    month, metered = month_number(F.col("rym")), is_metered()
    flat = F.col("rclass").isNotNull() & ~metered
    services = ledger.groupBy("srvcid").agg(
        F.min(F.when(flat, F.struct(month.alias("m"), upper_trimmed("rclass").alias("rclass")))).alias("start"),
        F.collect_set(F.when(metered, month)).alias("metered"), F.max(month).alias("last")).where(F.col("start").isNotNull())
    first = F.array_min(F.filter("metered", lambda m: m > F.col("start.m")))
    return services.select("srvcid", "start.rclass", (F.coalesce(first, F.col("last")) - F.col("start.m")).alias("duration"), first.isNotNull().alias("retrofit"))


def retrofit_survival(spans: DataFrame) -> DataFrame:
    """Share of services still without a meter after each full year, per class
    (Kaplan and Meier's estimate, which lets services whose record ends early count
    for as long as they are known)."""
    months = spans.groupBy("rclass", "duration").agg(F.count(F.lit(1)).alias("n"), F.count_if("retrofit").alias("d"))
    # At most one entry per calendar month and class.
    classes = months.groupBy("rclass").agg(F.array_sort(F.collect_list(F.struct("duration", "n", "d"))).alias("months"))
    total = lambda entries, name: F.aggregate(entries, F.lit(0).cast("long"), lambda x, m: x + m[name])
    years = F.ceil(F.element_at("months", -1)["duration"] / 12).cast("int")
    rows = classes.select("rclass", "months", total(F.col("months"), "n").alias("n"), F.explode(F.sequence(F.lit(0), years)).alias("years"))
    end = F.col("years") * 12
    start = F.struct(F.lit(1.0).alias("share"), F.col("n").alias("left"))
    passed = F.filter("months", lambda m: m["duration"] <= end)
    share = F.aggregate(passed, start, lambda x, m: F.struct(
        F.when(m["d"] > 0, x["share"] * (1 - m["d"] / x["left"])).otherwise(x["share"]).alias("share"), (x["left"] - m["n"]).alias("left")))
    return rows.select("rclass", "years", total(F.filter("months", lambda m: m["duration"] >= end), "n").alias("n_at_risk"),
                       total(passed, "d").alias("n_retrofits"), share["share"].alias("share_unmetered"))


def subdivision_water_use(ledger: DataFrame, locations: DataFrame, parcels: DataFrame) -> DataFrame:
    """Premises, services and water use per subdivision and year.

    A service counts once in each subdivision that it has a parcel in; services without
    a parcel record share the null one with parcels of no subdivision."""
    places = locations.join(parcels, "apn").select("srvcid", "subdivision").distinct()
    year, keys = month_year("rym").alias("year"), ["subdivision", "year"]
    # Once use is summed per service and year, a service has one row per subdivision and year.
    yearly = ledger.groupBy("srvcid", year).agg(F.sum("tot_use").alias("use"))
    uses = yearly.join(places, "srvcid", "left").groupBy(*keys).agg(
        F.count("srvcid").alias("n_services"), F.sum("use").cast("decimal(28,3)").alias("use"))
    # Repeated rows don't matter to premises, so Spark takes these from the ledger as it is.
    premises = ledger.select("srvcid", "prm", year).distinct().join(places, "srvcid", "left")
    premises = premises.select(*keys, "prm").distinct().groupBy(*keys).agg(F.count("prm").alias("n_premises"))
    both = null_matching_join(uses, premises.withColumnsRenamed({k: f"_{k}" for k in keys}), keys, [f"_{k}" for k in keys], "inner")
    return both.select(*keys, "n_premises", "n_services", "use")
