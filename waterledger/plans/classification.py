"""Lead status of service lines.

Two classifiers exist.  The earlier screen scores three flags per active
service.  The final classifier labels each residential service from two
pieces of evidence: the earliest date on record (a post-1990 install
cannot be lead) and the billing history (a flat-rate service that was
later metered had its line replaced).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterledger.config import AS_WRITTEN, RESIDENTIAL_TYPES, ClassificationRules, EarlyScreenRules
from waterledger.functions.dates import date_to_day_key, year_to_day_key
from waterledger.functions.numbers import size_code_hundredths

NO_LEAD = "no lead"
UNKNOWN = "unknown"
OTHER = "other"


# ---------------------------------------------------------------- early screen

def built_after_flag(init_srv_dt: Column, rules: EarlyScreenRules = EarlyScreenRules()) -> Column:
    """1 when first service is on or after the cutoff, 0 when on or before
    the last day before it, null otherwise (null or partial dates)."""
    return (
        F.when(init_srv_dt >= rules.built_after, 1)
        .when(init_srv_dt <= rules.built_before, 0)
    )


def connected_after_flag(connect_date: Column, rules: EarlyScreenRules = EarlyScreenRules()) -> Column:
    """1 when connected on or after the cutoff date, else 0 (null is 0)."""
    return F.when(connect_date >= F.lit(rules.connected_after).cast("date"), 1).otherwise(0)


def large_pipe_flag(size_code: Column, rules: EarlyScreenRules = EarlyScreenRules()) -> Column:
    """1 for a pipe of two inches or more, else 0 (unreadable or null is 0)."""
    return F.when(size_code_hundredths(size_code) >= rules.large_pipe_hundredths, 1).otherwise(0)


def early_lead_screen(active: DataFrame, as_written: bool = True, rules: EarlyScreenRules = EarlyScreenRules()) -> DataFrame:
    """The earlier classifier per active service: three flags and a label.

    As written the score is the built-after flag alone (the connect flag is
    forced to 0 and pipe size is left out); ``as_written=False`` sums all
    three flags.  ``lead`` for a score of 0, ``non-lead`` above, null when
    the score is null.
    """
    flagged = active.select(
        "prm", "service_id",
        built_after_flag(F.col("init_srv_dt"), rules).alias("bltaftr_1990"),
        connected_after_flag(F.col("physical_connect_date"), rules).alias("connect_aftr_1990"),
        large_pipe_flag(F.col("service_size_type"), rules).alias("bigger_than_2in"),
    )
    if as_written:
        score = F.col("bltaftr_1990") + F.lit(0)
    else:
        score = F.col("bltaftr_1990") + F.col("connect_aftr_1990") + F.col("bigger_than_2in")
    label = F.when(score == 0, "lead").when(score > 0, "non-lead")
    return flagged.withColumn("label", label)


EARLY_FLAGS = ("bltaftr_1990", "connect_aftr_1990", "bigger_than_2in")


def early_lead_counts(screen: DataFrame) -> DataFrame:
    """Rows per label (null a label) and how many were built after 1990."""
    return screen.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("bltaftr_1990") == 1).alias("built_after"),
    )


def early_flag_totals(screen: DataFrame, flags: Sequence[str] = EARLY_FLAGS) -> DataFrame:
    """Ones, other values and total per flag, computed as sums the way the
    source does: one null flag value makes all three null for that flag."""
    aggs = []
    for flag in flags:
        c = F.col(flag)
        any_null = F.count(F.lit(1)) > F.count(c)
        aggs += [
            F.when(~any_null, F.count_if(c == 1)).alias(f"{flag}__ones"),
            F.when(~any_null, F.count_if(c != 1)).alias(f"{flag}__others"),
            F.when(~any_null, F.count(F.lit(1))).alias(f"{flag}__total"),
        ]
    wide = screen.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(flag).alias("flag"),
            F.col(f"{flag}__ones").alias("ones"),
            F.col(f"{flag}__others").alias("others"),
            F.col(f"{flag}__total").alias("total"),
        )
        for flag in flags
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


# ---------------------------------------------------------------- final classifier

def is_residential(residential: Sequence[str] = RESIDENTIAL_TYPES) -> Column:
    """True for residential types (exact text), false for other text, null for null."""
    return F.col("prm_typ").isin(list(residential))


def residential_split(history: DataFrame, residential: Sequence[str] = RESIDENTIAL_TYPES) -> DataFrame:
    """Retrofit-history rows with a known premise type, grouped into
    ``residential`` and ``other``; a null type is in neither group."""
    return history.where(F.col("prm_typ").isNotNull()).select(
        "prm", "service_id", "prm_typ",
        F.when(is_residential(residential), "residential").otherwise("other").alias("grp"),
    )


def residential_rows(history: DataFrame, residential: Sequence[str] = RESIDENTIAL_TYPES) -> DataFrame:
    """The retrofit-history rows that are classified."""
    return history.where(is_residential(residential))


def archive_presence_status(residential: DataFrame) -> DataFrame:
    """Residential rows counted by whether the archive knows their premise."""
    status = F.when(F.col("scis").isNull(), NO_LEAD).otherwise(UNKNOWN)
    return residential.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def date_history_min() -> Column:
    """Least non-null date evidence as a day key: connect date, first
    service date, both bill years padded to ``yyyy0000``, and both archive
    service dates.  A 0 counts as a value and wins."""
    return F.least(
        date_to_day_key("physical_connect_date"),
        F.col("init_srv_dt"),
        year_to_day_key("min_billyr"),
        year_to_day_key("max_billyr"),
        F.col("min_srv_date"),
        F.col("max_srv_date"),
    )


def date_status(rules: ClassificationRules = AS_WRITTEN) -> Column:
    """``no lead`` when the earliest evidence is on or after the cutoff,
    ``unknown`` before it, null without evidence.  When the rules make the
    archive decisive, a premise unknown to the archive is ``no lead``."""
    earliest = F.col("date_history_min")
    by_date = F.when(earliest >= rules.date_cutoff, NO_LEAD).when(earliest < rules.date_cutoff, UNKNOWN)
    if rules.archive_absence_decides:
        return F.when(F.col("scis").isNull(), NO_LEAD).otherwise(by_date)
    return by_date


def retrofit_status(rules: ClassificationRules = AS_WRITTEN) -> Column:
    """``no lead`` when the service has a flat-rate class and a metered
    start (as written, only tested for presence; as documented the meter
    must also come after ``retrofit_after``), else ``unknown``."""
    present = F.col("rclass_f").isNotNull() & F.col("rclass_m").isNotNull() & F.col("min_rym_m").isNotNull()
    if rules.retrofit_month_checked:
        present = present & (F.col("min_rym_m") > rules.retrofit_after)
    return F.when(present, NO_LEAD).otherwise(UNKNOWN)


def lead_status() -> Column:
    """``no lead`` if either status says so, ``unknown`` if both do, else ``other``."""
    d, r = F.col("date_history_status"), F.col("retrofit_status")
    return (
        F.when((d == NO_LEAD) | (r == NO_LEAD), NO_LEAD)
        .when((d == UNKNOWN) & (r == UNKNOWN), UNKNOWN)
        .otherwise(OTHER)
    )


LEAD_INVENTORY_COLUMNS = (
    "prm", "service_id", "scis", "date_history_min", "date_history_status",
    "rclass_f", "min_rym_f", "max_rym_f", "rclass_m", "min_rym_m", "max_rym_m",
    "retrofit_status", "lead_status",
)


def classify(residential: DataFrame, rules: ClassificationRules = AS_WRITTEN) -> DataFrame:
    """Residential retrofit-history rows with both statuses and the final label."""
    return (
        residential.withColumn("date_history_min", date_history_min())
        .withColumn("date_history_status", date_status(rules))
        .withColumn("retrofit_status", retrofit_status(rules))
        .withColumn("lead_status", lead_status())
        .select(*LEAD_INVENTORY_COLUMNS)
    )


def lead_status_counts(classified: DataFrame) -> DataFrame:
    """Rows per lead status and their share of all rows."""
    per_status = classified.groupBy("lead_status").agg(F.count(F.lit(1)).alias("n"))
    # At most a handful of statuses: the total over them needs no second pass.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return per_status.withColumn("share", F.col("n").cast("double") / total.cast("double"))
