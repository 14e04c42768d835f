"""Meter retrofit history from the legacy ledger.

A service billed under a flat-rate class and later under a metered class
was retrofitted with a meter.  The ledger is summarised once, at the grain
of (premise, service, utility, size, class, schedule); every span extract
below is derived from that summary, so the ledger is scanned one time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterledger.config import METERED_CLASSES, RESIDENTIAL_TYPES, UNMETERED_UTILITY
from waterledger.functions.dates import date_to_day_key, month_is_valid, month_key_to_date, month_key_to_day_key
from waterledger.operators.picks import By, first_per_group, unique_latest
from waterledger.operators.relational import suffix_join

SPAN_KEYS = ("prm", "srvcid", "utl", "ssize", "rclass", "rate_sch")


def is_metered(rclass: str = "rclass", metered: Sequence[str] = METERED_CLASSES) -> F.Column:
    """True for a metered class, false for any other text, null for null."""
    return F.col(rclass).isin(list(metered))


def ledger_spans(ledger: DataFrame) -> DataFrame:
    """First month, last month and row count per span key (null a value).
    Repeated rows count; gaps between months are ignored."""
    return ledger.groupBy(*SPAN_KEYS).agg(
        F.min("rym").alias("min_rym"),
        F.max("rym").alias("max_rym"),
        F.count(F.lit(1)).alias("rcnt_rym"),
    )


def _suffixed(spans: DataFrame, suffix: str) -> DataFrame:
    cols = list(SPAN_KEYS) + ["min_rym", "max_rym", "rcnt_rym"]
    return spans.select(*[F.col(c).alias(f"{c}_{suffix}") for c in cols])


def flat_rate_spans(spans: DataFrame, metered: Sequence[str] = METERED_CLASSES) -> DataFrame:
    """Spans of flat-rate classes: any non-null class that is not exactly a
    metered class (so ``rflt`` and ``RFLT `` are flat classes of their own).
    Columns carry suffix ``_f``; ``loadrec`` is 1."""
    flat = spans.where(F.col("rclass").isNotNull() & ~is_metered(metered=metered))
    return _suffixed(flat, "f").withColumn("loadrec", F.lit(1))


def metered_spans(spans: DataFrame, metered: Sequence[str] = METERED_CLASSES) -> DataFrame:
    """Spans of metered classes, columns with suffix ``_m``."""
    return _suffixed(spans.where(is_metered(metered=metered)), "m")


def premise_billing_range(spans: DataFrame) -> DataFrame:
    """First and last billed month and ledger rows per premise (any class,
    invalid months included as they are)."""
    return spans.groupBy("prm").agg(
        F.min("min_rym").alias("prm_minrym"),
        F.max("max_rym").alias("prm_maxrym"),
        F.sum("rcnt_rym").cast("long").alias("prm_cntrym"),
    )


def flat_rate_pick(flat: DataFrame) -> DataFrame:
    """Per (premise, service): the flat-rate span that ends last; ties go to
    the smallest class, then the earliest start."""
    return first_per_group(
        flat.where(F.col("max_rym_f").isNotNull()),
        ["prm_f", "srvcid_f"],
        [By("max_rym_f", descending=True), By("rclass_f"), By("min_rym_f")],
        ["rclass_f", "min_rym_f", "max_rym_f"],
    )


def metered_pick(metered: DataFrame) -> DataFrame:
    """Per (premise, service): the metered span that starts first (the
    retrofit to a meter); ties go to the smallest class, then the earliest end."""
    return first_per_group(
        metered.where(F.col("min_rym_m").isNotNull()),
        ["prm_m", "srvcid_m"],
        [By("min_rym_m"), By("rclass_m"), By("max_rym_m")],
        ["rclass_m", "min_rym_m", "max_rym_m"],
    )


def _attach_pick(active: DataFrame, pick: DataFrame, suffix: str) -> DataFrame:
    return active.join(
        pick,
        (active["prm"] == pick[f"prm_{suffix}"]) & (active["service_id"] == pick[f"srvcid_{suffix}"]),
        "left",
    ).drop(f"prm_{suffix}", f"srvcid_{suffix}")


def last_flat_rate(active: DataFrame, flat: DataFrame) -> DataFrame:
    """Each active service with the flat-rate span that ends last."""
    joined = _attach_pick(active, flat_rate_pick(flat), "f")
    return joined.select("prm", "service_id", "rclass_f", "min_rym_f", "max_rym_f")


def first_metered_rate(active: DataFrame, metered: DataFrame) -> DataFrame:
    """Each active service with the metered span that starts first."""
    joined = _attach_pick(active, metered_pick(metered), "m")
    return joined.select("prm", "service_id", "rclass_m", "min_rym_m", "max_rym_m")


def last_unmetered_class(spans: DataFrame, utility: str = UNMETERED_UTILITY) -> DataFrame:
    """Last class and size billed on the unmetered utility, per service.

    Unmetered rows are grouped by (premise, service, class, size); per
    service the group billed last wins, but only when no other group of
    the service ends in the same month - a tie drops the service.
    ``max_rym_day`` is that month as the partial day key ``yyyyMM00``.
    """
    groups = (
        spans.where(F.col("utl") == utility)
        .groupBy("prm", "srvcid", "rclass", "ssize")
        .agg(F.max("max_rym").alias("max_rym"))
    )
    latest = unique_latest(groups, ["srvcid"], "max_rym")
    return latest.select(
        "srvcid", "rclass", "ssize", month_key_to_day_key("max_rym").alias("max_rym_day")
    )


def latest_retired_service(
    retired: DataFrame,
    last_class: DataFrame,
    residential: Sequence[str] = RESIDENTIAL_TYPES,
) -> DataFrame:
    """One residential retired service per premise: the latest disconnected,
    then the earliest connected, then the smallest id (nulls last in each),
    with its last unmetered class and size."""
    res = retired.where(F.col("prm_typ").isin(list(residential)))
    joined = res.join(last_class, res["service_id"] == last_class["srvcid"], "left")
    values = [
        "service_id", "service_type", "physical_connect_date", "physical_disconnect_date",
        "rclass", "ssize", "max_rym_day",
    ]
    return first_per_group(
        joined,
        ["prm"],
        [
            By("physical_disconnect_date", descending=True),
            By("physical_connect_date"),
            By("service_id"),
            By("service_type"),
            By("rclass"),
            By("ssize"),
            By("max_rym_day"),
        ],
        values,
    )


def meter_switches(ledger: DataFrame, metered: Sequence[str] = METERED_CLASSES) -> DataFrame:
    """How each service was billed before and after it got its meter.

    One row per premise and service with both kinds of billing: the flat-rate span that
    ends last (columns ``_before``) beside the metered span that starts first
    (``_after``); ties go to the smallest class.  ``gap_months`` counts the months between
    them without a bill; it is negative where both kinds were billed at once.
    ``size_changed`` tells whether the pipe sizes differ (null a size).  Rows of invalid
    months or without a class take no part."""
    spans = ledger_spans(ledger.where(month_is_valid("rym") & F.col("rclass").isNotNull()))
    keys, values = ["prm", "srvcid"], ["utl", "rclass", "ssize", "rate_sch", "min_rym", "max_rym"]
    flat = first_per_group(spans.where(~is_metered(metered=metered)), keys, [By("max_rym", descending=True), By("rclass")], values)
    meter = first_per_group(spans.where(is_metered(metered=metered)), keys, [By("min_rym"), By("rclass")], values)
    both = suffix_join(flat, meter, keys, "inner", ("_before", "_after")).withColumns({
        "last_flat_month": month_key_to_date("max_rym_before"), "first_metered_month": month_key_to_date("min_rym_after")})
    return both.select(
        *keys, *[f"{name}_{side}" for name in ("utl", "rclass", "ssize", "rate_sch") for side in ("before", "after")],
        "last_flat_month", "first_metered_month",
        (F.months_between("first_metered_month", "last_flat_month") - 1).cast("int").alias("gap_months"),
        (~F.col("ssize_before").eqNullSafe(F.col("ssize_after"))).alias("size_changed"),
    )


HISTORY_COLUMNS = ("scis", "min_billyr", "max_billyr", "min_srv_date", "max_srv_date")
FLAT_COLUMNS = ("rclass_f", "min_rym_f", "max_rym_f")
METERED_COLUMNS = ("rclass_m", "min_rym_m", "max_rym_m")


def retrofit_history(
    active: DataFrame,
    history: DataFrame,
    spans: DataFrame,
    retired: DataFrame,
    overlay_fills_only: bool = False,
) -> DataFrame:
    """Active services with archive history, last flat rate and first meter,
    overlaid with the premise's latest retired service.

    As written, the retired service overrides every active service of its
    premise: its type replaces ``rclass_f`` and its connect and disconnect
    dates (as day keys) replace ``min_rym_f`` and ``max_rym_f``, each where
    the retired value is not null.  With ``overlay_fills_only`` it only
    fills values that are null.  Output: the inventory columns, the history
    columns, then the flat and metered columns.
    """
    last_class = last_unmetered_class(spans)
    retired_pick = latest_retired_service(retired, last_class).select(
        F.col("prm").alias("_ret_prm"),
        F.col("service_type").alias("_ret_type"),
        date_to_day_key("physical_connect_date").alias("_ret_from"),
        date_to_day_key("physical_disconnect_date").alias("_ret_to"),
    )
    base_cols = [c for c in active.columns if c != "split"]
    hist = history.select(F.col("prm").alias("_h_prm"), *HISTORY_COLUMNS)
    rows = _attach_pick(
        _attach_pick(
            active.join(hist, active["prm"] == hist["_h_prm"], "left"),
            flat_rate_pick(flat_rate_spans(spans)),
            "f",
        ),
        metered_pick(metered_spans(spans)),
        "m",
    ).join(retired_pick, F.col("prm") == F.col("_ret_prm"), "left")
    if overlay_fills_only:
        overlay = {
            "rclass_f": F.coalesce("rclass_f", "_ret_type"),
            "min_rym_f": F.coalesce("min_rym_f", "_ret_from"),
            "max_rym_f": F.coalesce("max_rym_f", "_ret_to"),
        }
    else:
        overlay = {
            "rclass_f": F.coalesce("_ret_type", "rclass_f"),
            "min_rym_f": F.coalesce("_ret_from", "min_rym_f"),
            "max_rym_f": F.coalesce("_ret_to", "max_rym_f"),
        }
    return rows.select(
        *base_cols,
        *HISTORY_COLUMNS,
        *[overlay[c].alias(c) for c in FLAT_COLUMNS],
        *METERED_COLUMNS,
    )


def service_retrofit_month(ledger: DataFrame, metered: Sequence[str] = METERED_CLASSES) -> DataFrame:
    """Month each service switched from flat-rate to metered billing.

    Per service (rows with a null class or an invalid month ignored):
    last flat month, first metered month, the first metered month after the
    first flat month (the retrofit), and a status: ``flat_only``,
    ``metered_only``, ``retrofit`` or ``metered_first``.

    The ledger is first reduced to one row per (service, month, kind) with
    partial aggregation, so repeated rows change nothing and a service
    carries at most two rows per calendar month.  One shuffle by service
    then serves both the window that spreads the first flat month over the
    service's rows and the final aggregation.
    """
    months = (
        ledger.where(F.col("rclass").isNotNull() & month_is_valid("rym"))
        .select("srvcid", "rym", is_metered(metered=metered).alias("metered"))
        .distinct()
    )
    service = Window.partitionBy("srvcid")
    with_first_flat = months.withColumn("_first_flat", F.min(F.when(~F.col("metered"), F.col("rym"))).over(service))
    metered_rym = F.when(F.col("metered"), F.col("rym"))
    out = with_first_flat.groupBy("srvcid").agg(
        F.max(F.when(~F.col("metered"), F.col("rym"))).alias("last_flat_rym"),
        F.min(metered_rym).alias("first_metered_rym"),
        F.min(F.when(F.col("rym") > F.col("_first_flat"), metered_rym)).alias("retrofit_rym"),
    )
    status = (
        F.when(F.col("first_metered_rym").isNull(), "flat_only")
        .when(F.col("last_flat_rym").isNull(), "metered_only")
        .when(F.col("retrofit_rym").isNotNull(), "retrofit")
        .otherwise("metered_first")
    )
    return out.select("srvcid", "last_flat_rym", "first_metered_rym", "retrofit_rym", status.alias("status"))


def meter_history(ledger: DataFrame) -> DataFrame:
    """Every meter of a service with its first and last billed month, the
    number of distinct months, and its order among the service's meters
    (earliest first month first; ties to the smaller meter text)."""
    # Distinct (service, meter, month) rows, reduced partially before the
    # shuffle, are then laid out by service once: the per-meter aggregate and
    # the ordering window both reuse that partitioning.  A service holds at
    # most one row per meter and month here, so no partition grows with the
    # ledger's raw row count.
    rows = (
        ledger.where(F.col("mtr").isNotNull() & (F.col("mtr") != "") & month_is_valid("rym"))
        .select("srvcid", "mtr", "rym")
        .distinct()
        .repartition("srvcid")
    )
    meters = rows.groupBy("srvcid", "mtr").agg(
        F.min("rym").alias("first_rym"),
        F.max("rym").alias("last_rym"),
        F.count(F.lit(1)).alias("n_months"),
    )
    order = Window.partitionBy("srvcid").orderBy(F.col("first_rym").asc(), F.col("mtr").asc())
    return meters.withColumn("seq", F.row_number().over(order))


def service_meter_changes(meters: DataFrame) -> DataFrame:
    """Each change of meter on a service: the meter taken out, the meter put
    in, the month the new meter was first billed, and whether the two were
    billed in overlapping months.  ``meters`` is the ordered meter history
    (``meter_history``); consecutive meters of a service form one change."""
    order = Window.partitionBy("srvcid").orderBy("seq")
    prev = meters.withColumns({
        "from_mtr": F.lag("mtr").over(order),
        "_prev_last": F.lag("last_rym").over(order),
    })
    return prev.where(F.col("from_mtr").isNotNull()).select(
        "srvcid", "from_mtr", F.col("mtr").alias("to_mtr"), F.col("first_rym").alias("change_rym"),
        (F.col("_prev_last") >= F.col("first_rym")).alias("overlap"),
    )
