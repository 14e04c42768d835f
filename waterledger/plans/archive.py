"""Archive bill records: account crosswalk, repaired dates and per-premise history.

Archive records are keyed by archive account; the crosswalk maps an account
to one or (rarely) two legacy premises.  Every per-premise figure here is a
minimum or maximum, which lets each plan reduce the archive to one row per
account *before* the crosswalk join: the join then moves one row per
account instead of every bill record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.functions.dates import day_key_to_date, repair_archive_date
from waterledger.functions.logic import least_strict, sum_nulls_as_zero
from waterledger.operators.components import full_join, linked_groups
from waterledger.operators.relational import cast_across


def crosswalk_premises(crosswalk: DataFrame) -> DataFrame:
    """Archive account to premise pairs with a known premise."""
    return crosswalk.where(F.col("premid").isNotNull()).select("scis_an", "premid")


def repaired_dates(archive: DataFrame) -> DataFrame:
    """Archive rows with install and service-start dates as day keys
    (century rule, ``000000`` -> 0, six digits required)."""
    return archive.select(
        "scis_an", "dteinst", "ssdat",
        repair_archive_date("dteinst").alias("dteinst_key"),
        repair_archive_date("ssdat").alias("ssdat_key"),
    )


def _known(day_key: F.Column) -> F.Column:
    """A repaired archive date, with the ``000000`` placeholder (0) as none."""
    return F.when(day_key != 0, day_key)


def date_history(crosswalk: DataFrame, archive: DataFrame) -> DataFrame:
    """Per premise: the least archive account (text order), first and last
    bill year, and first and last repaired service date.

    Repaired dates follow the century rule; ``000000``, null, text that is
    not six digits and impossible calendar dates count as no date.
    """
    dteinst = repair_archive_date("dteinst", check_calendar=True)
    ssdat = repair_archive_date("ssdat", check_calendar=True)
    per_account = archive.select(
        "scis_an", "billyr", _known(dteinst).alias("d1"), _known(ssdat).alias("d2")
    ).groupBy("scis_an").agg(
        F.min("billyr").alias("min_billyr"),
        F.max("billyr").alias("max_billyr"),
        F.least(F.min("d1"), F.min("d2")).alias("min_srv_date"),
        F.greatest(F.max("d1"), F.max("d2")).alias("max_srv_date"),
    )
    joined = per_account.join(crosswalk_premises(crosswalk), "scis_an")
    return joined.groupBy(F.col("premid").alias("prm")).agg(
        F.min("scis_an").alias("scis"),
        F.min("min_billyr").alias("min_billyr"),
        F.max("max_billyr").alias("max_billyr"),
        F.min("min_srv_date").alias("min_srv_date"),
        F.max("max_srv_date").alias("max_srv_date"),
    )


def archive_min_dates(active: DataFrame, crosswalk: DataFrame, archive: DataFrame) -> DataFrame:
    """Each active inventory row with the earliest archive install and
    service-start codes of its premise, as the archive records them.

    The minimum is taken on the raw text (so ``000000`` wins) and is strict:
    one null among a premise's mapped records makes it null.  An account
    mapped to two premises counts for both; unmapped records are ignored.
    """
    per_account = archive.groupBy("scis_an").agg(
        F.min("dteinst").alias("_min_dteinst"),
        F.min("ssdat").alias("_min_ssdat"),
        (F.count(F.lit(1)) > F.count("dteinst")).alias("_null_dteinst"),
        (F.count(F.lit(1)) > F.count("ssdat")).alias("_null_ssdat"),
    )
    per_premise = (
        per_account.join(crosswalk.select("scis_an", "premid"), "scis_an")
        .groupBy("premid")
        .agg(
            F.when(~F.max("_null_dteinst"), F.min("_min_dteinst")).alias("min_dteinst"),
            F.when(~F.max("_null_ssdat"), F.min("_min_ssdat")).alias("min_ssdat"),
        )
    )
    joined = active.join(per_premise, active["prm"] == per_premise["premid"], "left")
    return joined.select("prm", "service_id", "min_dteinst", "min_ssdat")


def inventory_archive_services(inventory: DataFrame, crosswalk: DataFrame, archive: DataFrame) -> DataFrame:
    """Every inventory row with every archive service of its premise, and what only
    one of the two knows.

    An archive service is an account and meter position.  There is no common service
    key, so all of a premise's services meet.  Accounts without a premise match nothing."""
    services = archive.select("scis_an", "meterseq").distinct().join(crosswalk.select("scis_an", "premid").distinct(), "scis_an", "left")
    known = inventory.select("prm", "service_id", F.lit(True).alias("_inventory"))
    both = full_join(known, services.withColumn("_archive", F.lit(True)), "prm", "premid")
    side = F.when(F.col("_archive").isNull(), "inventory").when(F.col("_inventory").isNull(), "archive").otherwise("both")
    return both.select(F.coalesce("prm", "premid").alias("prm"), "service_id", "scis_an", "meterseq", side.alias("side"))


def archive_premise_groups(crosswalk: DataFrame) -> DataFrame:
    """Premises that archive accounts tie together, directly or through others: each
    with its group's least premise, and the group's premises and accounts."""
    links = crosswalk_premises(crosswalk)
    groups = linked_groups(links, "premid", "scis_an")
    # All premises of an account are in one group, so any of them tells the account's group.
    accounts = links.groupBy("scis_an").agg(F.min("premid").alias("premid")).join(groups, "premid").groupBy("group").agg(
        F.count("scis_an").alias("n_accounts"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n_premises")).join(accounts, "group", "left")
    return groups.join(sizes, "group").select(
        "premid", F.col("group").alias("group_id"), "n_premises", F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"))


START_SOURCES = ("premise_start", "connected", "archive_start")


def start_date_agreement(active: DataFrame, history: DataFrame) -> DataFrame:
    """How far the sources of a service's start date agree.

    One row per active service with the date by the premise master, by the service's
    connection and by the archive (null where a source has no real date), how many are
    known, the earliest one if all are known (``start_if_complete``), and the days between
    the earliest and the latest known date."""
    first = history.select(F.col("prm").alias("_h_prm"), F.col("min_srv_date").cast("int").alias("archive_start"))
    rows = active.join(first, active["prm"] == first["_h_prm"], "left").select(
        "prm", "service_id", F.col("init_srv_dt").alias("premise_start"),
        F.col("physical_connect_date").alias("connected"), "archive_start")
    dates = cast_across(rows, ["premise_start", "archive_start"], day_key_to_date)
    return dates.withColumns({
        "n_known": sum_nulls_as_zero([F.col(c).isNotNull().cast("int") for c in START_SOURCES]),
        "start_if_complete": least_strict(START_SOURCES),
        "spread_days": F.date_diff(F.greatest(*START_SOURCES), F.least(*START_SOURCES)),
    })
