"""What a utility does with the lead inventory: whom to write to, where to look first."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterledger.config import PREMISE_SCALE
from waterledger.functions.text import upper_trimmed
from waterledger.plans.billing import premise_coordinates
from waterledger.plans.masters import account_addresses
from waterledger.plans.parcels import parcel_enrichment

CLEARED = "no lead"
MAIL_COLUMNS = ("mail_to", "addr_address_1", "addr_city", "addr_state", "addr_zip_code")
NEAREST = 5
GRID_LEVELS = 16  # the finest cells are 2**-16 of the mapped area wide


def affected_premises(inventory: DataFrame) -> DataFrame:
    """Premises with a service line that is not ruled out as lead, and how many lines."""
    return inventory.where(F.col("lead_status") != CLEARED).groupBy("prm").agg(F.count_distinct("service_id").alias("n_services"))


def notice_mailing(affected: DataFrame, accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """The account holders of affected premises with their mailing address; null
    address columns where no letter can reach them."""
    found = accounts.join(affected, F.col("wacm_premise_no") == F.try_multiply("prm", F.lit(PREMISE_SCALE)))
    return account_addresses(found, addresses).select("wacm_cust", "prm", "n_services", *MAIL_COLUMNS)


def subdivision_summary(inventory: DataFrame, locations: DataFrame, parcels: DataFrame, buildings: DataFrame) -> DataFrame:
    """Services per subdivision and lead status, and the age of its buildings."""
    statuses = {"n_no_lead": CLEARED, "n_unknown": "unknown", "n_other": "other"}
    services = inventory.groupBy("service_id").agg(
        *[F.max(F.when(F.col("lead_status") == status, 1).otherwise(0)).alias(name) for name, status in statuses.items()])
    built = F.when(F.col("yearblt") > 0, F.col("yearblt"))
    # A service on several parcels or with several buildings counts once in each subdivision.
    placed = parcel_enrichment(services, locations, parcels, buildings).groupBy("subdivision", "service_id", *statuses).agg(
        F.min(built).alias("first_built"), F.max(built).alias("last_built"))
    return placed.groupBy("subdivision").agg(
        F.count(F.lit(1)).alias("n_services"), *[F.sum(name).cast("long").alias(name) for name in statuses],
        F.min("first_built").alias("first_built"), F.max("last_built").alias("last_built"))


def _cell(axis: str, level: Column) -> Column:
    return F.floor(F.col(axis) * F.pow(F.lit(2.0), level)).cast("long")


def nearest(wanted: DataFrame, known: DataFrame, count: int = NEAREST) -> DataFrame:
    """The ``count`` places of ``known(near, east, north)`` nearest to each place of
    ``wanted(east, north)``: ``east``, ``north``, ``rank``, ``near`` and ``distance``, ties
    to the smaller ``near``.

    Space is cut into square cells, each level's half as wide as the last one's.  A place
    looks at the smallest cell around it with enough known places: these lie within the
    cell's diagonal, and so do the nearest ones, which two cells on each side hold."""
    area = known.select("east", "north").unionByName(wanted.select("east", "north")).agg(
        F.min("east"), F.min("north"), F.greatest(F.max("east") - F.min("east"), F.max("north") - F.min("north"))).first()
    if area[2] is None:
        area = (0.0, 0.0, 0.0)
    width = (area[2] or 1.0) * 1.001  # so that the farthest place lies in the topmost cell, too

    def on_grid(places: DataFrame) -> DataFrame:
        return places.withColumns({"x": (F.col("east") - area[0]) / width, "y": (F.col("north") - area[1]) / width})

    # Of places at one spot only the first ones can be among the nearest.
    spot = Window.partitionBy("east", "north").orderBy("near")
    known = on_grid(known.withColumn("_n", F.row_number().over(spot)).where(F.col("_n") <= count).drop("_n"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS))).alias("level")
    cells = known.select("x", "y", levels).groupBy("level", _cell("x", F.col("level")).alias("cx"), _cell("y", F.col("level")).alias("cy")).agg(
        F.count(F.lit(1)).alias("n"))
    spots = on_grid(wanted.select("east", "north").distinct())
    enough = spots.select("*", levels).withColumns({"cx": _cell("x", F.col("level")), "cy": _cell("y", F.col("level"))}).join(
        cells.where(F.col("n") >= count), ["level", "cx", "cy"], "left")
    placed = enough.groupBy("east", "north", "x", "y").agg(F.coalesce(F.max(F.when(F.col("n").isNotNull(), F.col("level"))), F.lit(0)).alias("level"))
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i, j in product(range(-2, 3), repeat=2)]))
    looked = placed.select("east", "north", "level", _cell("x", F.col("level")).alias("cx"), _cell("y", F.col("level")).alias("cy"), around.alias("d")).select(
        "east", "north", "level", (F.col("cx") + F.col("d.dx")).alias("cx"), (F.col("cy") + F.col("d.dy")).alias("cy"))
    used = placed.select("level").distinct()  # at most one row a level
    held = known.select("near", F.col("east").alias("_e"), F.col("north").alias("_n"), "x", "y", levels).join(F.broadcast(used), "level").select(
        "near", "_e", "_n", "level", _cell("x", F.col("level")).alias("cx"), _cell("y", F.col("level")).alias("cy"))
    distance = F.sqrt((F.col("east") - F.col("_e")) * (F.col("east") - F.col("_e")) + (F.col("north") - F.col("_n")) * (F.col("north") - F.col("_n")))
    pairs = looked.join(held, ["level", "cx", "cy"]).select("east", "north", "near", "level", distance.alias("distance"))
    # Rounding must not lose a place that lies right on the diagonal.
    pairs = pairs.where((F.col("level") == 0) | (F.col("distance") <= 1.001 * math.sqrt(2) * width / F.pow(F.lit(2.0), F.col("level"))))
    order = Window.partitionBy("east", "north").orderBy("distance", "near")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("east", "north", "rank", "near", "distance")


def nearby_evidence(inventory: DataFrame, gis: DataFrame, count: int = NEAREST) -> DataFrame:
    """Each premise that may have a lead line with the nearest cleared premises."""
    premises = inventory.groupBy("prm").agg(
        F.min(F.when(F.col("lead_status") == CLEARED, 1).otherwise(0)).alias("cleared"), F.min("date_history_min").alias("start"))
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in (F.col("east"), F.col("north"))]
    places = premise_coordinates(gis).where(finite[0] & finite[1])
    located = premises.join(places, F.try_multiply("prm", F.lit(PREMISE_SCALE)) == F.col("premiseid"), "left").drop("premiseid")
    known = located.where((F.col("cleared") == 1) & F.col("east").isNotNull())
    open_ = located.where(F.col("cleared") == 0).select("prm", "east", "north")
    found = nearest(open_.where(F.col("east").isNotNull()), known.select(F.col("prm").alias("near"), "east", "north"), count)
    starts = known.select(F.col("prm").alias("near"), F.col("start").alias("near_start"))
    return open_.join(found.join(starts, "near"), ["east", "north"], "left").select(
        "prm", "rank", F.col("near").alias("near_prm"), "distance", "near_start")


def service_replacements(inventory: DataFrame, lead: DataFrame) -> DataFrame:
    """Active service lines that came after an older line of the same premise and type.

    Retired lines are summed up per day on which they were connected, so a premise with
    any number of lines has one row a day, and never a row for each pair of lines."""
    place = ["prm", "type"]
    typed = inventory.where(F.col("prm").isNotNull() & F.col("service_type").isNotNull() & F.col("physical_connect_date").isNotNull()).select(
        "prm", upper_trimmed("service_type").alias("type"), "service_id", "split",
        F.col("physical_connect_date").alias("day"), F.col("physical_disconnect_date").alias("end"))
    active = typed.where(F.col("split") == "active").select(*place, "service_id", "day").distinct()
    retired = typed.where((F.col("split") == "retired") & F.col("end").isNotNull() & F.col("service_id").isNotNull())
    first = retired.groupBy(*place, "service_id").agg(F.min("day").alias("day")).groupBy(*place, "day").agg(F.count(F.lit(1)).alias("n"))
    last = F.max(F.struct(F.col("end"), F.col("day").alias("began"), (-F.col("service_id")).alias("id")))
    days = retired.groupBy(*place, "day").agg(last.alias("last")).join(first, [*place, "day"], "left").unionByName(
        active.select(*place, "day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy(*place).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    older = days.withColumns({"_n": F.sum("n").over(before), "_last": F.max("last").over(before)}).where(
        F.col("_last").isNotNull()).groupBy(*place, "day").agg(F.max("_n").alias("n_replaced"), F.max("_last").alias("last"))
    undecided = lead.where(F.col("lead_status") != CLEARED).select("service_id").distinct().withColumn("_open", F.lit(True))
    return active.join(older, [*place, "day"]).join(undecided, "service_id", "left").select(
        "service_id", "prm", F.col("day").alias("connect_date"), (-F.col("last.id")).alias("replaced_service_id"),
        F.col("last.end").alias("disconnect_date"), "n_replaced", F.coalesce("_open", F.lit(False)).alias("newly_cleared"))
