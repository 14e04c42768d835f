"""Parcel attributes of active services: parcel number, subdivision, year built.

Services link to parcels through their GIS location, parcels to buildings
through the parcel id.  A parcel with several buildings gives one row per
building.  The source analysis joined with null keys matching each other;
``null_keys_match`` keeps that behaviour, off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.functions.text import squeeze_space

PARCEL, BUILDING = 1, 2  # record types of the assessor's file


def _equal(left: F.Column, right: F.Column, null_keys_match: bool) -> F.Column:
    return left.eqNullSafe(right) if null_keys_match else left == right


def assessor_records(assessor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parcels (``parcelid``, ``apn``, ``subdivision``) and buildings
    (``parcelid``, ``yearblt``) of the assessor's combined file.  Subdivisions
    are tidied and upper-cased, an empty one and an unknown year (0) are null,
    and repeated records count once."""
    subdivision = F.nullif(F.upper(squeeze_space("subdivision")), F.lit(""))
    parcels = assessor.where(F.col("rectype") == PARCEL).select("parcelid", "apn", subdivision.alias("subdivision"))
    buildings = assessor.where(F.col("rectype") == BUILDING).select(
        "parcelid", F.nullif("yearblt", F.lit(0)).alias("yearblt"))
    return parcels.distinct(), buildings.distinct()


def parcel_enrichment(
    active: DataFrame,
    locations: DataFrame,
    parcels: DataFrame,
    buildings: DataFrame,
    null_keys_match: bool = False,
    earliest_building: bool = False,
) -> DataFrame:
    """``active`` rows with ``apn``, ``parcelid``, ``subdivision`` and
    ``yearblt``; with ``earliest_building`` a parcel's buildings reduce to
    its earliest year built, so each service keeps one row per location."""
    loc = locations.select(F.col("srvcid").alias("_srvcid"), "apn")
    par = parcels.select(F.col("apn").alias("_apn"), "parcelid", "subdivision")
    bld = buildings.select(F.col("parcelid").alias("_parcelid"), "yearblt")
    if earliest_building:
        bld = bld.groupBy("_parcelid").agg(F.min("yearblt").alias("yearblt"))
    out = (
        active.join(loc, _equal(active["service_id"], loc["_srvcid"], null_keys_match), "left")
        .join(par, _equal(F.col("apn"), F.col("_apn"), null_keys_match), "left")
        .join(bld, _equal(F.col("parcelid"), F.col("_parcelid"), null_keys_match), "left")
    )
    return out.drop("_srvcid", "_apn", "_parcelid")
