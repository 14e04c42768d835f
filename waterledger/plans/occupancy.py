"""Whether customers live where they are billed, told by their mailing address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterledger.config import PREMISE_SCALE
from waterledger.plans.masters import account_addresses, service_address_dimension

ALIKE = 10  # one character in so many may differ


def plain_address(text: Column | str) -> Column:
    """An address in upper case, with one space for everything but letters and digits;
    null if nothing is left."""
    spaced = F.regexp_replace(F.upper(text), r"[^\p{L}\p{M}\p{Nd}]+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def owner_occupied_premises(accounts: DataFrame, mail: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each account as ``resident``, ``elsewhere`` or ``unknown``.

    A customer is resident if the mailing address and a service address of the premise
    begin with the same word, the house number, and differ in a tenth of their
    characters at most.  ``distance`` is that of the most similar service address."""
    places = service_address_dimension(addresses).select(
        F.try_multiply("prm", F.lit(PREMISE_SCALE)).alias("_premise"), plain_address("address_line_1").alias("_service")
    ).where(F.col("_service").isNotNull()).distinct()
    own = account_addresses(accounts.select("wacm_cust", "wacm_premise_no", "wacm_occupant_cis_no", "wacm_address_seq_no"), mail)
    own = own.withColumn("_mail", plain_address("addr_address_1"))
    # Each pair of texts is compared once, however many accounts share it.
    texts = own.where(F.col("_mail").isNotNull()).select("wacm_premise_no", "_mail").distinct()
    pairs = texts.join(places, F.col("wacm_premise_no") == F.col("_premise")).withColumn("distance", F.levenshtein("_mail", "_service"))
    alike = (F.substring_index("_mail", " ", 1) == F.substring_index("_service", " ", 1)) & (
        F.col("distance") * ALIKE <= F.greatest(F.length("_mail"), F.length("_service")))
    found = pairs.groupBy(F.col("wacm_premise_no").alias("_premise"), F.col("_mail").alias("_text")).agg(F.min("distance").alias("distance"), F.max(alike).alias("_alike"))
    status = F.when(F.col("_alike").isNull(), "unknown").when(F.col("_alike"), "resident").otherwise("elsewhere")
    return own.join(found, (F.col("wacm_premise_no") == F.col("_premise")) & (F.col("_mail") == F.col("_text")), "left").select(
        "wacm_cust", "wacm_premise_no", "distance", status.alias("status"))
