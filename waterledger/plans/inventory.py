"""Service-line inventory: premises, their current address and their service lines.

The chain is eligible premises -> current service address -> service lines
-> active / retired split.  Premise ids arrive as text with padding and
leading zeros and are converted once, here, at the boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.config import EXCLUDED_PREMISE_STATUS
from waterledger.functions.numbers import text_to_long

ADDRESS_COLUMNS = ("address_line_1", "city", "state", "postal_code")
SERVICE_COLUMNS = (
    "service_id", "service_type", "service_size_type",
    "physical_connect_date", "physical_disconnect_date",
)
PREMISE_COLUMNS = ("prm", "init_srv_dt", "prm_status", "prm_typ")
INVENTORY_COLUMNS = PREMISE_COLUMNS + ADDRESS_COLUMNS + SERVICE_COLUMNS


def eligible_premises(
    premises: DataFrame,
    excluded_status: Sequence[str] = EXCLUDED_PREMISE_STATUS,
) -> DataFrame:
    """Premises that belong in the inventory.

    Kept: status (exact text) not in ``excluded_status``, not discontinued
    (``discont_dt = 0``) and with a known first service date
    (``init_srv_dt > 0``); a null in any of the three drops the premise.
    ``prm`` becomes a long; text that is not an integer gives a null id but
    keeps the row.
    """
    keep = (
        ~F.col("prm_status").isin(list(excluded_status))
        & (F.col("discont_dt") == 0)
        & (F.col("init_srv_dt") > 0)
    )
    return premises.where(keep).select(
        text_to_long("prm").alias("prm"), "init_srv_dt", "prm_status", "prm_typ"
    )


def current_service_addresses(addresses: DataFrame) -> DataFrame:
    """Open premise-address links (no end date) that are the premise's
    service address, keyed by the premise id as a long."""
    return addresses.where(
        F.col("end_date").isNull() & (F.col("premises_address") == 1)
    ).select(text_to_long("premises_id").alias("_addr_prm"), *ADDRESS_COLUMNS)


def premise_addresses(eligible: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each eligible premise with its current service address.

    A premise with no open service-address link keeps one row with null
    address columns; one with k links gets k rows.  Null ids match nothing.
    """
    links = current_service_addresses(addresses)
    joined = eligible.join(links, eligible["prm"] == links["_addr_prm"], "left")
    return joined.select(*PREMISE_COLUMNS, *ADDRESS_COLUMNS)


def service_lines(services: DataFrame) -> DataFrame:
    """Service lines keyed by their premise id as a long."""
    return services.select(text_to_long("premises_id").alias("_svc_prm"), *SERVICE_COLUMNS)


def service_inventory(addressed: DataFrame, services: DataFrame) -> DataFrame:
    """One row per addressed premise row and each of its service lines; a
    premise without a service keeps one row with null service columns."""
    lines = service_lines(services)
    joined = addressed.join(lines, addressed["prm"] == lines["_svc_prm"], "left")
    return joined.select(*INVENTORY_COLUMNS)


def is_active() -> F.Column:
    """Active: a known service line that has not been disconnected."""
    return F.col("service_id").isNotNull() & F.col("physical_disconnect_date").isNull()


def with_split(inventory: DataFrame) -> DataFrame:
    """Inventory rows labelled ``active`` or ``retired``; everything that
    is not active, including premises without a service, is retired."""
    return inventory.withColumn(
        "split", F.when(is_active(), F.lit("active")).otherwise(F.lit("retired"))
    )


def build_inventory(premises: DataFrame, addresses: DataFrame, services: DataFrame) -> DataFrame:
    """Eligible premises, their service address and service lines, with the split."""
    addressed = premise_addresses(eligible_premises(premises), addresses)
    return with_split(service_inventory(addressed, services))


def active_part(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("split") == "active")


def retired_part(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("split") == "retired")
