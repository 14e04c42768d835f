"""Publishing results together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.jobs.chain import InventoryChain
from waterledger.plans import inventory
from waterledger.sources.files import bundle_export


def report_bundle_export(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Publish the stage-one results as one bundle: 1 active inventory,
    2 retired inventory, 3 eligible premises; returns the manifest."""
    chain = InventoryChain(spark, base_dir, job="report_bundle_export", run_id=run_id)
    members = [
        ("active", chain.active.drop("split")),
        ("retired", chain.retired.drop("split")),
        ("eligible", inventory.eligible_premises(chain.tables.uprm)),
    ]
    return bundle_export(spark, members, chain.workspace.path("bundle"))
