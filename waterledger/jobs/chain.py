"""The lead service-line inventory chain, stage by stage.

Stages are materialised as workspace snapshots: the base inventory, the
archive date history, the ledger span summary (the one ledger scan of the
chain) and the retrofit history.  A run resumed with its ``run_id``
restarts from the last finished snapshot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.config import AS_WRITTEN, ClassificationRules
from waterledger.plans import archive, classification, inventory, retrofit
from waterledger.sources.tables import Tables
from waterledger.sources.workspace import Workspace


class InventoryChain:
    """Lazily built, snapshotted stages of one inventory run."""

    def __init__(self, spark: SparkSession, base_dir: str, job: str = "lead_inventory", run_id: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.workspace = Workspace.for_job(spark, job, run_id)

    @classmethod
    def for_report(cls, spark: SparkSession, base_dir: str, report: str, run_id: str | None) -> "InventoryChain":
        """The stages a report reads: those of the ``lead_inventory`` run
        ``run_id``, or freshly built ones when none is named."""
        return cls(spark, base_dir, job="lead_inventory" if run_id else report, run_id=run_id)

    # -- stage 1: inventory
    @cached_property
    def inventory(self) -> DataFrame:
        """Service inventory with its active / retired split, written
        partitioned by ``split`` so each part is its own table."""
        t = self.tables
        return self.workspace.snapshot(
            "base_inventory",
            lambda: inventory.build_inventory(t.uprm, t.uprmaddr, t.uservice),
            partition_by=["split"],
        ).select(*inventory.INVENTORY_COLUMNS, "split")

    @property
    def active(self) -> DataFrame:
        return inventory.active_part(self.inventory)

    @property
    def retired(self) -> DataFrame:
        return inventory.retired_part(self.inventory)

    # -- stage 2: archive history
    @cached_property
    def history(self) -> DataFrame:
        t = self.tables
        return self.workspace.snapshot("date_history", lambda: archive.date_history(t.scisban, t.bhall))

    # -- stage 3: ledger spans and retrofit history
    @cached_property
    def spans(self) -> DataFrame:
        return self.workspace.snapshot("ledger_spans", lambda: retrofit.ledger_spans(self.tables.ledger))

    def prepare(self) -> None:
        """Materialise the three independent first stages (inventory,
        archive history, ledger spans) as concurrent Spark jobs: they read
        different tables, so their scans and shuffles overlap instead of
        queueing one after another."""
        stages = (lambda: self.inventory, lambda: self.history, lambda: self.spans)
        with ThreadPoolExecutor(max_workers=len(stages)) as pool:
            for future in [pool.submit(stage) for stage in stages]:
                future.result()

    def retrofit(self, overlay_fills_only: bool = False) -> DataFrame:
        name = "retrofit_history_filled" if overlay_fills_only else "retrofit_history"
        if not self.workspace.has(name):
            self.prepare()
        return self.workspace.snapshot(
            name,
            lambda: retrofit.retrofit_history(
                self.active, self.history, self.spans, self.retired, overlay_fills_only
            ),
        )

    # -- stage 4: classification
    def residential(self, rules: ClassificationRules = AS_WRITTEN) -> DataFrame:
        return classification.residential_rows(self.retrofit(rules.overlay_fills_only))

    def classified(self, rules: ClassificationRules = AS_WRITTEN) -> DataFrame:
        return classification.classify(self.residential(rules), rules)

    def publish(self, rules: ClassificationRules = AS_WRITTEN, name: str = "lead_inventory") -> DataFrame:
        """Write the classified inventory and its counts per lead status."""
        table = self.workspace.snapshot(name, lambda: self.classified(rules))
        self.workspace.write(classification.lead_status_counts(table), f"{name}_status_counts")
        return table.select(*classification.LEAD_INVENTORY_COLUMNS)


def inventory_counts(inv: DataFrame) -> DataFrame:
    """Active, retired and total rows of a split inventory, with the check
    that the parts add up to the whole."""
    return inv.agg(
        F.count_if(F.col("split") == "active").alias("active"),
        F.count_if(F.col("split") == "retired").alias("retired"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("reconciled", F.col("active") + F.col("retired") == F.col("total"))
