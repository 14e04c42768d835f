"""Read the source tables of one extract folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from waterledger.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in an extract folder (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Parquet readers prune columns and push filters into the scan, so plans
    can take the whole table and select what they need.  A table stored in
    partition folders (the ledger by ``rym``, as the month load writes it)
    reads the same, in declared column order, and filters on the partition
    column skip whole folders.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.fieldNames())


class Tables:
    """Lazily opened source tables of one extract folder.

    ``Tables(spark, path).ledger`` returns the ledger as a DataFrame; each
    table is opened once per instance, so a plan that uses a table in
    several branches shares one relation (and Spark can reuse its scan).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def uprm(self) -> DataFrame:
        return self.table("uprm")

    @cached_property
    def uprmaddr(self) -> DataFrame:
        return self.table("uprmaddr")

    @cached_property
    def uservice(self) -> DataFrame:
        return self.table("uservice")

    @cached_property
    def scisban(self) -> DataFrame:
        return self.table("scisban")

    @cached_property
    def bhall(self) -> DataFrame:
        return self.table("bhall")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("ledger")

    @cached_property
    def fwacmas(self) -> DataFrame:
        return self.table("fwacmas")

    @cached_property
    def fcihistf(self) -> DataFrame:
        return self.table("fcihistf")

    @cached_property
    def fcihistv(self) -> DataFrame:
        return self.table("fcihistv")

    @cached_property
    def ciconsumptionhist(self) -> DataFrame:
        return self.table("ciconsumptionhist")

    @cached_property
    def ciconsumptionhistblock(self) -> DataFrame:
        return self.table("ciconsumptionhistblock")

    @cached_property
    def ratemaster(self) -> DataFrame:
        return self.table("ratemaster")

    @cached_property
    def fciaddr(self) -> DataFrame:
        return self.table("fciaddr")

    @cached_property
    def gisviewnew(self) -> DataFrame:
        return self.table("gisviewnew")

    @cached_property
    def service_locations(self) -> DataFrame:
        return self.table("service_locations")

    @cached_property
    def assessor(self) -> DataFrame:
        return self.table("assessor")
