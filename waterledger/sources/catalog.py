"""Catalog tables that sit next to the ledger in the same database."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from waterledger.operators.relational import normalize_names


def upper_case_columns(df: DataFrame) -> DataFrame:
    """``df`` with upper-case column names; two names that become equal fail."""
    return normalize_names(df, "upper")


def replace_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> DataFrame:
    """Replace catalog table ``table`` with ``df`` and return it.

    The rows go to a new folder under ``location`` first; only when all are
    written does the table's entry change to that folder.  A write that fails
    leaves the old table as it was, and its files stay for queries that still
    read them.  Column names are upper-cased before writing."""
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    upper_case_columns(df).write.parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.catalog.createTable(table, path=folder, source="parquet", schema=spark.read.parquet(folder).schema)
