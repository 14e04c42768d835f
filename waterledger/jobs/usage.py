"""Cohort usage jobs: a study cohort's yearly water use.

The cohort arrives as a delivered file (any column case) with the current
premise number ``enquesta_p`` and study attributes; these jobs take it as
a DataFrame and do the rest.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from waterledger.operators.quality import duplicate_groups
from waterledger.operators.relational import normalize_names
from waterledger.plans import usage
from waterledger.sources.catalog import replace_table
from waterledger.sources.files import csv_read, csv_write
from waterledger.sources.workspace import Workspace

log = logging.getLogger(__name__)

COHORT_SCHEMA = StructType([
    StructField("enquesta_p", LongType()),
    StructField("prm", DecimalType(20, 4)),
    StructField("study_group", StringType()),
])


def cohort_usage_report(
    spark: SparkSession,
    raw_cohort: DataFrame,
    ledger: DataFrame,
    run_id: str | None = None,
    strict_cohort_key: bool = False,
    cohort_table: str = "usage_report_cohort",
) -> DataFrame:
    """The cohort usage job.

    1. prepare the cohort and upload it next to the ledger as catalog table
       ``cohort_table`` (upper-case column names), replacing any earlier
       upload, and read it back from the catalog;
    2. check that the cohort's premise key is unique (duplicates would
       multiply usage); a duplicated key is logged, or raises with
       ``strict_cohort_key``;
    3. compute yearly use per meter and pair it with every service, class
       and size of the premise;
    4. publish the report as a table and export it as CSV (header, ``NA``
       for null).
    """
    ws = Workspace.for_job(spark, "usage_report", run_id)
    uploaded = replace_table(spark, usage.prepare_cohort(raw_cohort), cohort_table, ws.path(cohort_table))
    cohort = normalize_names(uploaded, "lower")
    dup_keys = duplicate_groups(cohort.select("prm"), ["prm"]).count()
    if dup_keys:
        if strict_cohort_key:
            raise ValueError(f"cohort premise key is not unique: {dup_keys} duplicated keys")
        log.warning("cohort premise key is not unique: %d duplicated keys", dup_keys)
    annual = usage.annual_usage(cohort, ledger)
    report = ws.write(usage.usage_report(annual, cohort, ledger), "usage_report")
    csv_write(report, ws.path("usage_report_csv"))
    return report


def cohort_csv_exchange(spark: SparkSession, cohort: DataFrame, run_id: str | None = None) -> DataFrame:
    """Write a prepared cohort as CSV and read it back with its declared schema."""
    ws = Workspace.for_job(spark, "cohort_csv_exchange", run_id)
    path = ws.path("cohort_csv")
    csv_write(cohort.select(*[f.name for f in COHORT_SCHEMA.fields]), path)
    return csv_read(spark, path, COHORT_SCHEMA)


def cohort_table_refresh(
    spark: SparkSession, cohort: DataFrame, table: str = "study_cohort", run_id: str | None = None
) -> DataFrame:
    """Replace the cohort table in the catalog, with upper-case column names."""
    ws = Workspace.for_job(spark, "cohort_table_refresh", run_id)
    return replace_table(spark, cohort, table, ws.path(table))
