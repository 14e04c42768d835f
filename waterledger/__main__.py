"""Run one job on an extract folder and write its result as Parquet.

    python -m waterledger classification.lead_inventory /data/extract /data/out/lead_inventory
    spark-submit --py-files waterledger.zip waterledger/__main__.py billing.bill_charge_summary IN OUT

The job is named ``module.function`` under ``waterledger.jobs``; it takes
``(spark, extract_folder)``.  The session comes from ``spark-submit`` or
the Spark defaults, so cluster settings (``spark.checkpoint.dir`` among
them) are given there.  An existing output is kept unless ``--mode
overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job ``module.function`` of ``waterledger.jobs``."""
    module_name, _, function = name.rpartition(".")
    if not module_name or function.startswith("_"):
        raise ValueError(f"name a job as module.function, for example classification.lead_inventory; got {name!r}")
    job = getattr(importlib.import_module(f"waterledger.jobs.{module_name}"), function, None)
    if not callable(job):
        raise ValueError(f"waterledger.jobs.{module_name} has no job {function!r}")
    return job


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="waterledger", description="Run one job and write its result as Parquet.")
    parser.add_argument("job", help="module.function under waterledger.jobs, e.g. classification.lead_inventory")
    parser.add_argument("extract", help="folder with one Parquet dataset per source table")
    parser.add_argument("output", help="where the result is written")
    parser.add_argument("--mode", choices=["errorifexists", "overwrite"], default="errorifexists")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"waterledger {args.job}").getOrCreate()
    job(spark, args.extract).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
