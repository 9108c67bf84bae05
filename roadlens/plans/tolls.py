"""The toll job: charge every visit to a road segment and total the vehicles' accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.tolls import toll_accounts, visit_tolls
from roadlens.sources.sinks import write_table


def toll_job(reports: DataFrame, out_dir: str, **options) -> None:
    """Write the tables ``charges`` (one row per visit) and ``accounts`` (one per vehicle) under
    ``out_dir``.  A rerun replaces both, so nobody is charged twice."""
    write_table(visit_tolls(reports, **options), f"{out_dir}/charges")
    write_table(toll_accounts(reports.sparkSession.read.parquet(f"{out_dir}/charges")), f"{out_dir}/accounts")


def read_accounts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/accounts")
