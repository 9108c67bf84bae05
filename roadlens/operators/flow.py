"""Traffic volume, speed distribution and approximate statistics per road part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.speed import usable

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch; the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
SPEED_BUCKET_MPH = 10


def segment_minute_stats(reports: DataFrame) -> DataFrame:
    """Per (xway, dir, seg, minute of the report time): reports, distinct
    vehicles and mean speed.  Distinct vehicles come from a first aggregation per
    vehicle, so no per-group set of ids is built."""
    per_vehicle = (
        usable(reports)
        .withColumn("minute", F.floor(F.col("time") / 60).cast("int"))
        .groupBy("xway", "dir", "seg", "minute", "vid")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("spd").alias("s"))
    )
    return per_vehicle.groupBy("xway", "dir", "seg", "minute").agg(
        F.sum("n").cast("bigint").alias("reports"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("s") / F.sum("n")).alias("avg_spd"),
    )


def highway_hourly_volume(reports: DataFrame) -> DataFrame:
    """Per (xway, dir, hour): all rows, nulls and copies included, and distinct
    vehicles (the shared id 0 counts once)."""
    per_vehicle = (
        reports.withColumn("hour", F.floor(F.col("time") / 3600).cast("int"))
        .groupBy("xway", "dir", "hour", "vid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_vehicle.groupBy("xway", "dir", "hour").agg(
        F.sum("n").cast("bigint").alias("reports"), F.count(F.lit(1)).alias("vehicles")
    )


def speed_histogram(reports: DataFrame, width: int = SPEED_BUCKET_MPH) -> DataFrame:
    """Reports per (xway, speed bucket of ``width`` mph); null speeds ignored."""
    return (
        reports.where(F.col("spd").isNotNull())
        .withColumn("bucket", (F.floor(F.col("spd") / width) * width).cast("int"))
        .groupBy("xway", "bucket")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def approx_speed_quantiles(reports: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per xway: the number of reports with a speed and the approximate 50th, 90th
    and 99th percentile speed, each a reported value whose rank is within
    n / accuracy of the exact rank."""
    q = F.percentile_approx("spd", QUANTILES, accuracy)
    return (
        reports.where(F.col("spd").isNotNull())
        .groupBy("xway")
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
        .select(
            "xway",
            "reports",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_vehicles_per_segment(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (xway, dir, seg): exact report count and a HyperLogLog estimate of the
    distinct vehicles."""
    return reports.groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("reports"), F.approx_count_distinct("vid", rsd).alias("vehicles")
    )


# Reference SQL (DuckDB, tables as views under their names) for the exact results above.

SEGMENT_MINUTE_STATS_SQL = """
SELECT xway, dir, seg, CAST(time // 60 AS INTEGER) AS minute, count(*) AS reports,
       count(DISTINCT vid) AS vehicles, CAST(sum(spd) AS DOUBLE) / count(*) AS avg_spd
FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

HIGHWAY_HOURLY_VOLUME_SQL = """
SELECT xway, dir, CAST(time // 3600 AS INTEGER) AS hour, count(*) AS reports, count(DISTINCT vid) AS vehicles
FROM position_reports GROUP BY 1, 2, 3
"""

SPEED_HISTOGRAM_SQL = """
SELECT xway, CAST(spd // 10 * 10 AS INTEGER) AS bucket, count(*) AS reports
FROM position_reports WHERE spd IS NOT NULL GROUP BY 1, 2
"""
