"""Speed violations: reports above the limit, and summaries of them.

A report violates the limit when its speed is strictly above it (90 is legal, 91
is not).  Reports with a null speed or position are ignored, identical copies
count as separate reports, and the lane plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators import sequence as sq

SPEED_LIMIT = 90

# Column order of the speed fines output: seg comes before dir.
VIOLATION_COLUMNS = ["time", "vid", "xway", "seg", "dir", "spd"]


def usable(reports: DataFrame) -> DataFrame:
    """Reports the traffic results read: speed and position both known."""
    return reports.where(F.col("spd").isNotNull() & F.col("pos").isNotNull())


def speed_violations(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """One row per report with speed above ``limit``: time, vid, xway, seg, dir, spd.

    Works unchanged on a streaming DataFrame.
    """
    return usable(reports).where(F.col("spd") > limit).select(*VIOLATION_COLUMNS)


def speed_violations_per_segment(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per (xway, dir, seg) with a violation: violations, distinct violating
    vehicles, top violating speed, all reports there and the violation rate."""
    fast = F.col("spd") > limit
    per_vehicle = (
        usable(reports)
        .groupBy("xway", "dir", "seg", "vid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(fast).alias("v"),
            F.max(F.when(fast, F.col("spd"))).alias("m"),
        )
    )
    return (
        per_vehicle.groupBy("xway", "dir", "seg")
        .agg(
            F.sum("v").alias("violations"),
            F.count_if(F.col("v") > 0).alias("vehicles"),
            F.max("m").alias("max_spd"),
            F.sum("n").alias("reports"),
        )
        .where(F.col("violations") > 0)
        .select(
            "xway",
            "dir",
            "seg",
            F.col("violations").cast("bigint").alias("violations"),
            F.col("vehicles").cast("bigint").alias("vehicles"),
            "max_spd",
            F.col("reports").cast("bigint").alias("reports"),
            (F.col("violations") / F.col("reports")).alias("rate"),
        )
    )


def speed_violations_per_hour(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per (xway, hour of the report time): violations and distinct violating vehicles."""
    per_vehicle = (
        speed_violations(reports, limit)
        .withColumn("hour", F.floor(F.col("time") / 3600).cast("int"))
        .groupBy("xway", "hour", "vid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_vehicle.groupBy("xway", "hour").agg(
        F.sum("n").cast("bigint").alias("violations"), F.count(F.lit(1)).alias("vehicles")
    )


def vehicle_violation_summary(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per vehicle with a violation: how many, first and last time, top speed."""
    return (
        speed_violations(reports, limit)
        .groupBy("vid")
        .agg(
            F.count(F.lit(1)).alias("violations"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("spd").alias("max_spd"),
        )
    )


def speeding_episodes(reports: DataFrame, limit: int = SPEED_LIMIT, **layout_options) -> DataFrame:
    """Maximal runs of a vehicle's consecutive reports (by time, seq) that are all
    above the limit: vid, first_seq, start and end time, length, top speed, and
    xway and dir of the first report."""
    df = usable(reports).select("seq", "time", "vid", "spd", "xway", "dir").withColumn(
        "fast", F.col("spd") > limit
    )
    df, lay = sq.layout(df, ["vid"], "time", **layout_options)
    segs = sq.with_segments(df, lay, ["fast"], lambda cur, prev: cur("fast") != prev("fast"))
    return (
        segs.where("fast")
        .groupBy("vid", sq.SEGMENT_BUCKET, sq.SEGMENT_ROW)
        .agg(
            sq.first_of("seq").alias("first_seq"),
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).alias("reports"),
            F.max("spd").alias("max_spd"),
            sq.first_of("xway").alias("xway"),
            sq.first_of("dir").alias("dir"),
        )
        .drop(sq.SEGMENT_BUCKET, sq.SEGMENT_ROW)
    )


# Reference SQL (DuckDB, tables as views under their names) for the results above.

SPEED_VIOLATIONS_SQL = """
SELECT time, vid, xway, seg, dir, spd
FROM position_reports
WHERE spd > 90 AND pos IS NOT NULL
"""

SPEED_VIOLATIONS_PER_SEGMENT_SQL = """
SELECT xway, dir, seg,
       count(*) FILTER (WHERE spd > 90) AS violations,
       count(DISTINCT vid) FILTER (WHERE spd > 90) AS vehicles,
       max(spd) FILTER (WHERE spd > 90) AS max_spd,
       count(*) AS reports,
       (count(*) FILTER (WHERE spd > 90))::DOUBLE / count(*) AS rate
FROM position_reports
WHERE spd IS NOT NULL AND pos IS NOT NULL
GROUP BY xway, dir, seg
HAVING count(*) FILTER (WHERE spd > 90) > 0
"""

SPEED_VIOLATIONS_PER_HOUR_SQL = """
SELECT xway, CAST(time // 3600 AS INTEGER) AS hour, count(*) AS violations, count(DISTINCT vid) AS vehicles
FROM position_reports
WHERE spd > 90 AND pos IS NOT NULL
GROUP BY 1, 2
"""

VEHICLE_VIOLATION_SUMMARY_SQL = """
SELECT vid, count(*) AS violations, min(time) AS first_time, max(time) AS last_time, max(spd) AS max_spd
FROM position_reports
WHERE spd > 90 AND pos IS NOT NULL
GROUP BY vid
"""

SPEEDING_EPISODES_SQL = """
WITH r AS (
  SELECT *, spd > 90 AS fast,
         LAG(spd > 90) OVER (PARTITION BY vid ORDER BY time, seq) AS prev_fast
  FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL
), g AS (
  SELECT *, SUM(CASE WHEN prev_fast IS NULL OR prev_fast <> fast THEN 1 ELSE 0 END)
              OVER (PARTITION BY vid ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM r
)
SELECT vid, first(seq ORDER BY time, seq) AS first_seq, min(time) AS start_time, max(time) AS end_time,
       count(*) AS reports, max(spd) AS max_spd,
       first(xway ORDER BY time, seq) AS xway, first(dir ORDER BY time, seq) AS dir
FROM g WHERE fast
GROUP BY vid, run
"""
