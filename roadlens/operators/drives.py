"""Travel times between any two segments of a highway, from the drives that covered both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators import sequence as sq
from roadlens.operators.sections import GAP_SECONDS
from roadlens.operators.speed import usable


def drive_arrivals(reports: DataFrame, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """One row per drive: xway, dir, and arrivals, the segments it covered with the time of its first report in each.

    A drive is a maximal run of a vehicle's consecutive reports (by time, seq) on one highway and
    direction, at most ``gap`` seconds and one segment apart.  It covers every segment between
    its ends, so its arrivals are no more than the segments of a highway.
    """
    df = usable(reports).select("seq", "time", "vid", "seg", F.struct("xway", "dir").alias("road"))
    df, lay = sq.layout(df, ["vid"], "time", **layout_options)

    def left_off(cur, prev):
        jumped = F.abs(cur("seg").cast("bigint") - prev("seg")) > 1
        return (cur("road") != prev("road")) | jumped | (cur("time").cast("bigint") - prev("time") > gap)

    drive = ["vid", sq.SEGMENT_BUCKET, sq.SEGMENT_ROW, "road"]
    arrivals = sq.with_segments(df, lay, ["road", "seg", "time"], left_off).groupBy(*drive, "seg").agg(F.min("time").alias("time"))
    return arrivals.groupBy(*drive).agg(F.collect_list(F.struct("seg", "time")).alias("arrivals")).select("road.*", "arrivals")


def travel_times_between_segments(reports: DataFrame, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """Per (xway, dir, from_seg, to_seg): the drives that arrived in from_seg before to_seg, and the
    mean, least and greatest seconds between the two arrivals.  Pairs are summed up where they arise."""
    start = drive_arrivals(reports, gap, **layout_options).select("xway", "dir", "arrivals", F.explode("arrivals").alias("a"))
    later = F.filter("arrivals", lambda x: x["time"] > F.col("a.time"))
    pairs = start.select("xway", "dir", "a", F.explode(later).alias("b")).select(
        "xway", "dir", F.col("a.seg").alias("from_seg"), F.col("b.seg").alias("to_seg"), (F.col("b.time") - F.col("a.time")).alias("seconds")
    )
    return pairs.groupBy("xway", "dir", "from_seg", "to_seg").agg(
        F.count(F.lit(1)).alias("drives"),
        F.avg("seconds").alias("avg_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


# Reference SQL (DuckDB, tables as views under their names): arrivals of each drive joined with themselves.

TRAVEL_TIMES_BETWEEN_SEGMENTS_SQL = """
WITH b AS (
  SELECT *, CASE WHEN xway = lag(xway) OVER w AND dir = lag(dir) OVER w AND abs(seg - lag(seg) OVER w) <= 1
                  AND time - lag(time) OVER w <= 31 THEN 0 ELSE 1 END AS new
  FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL
  WINDOW w AS (PARTITION BY vid ORDER BY time, seq)
), g AS (
  SELECT *, sum(new) OVER (PARTITION BY vid ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS drive FROM b
), a AS (
  SELECT vid, drive, xway, dir, seg, min(time) AS time FROM g GROUP BY ALL
)
SELECT a.xway, a.dir, a.seg AS from_seg, z.seg AS to_seg, count(*) AS drives, avg(z.time - a.time) AS avg_seconds,
       min(z.time - a.time) AS min_seconds, max(z.time - a.time) AS max_seconds
FROM a JOIN a z ON a.vid = z.vid AND a.drive = z.drive AND a.time < z.time
GROUP BY ALL
"""
