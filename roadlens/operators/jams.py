"""Traffic jams: connected stretches of road and time in which traffic was slow.

The road is cut into cells of one segment and one minute.  Slow cells that touch, in
space or in time, form a jam.  The slow cells of a minute are first joined to stretches of
neighbouring segments; only stretches enter the search for connected ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.graph import connected_components
from roadlens.operators.speed import usable
from roadlens.session import shared_dir

SLOW_BELOW = 40
CELL_SECONDS = 60
ROAD = ["xway", "dir"]


def traffic_jams(reports: DataFrame, slow_below: int = SLOW_BELOW, cell_seconds: int = CELL_SECONDS) -> DataFrame:
    """One row per jam: its place and time, cells, reports, distinct vehicles and mean speed.

    A cell is slow when the mean speed of its reports is below ``slow_below``.  start_seg is
    the least segment of the jam's first minute.  Copies are separate reports.
    """
    shared_dir(reports.sparkSession)
    minute = F.floor(F.col("time") / cell_seconds).cast("int").alias("minute")
    spread = (
        usable(reports)
        .groupBy(*ROAD, "seg", minute, "vid")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("spd").alias("speeds"))
    )
    cells = spread.groupBy(*ROAD, "seg", "minute").agg(F.sum("n").alias("n"), F.sum("speeds").alias("speeds"))
    slow = cells.where(F.col("speeds") < slow_below * F.col("n")).select(*ROAD, "minute", "seg")

    # In a stretch, the segment less its rank stays the same.
    in_minute = Window.partitionBy(*ROAD, "minute").orderBy("seg")
    ranked = slow.withColumn("stretch", F.col("seg") - F.row_number().over(in_minute))
    whole = Window.partitionBy(*ROAD, "minute", "stretch")
    # A stretch is known by its minute and first segment, as one number that sorts by both.
    number = F.shiftleft(F.col("minute").cast("bigint"), 32) + F.min("seg").over(whole)
    placed = ranked.select(*ROAD, "minute", "seg", number.alias("id")).checkpoint()
    earlier = placed.select(*ROAD, (F.col("minute") + 1).alias("minute"), "seg", F.col("id").alias("b"))
    touching = placed.withColumnRenamed("id", "a").join(earlier, [*ROAD, "minute", "seg"]).select(*ROAD, "a", "b")
    jams = placed.join(connected_components(touching, ROAD), [*ROAD, "id"], "left").withColumn("jam", F.coalesce("component", "id"))

    vehicles = spread.join(jams.select(*ROAD, "minute", "seg", "jam"), [*ROAD, "minute", "seg"])
    per_vehicle = vehicles.groupBy(*ROAD, "jam", "vid").agg(F.sum("n").alias("n"), F.sum("speeds").alias("speeds"))
    traffic = per_vehicle.groupBy(*ROAD, "jam").agg(
        F.sum("n").alias("reports"), F.count(F.lit(1)).alias("vehicles"), (F.sum("speeds") / F.sum("n")).alias("avg_spd")
    )
    shape = jams.groupBy(*ROAD, "jam").agg(
        F.min("minute").alias("start_minute"),
        F.min(F.struct("minute", "seg")).alias("start"),
        F.max("minute").alias("end_minute"),
        F.min("seg").alias("first_seg"),
        F.max("seg").alias("last_seg"),
        F.count(F.lit(1)).alias("cells"),
    )
    return shape.join(traffic, [*ROAD, "jam"]).select(
        *ROAD, "start_minute", F.col("start.seg").alias("start_seg"), "end_minute", "first_seg", "last_seg", "cells", "reports", "vehicles", "avg_spd"
    )


# Reference SQL (DuckDB, tables as views under their names): the cells reachable from each
# slow cell, step by step; the least of them names the jam.

TRAFFIC_JAMS_SQL = """
WITH RECURSIVE r AS (
  SELECT xway, dir, seg, CAST(floor(time / 60) AS INTEGER) AS minute, vid, spd
  FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL
), slow AS (
  SELECT xway, dir, seg, minute FROM r GROUP BY ALL HAVING avg(spd) < 40
), reach AS (
  SELECT *, minute AS m0, seg AS s0 FROM slow
  UNION
  SELECT b.xway, b.dir, b.seg, b.minute, a.m0, a.s0
  FROM reach a JOIN slow b ON a.xway = b.xway AND a.dir = b.dir AND abs(a.seg - b.seg) + abs(a.minute - b.minute) = 1
), jam AS (
  SELECT xway, dir, seg, minute, min((m0, s0)) AS id FROM reach GROUP BY ALL
)
SELECT xway, dir, min(minute) AS start_minute, CAST(id[2] AS INTEGER) AS start_seg, max(minute) AS end_minute,
       min(seg) AS first_seg, max(seg) AS last_seg, count(DISTINCT (seg, minute)) AS cells,
       count(*) AS reports, count(DISTINCT vid) AS vehicles, avg(spd) AS avg_spd
FROM r JOIN jam USING (xway, dir, seg, minute) GROUP BY xway, dir, id
"""
