"""Warnings of stopped vehicles close ahead, as reports arrive.

Whether a vehicle is stopped depends on its own reports, and whom it endangers on where
others are.  Each vehicle's reports therefore become spells in the order of arrival: while a
spell lasts, the vehicle's last four reports have one position.  A report is warned of the
spells at its place that it arrives in.  Between micro-batches, two keyed tables hold each
vehicle's last reports and the vehicles that are stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.audit import first_copies
from roadlens.operators.speed import usable
from roadlens.operators.stops import STOP_REPORTS
from roadlens.sources.keyed_table import KeyedTable, append_batch

FIELDS = ["seq", "time", "xway", "dir", "seg", "pos"]
_TYPES = "seq BIGINT, time INT, xway INT, dir INT, seg INT, pos INT"
WARNINGS = "seq BIGINT, vid INT, time INT, xway INT, dir INT, stopped_vid INT, stop_pos INT, distance INT"
SECONDS_APART = 31
SEGMENTS_AHEAD = 4


def last_reports(path: str) -> KeyedTable:
    return KeyedTable(path, f"vid INT, reports ARRAY<STRUCT<{_TYPES.replace(' ', ': ').replace(',: ', ', ')}>>", ("vid",))


def stopped_now(path: str) -> KeyedTable:
    """Vehicles that are or were stopped, with their last report."""
    return KeyedTable(path, f"vid INT, {_TYPES}, stopped BOOLEAN", ("vid",))


def spells(reports: DataFrame, n: int = STOP_REPORTS) -> DataFrame:
    """``reports`` (vid, FIELDS, ...) in order of arrival, with ``stopped`` (the last ``n`` have one position),
    ``until`` (the seq of the vehicle's next report) and ``from_end`` (1 for its last one)."""
    arrival = Window.partitionBy("vid").orderBy("seq")
    still = F.lit(True)
    for j in range(1, n):
        still = still & F.coalesce(F.lag("pos", j).over(arrival) == F.col("pos"), F.lit(False))
    place = F.count(F.lit(1)).over(Window.partitionBy("vid")) - F.row_number().over(arrival) + 1
    return reports.select("*", still.alias("stopped"), F.lead("seq").over(arrival).alias("until"), place.alias("from_end"))


def warned(reports: DataFrame, stops: DataFrame, seconds: int = SECONDS_APART, segments: int = SEGMENTS_AHEAD) -> DataFrame:
    """Reports that arrive during a spell of ``stops`` (vid, FIELDS, until) of another vehicle close ahead.

    Both meet in cells of road and time twice as large as the distance between them may be,
    so each stop is listed in four cells at most.
    """
    cell = lambda c, width, by=0: F.floor((F.col(c).cast("bigint") + by) / (2 * width))
    both = lambda c, width: F.explode(F.array_distinct(F.array(cell(c, width, -width), cell(c, width, width))))
    listed = stops.select(*[F.col(c).alias(f"stop_{c}") for c in ["vid", "until", *FIELDS]], both("time", seconds).alias("t"), F.col("seg"))
    listed = listed.select("*", both("seg", segments).alias("s")).drop("seg").withColumnsRenamed({"stop_xway": "xway", "stop_dir": "dir"})
    placed = first_copies(reports).withColumn("t", cell("time", seconds)).withColumn("s", cell("seg", segments))
    distance = F.col("stop_pos").cast("bigint") - F.col("pos")
    return (
        placed.join(listed, ["xway", "dir", "t", "s"])
        .where((F.col("vid") != F.col("stop_vid")) & (F.col("stop_seq") < F.col("seq")))
        .where(F.col("stop_until").isNull() | (F.col("seq") <= F.col("stop_until")))
        .where(F.abs(F.col("time").cast("bigint") - F.col("stop_time")) <= seconds)
        .where(F.abs(F.col("seg").cast("bigint") - F.col("stop_seg")) <= segments)
        .where(F.when(F.col("dir") == 0, distance > 0).when(F.col("dir") == 1, distance < 0))
        .select("seq", "vid", "time", "xway", "dir", F.col("stop_vid").alias("stopped_vid"), "stop_pos", F.abs(distance).cast("int").alias("distance"))
    )


def warning_sink(out: str, state: str, n: int = STOP_REPORTS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for position reports in order of arrival.

    It appends the warnings to the table ``out`` (columns WARNINGS) and keeps its state in the folder ``state``.
    """
    known, stopped = last_reports(f"{state}/reports"), stopped_now(f"{state}/stopped")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = usable(batch).select("vid", *FIELDS).persist()
        vehicles = new.select("vid").distinct()
        earlier = known.read(spark, before=batch_id).join(vehicles, "vid", "left_semi")
        old = earlier.select("vid", F.explode("reports").alias("r")).select("vid", "r.*")
        reports = spells(new.withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False))), n).persist()
        others = stopped.read(spark, before=batch_id).where("stopped").join(vehicles, "vid", "left_anti")
        stops = reports.where("stopped").select("vid", *FIELDS, "until").unionByName(others.select("vid", *FIELDS, F.lit(None).cast("bigint").alias("until")))
        # A copy of a report that an earlier micro-batch held was warned there.
        append_batch(warned(new.join(old.select("seq").distinct(), "seq", "left_anti"), stops), out, batch_id)

        tail = reports.where(F.col("from_end") <= n).groupBy("vid").agg(F.array_sort(F.collect_list(F.struct(*FIELDS))).alias("reports"))
        known.put(tail, batch_id)
        was_stopped = reports.where("stopped and not new").select("vid").distinct().withColumn("was", F.lit(True))
        last = reports.where("from_end = 1").join(was_stopped, "vid", "left").where("stopped or was")
        stopped.put(last.select("vid", *FIELDS, "stopped"), batch_id)
        reports.unpersist()
        new.unpersist()

    return write


# Reference SQL (DuckDB, tables as views under their names): every report with every spell of the other vehicles.

STOP_WARNINGS_SQL = """
WITH r AS (SELECT * FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL),
w AS (
  SELECT *, lead(seq) OVER v AS until,
         pos = lag(pos) OVER v AND pos = lag(pos, 2) OVER v AND pos = lag(pos, 3) OVER v AS stopped
  FROM r WINDOW v AS (PARTITION BY vid ORDER BY seq)
)
SELECT DISTINCT r.seq, r.vid, r.time, r.xway, r.dir, w.vid AS stopped_vid, w.pos AS stop_pos, abs(w.pos - r.pos) AS distance
FROM r JOIN w ON w.stopped AND r.xway = w.xway AND r.dir = w.dir AND r.vid <> w.vid
 AND r.seq > w.seq AND (w.until IS NULL OR r.seq <= w.until)
 AND abs(r.time - w.time) <= 31 AND abs(r.seg - w.seg) <= 4
 AND CASE r.dir WHEN 0 THEN w.pos > r.pos WHEN 1 THEN w.pos < r.pos END
"""
