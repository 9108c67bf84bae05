"""Data-quality views of the landed position reports.

Rows that share ``seq`` are identical copies of one received report.  A report is
late when some report of the same vehicle that arrived earlier (smaller seq)
carries a greater time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators import sequence as sq
from roadlens.operators.sections import GAP_SECONDS
from roadlens.sources.tables import REPORT_COLUMNS

ALL_COLUMNS = ["seq", *REPORT_COLUMNS]


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Each seq received more than once: seq, vid, time and the number of copies."""
    return (
        reports.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vid").alias("vid"), F.min("time").alias("time"))
        .where(F.col("copies") >= 2)
        .select("seq", "vid", "time", "copies")
    )


def first_copies(reports: DataFrame, *place: str) -> DataFrame:
    """One row per seq; copies are identical, so any one is kept.

    Rows are dealt by ``place``, columns that copies share, or else by seq, and sorted.  Nearly every seq is
    new, so a hash table of them would hold whole input files before anything is shuffled.
    """
    keys = list(place) or ["seq"]
    first = F.lag(F.lit(1)).over(Window.partitionBy(*keys, *(["seq"] if place else [])).orderBy("seq")).isNull()
    return reports.repartition(*keys).withColumn("_first", first).where("_first").drop("_first")


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per seq; copies are identical, so any one is kept.  Nulls are kept."""
    return first_copies(reports).select(*ALL_COLUMNS)


def _with_lateness(reports: DataFrame, **layout_options) -> DataFrame:
    """Reports in arrival order per vehicle with ``max_earlier_time`` and a flag on
    the first of identical copies."""
    df = reports.select(*ALL_COLUMNS)
    df, lay = sq.layout(df, ["vid"], "seq", **layout_options)
    return sq.with_max_before(df, lay, "time", "max_earlier_time", first_flag="first_copy")


def late_reports(reports: DataFrame, **layout_options) -> DataFrame:
    """One row per late report: seq, vid, time, the greatest time among the
    vehicle's earlier arrivals, and the lateness (always positive)."""
    return (
        _with_lateness(reports, **layout_options)
        .where(F.col("first_copy") & (F.col("max_earlier_time") > F.col("time")))
        .select(
            "seq",
            "vid",
            "time",
            "max_earlier_time",
            (F.col("max_earlier_time") - F.col("time")).alias("lateness"),
        )
    )


def vehicle_id_conflicts(reports: DataFrame, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """Vehicle ids that several vehicles seem to use: vid, reports, conflicts, first_time.

    Two consecutive reports of an id conflict when they are at most ``gap`` seconds apart
    but on different highways, or more than one segment apart.  first_time is the
    earliest time of a conflicting pair's later report.  Copies of a report count once: they
    stand side by side and never conflict.
    """
    df, lay = sq.layout(reports.select("seq", "time", "vid", "xway", "seg"), ["vid"], "time", **layout_options)
    t = sq.with_neighbors(df, lay, ["seq", "time", "xway", "seg"], before=1)
    before = lambda c: F.col(sq.prev_name(c))
    apart = (F.col("xway") != before("xway")) | (F.abs(F.col("seg").cast("bigint") - before("seg")) > 1)
    conflict = apart & (F.col("time").cast("bigint") - before("time") <= gap)
    found = t.groupBy("vid").agg(
        F.count_if(~F.col("seq").eqNullSafe(before("seq"))).alias("reports"),
        F.count_if(conflict).alias("conflicts"),
        F.min(F.when(conflict, F.col("time"))).alias("first_time"),
    )
    return found.where("conflicts > 0")


def report_quality_summary(reports: DataFrame, **layout_options) -> DataFrame:
    """Per xway: rows, duplicate rows (rows minus distinct seq), rows with null
    spd, pos and lane, and late reports (distinct seq) counted under their own xway.

    One ordered pass per vehicle finds both copies (adjacent in arrival order) and
    late reports, followed by one small aggregation.
    """
    t = _with_lateness(reports, **layout_options)
    late = F.col("first_copy") & (F.col("max_earlier_time") > F.col("time"))
    return t.groupBy("xway").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("first_copy")).alias("duplicate_rows"),
        F.count_if(F.col("spd").isNull()).alias("null_spd"),
        F.count_if(F.col("pos").isNull()).alias("null_pos"),
        F.count_if(F.col("lane").isNull()).alias("null_lane"),
        F.count_if(late).alias("late_reports"),
    )


def vehicle_latest_report(reports: DataFrame) -> DataFrame:
    """Each vehicle's report with the greatest (time, seq), all columns.

    An aggregation with partial (map-side) combining, so a vehicle with very many
    reports costs no more than any other.
    """
    latest = F.max_by(F.struct(*ALL_COLUMNS), F.struct("time", "seq"))
    return reports.groupBy("vid").agg(latest.alias("r")).select(
        "vid", *[F.col(f"r.{c}").alias(c) for c in ALL_COLUMNS if c != "vid"]
    )


# Reference SQL (DuckDB, tables as views under their names) for the results above.

DUPLICATE_REPORTS_SQL = """
SELECT seq, min(vid) AS vid, min(time) AS time, count(*) AS copies
FROM position_reports GROUP BY seq HAVING count(*) >= 2
"""

DEDUP_REPORTS_SQL = """
SELECT DISTINCT seq, time, vid, spd, xway, lane, dir, seg, pos FROM position_reports
"""

LATE_REPORTS_SQL = """
WITH d AS (SELECT DISTINCT seq, vid, time FROM position_reports),
m AS (
  SELECT seq, vid, time,
         max(time) OVER (PARTITION BY vid ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_earlier_time
  FROM d
)
SELECT seq, vid, time, max_earlier_time, max_earlier_time - time AS lateness
FROM m WHERE max_earlier_time > time
"""

REPORT_QUALITY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT seq, vid, time, xway FROM position_reports),
m AS (
  SELECT xway, time,
         max(time) OVER (PARTITION BY vid ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS me
  FROM d
),
l AS (SELECT xway, count(*) FILTER (WHERE me > time) AS late_reports FROM m GROUP BY xway),
a AS (
  SELECT xway, count(*) AS rows, count(*) - count(DISTINCT seq) AS duplicate_rows,
         count(*) FILTER (WHERE spd IS NULL) AS null_spd,
         count(*) FILTER (WHERE pos IS NULL) AS null_pos,
         count(*) FILTER (WHERE lane IS NULL) AS null_lane
  FROM position_reports GROUP BY xway
)
SELECT a.xway, a.rows, a.duplicate_rows, a.null_spd, a.null_pos, a.null_lane,
       coalesce(l.late_reports, 0) AS late_reports
FROM a LEFT JOIN l USING (xway)
"""

VEHICLE_LATEST_REPORT_SQL = """
SELECT vid, seq, time, spd, xway, lane, dir, seg, pos
FROM position_reports
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time DESC, seq DESC) = 1
"""

VEHICLE_ID_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT seq, time, vid, xway, seg FROM position_reports),
p AS (
  SELECT vid, time, time - lag(time) OVER w <= 31 AND (xway <> lag(xway) OVER w OR abs(seg - lag(seg) OVER w) > 1) AS conflict
  FROM r WINDOW w AS (PARTITION BY vid ORDER BY time, seq)
)
SELECT vid, count(*) AS reports, count(*) FILTER (conflict) AS conflicts, min(time) FILTER (conflict) AS first_time
FROM p GROUP BY vid HAVING conflicts > 0
"""
