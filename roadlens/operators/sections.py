"""Passes of vehicles through road sections, and trips on the whole road.

A pass is a maximal run of a vehicle's reports inside a section, taken in (time,
seq) order, where consecutive reports are at most ``gap`` seconds apart (31 s
merges, 32 s splits).  Reports outside the section neither join nor extend a pass,
and a change of highway or direction does not split one.  A pass is complete when
it saw every segment of the section.  Reports with a null speed or position are
ignored; identical copies count as separate reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators import sequence as sq
from roadlens.operators.speed import usable

FIRST_SEGMENT = 52
LAST_SEGMENT = 56
GAP_SECONDS = 31
SECTION_LENGTH = 5

AVERAGE_SPEED_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]


def _gap_segments(df: DataFrame, keys: list[str], gap: int, **layout_options) -> DataFrame:
    df, lay = sq.layout(df, keys, "time", **layout_options)
    return sq.with_segments(df, lay, ["time"], lambda cur, prev: cur("time").cast("bigint") - prev("time") > gap)


def _seen(seg: Column, first: Column | int) -> Column:
    """Bit of the segment within its section, OR-ed into a mask by the aggregation."""
    return F.pow(F.lit(2), seg - first).cast("bigint")


def pass_aggregates(first: Column | int, flagged: bool = True) -> list[Column]:
    """Aggregates of a pass: times, report count, mask of segments seen (bit
    ``seg - first``), highway and direction of the last report, mean speed.

    ``flagged`` takes the last report from the segment flags of
    ``sequence.with_segments``; without them (session windows on streams) it is
    the report with the greatest (time, seq).
    """
    if flagged:
        last = F.struct(sq.final_of("xway").alias("xway"), sq.final_of("dir").alias("dir"))
    else:
        last = F.max_by(F.struct("xway", "dir"), F.struct("time", "seq"))
    return [
        F.min("time").alias("time1"),
        F.max("time").alias("time2"),
        F.count(F.lit(1)).alias("reports"),
        F.bit_or(_seen(F.col("seg"), first)).alias("mask"),
        last.alias("last"),
        F.avg("spd").alias("avg_spd"),
    ]


def zone_passes(
    reports: DataFrame,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap: int = GAP_SECONDS,
    lay: sq.Layout | None = None,
    **layout_options,
) -> DataFrame:
    """All passes through segments ``first_seg``..``last_seg`` with their aggregates:
    vid, time1, time2, reports, segments seen, complete flag, xway and dir of the
    last report, mean speed.  ``lay`` reuses a layout already applied to
    ``reports`` (keyed by vid, in time order); its buckets stay valid for the
    zone's subset of the rows."""
    if last_seg - first_seg >= 62:
        raise ValueError("a zone spans at most 62 segments")
    cols = ["seq", "time", "vid", "spd", "xway", "dir", "seg"]
    zone = usable(reports).where(F.col("seg").between(first_seg, last_seg))
    if lay is None:
        segs = _gap_segments(zone.select(*cols), ["vid"], gap, **layout_options)
    else:
        if lay.keys != ("vid",) or lay.order != tuple(sq.ORDERS["time"]):
            raise ValueError("passes need a layout keyed by vid in time order")
        segs = sq.with_segments(
            zone.select(*cols, *sq.layout_columns(lay)), lay, ["time"], lambda cur, prev: cur("time").cast("bigint") - prev("time") > gap
        )
    full = (1 << (last_seg - first_seg + 1)) - 1
    return (
        segs.groupBy("vid", sq.SEGMENT_BUCKET, sq.SEGMENT_ROW)
        .agg(*pass_aggregates(first_seg))
        .select(
            "vid",
            "time1",
            "time2",
            "reports",
            F.bit_count("mask").cast("int").alias("segments"),
            (F.col("mask") == full).alias("complete"),
            F.col("last.xway").alias("xway"),
            F.col("last.dir").alias("dir"),
            "avg_spd",
        )
    )


def zone_sessions(reports: DataFrame, **options) -> DataFrame:
    """Every pass through the zone, complete or not: vid, time1, time2, reports,
    and the number of distinct segments seen."""
    return zone_passes(reports, **options).select("vid", "time1", "time2", "reports", "segments")


def section_average_speed(reports: DataFrame, **options) -> DataFrame:
    """Complete passes through the zone: time1, time2, vid, xway and dir of the
    last report, and the arithmetic mean of the reported speeds.  There is no
    speed threshold; every complete pass is reported."""
    return zone_passes(reports, **options).where("complete").select(*AVERAGE_SPEED_COLUMNS)


def section_average_speed_all_sections(
    reports: DataFrame,
    length: int = SECTION_LENGTH,
    gap: int = GAP_SECONDS,
    **layout_options,
) -> DataFrame:
    """Complete passes through every section of ``length`` segments (0-4, 5-9, ...),
    each section on its own: section_start, time1, time2, vid, xway and dir of the
    last report, mean speed."""
    df = (
        usable(reports)
        .select("seq", "time", "vid", "spd", "xway", "dir", "seg")
        .withColumn("section_start", (F.floor(F.col("seg") / length) * length).cast("int"))
    )
    segs = _gap_segments(df, ["vid", "section_start"], gap, **layout_options)
    full = (1 << length) - 1
    return (
        segs.groupBy("vid", "section_start", sq.SEGMENT_BUCKET, sq.SEGMENT_ROW)
        .agg(*pass_aggregates(F.col("section_start")))
        .where(F.col("mask") == full)
        .select(
            "section_start",
            "time1",
            "time2",
            "vid",
            F.col("last.xway").alias("xway"),
            F.col("last.dir").alias("dir"),
            "avg_spd",
        )
    )


def section_passes_per_hour(reports: DataFrame, **options) -> DataFrame:
    """Complete zone passes per (xway, dir, hour of time1): how many, and the mean,
    least and greatest of their average speeds."""
    return (
        section_average_speed(reports, **options)
        .withColumn("hour", F.floor(F.col("time1") / 3600).cast("int"))
        .groupBy("xway", "dir", "hour")
        .agg(
            F.count(F.lit(1)).alias("passes"),
            F.avg("avg_spd").alias("mean_avg_spd"),
            F.min("avg_spd").alias("min_avg_spd"),
            F.max("avg_spd").alias("max_avg_spd"),
        )
    )


def vehicle_trips(reports: DataFrame, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """Each vehicle's reports on the whole road split at gaps over ``gap`` seconds:
    vid, start and end time, reports, mean speed, first and last segment."""
    df = usable(reports).select("seq", "time", "vid", "spd", "seg")
    segs = _gap_segments(df, ["vid"], gap, **layout_options)
    return (
        segs.groupBy("vid", sq.SEGMENT_BUCKET, sq.SEGMENT_ROW)
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).alias("reports"),
            F.avg("spd").alias("avg_spd"),
            sq.first_of("seg").alias("first_seg"),
            sq.final_of("seg").alias("last_seg"),
        )
        .drop(sq.SEGMENT_BUCKET, sq.SEGMENT_ROW)
    )


def segment_visits(reports: DataFrame, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """Each vehicle's visits to a segment: maximal runs of its consecutive reports
    (by time, seq) on the same highway, direction and segment, split at gaps over
    ``gap`` seconds.  vid, xway, dir, seg, first and last time, reports."""
    df = usable(reports).select("seq", "time", "vid", F.struct("xway", "dir", "seg").alias("place"))
    df, lay = sq.layout(df, ["vid"], "time", **layout_options)

    def moved(cur, prev):
        return (cur("place") != prev("place")) | (cur("time").cast("bigint") - prev("time") > gap)

    segs = sq.with_segments(df, lay, ["place", "time"], moved)
    # Every row of a visit has the same place, so it can be part of the grouping.
    return (
        segs.groupBy("vid", sq.SEGMENT_BUCKET, sq.SEGMENT_ROW, "place")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count(F.lit(1)).alias("reports"),
        )
        .select("vid", "place.xway", "place.dir", "place.seg", "first_time", "last_time", "reports")
    )


def segment_travel_times(reports: DataFrame, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """Per (xway, dir, seg): the number of vehicle visits, distinct vehicles, and
    the mean and longest observed time in the segment (last minus first report
    time of a visit, so a single-report visit counts 0 s)."""
    return travel_times(segment_visits(reports, gap, **layout_options))


def travel_times(visits: DataFrame) -> DataFrame:
    """The totals of ``segment_travel_times`` over ``visits`` (vid, xway, dir, seg, first_time, last_time)."""
    timed = visits.withColumn("seconds", F.col("last_time") - F.col("first_time"))
    per_vehicle = timed.groupBy("xway", "dir", "seg", "vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("s"), F.max("seconds").alias("m")
    )
    return per_vehicle.groupBy("xway", "dir", "seg").agg(
        F.sum("n").cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("s") / F.sum("n")).alias("avg_seconds"),
        F.max("m").alias("max_seconds"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the results above.

_ZONE_PASSES_SQL = """
WITH z AS (
  SELECT * FROM position_reports
  WHERE spd IS NOT NULL AND pos IS NOT NULL AND seg BETWEEN 52 AND 56
), b AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid ORDER BY time, seq) <= 31 THEN 0 ELSE 1 END AS brk
  FROM z
), g AS (
  SELECT *, SUM(brk) OVER (PARTITION BY vid ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS pass
  FROM b
)
"""

ZONE_SESSIONS_SQL = _ZONE_PASSES_SQL + """
SELECT vid, min(time) AS time1, max(time) AS time2, count(*) AS reports, CAST(count(DISTINCT seg) AS INTEGER) AS segments
FROM g GROUP BY vid, pass
"""

SECTION_AVERAGE_SPEED_SQL = _ZONE_PASSES_SQL + """
SELECT min(time) AS time1, max(time) AS time2, vid,
       last(xway ORDER BY time, seq) AS xway, last(dir ORDER BY time, seq) AS dir,
       CAST(sum(spd) AS DOUBLE) / count(*) AS avg_spd
FROM g GROUP BY vid, pass HAVING count(DISTINCT seg) = 5
"""

SECTION_AVERAGE_SPEED_ALL_SECTIONS_SQL = """
WITH z AS (
  SELECT *, CAST(seg // 5 * 5 AS INTEGER) AS section_start FROM position_reports
  WHERE spd IS NOT NULL AND pos IS NOT NULL
), b AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid, section_start ORDER BY time, seq) <= 31
                 THEN 0 ELSE 1 END AS brk
  FROM z
), g AS (
  SELECT *, SUM(brk) OVER (PARTITION BY vid, section_start ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS pass
  FROM b
)
SELECT section_start, min(time) AS time1, max(time) AS time2, vid,
       last(xway ORDER BY time, seq) AS xway, last(dir ORDER BY time, seq) AS dir,
       CAST(sum(spd) AS DOUBLE) / count(*) AS avg_spd
FROM g GROUP BY vid, section_start, pass HAVING count(DISTINCT seg) = 5
"""

SECTION_PASSES_PER_HOUR_SQL = f"""
WITH passes AS ({SECTION_AVERAGE_SPEED_SQL})
SELECT xway, dir, CAST(time1 // 3600 AS INTEGER) AS hour, count(*) AS passes,
       avg(avg_spd) AS mean_avg_spd, min(avg_spd) AS min_avg_spd, max(avg_spd) AS max_avg_spd
FROM passes GROUP BY 1, 2, 3
"""

VEHICLE_TRIPS_SQL = """
WITH b AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vid ORDER BY time, seq) <= 31 THEN 0 ELSE 1 END AS brk
  FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL
), g AS (
  SELECT *, SUM(brk) OVER (PARTITION BY vid ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS trip
  FROM b
)
SELECT vid, min(time) AS start_time, max(time) AS end_time, count(*) AS reports,
       CAST(sum(spd) AS DOUBLE) / count(*) AS avg_spd,
       first(seg ORDER BY time, seq) AS first_seg, last(seg ORDER BY time, seq) AS last_seg
FROM g GROUP BY vid, trip
"""

_SEGMENT_VISIT_RUNS_SQL = """
WITH b AS (
  SELECT *, CASE WHEN LAG(seq) OVER w IS NULL
                   OR xway <> LAG(xway) OVER w OR dir <> LAG(dir) OVER w OR seg <> LAG(seg) OVER w
                   OR time - LAG(time) OVER w > 31 THEN 1 ELSE 0 END AS brk
  FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL
  WINDOW w AS (PARTITION BY vid ORDER BY time, seq)
), g AS (
  SELECT *, SUM(brk) OVER (PARTITION BY vid ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM b
), v AS (
  SELECT vid, first(xway ORDER BY time, seq) AS xway, first(dir ORDER BY time, seq) AS dir,
         first(seg ORDER BY time, seq) AS seg, max(time) - min(time) AS seconds
  FROM g GROUP BY vid, visit
)
"""

SEGMENT_TRAVEL_TIMES_SQL = _SEGMENT_VISIT_RUNS_SQL + """
SELECT xway, dir, seg, count(*) AS visits, count(DISTINCT vid) AS vehicles,
       CAST(sum(seconds) AS DOUBLE) / count(*) AS avg_seconds, max(seconds) AS max_seconds
FROM v GROUP BY xway, dir, seg
"""

SEGMENT_VISITS_SQL = _SEGMENT_VISIT_RUNS_SQL.replace(
    "max(time) - min(time) AS seconds",
    "min(time) AS first_time, max(time) AS last_time, count(*) AS reports",
) + """
SELECT vid, xway, dir, seg, first_time, last_time, reports FROM v
"""
