"""How much a stopped vehicle slowed the other traffic in its segment.

No stop is paired with the reports around it.  The reports of a segment are summed up over
time once, and each stop looks up the sums just before its start and at its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.speed import usable
from roadlens.operators.stops import STOP_INCIDENTS_SQL, STOP_REPORTS, stop_incidents
from roadlens.session import shared_dir

PLACE = ["xway", "dir", "seg"]


def interval_sums(points: DataFrame, intervals: DataFrame, keys: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Sums over the ``points`` (``keys``, time, n, total) of each interval's keys.

    ``intervals`` has ``keys``, ``ids``, start_time and end_time, both ends included.  Returns
    ``ids``, n and total within the interval, and all_n and all_total at any time; 0
    where there are no points.  Rows grow with points and intervals, not with their pairs.
    """
    summed = points.groupBy(*keys, F.col("time").cast("bigint").alias("time")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    no_id = [F.lit(None).cast(intervals.schema[i].dataType).alias(i) for i in ids]
    sums = summed.select(*keys, "time", "n", "total", F.lit(0).alias("sign"), *no_id)
    ends = F.explode(
        F.array(
            F.struct((F.col("start_time").cast("bigint") - 1).alias("time"), F.lit(-1).alias("sign")),
            F.struct(F.col("end_time").cast("bigint").alias("time"), F.lit(1).alias("sign")),
        )
    ).alias("end")
    zero = F.lit(0).cast("bigint")
    marks = intervals.select(*keys, *ids, ends).select(*keys, "end.time", zero.alias("n"), zero.alias("total"), "end.sign", *ids)
    # A range frame takes in all points up to and at the mark's own time.
    until = Window.partitionBy(*keys).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ever = Window.partitionBy(*keys)
    running = sums.unionByName(marks).select(
        *ids,
        "sign",
        *[F.sum(c).over(until).alias(c) for c in ("n", "total")],
        *[F.sum(c).over(ever).alias(f"all_{c}") for c in ("n", "total")],
    )
    signed = [F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("n", "total")]
    return running.where("sign != 0").groupBy(*ids).agg(*signed, F.max("all_n").alias("all_n"), F.max("all_total").alias("all_total"))


def stop_slowdowns(reports: DataFrame, n: int = STOP_REPORTS, **layout_options) -> DataFrame:
    """One row per stop incident of at least ``n`` reports, with the other vehicles' reports in its
    segment while it lasted, their mean speed, and their mean speed at all other times."""
    shared_dir(reports.sparkSession)
    stops = stop_incidents(reports, n, **layout_options).select("vid", "first_seq", *PLACE, "start_time", "end_time").checkpoint()
    points = usable(reports).select("vid", *PLACE, "time", F.lit(1).cast("bigint").alias("n"), F.col("spd").cast("bigint").alias("total"))
    ids = ["vid", "first_seq"]
    everyone = interval_sums(points, stops.select(*PLACE, F.col("vid").alias("stopped"), "first_seq", "start_time", "end_time"), PLACE, ["stopped", "first_seq"])
    own_keys = ["vid", *PLACE]
    stopped = stops.select(*own_keys).distinct()
    own_stops = stops.select(*own_keys, F.col("vid").alias("stopped"), "first_seq", "start_time", "end_time")
    own = interval_sums(points.join(stopped, own_keys, "left_semi"), own_stops, own_keys, ["stopped", "first_seq"])
    own = own.select("stopped", "first_seq", *[F.col(c).alias(f"own_{c}") for c in ("n", "total", "all_n", "all_total")])
    both = everyone.join(own, ["stopped", "first_seq"]).withColumnRenamed("stopped", "vid")
    other = lambda c: F.col(c) - F.col(f"own_{c}")
    mean = lambda total, count: F.when(count > 0, total / count)
    during, total = other("n"), other("total")
    return stops.join(both, ids).select(
        *ids,
        *PLACE,
        "start_time",
        "end_time",
        during.alias("reports_during"),
        mean(total, during).alias("spd_during"),
        mean(other("all_total") - total, other("all_n") - during).alias("spd_otherwise"),
    )


# Reference SQL (DuckDB, tables as views under their names): every stop with all reports of its segment.

STOP_SLOWDOWNS_SQL = f"""
WITH stops AS ({STOP_INCIDENTS_SQL}),
r AS (SELECT * FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL)
SELECT s.vid, s.first_seq, s.xway, s.dir, s.seg, s.start_time, s.end_time,
       count(r.seq) FILTER (r.time BETWEEN s.start_time AND s.end_time) AS reports_during,
       avg(r.spd) FILTER (r.time BETWEEN s.start_time AND s.end_time) AS spd_during,
       avg(r.spd) FILTER (r.time NOT BETWEEN s.start_time AND s.end_time) AS spd_otherwise
FROM stops s LEFT JOIN r ON r.xway = s.xway AND r.dir = s.dir AND r.seg = s.seg AND r.vid <> s.vid
GROUP BY ALL
"""
