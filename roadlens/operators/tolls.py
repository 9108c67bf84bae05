"""Tolls that rise with the traffic: every visit to a segment costs as much as vehicles were there the minute before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.sections import GAP_SECONDS, SEGMENT_VISITS_SQL, segment_visits
from roadlens.operators.speed import usable

PLACE = ["xway", "dir", "seg"]


def _minute(time: str) -> Column:
    return F.floor(F.col(time) / 60)


def visit_tolls(reports: DataFrame, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """Every visit of ``segment_visits`` with its toll: the number of distinct vehicles that
    reported from the segment in the minute before the one in which the visit began."""
    traffic = usable(reports).groupBy(*PLACE, (_minute("time") + 1).alias("minute")).agg(F.count_distinct("vid").alias("vehicles"))
    visits = segment_visits(reports, gap, **layout_options).withColumn("minute", _minute("first_time"))
    return visits.join(traffic, [*PLACE, "minute"], "left").select(
        "vid", *PLACE, "first_time", "last_time", F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("toll")
    )


def toll_accounts(charges: DataFrame) -> DataFrame:
    """Per vehicle of ``charges`` (vid, toll): visits, paid_visits (toll above 0), toll in all, and the greatest one."""
    return charges.groupBy("vid").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("toll") > 0).alias("paid_visits"),
        F.sum("toll").alias("toll"),
        F.max("toll").alias("max_toll"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the accounts.

TOLL_ACCOUNTS_SQL = f"""
WITH visits AS ({SEGMENT_VISITS_SQL}),
charges AS (
  SELECT vid, (SELECT count(DISTINCT r.vid) FROM position_reports r
               WHERE r.spd IS NOT NULL AND r.pos IS NOT NULL AND r.xway = v.xway AND r.dir = v.dir AND r.seg = v.seg
                 AND floor(r.time / 60) = floor(v.first_time / 60) - 1) AS toll
  FROM visits v
)
SELECT vid, count(*) AS visits, count(*) FILTER (toll > 0) AS paid_visits,
       CAST(sum(toll) AS BIGINT) AS toll, max(toll) AS max_toll
FROM charges GROUP BY vid
"""
