"""Travel times of road segments, kept up over the report stream.

The stream's state holds each vehicle's reports in blocks of time, so a late report takes
its place by time, whenever it arrives.  A changed block is cut into runs: reports in one
segment without a gap.  Runs replace those that the block gave before, and a visit is made of
runs that meet at the edges of blocks.  A late report can thus split or join visits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators import sequence as sq
from roadlens.operators.sections import GAP_SECONDS, travel_times
from roadlens.operators.speed import usable
from roadlens.sources.keyed_table import KeyedTable

BLOCK_SECONDS = 300
RUN = ["time", "seq", "last_time", "xway", "dir", "seg"]


def report_blocks(reports: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """All different reports of each vehicle and block of time so far: vid, block, reports; run in update mode."""
    block = F.floor(F.col("time") / block_seconds).cast("int").alias("block")
    one = F.struct("time", "seq", "xway", "dir", "seg")
    return usable(reports).groupBy("vid", block).agg(F.collect_set(one).alias("reports"))


def runs_of(blocks: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """The runs of each block: vid, block and a list of RUN."""
    rows = blocks.select("vid", "block", F.explode("reports").alias("r")).select("vid", "block", "r.*")
    order = Window.partitionBy("vid", "block").orderBy("time", "seq")
    before = lambda c: F.lag(c).over(order)
    same = (F.col("time").cast("bigint") - before("time") <= gap) & (before("xway") == F.col("xway")) & (before("dir") == F.col("dir")) & (before("seg") == F.col("seg"))
    numbered = rows.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(order))
    runs = numbered.groupBy("vid", "block", "run", "xway", "dir", "seg").agg(F.min(F.struct("time", "seq")).alias("first"), F.max("time").alias("last_time"))
    made = runs.select("vid", "block", F.struct("first.time", "first.seq", "last_time", "xway", "dir", "seg").alias("run"))
    return made.groupBy("vid", "block").agg(F.collect_list("run").alias("runs"))


def vehicle_runs(path: str) -> KeyedTable:
    run = "time: INT, seq: BIGINT, last_time: INT, xway: INT, dir: INT, seg: INT"
    return KeyedTable(path, f"vid INT, block INT, runs ARRAY<STRUCT<{run}>>", ("vid", "block"))


def run_sink(table: KeyedTable, gap: int = GAP_SECONDS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts the runs of changed blocks into ``table``."""
    return lambda blocks, batch_id: table.put(runs_of(blocks, gap), batch_id)


def current_travel_times(runs: DataFrame, ended: bool = False, gap: int = GAP_SECONDS, **layout_options) -> DataFrame:
    """Travel times per segment as in ``segment_travel_times``, from the rows of ``vehicle_runs``.

    A vehicle's latest visit counts only when the input has ``ended``, since the vehicle may still be there.
    """
    rows = runs.select("vid", F.explode("runs").alias("r")).select("vid", *[F.col(f"r.{c}").alias(c) for c in RUN])
    df, lay = sq.layout(rows.withColumn("place", F.struct("xway", "dir", "seg")), ["vid"], "time", **layout_options)

    def moved(cur, prev):
        return (cur("place") != prev("place")) | (cur("time").cast("bigint") - prev("last_time") > gap)

    joined = sq.with_segments(df, lay, ["place", "time", "last_time"], moved)
    visits = joined.groupBy("vid", sq.SEGMENT_BUCKET, sq.SEGMENT_ROW, "place").agg(
        F.min("time").alias("first_time"), F.max("last_time").alias("last_time"), F.max(F.struct("time", "seq")).alias("latest")
    )
    if not ended:
        newest = rows.groupBy("vid").agg(F.max(F.struct("time", "seq")).alias("latest"))
        visits = visits.join(newest, ["vid", "latest"], "left_anti")
    return travel_times(visits.select("vid", "place.*", "first_time", "last_time"))
