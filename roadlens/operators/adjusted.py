"""Speeds of road segments as if the same vehicles drove on all of them.

Each report's speed is explained as a value of its vehicle plus a value of its segment, by
least squares.  With the vehicles' values solved for, one equation per segment is left.
Conjugate gradients solve these equations without writing them down: every step passes
once over the number of reports per vehicle and segment.  These stay persisted, dealt by
vehicle, so that a step shuffles no more than its sums per segment.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.audit import first_copies
from roadlens.operators.graph import connected_components
from roadlens.operators.speed import usable
from roadlens.session import fresh_dir

PLACE = ["xway", "dir", "seg"]
# Steps end when the error left in the equations has shrunk by this factor.
PRECISION = 1e-10


def segment_speeds_adjusted(reports: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Per (xway, dir, seg): reports, their mean speed avg_spd, and adjusted_spd, the segment's value.

    Segments that no chain of vehicles links can't be compared.  In every group of linked
    segments, the mean of the values over all reports is the mean speed of these reports.
    Copies (rows of equal seq) count once.  Tables of the steps go to the shared folder.
    """
    spark, folder = reports.sparkSession, fresh_dir(reports.sparkSession, "adjusted-speeds")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    once = first_copies(usable(reports).select("seq", "vid", "spd", *PLACE), "vid", *PLACE)
    counts = once.groupBy("vid", *PLACE).agg(F.count(F.lit(1)).alias("n"), F.sum("spd").alias("total"))
    # A vehicle has no more rows here than the road has segments.
    vehicle = Window.partitionBy("vid")
    cells = (
        counts.repartition("vid")
        .sortWithinPartitions("vid")
        .select("vid", F.struct(*PLACE).alias("at"), F.concat_ws(",", *PLACE).alias("place"), "n", "total")
        .withColumn("vehicle_n", F.sum("n").over(vehicle))
        .withColumn("vehicle_total", F.sum("total").over(vehicle))
        .withColumn("least_place", F.min("place").over(vehicle))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        segments = cells.groupBy("place", "at").agg(F.sum("n").alias("reports"), F.sum("total").alias("total"))
        # Vehicles seen in one segment only say nothing about differences between segments.
        linking = cells.where("n < vehicle_n")
        values = _solve(linking, stored, precision)
        groups = connected_components(linking.select(F.col("place").alias("a"), F.col("least_place").alias("b")))
        valued = stored(
            segments.join(values, "place", "left")
            .join(groups.withColumnRenamed("id", "place"), "place", "left")
            .select("at", "reports", "total", F.coalesce("value", F.lit(0.0)).alias("value"), F.coalesce("component", "place").alias("component")),
            "values",
        )
    finally:
        cells.unpersist()
    shift = valued.groupBy("component").agg((F.sum(F.col("total") - F.col("reports") * F.col("value")) / F.sum("reports")).alias("shift"))
    return valued.join(shift, "component").select(
        "at.*", "reports", (F.col("total") / F.col("reports")).alias("avg_spd"), (F.col("value") + F.col("shift")).alias("adjusted_spd")
    )


def _solve(cells: DataFrame, stored, precision: float) -> DataFrame:
    """Values of the segments (place, value), up to a constant per group of linked segments."""
    n, vehicle_n = F.col("n"), F.col("vehicle_n")
    # error: what is left of a segment's equation; scale: the weight of its own value in it.
    state = cells.groupBy("place").agg(
        F.sum(n * (vehicle_n - n) / vehicle_n).alias("scale"),
        F.lit(0.0).alias("value"),
        F.sum(F.col("total") - n * F.col("vehicle_total") / vehicle_n).alias("error"),
    )
    state = stored(state.withColumn("step", F.col("error") / F.col("scale")), "start")
    first = None
    for i in count():
        mean_step = F.sum(n * F.col("step")).over(Window.partitionBy("vid")) / vehicle_n
        effect = (
            cells.select("vid", "place", "n", "vehicle_n")
            .join(state.select("place", "step"), "place")
            .select("place", (n * (F.col("step") - mean_step)).alias("effect"))
            .groupBy("place")
            .agg(F.sum("effect").alias("effect"))
        )
        state = stored(state.join(effect, "place"), f"step-{i}")
        size, along, mixed, effects = state.agg(
            F.sum(F.col("error") ** 2 / F.col("scale")),
            F.sum(F.col("step") * F.col("effect")),
            F.sum(F.col("error") * F.col("effect") / F.col("scale")),
            F.sum(F.col("effect") ** 2 / F.col("scale")),
        ).first()
        first = first or size
        if not size or not along or size <= precision**2 * first:
            return state.select("place", "value")
        length = size / along
        turn = max(0.0, size - 2 * length * mixed + length**2 * effects) / size
        error = F.col("error") - length * F.col("effect")
        state = state.select(
            "place",
            "scale",
            (F.col("value") + length * F.col("step")).alias("value"),
            error.alias("error"),
            (error / F.col("scale") + turn * F.col("step")).alias("step"),
        )
