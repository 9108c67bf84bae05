"""Zone passes on a stream of position reports, and the reports dropped as late.

Passes are event-time session windows of ``gap`` seconds per vehicle over the zone's
reports, emitted (append mode) once the watermark passes their end.  The
watermark trails the greatest report time seen by ``delay``; a report whose own
window [time, time + gap) ended at or before the watermark is dropped by Spark.
``late_zone_report_sink`` writes those dropped reports as a side output.

Spark judges lateness per report before merging sessions, so a late report is
dropped even when it would touch a pass that is still open; raise the delay for
input that arrives out of time order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.sections import FIRST_SEGMENT, GAP_SECONDS, LAST_SEGMENT, pass_aggregates
from roadlens.operators.speed import usable

WATERMARK_DELAY_SECONDS = 1
# A delay for reports that arrive out of order: passes close half an hour later.
PATIENT_DELAY_SECONDS = 1800
# Longer than any two report times are apart: no report is late, and passes close when the input ends.
ENDLESS_DELAY_SECONDS = 2**32
# Added to report times for the event clock, so that none lies before the first watermark, the epoch.
CLOCK_OFFSET_SECONDS = 2**31
CLOSING_SCHEMA = "ts TIMESTAMP"


def end_of_input(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """The stream of end marks in the folder ``path``, to pass to ``zone_pass_stream``.

    It has no rows until it is asked for with ``ended`` set: then a far-future time moves
    the watermark past every open pass, so all of them are emitted.
    """
    spark.createDataFrame([], CLOSING_SCHEMA).write.mode("ignore").parquet(path)
    if ended:
        end = F.timestamp_seconds(F.lit(2 * (CLOCK_OFFSET_SECONDS + ENDLESS_DELAY_SECONDS)))
        spark.range(1).select(end.alias("ts")).write.mode("append").parquet(path)
    return spark.readStream.schema(CLOSING_SCHEMA).parquet(path)


def zone_reports(reports: DataFrame, first_seg: int = FIRST_SEGMENT, last_seg: int = LAST_SEGMENT) -> DataFrame:
    return usable(reports).where(F.col("seg").between(first_seg, last_seg))


def zone_pass_stream(
    reports: DataFrame,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap: int = GAP_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    closing: DataFrame | None = None,
) -> DataFrame:
    """Closed passes through the zone: vid, time1, time2, reports, segments,
    complete, xway and dir of the last report, avg_spd.  Append mode.

    ``closing`` is a stream of times on the event clock (``end_of_input``), by which
    the passes of a finished input close."""
    full = (1 << (last_seg - first_seg + 1)) - 1
    zone = zone_reports(reports, first_seg, last_seg).withColumn(
        "ts", F.timestamp_seconds(F.col("time").cast("bigint") + CLOCK_OFFSET_SECONDS)
    )
    if closing is not None:
        zone = zone.unionByName(closing, allowMissingColumns=True)
    return (
        zone.withWatermark("ts", f"{delay_seconds} seconds")
        .groupBy("vid", F.session_window("ts", f"{gap} seconds"))
        .agg(*pass_aggregates(first_seg, flagged=False))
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


def zone_session_stream(reports: DataFrame, **options) -> DataFrame:
    """Closed passes, complete or not: vid, time1, time2, reports, segments."""
    return zone_pass_stream(reports, **options).select("vid", "time1", "time2", "reports", "segments")


def section_average_speed_stream(reports: DataFrame, **options) -> DataFrame:
    """Closed complete passes: time1, time2, vid, xway, dir, avg_spd."""
    return zone_pass_stream(reports, **options).where("complete").select(
        "time1", "time2", "vid", "xway", "dir", "avg_spd"
    )


def late_zone_report_sink(
    out: str,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap: int = GAP_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
):
    """A ``foreachBatch`` function that writes the zone reports a pass stream with
    the same settings drops as late, to ``<out>/late``, partitioned by batch.

    It keeps the greatest report time of every micro-batch in ``<out>/marks``, so
    the watermark in force for a batch is known; both writes replace the batch's
    own partition, so a batch run twice leaves the same output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            marks = spark.read.parquet(f"{out}/marks").where(F.col("batch_id") < batch_id)
            seen = marks.agg(F.max("max_time")).first()[0]
        except AnalysisException:
            seen = None
        zone = zone_reports(batch, first_seg, last_seg)
        if seen is not None:
            watermark = seen - delay_seconds
            late = zone.where(F.col("time").cast("bigint") + gap <= watermark).withColumn("batch_id", F.lit(batch_id))
            (
                late.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{out}/late")
            )
        mark = zone.agg(F.max("time").alias("max_time")).withColumn("batch_id", F.lit(batch_id))
        (
            mark.where(F.col("max_time").isNotNull())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out}/marks")
        )

    return write
