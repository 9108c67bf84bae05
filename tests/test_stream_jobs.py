"""Streaming jobs against batch results: the traffic job and zone passes."""

from __future__ import annotations

from compare import diff
from pyspark.sql import functions as F

from roadlens.operators import sections
from roadlens.sources import tables as tb
from roadlens.sources.replay import Replay
from roadlens.streaming import jobs
from roadlens.streaming import sections as stream_sections

LINE_SCHEMA = "line_id BIGINT, file STRING, line STRING"


def test_stream_passes_are_batch_passes(spark, data_dir, scratch):
    reports = tb.position_reports(spark, f"{data_dir}/sf0.001")
    # Replayed in time order, no report is late, so every emitted pass is a batch
    # pass, and the batch passes not emitted are those still open at the end.
    replay = Replay(reports, "time", f"{scratch}/landing", slices=3)
    replay.run(
        lambda s: jobs.append_to_files(
            stream_sections.zone_pass_stream(s), f"{scratch}/out", f"{scratch}/ck", available_now=True
        )
    )
    cols = ["vid", "time1", "time2", "reports", "segments", "complete", "xway", "dir", "avg_spd"]
    streamed = [tuple(r) for r in spark.read.parquet(f"{scratch}/out").select(*cols).collect()]
    batch = [tuple(r) for r in sections.zone_passes(reports).select(*cols).collect()]
    assert streamed and not diff(streamed, [r for r in batch if r in set(streamed)])
    last = reports.where(F.col("seg").between(52, 56) & F.col("spd").isNotNull() & F.col("pos").isNotNull())
    watermark = last.agg(F.max("time")).first()[0] - 1
    missing = [r for r in batch if r not in set(streamed)]
    assert all(r[2] + 31 > watermark for r in missing)


def test_late_side_output_matches_spark_drops(spark, data_dir, scratch):
    """The side output lists exactly the zone reports Spark's watermark dropped
    (Spark counts identical copies once, so compare distinct seq)."""
    reports = tb.position_reports(spark, f"{data_dir}/sf0.01")
    replay = Replay(reports, "seq", f"{scratch}/landing", slices=4)
    sink = stream_sections.late_zone_report_sink(f"{scratch}/late")
    dropped = 0
    for i in range(replay.slices):
        replay.land(i)
        q = jobs.append_to_files(
            stream_sections.zone_pass_stream(replay.stream()), f"{scratch}/out", f"{scratch}/ck", available_now=True
        )
        q.awaitTermination()
        dropped += sum(
            op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p.get("stateOperators", [])
        )
        side = (
            replay.stream()
            .writeStream.option("checkpointLocation", f"{scratch}/ck2")
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .start()
        )
        side.awaitTermination()
    late = spark.read.parquet(f"{scratch}/late/late").select("seq").distinct().count()
    assert dropped > 0 and late == dropped
