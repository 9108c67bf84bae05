"""Every streaming query as a function of (spark, folder).

Each function replays its input table as a stream (``roadlens.sources.replay``):
the table is landed in three slices in arrival order, and the streaming job runs
after each slice from its checkpoint, i.e. it is stopped and restarted twice.
The function returns what the job's sink holds at the end, read as a table.
All folders are new folders under the shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import ingest
from roadlens.operators.speed import speed_violations
from roadlens.plans.traffic import read_traffic_results
from roadlens.session import fresh_dir
from roadlens.sources import tables as tb
from roadlens.sources.keyed_table import appended
from roadlens.sources.replay import Replay
from roadlens.streaming import jobs, reports, sections, stops, trends, visits, warnings, words

SLICES = 3


def _append_run(spark: SparkSession, table: DataFrame, order: str, name: str, build) -> DataFrame:
    base = fresh_dir(spark, name)
    replay = Replay(table, order, f"{base}/landing", SLICES)
    schema = []

    def start(stream):
        out = build(stream)
        schema[:] = [out.schema]
        return jobs.append_to_files(out, f"{base}/out", f"{base}/checkpoint", available_now=True)

    replay.run(start)
    return spark.read.schema(schema[0]).parquet(f"{base}/out")


def _pass_run(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """Replay the position reports into passes; none is late, and all passes close when the table ends."""
    ends = fresh_dir(spark, f"{name}-ends")
    table = tb.position_reports(spark, folder)
    runs = iter(range(1, SLICES + 1))

    def passes(stream):
        closing = sections.end_of_input(spark, ends, ended=next(runs) == SLICES)
        return build(stream, delay_seconds=sections.ENDLESS_DELAY_SECONDS, closing=closing)

    return _append_run(spark, table, "seq", name, passes)


def _batch_run(spark: SparkSession, table: DataFrame, order: str, name: str, build, sink, mode: str = "append") -> None:
    """Replay ``table`` into ``sink``, a function of a micro-batch and its id."""
    base = fresh_dir(spark, name)
    replay = Replay(table, order, f"{base}/landing", SLICES)

    def start(stream):
        writer = build(stream).writeStream.outputMode(mode).option("checkpointLocation", f"{base}/checkpoint")
        return writer.foreachBatch(sink).trigger(availableNow=True).start()

    replay.run(start)


def _keyed_run(spark: SparkSession, table: DataFrame, name: str, build, keyed) -> DataFrame:
    """Replay ``table`` and keep the changed rows of ``build`` in the keyed table that ``keyed`` makes at a path."""
    kept = keyed(fresh_dir(spark, f"{name}-table"))
    _batch_run(spark, table, "seq", name, build, kept.put, "update")
    return kept.read(spark)


def stream_parse_reports(spark: SparkSession, folder: str) -> DataFrame:
    lines = tb.report_lines(spark, folder)
    return _append_run(spark, lines, "line_id", "stream-parse-reports", lambda s: ingest.parse_reports(s, on_bad="drop"))


def stream_report_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    lines = tb.report_lines(spark, folder)
    return _append_run(spark, lines, "line_id", "stream-report-line-rejects", ingest.report_line_rejects)


def stream_speed_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _append_run(spark, tb.position_reports(spark, folder), "seq", "stream-speed-violations", speed_violations)


def stream_dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _append_run(
        spark, tb.position_reports(spark, folder), "seq", "stream-dedup-reports", reports.dedup_report_stream
    )


def stream_stopped_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return _append_run(
        spark, tb.position_reports(spark, folder), "seq", "stream-stopped-vehicles", stops.stopped_vehicle_stream
    )


def stream_stop_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return _append_run(
        spark, tb.position_reports(spark, folder), "seq", "stream-stop-incidents", stops.stop_incident_stream
    )


def stream_zone_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _pass_run(spark, folder, "stream-zone-sessions", sections.zone_session_stream)


def stream_section_average_speed(spark: SparkSession, folder: str) -> DataFrame:
    return _pass_run(spark, folder, "stream-section-average-speed", sections.section_average_speed_stream)


def stream_late_zone_reports(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_dir(spark, "stream-late-zone-reports")
    table = tb.position_reports(spark, folder)
    replay = Replay(table, "seq", f"{base}/landing", SLICES)
    sink = sections.late_zone_report_sink(f"{base}/out")
    replay.run(
        lambda stream: stream.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    try:
        return spark.read.parquet(f"{base}/out/late").drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], table.schema)


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _append_run(
        spark, tb.feed_messages(spark, folder), "seq", "stream-running-word-count", words.running_word_count_stream
    )


def stream_new_words(spark: SparkSession, folder: str) -> DataFrame:
    return _append_run(spark, tb.feed_messages(spark, folder), "seq", "stream-new-words", words.new_word_stream)


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_run(spark, tb.feed_messages(spark, folder), "stream-word-count", words.word_count_stream, words.word_totals)


def stream_word_count_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    messages = tb.feed_messages(spark, folder)
    return _keyed_run(spark, messages, "stream-word-count-per-minute", words.word_count_per_minute_stream, words.minute_totals)


def vehicle_position_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table = tb.position_reports(spark, folder)
    return _keyed_run(spark, table, "vehicle-position-upsert", reports.latest_report_stream, reports.latest_reports)


def stream_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "stream-trending-words-tables")
    messages = tb.feed_messages(spark, folder)
    _batch_run(spark, messages, "seq", "stream-trending-words", words.word_count_per_minute_stream, trends.trend_sink(out), "update")
    return trends.current_trends(trends.minute_rankings(f"{out}/rankings").read(spark))


def stream_segment_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    runs = visits.vehicle_runs(fresh_dir(spark, "stream-segment-travel-times-runs"))
    table = tb.position_reports(spark, folder)
    _batch_run(spark, table, "seq", "stream-segment-travel-times", visits.report_blocks, visits.run_sink(runs), "update")
    return visits.current_travel_times(runs.read(spark), ended=True)


def stream_stop_warnings(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "stream-stop-warnings-tables")
    sink = warnings.warning_sink(f"{out}/warnings", f"{out}/state")
    _batch_run(spark, tb.position_reports(spark, folder), "seq", "stream-stop-warnings", lambda s: s, sink)
    return appended(spark, f"{out}/warnings", warnings.WARNINGS)


def running_word_count_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_dir(spark, "running-word-count-stream-job")
    replay = Replay(tb.feed_messages(spark, folder), "seq", f"{base}/landing", SLICES)
    replay.run(lambda stream: jobs.running_word_count_stream_job(stream, f"{base}/job", available_now=True))
    return spark.read.parquet(f"{base}/job/counts")


def traffic_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_dir(spark, "traffic-stream-job")
    replay = Replay(tb.report_lines(spark, folder), "line_id", f"{base}/landing", SLICES)
    runs = iter(range(1, SLICES + 1))
    replay.run(
        lambda stream: jobs.traffic_stream_job(
            stream, f"{base}/job", available_now=True, delay_seconds=sections.ENDLESS_DELAY_SECONDS, ended=next(runs) == SLICES
        )
    )
    return read_traffic_results(spark, f"{base}/job")


def traffic_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_dir(spark, "traffic-replay-job")
    replay = Replay(tb.report_lines(spark, folder), "line_id", f"{base}/landing", SLICES)
    for i in range(SLICES):
        replay.land(i)
        jobs.traffic_replay_job(replay.stream(), f"{base}/results", f"{base}/progress", ended=i == SLICES - 1)
    return read_traffic_results(spark, f"{base}/results")
