"""Every named query as a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``.  Batch queries return a
lazy DataFrame.  Jobs that write outputs run into a new folder under the shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
Streaming queries live in ``roadlens.streaming.catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import adjusted, audit, drives, flow, ingest, jams, sections, sketches, slowdowns, speed, stops, words
from roadlens.plans import deliveries, tolls, traffic, wordcount
from roadlens.session import fresh_dir
from roadlens.sources import tables as tb

# --- landed position reports -------------------------------------------------


def speed_violations(spark: SparkSession, folder: str) -> DataFrame:
    return speed.speed_violations(tb.position_reports(spark, folder))


def speed_violations_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return speed.speed_violations_per_segment(tb.position_reports(spark, folder))


def speed_violations_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return speed.speed_violations_per_hour(tb.position_reports(spark, folder))


def vehicle_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return speed.vehicle_violation_summary(tb.position_reports(spark, folder))


def speeding_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return speed.speeding_episodes(tb.position_reports(spark, folder))


def stopped_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return stops.stopped_vehicles(tb.position_reports(spark, folder))


def stopped_vehicles_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    return stops.stopped_vehicles(tb.position_reports(spark, folder), order="seq")


def stop_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return stops.stop_incidents(tb.position_reports(spark, folder))


def stop_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return stops.stop_hotspots(tb.position_reports(spark, folder))


def multi_vehicle_stops(spark: SparkSession, folder: str) -> DataFrame:
    return stops.multi_vehicle_stops(tb.position_reports(spark, folder))


def zone_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sections.zone_sessions(tb.position_reports(spark, folder))


def section_average_speed(spark: SparkSession, folder: str) -> DataFrame:
    return sections.section_average_speed(tb.position_reports(spark, folder))


def section_average_speed_all_sections(spark: SparkSession, folder: str) -> DataFrame:
    return sections.section_average_speed_all_sections(tb.position_reports(spark, folder))


def section_passes_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sections.section_passes_per_hour(tb.position_reports(spark, folder))


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    return sections.vehicle_trips(tb.position_reports(spark, folder))


def segment_visits(spark: SparkSession, folder: str) -> DataFrame:
    return sections.segment_visits(tb.position_reports(spark, folder))


def segment_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    return sections.segment_travel_times(tb.position_reports(spark, folder))


def travel_times_between_segments(spark: SparkSession, folder: str) -> DataFrame:
    return drives.travel_times_between_segments(tb.position_reports(spark, folder))


def segment_speeds_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted.segment_speeds_adjusted(tb.position_reports(spark, folder))


def toll_accounts(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "tolls")
    tolls.toll_job(tb.position_reports(spark, folder), out)
    return tolls.read_accounts(spark, out)


def segment_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    return flow.segment_minute_stats(tb.position_reports(spark, folder))


def highway_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return flow.highway_hourly_volume(tb.position_reports(spark, folder))


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return flow.speed_histogram(tb.position_reports(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return flow.approx_speed_quantiles(tb.position_reports(spark, folder))


def approx_distinct_vehicles_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return flow.approx_distinct_vehicles_per_segment(tb.position_reports(spark, folder))


def traffic_jams(spark: SparkSession, folder: str) -> DataFrame:
    return jams.traffic_jams(tb.position_reports(spark, folder))


def stop_slowdowns(spark: SparkSession, folder: str) -> DataFrame:
    return slowdowns.stop_slowdowns(tb.position_reports(spark, folder))


def vehicle_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.vehicle_id_conflicts(tb.position_reports(spark, folder))


def duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_reports(tb.position_reports(spark, folder))


def dedup_reports(spark: SparkSession, folder: str) -> DataFrame:
    return audit.dedup_reports(tb.position_reports(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_reports(tb.position_reports(spark, folder))


def report_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.report_quality_summary(tb.position_reports(spark, folder))


def vehicle_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.vehicle_latest_report(tb.position_reports(spark, folder))


def traffic_report_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "traffic-report-job")
    traffic.traffic_report_job(tb.position_reports(spark, folder), out)
    return traffic.read_traffic_results(spark, out)


# --- raw report lines --------------------------------------------------------


def parse_reports(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_reports(tb.report_lines(spark, folder), on_bad="drop")


def parse_reports_strict(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_reports(tb.report_lines(spark, folder), on_bad="fail")


def report_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.report_line_rejects(tb.report_lines(spark, folder))


def report_line_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.report_line_reject_summary(tb.report_lines(spark, folder))


def ingest_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "ingest-report-lines")
    traffic.land_report_lines(tb.report_lines(spark, folder), out)
    return traffic.landed_reports(spark, out)


def land_report_files(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "report-files")
    deliveries.land_report_files(tb.report_lines(spark, folder), out)
    return deliveries.read_deliveries(spark, out)


def traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "traffic-job")
    traffic.traffic_job(tb.report_lines(spark, folder), out, on_bad="quarantine")
    return traffic.read_traffic_results(spark, out)


def traffic_job_strict(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "traffic-job-strict")
    traffic.traffic_job(tb.report_lines(spark, folder), out, on_bad="fail")
    return traffic.read_traffic_results(spark, out)


# --- text lines --------------------------------------------------------------


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(tb.text_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(tb.text_lines(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.running_word_count(tb.text_lines(spark, folder))


def running_word_count_in_order(spark: SparkSession, folder: str) -> DataFrame:
    return words.running_word_count_in_order(tb.text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.top_words(tb.text_lines(spark, folder))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return words.top_phrases(tb.text_lines(spark, folder))


def word_count_per_doc(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_per_doc(tb.text_lines(spark, folder))


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_document_frequency(tb.text_lines(spark, folder))


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return words.document_keywords(tb.text_lines(spark, folder))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return words.line_token_counts(tb.text_lines(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.approx_distinct_words(tb.text_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(words.words(tb.text_lines(spark, folder)))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "word-count-job")
    wordcount.word_count_job(tb.text_lines(spark, folder), out)
    return wordcount.read_word_counts(spark, out)


# --- message feed ------------------------------------------------------------


def word_count_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_by_host(tb.feed_messages(spark, folder))


def word_count_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_per_minute(tb.feed_messages(spark, folder))
