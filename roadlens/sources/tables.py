"""Explicit schemas and readers for the input tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with an
explicit schema keeps the jobs independent of inference and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Typed position reports as landed; seq is the arrival sequence number.
POSITION_REPORTS = (
    "seq BIGINT, time INT, vid INT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT"
)
# Raw comma-separated report lines with their file and file order.
REPORT_LINES = "line_id BIGINT, file STRING, line STRING"
# Lines of plain-text documents.
TEXT_LINES = "line_id BIGINT, doc STRING, line_no INT, line STRING"
# Text messages from relay hosts.
FEED_MESSAGES = "seq BIGINT, sent_at TIMESTAMP, host STRING, line STRING"

SCHEMAS = {
    "position_reports": POSITION_REPORTS,
    "report_lines": REPORT_LINES,
    "text_lines": TEXT_LINES,
    "feed_messages": FEED_MESSAGES,
}

REPORT_COLUMNS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def position_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_reports")


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_lines")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")
