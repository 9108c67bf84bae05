"""Streams of report lines and position reports: parse, quarantine, speed
violations, redelivery removal, and each vehicle's latest report.

The line and violation operators of ``roadlens.operators`` have no state and run
unchanged on streams; this module adds the stateful ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.audit import ALL_COLUMNS
from roadlens.sources.keyed_table import KeyedTable
from roadlens.sources.tables import POSITION_REPORTS

# The first watermark of a query is the epoch and rows at or before it count as
# late, so the arrival clock starts a year after the epoch.
_CLOCK_OFFSET_MS = 365 * 24 * 3600 * 1000


def dedup_report_stream(reports: DataFrame, horizon: str | None = None) -> DataFrame:
    """Pass each seq once, the first time it arrives; later copies are dropped,
    also in later micro-batches, in whatever order reports arrive.

    The state holds every distinct seq, so long-running streams should use the
    RocksDB state store.  Where reports are known to arrive nearly in seq order,
    ``horizon`` bounds the state: seq is read as milliseconds, and a seq is forgotten,
    and any report that far behind dropped, once later seqs are ``horizon`` ahead.
    """
    if horizon is None:
        return reports.dropDuplicates(["seq"]).select(*ALL_COLUMNS)
    return (
        reports.withColumn("_arrival", F.timestamp_millis(F.col("seq") + F.lit(_CLOCK_OFFSET_MS)))
        .withWatermark("_arrival", horizon)
        .dropDuplicates(["seq", "_arrival"])
        .select(*ALL_COLUMNS)
    )


def latest_report_stream(reports: DataFrame) -> DataFrame:
    """Each vehicle's report with the greatest (time, seq) so far, all columns;
    run in update mode, it emits the vehicles whose latest report may have changed."""
    latest = F.max_by(F.struct(*ALL_COLUMNS), F.struct("time", "seq"))
    return reports.groupBy("vid").agg(latest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in ALL_COLUMNS])


def latest_reports(path: str) -> KeyedTable:
    """The table of vehicles' latest reports; a row is never replaced by one with a smaller (time, seq)."""
    return KeyedTable(path, POSITION_REPORTS, ("vid",), F.struct("time", "seq"))
