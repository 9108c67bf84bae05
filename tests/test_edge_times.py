"""Far-apart times and late copies."""

from __future__ import annotations

import pytest

from roadlens.operators import sections
from roadlens.sources import tables
from roadlens.streaming import catalog as streams
from roadlens.streaming import reports as stream_reports
from tests.compare import diff
from tests.test_streams import REPORT_SCHEMA, run_batches


def report(seq, time, seg=52, vid=7):
    return (seq, time, vid, 50, 0, 1, 0, seg, seg * 5280)


@pytest.mark.parametrize("target_rows", [2_000_000, 2])
def test_times_at_both_ends_of_the_range(spark, target_rows):
    rows = [report(1, -(2**31)), report(2, 0), report(3, 100), report(4, 2**31 - 1)]
    passes = sections.zone_passes(spark.createDataFrame(rows, REPORT_SCHEMA), target_rows=target_rows)
    assert passes.count() == 4


def test_reports_far_behind_pass_once(spark, scratch):
    first = [report(200_000, 1), report(200_001, 2)]
    later = [report(5, 3), report(100_000, 4), report(200_000, 1), report(5, 3)]
    got = run_batches(spark, [first, later], REPORT_SCHEMA, stream_reports.dedup_report_stream, scratch)
    assert sorted(r[0] for r in got) == [5, 100_000, 200_000, 200_001]


def test_streamed_passes_equal_batch_passes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    reports = tables.position_reports(spark, folder)
    streamed = streams.stream_section_average_speed(spark, folder)
    assert diff(streamed.collect(), sections.section_average_speed(reports).select(*streamed.columns).collect()) == ""


