"""Streams that keep tables: equal to a fresh run in any cut into micro-batches, also when a batch runs again."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest
from compare import diff
from conftest import duck, reference_rows

from roadlens.operators import sections
from roadlens.sources import tables as tb
from roadlens.sources.keyed_table import appended
from roadlens.streaming import catalog as streams
from roadlens.streaming import trends, visits, warnings
from roadlens.streaming.words import word_count_per_minute_stream

REPORTS = tb.POSITION_REPORTS
CUTS = [1, 2, 5]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize(
    "query, sql",
    [
        (streams.stream_trending_words, trends.TRENDING_WORDS_SQL),
        (streams.stream_segment_travel_times, sections.SEGMENT_TRAVEL_TIMES_SQL),
        (streams.stream_stop_warnings, warnings.STOP_WARNINGS_SQL),
    ],
    ids=["trending", "travel", "warnings"],
)
def test_stream_equals_reference_sql(spark, folder, query, sql):
    path, con = folder
    df = query(spark, path)
    assert diff([tuple(r) for r in df.collect()], reference_rows(con, sql, df.columns)) == ""


def crowded_reports(seed):
    """Made-up reports of a few vehicles that often stand at one of a few places, with copies, late ones and nulls."""
    rng = random.Random(seed)
    rows = []
    for seq in range(240):
        pos = rng.choice([100, 100, 100, 5300, 5400, 40_000])
        rows.append((seq, max(0, seq * 3 - rng.choice([0, 0, 0, 40])), rng.randrange(6), rng.choice([0, 30, 30, 30, None]), 0, 1, seq // 120, pos // 5280, pos))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def table_rows(spark, rows, sql, columns):
    con = duckdb.connect()
    position_reports = spark.createDataFrame(rows, REPORTS).toArrow()
    con.register("position_reports", position_reports)
    return reference_rows(con, sql, columns)


def in_batches(rows, cuts):
    """``rows`` in runs of different lengths, which may part copies; every other batch comes twice, as after a failure."""
    size = -(-len(rows) // cuts)
    for i in range(cuts):
        for _ in range(1 + i % 2):
            yield rows[i * size : (i + 1) * size], i


@pytest.mark.parametrize("cuts", CUTS)
def test_warnings_in_any_cut(spark, scratch, cuts):
    rows = crowded_reports(cuts)
    sink = warnings.warning_sink(f"{scratch}/out", f"{scratch}/state")
    for part, batch_id in in_batches(rows, cuts):
        sink(spark.createDataFrame(part, REPORTS), batch_id)
    found = appended(spark, f"{scratch}/out", warnings.WARNINGS)
    expected = table_rows(spark, rows, warnings.STOP_WARNINGS_SQL, found.columns)
    assert expected and diff([tuple(r) for r in found.collect()], expected) == ""


def test_late_reports_correct_travel_times(spark, scratch):
    runs = visits.vehicle_runs(f"{scratch}/runs")
    sink = visits.run_sink(runs)
    # One vehicle in segment 7 for two minutes across a block's edge, then in segment 8; a late report of segment 9 splits its visit.
    # Another's visits are joined by a late report.
    on_time = [(240, 1, 7), (270, 1, 7), (300, 1, 7), (330, 1, 7), (360, 1, 8), (0, 2, 7), (60, 2, 7)]
    late = [(285, 1, 9), (30, 2, 7)]
    row = lambda seq, r: (seq, r[0], r[1], 50, 0, 1, 0, r[2], r[2] * 5280)
    seen = []
    for batch_id, part in enumerate([on_time, late]):
        seen += [row(len(seen) + i, r) for i, r in enumerate(part)]
        sink(visits.report_blocks(spark.createDataFrame(seen, REPORTS)), batch_id)
        ended = visits.current_travel_times(runs.read(spark), ended=True, target_rows=2)
        assert diff([tuple(r) for r in ended.collect()], table_rows(spark, seen, sections.SEGMENT_TRAVEL_TIMES_SQL, ended.columns)) == ""
        going_on = {r["seg"]: (r["visits"], r["max_seconds"]) for r in visits.current_travel_times(runs.read(spark)).collect()}
        assert going_on == ({7: (2, 90)} if not batch_id else {7: (2, 30), 9: (1, 0)})


@pytest.mark.parametrize("cuts", CUTS)
def test_late_messages_revise_rankings(spark, scratch, cuts):
    rng = random.Random(cuts)
    start = datetime(2027, 1, 4)
    schema = "seq BIGINT, sent_at TIMESTAMP, host STRING, line STRING"
    rows = [(i, start + timedelta(minutes=max(0, i // 8 - rng.choice([0, 0, 12]))), "h", " ".join(rng.choices("abcdefghijklmno", k=3))) for i in range(240)]
    sink = trends.trend_sink(scratch)
    for _, batch_id in in_batches(rows, cuts):
        upto = rows[: (batch_id + 1) * -(-len(rows) // cuts)]
        sink(word_count_per_minute_stream(spark.createDataFrame(upto, schema)), batch_id)
    found = trends.current_trends(trends.minute_rankings(f"{scratch}/rankings").read(spark))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    feed_messages = spark.createDataFrame(rows, schema).toArrow()
    con.register("feed_messages", feed_messages)
    assert diff([tuple(r) for r in found.collect()], reference_rows(con, trends.TRENDING_WORDS_SQL, found.columns)) == ""
