"""Streams against their batch results, across micro-batches and restarts."""

from __future__ import annotations

import pytest
from compare import diff
from conftest import duck, reference_rows
from fixtures import REPORT_SCHEMA
from roadlens.streaming import catalog as streams
from roadlens.streaming import jobs, sections
from roadlens.streaming import stops as stream_stops
from roadlens.streaming import words as stream_words


def run_batches(spark, batches, schema, build, base):
    """Land each batch as new files and run the query once per batch from the same
    checkpoint (a stop and restart between batches); return the sink's rows."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{base}/landing")
        q = jobs.append_to_files(build(stream), f"{base}/out", f"{base}/checkpoint", available_now=True)
        q.awaitTermination()
    try:
        return [tuple(r) for r in spark.read.parquet(f"{base}/out").collect()]
    except Exception:
        return []


ZONE_SCHEMA = "seq BIGINT, time INT, vid INT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT"
HEARTBEAT = (9000, -1, 52)


def zone_rows(batch, start):
    return [(start + i, t, v, 60, 0, 1, 0, s, s * 5280) for i, (t, v, s) in enumerate(batch)]


def zone_case(spark, base, batches):
    seqd = []
    n = 0
    for b in batches:
        seqd.append(zone_rows(b, n))
        n += len(b)
    got = run_batches(spark, seqd, ZONE_SCHEMA, sections.zone_session_stream, base)
    return sorted((v, t1, t2) for v, t1, t2, *_ in got if v != -1)


CASES = {
    "no flush": ([[(100, 1, 52), (130, 1, 53)]], []),
    "heartbeat": ([[(100, 1, 52), (130, 1, 53)], [HEARTBEAT]], [(1, 100, 130)]),
    "heartbeat outside the zone": ([[(100, 1, 52), (130, 1, 53)], [(9000, -1, 0)]], []),
    "31 s across batches": (
        [[(100, 1, 52)], [(131, 2, 52)], [(131, 3, 52)], [(131, 1, 53)], [HEARTBEAT]],
        [(1, 100, 131), (2, 131, 131), (3, 131, 131)],
    ),
    "late reports": (
        [[(1000, 1, 52)], [(1001, 2, 52)], [(100, 3, 52), (990, 4, 52)], [HEARTBEAT]],
        [(1, 1000, 1000), (2, 1001, 1001), (4, 990, 990)],
    ),
    "time zero": ([[(0, 1, 52), (30, 1, 53)], [HEARTBEAT]], [(1, 0, 30)]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_zone_session_stream(spark, scratch, case):
    batches, expected = CASES[case]
    assert zone_case(spark, scratch, batches) == expected


def test_late_zone_reports_side_output(spark, scratch):
    batches = [zone_rows([(1000, 1, 52)], 0), zone_rows([(1001, 2, 52)], 1), zone_rows([(100, 3, 52), (990, 4, 52)], 2)]
    sink = sections.late_zone_report_sink(f"{scratch}/late")
    for rows in batches:
        spark.createDataFrame(rows, ZONE_SCHEMA).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(ZONE_SCHEMA).parquet(f"{scratch}/landing")
        q = (
            stream.writeStream.option("checkpointLocation", f"{scratch}/ck")
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    late = [(r.vid, r.time) for r in spark.read.parquet(f"{scratch}/late/late").collect()]
    assert late == [(3, 100)]


@pytest.fixture(scope="module")
def small(data_dir):
    path = f"{data_dir}/sf0.001"
    return path, duck(path)


def run_foreach_batches(spark, batches, schema, build, sink, base, mode):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{base}/landing")
        q = (
            build(stream)
            .writeStream.outputMode(mode)
            .option("checkpointLocation", f"{base}/checkpoint")
            .foreachBatch(sink(f"{base}/out"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def test_dedup_drops_copies_in_later_batches(spark, scratch):
    from roadlens.streaming import reports as stream_reports

    first = [(0, 0, 1, 50, 0, 1, 0, 1, 5), (1, 30, 1, 50, 0, 1, 0, 1, 6)]
    again = [(1, 30, 1, 50, 0, 1, 0, 1, 6), (2, 60, 1, 50, 0, None, 0, 1, None)]
    got = run_batches(spark, [first, again], REPORT_SCHEMA, stream_reports.dedup_report_stream, scratch)
    assert sorted(got) == sorted(first + again[1:])


def test_upsert_never_takes_an_older_report(spark, scratch):
    from roadlens.streaming import reports as stream_reports

    batches = [
        [(0, 100, 1, 50, 0, 1, 0, 1, 5), (1, 10, 2, 50, 0, 1, 0, 1, 5)],
        [(2, 90, 1, 70, 0, 1, 0, 1, 9), (3, 20, 2, 60, 0, None, 0, 1, 7)],
        [(3, 20, 2, 60, 0, None, 0, 1, 7)],
    ]
    run_foreach_batches(
        spark,
        batches,
        REPORT_SCHEMA,
        stream_reports.latest_report_stream,
        lambda path: stream_reports.latest_reports(path).put,
        scratch,
        "update",
    )
    table = stream_reports.latest_reports(f"{scratch}/out").read(spark)
    got = sorted(tuple(r) for r in table.select("seq", "time", "vid", "spd", "xway", "lane", "dir", "seg", "pos").collect())
    assert got == [(0, 100, 1, 50, 0, 1, 0, 1, 5), (3, 20, 2, 60, 0, None, 0, 1, 7)]


def test_running_counts_across_batches(spark, scratch):
    schema = "seq BIGINT, sent_at TIMESTAMP, host STRING, line STRING"
    from datetime import datetime

    t = datetime(2027, 1, 4)
    batches = [[(0, t, "h", "to be to")], [(1, t, "h", "To BE"), (2, t, "h", None)], [(3, t, "h", "to")]]
    got = run_batches(spark, batches, schema, stream_words.running_word_count_stream, scratch)
    assert sorted(got) == [
        (0, 1, "to", 1),
        (0, 2, "be", 1),
        (0, 3, "to", 2),
        (1, 1, "to", 3),
        (1, 2, "be", 2),
        (3, 1, "to", 4),
    ]


def test_stop_incident_stream_equals_closed_batch_incidents(spark, small):
    """Streamed incidents are the batch incidents in arrival order, except each
    vehicle's last run, which is still open at the end of the stream."""
    path, con = small
    df = streams.stream_stop_incidents(spark, path)
    got = [tuple(r) for r in df.collect()]
    assert diff(got, reference_rows(con, stream_stops.STREAM_STOP_INCIDENTS_SQL, df.columns)) == ""


def test_stop_incidents_across_batches(spark, scratch):
    from roadlens.streaming import stops as stream_stops

    # Made-up reports of one vehicle: a run of five equal positions cut over three
    # batches, then a move that closes it; a second run of three stays short.
    rows = [(i, 30 * i, 5, 0, 0, 1, 0, 7, 100) for i in range(5)] + [(5, 150, 5, 0, 0, 1, 0, 7, 200)]
    rows += [(6, 180, 5, 0, 0, 1, 0, 7, 200), (7, 210, 5, 0, 0, 1, 0, 7, 200), (8, 240, 5, 0, 0, 1, 0, 7, 300)]
    batches = [rows[:2], rows[2:4], rows[4:7], rows[7:]]
    got = run_batches(spark, batches, REPORT_SCHEMA, stream_stops.stop_incident_stream, scratch)
    assert got == [(5, 0, 100, 0, 7, 0, 0, 120, 5)]


def test_stopped_vehicles_share_state_entries():
    """A micro-batch makes few calls to the state store, however many vehicles report; silent vehicles keep their rows."""
    import pandas as pd

    entries, calls = {}, []

    class Entries:
        def getValue(self, key):
            calls.append(key)
            return entries.get(key)

        def updateValue(self, key, value):
            calls.append(key)
            entries[key] = value

        def getMapState(self, *schema):
            return self

    vehicles = range(5000)
    keeper = stream_stops._PerVehicle(stream_stops._RUN_FIELDS, stream_stops._incidents(4))
    keeper.init(Entries())

    def report(vids, seq, pos):
        rows = pd.DataFrame({"seq": seq, "vid": vids, "time": 30 * seq, "xway": 0, "seg": 7, "dir": 0, "pos": pos})
        return list(keeper.handleInputRows((0,), iter([rows]), None))

    for seq in range(4):
        assert report(vehicles, seq, 100) == []
    assert len(calls) < len(vehicles)
    assert report(vehicles[::2], 4, 200)[0]["reports"].tolist() == [4] * 2500
    assert report(vehicles[1::2], 5, 200)[0]["vid"].tolist() == list(vehicles[1::2])
