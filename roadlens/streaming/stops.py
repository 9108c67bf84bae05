"""Stopped vehicles on a stream of position reports.

Row windows are not available on streams, so each vehicle keeps its last ``n - 1``
reports in state.  Per micro-batch, a vehicle's new reports (in arrival order)
are appended to the saved ones, every window of ``n`` equal positions that ends in
a new report is emitted, and the last ``n - 1`` reports are saved again.  Windows
therefore span micro-batches, as in the batch result ordered by arrival.
Vehicles are dealt to hash buckets (``roadlens.streaming.state``) and within them to pages, which are
read and written as a whole, since each call to the state store takes longer than the rows of many vehicles.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from roadlens.operators.speed import usable
from roadlens.operators.stops import STOP_REPORTS
from roadlens.streaming.state import BUCKET, STATE_BUCKETS, bucket_of, keep_state_on_disk

# The state function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELDS = ["vid", "time", "xway", "seg", "dir", "pos"]
OUTPUT_SCHEMA = "time1 INT, time2 INT, vid INT, xway INT, seg INT, dir INT, pos INT"


PAGE_BITS = 8  # 256 pages in each bucket; part of the checkpointed state, like the bucket count


def _page_of(vid: np.ndarray) -> np.ndarray:
    """The page of each vehicle: the top bits of a multiplicative hash."""
    return (vid.astype("uint64") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAGE_BITS)).astype("int64")


class _PerVehicle(StatefulProcessor):
    """Keeps rows of ``fields`` per vehicle, with one state entry for all vehicles of a page: its rows' numbers, 64 bits each.

    ``step`` takes the new reports and the rows kept for the vehicles of their pages, as arrays by field.  It
    returns the output and the rows to keep instead, those of vehicles without new reports included.
    """

    def __init__(self, fields: list[str], step: Callable[[pd.DataFrame, dict], tuple[pd.DataFrame | None, dict]]):
        self.fields, self.step = fields, step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getMapState("kept", "page INT", "numbers BINARY")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        pages = np.unique(_page_of(new["vid"].to_numpy("int64"))).tolist()
        found = b"".join(v[0] for v in map(self.kept.getValue, zip(pages, strict=True)) if v)
        saved = dict(zip(self.fields, np.frombuffer(found, "<i8").reshape(-1, len(self.fields)).T, strict=True))
        out, left = self.step(new, saved)
        page = _page_of(left["vid"])
        order = np.argsort(page, kind="stable")
        page, kept = page[order], np.stack([left[f] for f in self.fields], axis=1)[order].astype("<i8")
        starts = np.flatnonzero(np.diff(page, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(page)], strict=True):
            self.kept.updateValue((int(page[start]),), (kept[start:end].tobytes(),))
        if out is not None:
            yield out

    def close(self) -> None:
        pass


def _windows(n: int):
    def step(new: pd.DataFrame, saved: dict) -> tuple[pd.DataFrame | None, dict]:
        new = new.sort_values("seq", kind="stable")[_FIELDS]
        rows = pd.concat([pd.DataFrame(saved), new], ignore_index=True)
        out = None
        # Saved reports arrived before the new ones; the stable sort keeps them first.
        rows = rows.sort_values("vid", kind="stable", ignore_index=True)
        vid = rows["vid"].to_numpy()
        pos = rows["pos"].to_numpy()
        times = rows["time"].to_numpy()
        k = len(rows) - n + 1
        if k > 0:
            same = np.ones(k, dtype=bool)
            for j in range(1, n):
                same &= (pos[j : j + k] == pos[:k]) & (vid[j : j + k] == vid[:k])
            idx = np.nonzero(same)[0]
            if len(idx):
                span = np.stack([times[j : j + k] for j in range(n)])
                out = pd.DataFrame(
                    {
                        "time1": span.min(axis=0)[idx].astype("int32"),
                        "time2": span.max(axis=0)[idx].astype("int32"),
                        "vid": vid[idx].astype("int32"),
                        "xway": rows["xway"].to_numpy()[idx].astype("int32"),
                        "seg": rows["seg"].to_numpy()[idx].astype("int32"),
                        "dir": rows["dir"].to_numpy()[idx].astype("int32"),
                        "pos": pos[idx].astype("int32"),
                    }
                )
        tail = rows.groupby("vid", sort=False).tail(n - 1) if n > 1 else rows.iloc[0:0]
        return out, {f: tail[f].to_numpy("int64") for f in _FIELDS}

    return step


def stopped_vehicle_stream(reports: DataFrame, n: int = STOP_REPORTS, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Stopped vehicles from a stream of position reports in arrival (seq) order:
    time1, time2, vid, xway, seg, dir, pos.  ``seq`` orders the reports of one
    micro-batch and may have any type that sorts.  Append mode; the state holds
    ``n - 1`` reports per vehicle and does not expire."""
    keep_state_on_disk(reports.sparkSession)
    df = usable(reports).select("seq", *_FIELDS, bucket_of("vid", buckets=buckets))
    return df.groupBy(BUCKET).transformWithStateInPandas(_PerVehicle(_FIELDS, _windows(n)), OUTPUT_SCHEMA, "append", "none")


INCIDENT_SCHEMA = (
    "vid INT, first_seq BIGINT, pos INT, xway INT, seg INT, dir INT, start_time INT, end_time INT, reports BIGINT"
)
_RUN_FIELDS = ["vid", "first_seq", "pos", "xway", "seg", "dir", "start_time", "end_time", "reports"]


def _incidents(n: int):
    def step(new: pd.DataFrame, saved: dict) -> tuple[pd.DataFrame | None, dict]:
        # Each new report is a run piece of length one; saved open runs are pieces
        # too and come first, so that a vehicle's new reports continue them.
        pieces = {
            "vid": new["vid"].to_numpy("int64"),
            "first_seq": new["seq"].to_numpy("int64"),
            "pos": new["pos"].to_numpy("int64"),
            "xway": new["xway"].to_numpy("int64"),
            "seg": new["seg"].to_numpy("int64"),
            "dir": new["dir"].to_numpy("int64"),
            "start_time": new["time"].to_numpy("int64"),
            "end_time": new["time"].to_numpy("int64"),
            "reports": np.ones(len(new), dtype="int64"),
        }
        saved_first = np.repeat([-1, 0], [len(saved["vid"]), len(new)])
        pieces = {f: np.concatenate([saved[f], pieces[f]]) for f in _RUN_FIELDS}
        order = np.lexsort((pieces["first_seq"], saved_first, pieces["vid"]))
        pieces = {f: a[order] for f, a in pieces.items()}
        vid, pos = pieces["vid"], pieces["pos"]
        starts = np.ones(len(vid), dtype=bool)
        starts[1:] = (vid[1:] != vid[:-1]) | (pos[1:] != pos[:-1])
        at = np.flatnonzero(starts)
        runs = {f: pieces[f][at] for f in ["vid", "first_seq", "pos", "xway", "seg", "dir"]}
        runs["start_time"] = np.minimum.reduceat(pieces["start_time"], at)
        runs["end_time"] = np.maximum.reduceat(pieces["end_time"], at)
        runs["reports"] = np.add.reduceat(pieces["reports"], at)
        # The last run of each vehicle may still grow; all others are closed.
        rv = runs["vid"]
        is_open = np.ones(len(rv), dtype=bool)
        is_open[:-1] = rv[:-1] != rv[1:]
        done = ~is_open & (runs["reports"] >= n)
        types = {f: "int64" if f in ("first_seq", "reports") else "int32" for f in _RUN_FIELDS}
        out = pd.DataFrame({f: runs[f][done].astype(t) for f, t in types.items()}) if done.any() else None
        return out, {f: runs[f][is_open] for f in _RUN_FIELDS}

    return step


def stop_incident_stream(reports: DataFrame, n: int = STOP_REPORTS, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Stop incidents from a stream of position reports in arrival (seq) order: one
    row per maximal run of at least ``n`` equal positions of a vehicle, emitted when
    the vehicle reports another position (the run is then closed).  vid, first_seq,
    pos, xway, seg and dir of the first report, start and end time, run length.
    Append mode; the state holds each vehicle's open run."""
    keep_state_on_disk(reports.sparkSession)
    df = usable(reports).select("seq", *_FIELDS, bucket_of("vid", buckets=buckets))
    return df.groupBy(BUCKET).transformWithStateInPandas(_PerVehicle(_RUN_FIELDS, _incidents(n)), INCIDENT_SCHEMA, "append", "none")


# Reference SQL (DuckDB, tables as views under their names) for the final result
# of the incident stream over a whole table: incidents in arrival order whose run
# was closed by a later report of the vehicle.

STREAM_STOP_INCIDENTS_SQL = """
WITH r AS (
  SELECT *, LAG(pos) OVER (PARTITION BY vid ORDER BY seq) AS prev_pos
  FROM position_reports WHERE spd IS NOT NULL AND pos IS NOT NULL
), g AS (
  SELECT *, SUM(CASE WHEN prev_pos IS NULL OR prev_pos <> pos THEN 1 ELSE 0 END)
              OVER (PARTITION BY vid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
  FROM r
), x AS (
  SELECT *, MAX(run) OVER (PARTITION BY vid) AS last_run FROM g
)
SELECT vid, first(seq ORDER BY seq) AS first_seq, first(pos ORDER BY seq) AS pos,
       first(xway ORDER BY seq) AS xway, first(seg ORDER BY seq) AS seg, first(dir ORDER BY seq) AS dir,
       min(time) AS start_time, max(time) AS end_time, count(*) AS reports
FROM x WHERE run < last_run
GROUP BY vid, run HAVING count(*) >= 4
"""
