"""Adjusted segment speeds against a dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadlens.operators import adjusted
from roadlens.operators.adjusted import segment_speeds_adjusted
from roadlens.sources.tables import POSITION_REPORTS, position_reports


def dense_solution(rows) -> dict:
    """(xway, dir, seg) to (reports, mean speed, value) of rows (seq, vid, spd, xway, dir, seg)."""
    rows = sorted({r[0]: r for r in rows}.values())
    vids = {v: i for i, v in enumerate(sorted({r[1] for r in rows}))}
    places = {p: len(vids) + i for i, p in enumerate(sorted({r[3:] for r in rows}))}
    a, y = np.zeros((len(rows), len(vids) + len(places))), np.array([float(r[2]) for r in rows])
    for i, r in enumerate(rows):
        a[i, vids[r[1]]] = a[i, places[r[3:]]] = 1
    x = np.linalg.lstsq(a.T @ a, a.T @ y, rcond=1e-11)[0]
    group = {p: p for p in places}
    for v in vids:
        linked = {group[r[3:]] for r in rows if r[1] == v}
        group = {p: min(linked) if g in linked else g for p, g in group.items()}
    out = {}
    for g in set(group.values()):
        mine = [i for i, r in enumerate(rows) if group[r[3:]] == g]
        shift = np.mean([y[i] - x[places[rows[i][3:]]] for i in mine])
        for p in (p for p in places if group[p] == g):
            own = [y[i] for i in mine if rows[i][3:] == p]
            out[p] = (len(own), np.mean(own), x[places[p]] + shift)
    return out


def check(reports, rows):
    found = {(r["xway"], r["dir"], r["seg"]): (r["reports"], r["avg_spd"], r["adjusted_spd"]) for r in segment_speeds_adjusted(reports).collect()}
    expected = dense_solution(rows)
    assert found.keys() == expected.keys()
    for p, values in expected.items():
        assert found[p] == pytest.approx(values, abs=1e-4), p


def test_groups_chains_and_copies(spark):
    rng = random.Random(8)
    # A chain of segments linked by one vehicle each, a well-mixed highway, and a segment on its own.
    rows = [(v, 0, s) for v in range(12) for s in (v, v + 1)] + [(100 + rng.randrange(15), 1, rng.randrange(8)) for _ in range(90)] + [(500, 2, 3)] * 2
    reports = [(i, 10 * i, v, rng.randrange(100), x, 0, 0, s, 0) for i, (v, x, s) in enumerate(rows)]
    reports += reports[::5]
    df = spark.createDataFrame([*reports, (9999, 0, 1, None, 0, 0, 0, 77, 0)], POSITION_REPORTS)
    check(df, [(r[0], r[2], r[3], r[4], r[6], r[7]) for r in reports])


def test_table(spark, data_dir):
    reports = position_reports(spark, f"{data_dir}/sf0.001")
    rows = reports.where("spd is not null and pos is not null").select("seq", "vid", "spd", "xway", "dir", "seg").collect()
    check(reports, [tuple(r) for r in rows])


def test_no_reports(spark):
    assert segment_speeds_adjusted(spark.createDataFrame([], POSITION_REPORTS)).collect() == []


def test_steps_leave_the_counts_where_they_are(spark, data_dir, monkeypatch):
    plans, solve = {}, adjusted._solve

    def noting(cells, stored, precision):
        def noted(df, name):
            plans[name] = df._jdf.queryExecution().executedPlan().toString()
            return stored(df, name)

        return solve(cells, noted, precision)

    monkeypatch.setattr(adjusted, "_solve", noting)
    segment_speeds_adjusted(position_reports(spark, f"{data_dir}/sf0.001"), precision=1e-2)
    # What follows the relation's name is how it was made, once.
    assert "hashpartitioning(vid" not in plans["step-0"].split("InMemoryRelation")[0]
