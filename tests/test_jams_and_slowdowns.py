"""Jams of awkward shapes, and interval sums, against brute force."""

from __future__ import annotations

import random

from compare import diff
from pyspark.sql import functions as F

from roadlens.operators.graph import connected_components
from roadlens.operators.jams import traffic_jams
from roadlens.operators.slowdowns import interval_sums

REPORTS = "seq BIGINT, time INT, vid INT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT"


def test_components_of_long_chains_and_random_edges(spark):
    rng = random.Random(3)
    chain = list(range(300))
    rng.shuffle(chain)
    edges = [(0, a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [(1, rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, a, b in edges:
        if a != b:
            low, high = sorted((root((s, a)), root((s, b))))
            parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "s int, a long, b long"), ["s"]).collect()
    assert sorted(tuple(r) for r in found) == sorted((s, x, root((s, x))[1]) for s, x in list(parent))


def test_a_winding_jam_is_one_row(spark):
    # A slow spiral over 40 minutes and 40 segments, one cell wide with gaps of one cell between its arms,
    # and the same shape on another highway with one cell missing.
    cells, x, y, dx, dy = [], 0, 0, 1, 0
    for length in [39, 39, 39, 37, 37, 35, 35, 33, 33]:
        for _ in range(length):
            cells.append((x, y))
            x, y = x + dx, y + dy
        dx, dy = -dy, dx
    cells.append((x, y))
    rows = [(i, 60 * m, i, 10, xway, 0, 0, s, 0) for xway in (0, 1) for i, (s, m) in enumerate(cells) if not (xway and i == 100)]
    jams = traffic_jams(spark.createDataFrame(rows, REPORTS)).select("xway", "cells", "reports", "vehicles", "avg_spd").collect()
    n = len(cells)
    assert sorted(tuple(r) for r in jams) == [(0, n, n, n, 10.0), (1, 100, 100, 100, 10.0), (1, n - 101, n - 101, n - 101, 10.0)]


def test_interval_sums_match_brute_force(spark):
    rng = random.Random(4)
    points = [(rng.randrange(3), rng.randrange(50), 1, rng.randrange(-5, 99)) for _ in range(300)]
    spans = [(rng.randrange(4), i, *sorted((rng.randrange(-2, 52), rng.randrange(-2, 52)))) for i in range(80)]
    found = interval_sums(
        spark.createDataFrame(points, "k int, time int, n long, total long"),
        spark.createDataFrame(spans, "k int, id int, start_time int, end_time int"),
        ["k"],
        ["id"],
    )
    expected = []
    for k, i, start, end in spans:
        everything = [v for p, _, _, v in points if p == k]
        inside = [v for p, t, _, v in points if p == k and start <= t <= end]
        expected.append((i, len(inside), sum(inside), len(everything), sum(everything)))
    assert diff([tuple(r) for r in found.select("id", F.col("n"), "total", "all_n", "all_total").collect()], expected) == ""
