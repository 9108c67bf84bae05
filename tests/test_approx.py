"""Approximate results within their stated error of the exact ones."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from conftest import duck

from roadlens import catalog
from roadlens.operators import words


@pytest.fixture(scope="module")
def folder(data_dir):
    path = f"{data_dir}/sf0.01"
    return path, duck(path)


def test_speed_quantiles_rank_error(spark, folder):
    path, con = folder
    got = {r.xway: r for r in catalog.approx_speed_quantiles(spark, path).collect()}
    speeds = {}
    for xway, spd in con.execute("SELECT xway, spd FROM position_reports WHERE spd IS NOT NULL").fetchall():
        speeds.setdefault(xway, []).append(spd)
    assert set(got) == set(speeds)
    for xway, values in speeds.items():
        values.sort()
        n = len(values)
        row = got[xway]
        assert row.reports == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lo, hi = bisect_left(values, v) + 1, bisect_right(values, v)
            target = math.ceil(q * n)
            assert lo <= hi, "not a reported value"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_vehicles_per_segment(spark, folder):
    path, con = folder
    exact = {
        (x, d, s): (n, v)
        for x, d, s, n, v in con.execute(
            "SELECT xway, dir, seg, count(*), count(DISTINCT vid) FROM position_reports GROUP BY 1, 2, 3"
        ).fetchall()
    }
    got = {(r.xway, r.dir, r.seg): (r.reports, r.vehicles) for r in catalog.approx_distinct_vehicles_per_segment(spark, path).collect()}
    assert set(got) == set(exact)
    for k, (n, v) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - v) <= max(0.05 * v, 2)


def test_distinct_words(spark, folder):
    path, _ = folder
    lines = spark.read.parquet(f"{path}/text_lines.parquet")
    exact = words.word_count(lines)
    n_words, n_tokens = exact.count(), exact.agg({"count": "sum"}).first()[0]
    r = catalog.approx_distinct_words(spark, path).first()
    assert r.tokens == n_tokens
    assert abs(r.words - n_words) <= 0.05 * n_words


def test_top_words_thresholds(spark, folder):
    path, _ = folder
    exact = {r.word: r["count"] for r in catalog.word_count(spark, path).collect()}
    n = sum(exact.values())
    got = {r.word: r["count"] for r in catalog.approx_top_words(spark, path).collect()}
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.004 * n
        assert abs(est - exact[w]) <= 0.0005 * n


def test_heavy_hitters_skewed_partitions(spark):
    # Made-up tokens: one word fills a whole partition, others are spread out.
    tokens = ["hot"] * 5000 + [f"w{i % 50}" for i in range(5000)]
    df = spark.createDataFrame([(t,) for t in tokens], "word STRING").coalesce(3)
    from roadlens.operators import sketches

    got = {r.word: r["count"] for r in sketches.heavy_hitters(df, support=0.05, slack=0.02, counters=100).collect()}
    assert set(got) == {"hot"}
    assert 5000 - len(tokens) / 101 <= got["hot"] <= 5000
    assert Counter(tokens)["hot"] == 5000
