"""Deliveries of report files across blocks of lines, and what is landed of them."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from roadlens.operators.deliveries import deliveries, with_deliveries
from roadlens.plans.deliveries import land_report_files, read_deliveries

LINES = "line_id long, file string, line string"


def made_up_lines(seed: int) -> list[tuple[int, str, str]]:
    """Short files sent in any order, some of them again, with gaps between the line numbers."""
    rng = random.Random(seed)
    contents = [["1,2,3,4,0,0,5,6", "bad"], ["1,2,3,4,0,0,5,6"], ["bad", "1,2,3,4,0,0,5,6"], ["7,2,3,4,0,0,5,6"] * 9]
    rows, line_id = [], 0
    for _ in range(40):
        file = rng.choice("ab")
        for line in rng.choice(contents):
            line_id += rng.randrange(1, 4)
            rows.append((line_id, file, line))
    return rows


def expected_deliveries(rows):
    seen, out = {}, []
    for file, run in groupby(sorted(rows), key=lambda r: r[1]):
        run = list(run)
        first, content = run[0][0], (file, tuple(r[2] for r in run))
        earliest = seen.setdefault(content, first)
        out.append((first, file, len(run), sum(r[2] != "bad" for r in run), None if earliest == first else earliest))
    return out


@pytest.mark.parametrize("block_lines", [1, 4, 13, 1_000_000])
def test_deliveries_in_blocks_of_any_size(spark, block_lines):
    rows = made_up_lines(block_lines)
    found = deliveries(with_deliveries(spark.createDataFrame(rows, LINES), block_lines)).collect()
    assert sorted(tuple(r) for r in found) == expected_deliveries(rows)


def test_no_lines(spark):
    assert deliveries(with_deliveries(spark.createDataFrame([], LINES))).collect() == []
