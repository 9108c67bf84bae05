"""The three traffic results on hand-made reports, with and without splitting keys."""

from __future__ import annotations

import pytest
from compare import diff
from fixtures import (
    EXPECTED_AVGSPEEDFINES,
    EXPECTED_SPEEDFINES,
    REPORT_SCHEMA,
    golden_rows,
)

from roadlens.operators import sections, speed

# target_rows=2 makes every vehicle "hot", so its reports are cut into buckets of
# about two rows and every window and pass crosses bucket edges.
LAYOUTS = [{}, {"target_rows": 2}, {"target_rows": 3, "broadcast_keys": 0}]


@pytest.fixture(scope="module")
def reports(spark):
    return spark.createDataFrame(golden_rows(), REPORT_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_speed_violations(reports):
    assert diff(rows(speed.speed_violations(reports)), EXPECTED_SPEEDFINES) == ""


@pytest.mark.parametrize("options", LAYOUTS)
def test_section_average_speed(reports, options):
    assert diff(rows(sections.section_average_speed(reports, **options)), EXPECTED_AVGSPEEDFINES) == ""


@pytest.mark.parametrize("options", LAYOUTS)
def test_zone_sessions_boundaries(reports, options):
    got = {(r.vid, r.time1, r.time2, r.reports, r.segments) for r in sections.zone_sessions(reports, **options).collect()}
    # 31 s gaps merge (vid 6), a 32 s gap splits (vid 7), reports outside the zone
    # do not count (vid 5), a missing segment leaves a pass incomplete (vid 8).
    assert (6, 0, 124, 5, 5) in got
    assert (7, 0, 30, 2, 2) in got and (7, 62, 122, 3, 3) in got
    assert (5, 30, 150, 5, 5) in got
    assert (8, 0, 120, 5, 4) in got


def test_speed_limit_is_strict(spark):
    df = spark.createDataFrame([(0, 0, 1, 90, 0, 0, 0, 1, 5), (1, 0, 1, 91, 0, 0, 0, 1, 5)], REPORT_SCHEMA)
    assert [r.spd for r in speed.speed_violations(df).collect()] == [91]


def test_null_speed_or_position_ignored(spark):
    df = spark.createDataFrame(
        [(0, 0, 1, None, 0, 0, 0, 1, 5), (1, 30, 1, 95, 0, 0, 0, 1, None), (2, 60, 1, 95, 0, None, 0, 1, 5)],
        REPORT_SCHEMA,
    )
    assert rows(speed.speed_violations(df)) == [(60, 1, 0, 1, 0, 95)]
