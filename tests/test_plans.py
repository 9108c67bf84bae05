"""Physical plans: filters and columns reach the scan, and batch results stay in the JVM."""

from __future__ import annotations

import pytest

from roadlens import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_speed_filter_pushed_to_scan(spark, folder):
    p = plan(catalog.speed_violations(spark, folder))
    assert "PushedFilters: [IsNotNull(spd), IsNotNull(pos), GreaterThan(spd,90)]" in p
    assert "ReadSchema: struct<time:int,vid:int,spd:int,xway:int,dir:int,seg:int,pos:int>" in p


def test_zone_filter_pushed_to_scan(spark, folder):
    p = plan(catalog.section_average_speed(spark, folder))
    assert "GreaterThanOrEqual(seg,52)" in p and "LessThanOrEqual(seg,56)" in p
    assert "lane" not in p.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    [
        "speed_violations",
        "stopped_vehicles",
        "section_average_speed",
        "vehicle_trips",
        "late_reports",
        "word_count",
        "running_word_count_in_order",
        "parse_reports",
    ],
)
def test_no_python_in_batch_plans(spark, folder, name):
    p = plan(getattr(catalog, name)(spark, folder))
    for op in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert op not in p


@pytest.mark.parametrize(
    "name,shuffles",
    [
        ("speed_violations", 0),
        ("stopped_vehicles", 1),
        ("section_average_speed", 1),
        ("vehicle_trips", 1),
        ("segment_visits", 1),
        ("segment_travel_times", 2),
        ("word_count", 1),
    ],
)
def test_shuffle_counts(spark, folder, name, shuffles):
    p = plan(getattr(catalog, name)(spark, folder))
    assert p.count("Exchange hashpartitioning") == shuffles
    assert "SortAggregate" not in p


def test_copies_are_dropped_without_a_hash_table_of_every_seq(spark, folder):
    p = plan(catalog.dedup_reports(spark, folder))
    assert "Aggregate" not in p and p.count("Exchange hashpartitioning") == 1
