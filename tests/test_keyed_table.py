"""The keyed table: newest row per key, small changes, and batches that run again."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadlens.sources.keyed_table import KeyedTable

SCHEMA = "word STRING, count BIGINT"


def rows_of(table, spark, **options):
    return sorted(tuple(r) for r in table.read(spark, **options).collect())


def test_newest_rows_and_batches_run_again(spark, scratch):
    table = KeyedTable(f"{scratch}/table", SCHEMA, ("word",), F.col("count"))
    assert rows_of(table, spark) == []
    table.put(spark.createDataFrame([("a", 1), ("b", 5)], SCHEMA), 0)
    later = spark.createDataFrame([("a", 3), ("b", 4), ("c", 1)], SCHEMA)
    for _ in range(2):  # the second time as after a failure
        table.put(later, 1)
        assert rows_of(table, spark) == [("a", 3), ("b", 5), ("c", 1)]
        assert rows_of(table, spark, before=1) == [("a", 1), ("b", 5)]


def test_snapshots_change_no_result(spark, scratch):
    table = KeyedTable(f"{scratch}/table", SCHEMA, ("word",), snapshot_every=3)
    expected = {}
    for batch in range(8):
        change = {f"w{batch % 5}": batch, "same": -batch}
        for _ in range(2):
            table.put(spark.createDataFrame(list(change.items()), SCHEMA), batch)
            assert dict(rows_of(table, spark, before=batch)) == expected
        expected |= change
        assert dict(rows_of(table, spark)) == expected


def test_a_batch_writes_in_proportion_to_its_own_rows(spark, scratch):
    table = KeyedTable(f"{scratch}/table", SCHEMA, ("word",))
    size = lambda: sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet"))
    table.put(spark.range(50_000).selectExpr("cast(id as string) word", "id count").coalesce(1), 0)
    before = size()
    table.put(spark.createDataFrame([("1", 7)], SCHEMA).coalesce(1), 1)
    assert size() - before < before / 20
    assert table.read(spark).where("word = '1'").first()["count"] == 7


def test_an_unreadable_table_is_no_empty_one(spark, scratch):
    table = KeyedTable(f"{scratch}/table", SCHEMA, ("word",))
    table.put(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    for part in Path(scratch).rglob("*.parquet"):
        part.write_bytes(b"deliberately not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        table.read(spark).collect()
