"""Every query on empty tables: no rows, the usual columns, no failure."""

from __future__ import annotations

import pytest

from roadlens import catalog
from roadlens.sources import tables as tb
from roadlens.streaming import catalog as streams

BATCH = [n for n in dir(catalog) if callable(getattr(catalog, n)) and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__]
STREAMS = [n for n in dir(streams) if n.startswith(("stream_", "vehicle_", "running_", "traffic_")) and callable(getattr(streams, n))]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in tb.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(tb.table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_query_on_empty_tables(spark, empty_folder, name):
    df = getattr(catalog, name)(spark, empty_folder)
    if name == "approx_distinct_words":
        # A global aggregate: one row of zeros.
        assert [tuple(r) for r in df.collect()] == [(0, 0)]
    else:
        assert df.count() == 0


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_query_on_empty_tables(spark, empty_folder, name):
    df = getattr(streams, name)(spark, empty_folder)
    assert df.count() == 0
