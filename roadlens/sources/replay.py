"""Replay a table as an ordered stream of landed files.

A streaming job reads a landing folder with ``spark.readStream``.  To run it over
a table that already exists (a backfill, or a test of the stream against the
batch result), the table is landed in ``slices`` consecutive ranges of an order
column, one Parquet write per slice, and the stream is run after each slice with
``trigger(availableNow=True)``.  Every run resumes from the query's checkpoint, so
a replay also stops and restarts the query once per slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class Replay:
    """Lands ``df`` under ``landing`` in ``slices`` ranges of ``order``."""

    def __init__(self, df: DataFrame, order: str, landing: str, slices: int = 3):
        self.df = df
        self.order = order
        self.landing = landing
        self.slices = slices
        bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
        self.lo = bounds["lo"]
        self.hi = bounds["hi"]

    def cut(self, i: int) -> tuple[int, int] | None:
        """[start, end) of slice ``i`` in the order column; None for an empty table."""
        if self.lo is None:
            return None
        width = (self.hi - self.lo) // self.slices + 1
        return self.lo + i * width, self.lo + (i + 1) * width

    def land(self, i: int) -> None:
        """Append slice ``i`` to the landing folder as new files."""
        cut = self.cut(i)
        part = self.df if cut is None else self.df.where(F.col(self.order).between(cut[0], cut[1] - 1))
        if cut is None and i > 0:
            return
        part.write.mode("append").parquet(self.landing)

    def stream(self) -> DataFrame:
        """The landing folder as a streaming DataFrame with the table's schema."""
        return self.df.sparkSession.readStream.schema(self.df.schema).parquet(self.landing)

    def run(self, start: Callable[[DataFrame], StreamingQuery | list[StreamingQuery]]) -> None:
        """Land each slice and run ``start(stream)`` until it has read everything
        landed so far.  ``start`` must use ``trigger(availableNow=True)`` and fixed
        checkpoint locations, so that each run resumes the previous one."""
        for i in range(self.slices):
            self.land(i)
            started = start(self.stream())
            for query in started if isinstance(started, list) else [started]:
                query.awaitTermination()
