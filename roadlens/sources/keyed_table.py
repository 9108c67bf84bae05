"""A table of the newest row per key, kept up by micro-batches.

Every micro-batch writes its own rows as one small change, so it never rewrites what
other batches wrote.  Reading takes the newest row of each key from the changes.  Every
so many batches, the changes so far are also merged into one snapshot, from which later
reads start.  A micro-batch that runs again after a failure replaces its own change only,
and reads the table as it was before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
#: Changes between two snapshots.
SNAPSHOT_EVERY = 16


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's rows to the table at ``path``; running the batch again replaces them."""
    rows.write.mode("overwrite").parquet(f"{path}/{batch_id:09d}")


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that ``append_batch`` added; none before the first batch.

    Any failure but a missing folder is raised, so a table that can't be read is never taken for a new one.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path`` with columns ``schema``, one row per ``keys``.

    Of several rows of a key, the one of the latest batch counts, or the one with the greatest ``newest``.
    All micro-batches must be put, in order, with their ids from 0.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    newest: Column | None = None
    snapshot_every: int = SNAPSHOT_EVERY

    def put(self, rows: DataFrame, batch_id: int) -> None:
        append_batch(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{self.path}/changes", batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            append_batch(self._merged(rows.sparkSession, batch_id + 1), f"{self.path}/snapshots", batch_id)

    def change(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch put."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/changes/{batch_id:09d}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table after all batches, or after those ``before`` a batch id."""
        if before is None:
            last = appended(spark, f"{self.path}/changes", self._stored).agg(F.max(BATCH)).first()[0]
            before = 0 if last is None else last + 1
        return self._merged(spark, before).drop(BATCH)

    @property
    def _stored(self) -> str:
        return f"{self.schema}, {BATCH} BIGINT"

    def _merged(self, spark: SparkSession, before: int) -> DataFrame:
        # The snapshot that batch ``before - 1`` is writing doesn't exist yet, so start from one before it.
        start = max(0, before - 1) // self.snapshot_every * self.snapshot_every
        paths = [f"{self.path}/changes/{i:09d}" for i in range(start, before)]
        if start:
            paths.append(f"{self.path}/snapshots/{start - 1:09d}")
        if not paths:
            return spark.createDataFrame([], self._stored)
        rows = spark.read.schema(self._stored).parquet(*paths)
        order = F.col(BATCH) if self.newest is None else self.newest
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), order).alias("row"))
        return newest.select(*[F.col("row")[c].alias(c) for c in rows.columns])
