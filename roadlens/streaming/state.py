"""Keyed state grouped into hash buckets.

Spark calls a Python state function once per grouping key and micro-batch, which
costs about a millisecond per call.  Streams with many small keys (words,
vehicles) therefore group rows by ``pmod(hash(key), buckets)``, so that a call serves
many keys.  Within a bucket, each key has a state entry of its own, and a micro-batch reads and
writes those of its own keys only.  The bucket count is part of the checkpointed state and
must not change between runs of a query.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STATE_BUCKETS = 256
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BUCKET = "_state_bucket"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store, which state with an entry per key needs, for queries started from now on."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def bucket_of(*keys: str, buckets: int = STATE_BUCKETS) -> Column:
    return F.pmod(F.hash(*keys), F.lit(buckets)).alias(BUCKET)
