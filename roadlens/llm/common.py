"""Readers and small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import fresh_dir, shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Like ``keep``, as a compressed table, for larger results that are read several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``rows`` rows; else leave the join to shuffle.

    ``df`` should be a stored table of narrow rows, since it is counted.
    """
    return F.broadcast(df) if df.count() <= rows else df


def text_of(docs: DataFrame) -> Column:
    """The whole text; null counts as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def counted_anew(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there, set to the length of the text (null: 0)."""
    length = F.coalesce(F.length(docs["text"]), F.lit(0)).cast("long").alias("n_chars")
    return docs.select(*[length if c == "n_chars" else docs[c] for c in docs.columns])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, chars: int) -> list:
    """About ``per_label`` documents of each label (0 and 1), as rows of label and text, for training in the session.

    ``labels`` has doc_id and label.  The labels are chosen first, by a hash, so that their
    number is bounded and no text is shuffled.  A text longer than ``chars`` gives one
    piece of that length, from a place that its hash picks.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, per_label / counts.get(1, 1))).otherwise(min(1.0, per_label / counts.get(0, 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    return rows.select("label", F.substring(F.col("text"), start, F.lit(chars)).alias("text")).orderBy("label", "text").collect()
