"""Build training tokens from a table of documents.

Each stage takes (spark, docs, folder) and returns a DataFrame.  It works on what the
stage before it kept; results are stored as Parquet between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm import bpe, lines, mixing, near, queries, toxicity
from roadlens.llm.common import table
from roadlens.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    labels = queries.labelled(spark, folder, "toxic", queries.toxicity_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across documents."""
    return lines.drop_recurring_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw from all sources by their weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every mixed document, with the SHA-256 of the text decoded from them."""
    return bpe.encode_documents(docs, queries.ranks(), round_trip=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the last stage's result is returned as stored."""
    docs, out = table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
