"""The word count job: count every word of a text column and write the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.words import word_count
from roadlens.sources.sinks import write_table


def word_count_job(lines: DataFrame, out_path: str, text: str = "line") -> None:
    """Write word, count of every token of ``text`` as a Parquet table at
    ``out_path``, replacing an earlier result."""
    write_table(word_count(lines, text), out_path)


def read_word_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path)
