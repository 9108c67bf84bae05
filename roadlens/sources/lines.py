"""Text files as lines: the input of the traffic job and of word counts.

``read_lines`` scans text files in parallel (files are split across tasks) and
numbers the lines so that, within a file, a larger ``line_id`` is a later line:
Spark keeps the splits of a file in order across its partitions, and
``monotonically_increasing_id`` rises within a partition and from one partition
to the next.  ``read_lines_stream`` reads files as they land in a folder, and
``with_arrival_id`` gives their lines ids that follow the order of arrival.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines are numbered in Python workers; ship the function by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path``: line_id, file, line (without the newline)."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
    )


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in the folder ``path``, as a stream: file, line,
    the file's modification time ``landed_at``, and ``split_start``, the byte at
    which the line's split of the file begins."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _number_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``position``: the split's start plus the line's number within the split.

    A line takes at least one byte, so a split's numbers end before the next
    split's begin.  The line at which a split starts belongs to the split before it,
    hence numbers start from 1 in all splits but a file's first.
    """
    last, seen = None, 0
    for batch in batches:
        if batch.empty:
            continue
        file, start = batch["file"], batch["split_start"]
        run = ((file != file.shift()) | (start != start.shift())).cumsum()
        number = batch.groupby(run).cumcount()
        if (file.iloc[0], start.iloc[0]) == last:
            number = number.where(run != 1, number + seen)
        last, seen = (file.iloc[-1], start.iloc[-1]), number.iloc[-1] + 1
        yield batch.assign(position=start + number + (start > 0))


def with_arrival_id(lines: DataFrame) -> DataFrame:
    """line_id, file and line of ``read_lines_stream``.  ``line_id`` is a text, unique
    to its line, that sorts by landing time, then file, then place in the file."""
    schema = "file STRING, line STRING, landed_at TIMESTAMP, split_start BIGINT, position BIGINT"
    numbered = lines.select("file", "line", "landed_at", "split_start").mapInPandas(_number_lines, schema)
    digits = lambda number, width: F.lpad(number.cast("string"), width, "0")
    line_id = F.concat_ws(" ", digits(F.unix_millis("landed_at"), 14), "file", digits(F.col("position"), 19))
    return numbered.select(line_id.alias("line_id"), "file", "line")
