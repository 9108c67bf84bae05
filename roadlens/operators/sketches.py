"""Heavy hitters with mergeable Misra-Gries summaries.

Each task counts the words of its partition and keeps a summary of at most
``counters`` words: every count is lowered by the (counters+1)-th largest count
and words left at zero are dropped.  Summaries of all tasks are summed per word
with one small shuffle.  A word's summed estimate is never above its true count
and at most N / (counters + 1) below it, N being the number of tokens, so with the
default 4,000 counters the error is under 0.025% of N.  Only summaries, never all
distinct words, cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import shared_dir

# The summary functions run in Python workers; ship them by value so that the
# workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTERS = 4_000
SUPPORT = 0.005
SLACK = 0.001

_SUMMARY_SCHEMA = "word STRING, count BIGINT"


def _summarize(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            vc = batch["word"].value_counts()
            total += int(len(batch))
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _reduce(counts, counters)
        if counts is not None and len(counts):
            counts = _reduce(counts, counters)
            yield pd.DataFrame({"word": counts.index.astype(object), "count": counts.values.astype("int64")})
        # The partition's token count travels as a row without a word.
        yield pd.DataFrame({"word": pd.Series([None], dtype=object), "count": [total]})

    return summarize


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Keep at most ``counters`` words, lowering all counts by the next largest one."""
    if len(counts) <= counters:
        return counts
    top = counts.nlargest(counters + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def heavy_hitters(
    words: DataFrame,
    support: float = SUPPORT,
    slack: float = SLACK,
    counters: int = COUNTERS,
) -> DataFrame:
    """Words whose count is at least ``support`` of all tokens, possibly words down
    to ``support - slack``, and no others: word, estimated count.

    ``words`` has one row per token in a column ``word``.  The summed summaries
    are checkpointed (a small table) so that the total and the filter read them
    without recounting.
    """
    if counters + 1 < 2 / slack:
        raise ValueError("counters must be at least 2 / slack for the error bound")
    shared_dir(words.sparkSession)
    summaries = words.select("word").mapInPandas(_summarize(counters), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count")).checkpoint(eager=True)
    total = merged.where(F.col("word").isNull()).select("count").first()
    n = int(total["count"]) if total and total["count"] is not None else 0
    floor = (support - slack / 2) * n
    return merged.where(F.col("word").isNotNull() & (F.col("count") >= F.lit(floor))).select(
        "word", F.col("count").cast("bigint").alias("count")
    )
