"""Words that surge in the message feed, ranked minute by minute.

The stream keeps the count of every word in every minute.  When counts change, also
those of past minutes, only the minutes whose ranking they enter are ranked again: their
own and the ones that look back on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.words import WORD_COUNT_PER_MINUTE_SQL
from roadlens.sources.keyed_table import KeyedTable
from roadlens.streaming.words import minute_totals

MINUTES_BEFORE = 10
RANKS = 10


def later(minute: Column, minutes: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(minute) + 60 * minutes)


def trending_words(counts: DataFrame, before: int = MINUTES_BEFORE, k: int = RANKS) -> DataFrame:
    """The ``k`` words of each minute with the greatest surge, from ``counts`` (minute, word, count).

    previous is the word's count in the ``before`` minutes up to this one, and the score is
    10 * count / (previous + 10).  Returns minute, rank, word, count, previous and score.
    """
    # Each count enters its own minute and, as a previous one, those that follow.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(before))).alias("ahead")
    entered = counts.select("minute", "word", "count", ahead).select(later(F.col("minute"), F.col("ahead")).alias("minute"), "word", "count", "ahead")
    both = entered.groupBy("minute", "word").agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("count"))).alias("count"),
        F.coalesce(F.sum(F.when(F.col("ahead") > 0, F.col("count"))), F.lit(0)).alias("previous"),
    )
    scored = both.where("count is not null").withColumn("score", 10 * F.col("count") / (F.col("previous") + 10))
    best = Window.partitionBy("minute").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("minute", "rank", "word", "count", "previous", "score")


def minute_rankings(path: str) -> KeyedTable:
    """The table of each minute's ranking, a list of words."""
    words = "ARRAY<STRUCT<rank: INT, word: STRING, count: BIGINT, previous: BIGINT, score: DOUBLE>>"
    return KeyedTable(path, f"minute TIMESTAMP, words {words}", ("minute",))


def current_trends(rankings: DataFrame) -> DataFrame:
    return rankings.select("minute", F.explode("words").alias("w")).select("minute", "w.*")


def trend_sink(path: str, before: int = MINUTES_BEFORE, k: int = RANKS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for changed counts (``word_count_per_minute_stream``).

    It keeps the counts in ``path``/counts and the rankings in ``path``/rankings (``minute_rankings``).
    """
    counts, rankings = minute_totals(f"{path}/counts"), minute_rankings(f"{path}/rankings")

    def write(changes: DataFrame, batch_id: int) -> None:
        counts.put(changes, batch_id)
        spark = changes.sparkSession
        known = counts.read(spark, before=batch_id + 1)
        around = lambda start, end: F.explode(F.sequence(F.lit(start), F.lit(end)))
        changed = counts.change(spark, batch_id).select("minute").distinct()
        asked = changed.select("minute", around(0, before).alias("m")).select(later(F.col("minute"), F.col("m")).alias("minute")).distinct()
        needed = asked.select("minute", around(-before, 0).alias("m")).select(later(F.col("minute"), F.col("m")).alias("minute")).distinct()
        ranked = trending_words(known.join(needed, "minute", "left_semi"), before, k).join(asked, "minute", "left_semi")
        row = F.struct("rank", "word", "count", "previous", "score")
        rankings.put(ranked.groupBy("minute").agg(F.array_sort(F.collect_list(row)).alias("words")), batch_id)

    return write


# Reference SQL (DuckDB, tables as views under their names) for the final rankings.

TRENDING_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_MINUTE_SQL}),
p AS (
  SELECT minute, word, count,
         CAST(coalesce(sum(count) OVER (PARTITION BY word ORDER BY minute
           RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND INTERVAL 1 MINUTES PRECEDING), 0) AS BIGINT) AS previous
  FROM c
), s AS (SELECT *, 10.0::DOUBLE * count / (previous + 10) AS score FROM p)
SELECT minute, CAST(row_number() OVER (PARTITION BY minute ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, previous, score
FROM s QUALIFY rank <= 10
"""
