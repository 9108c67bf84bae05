"""Word counts on a stream of messages.

- ``word_count_stream``: current totals, an update-mode aggregation; its sink
  merges the changed totals into a table keyed by word.
- ``word_count_per_minute_stream``: totals per minute of sending time, also in
  update mode.  Late messages still count toward their own minute; with
  ``max_lateness`` set, the state of minutes older than that is dropped.
- ``running_word_count_stream``: every occurrence with the word's total so far,
  from keyed state holding each word's total (see ``roadlens.streaming.state``).
- ``new_word_stream``: the first occurrence of each word, from keyed state
  holding the words seen.

Occurrences are numbered in (seq, token position) order; the message stream must
arrive in seq order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from roadlens.functions.text import tokens
from roadlens.operators.words import tokenize, word_count
from roadlens.sources.keyed_table import KeyedTable
from roadlens.streaming.state import BUCKET, STATE_BUCKETS, bucket_of, keep_state_on_disk

# The state functions run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNNING_SCHEMA = "seq BIGINT, token_no INT, word STRING, count BIGINT"
NEW_WORD_SCHEMA = "word STRING, seq BIGINT, token_no INT, sent_at TIMESTAMP, host STRING"


def word_count_stream(messages: DataFrame, text: str = "line") -> DataFrame:
    """word, count over all messages so far; run in update mode."""
    return word_count(messages, text)


def word_totals(path: str) -> KeyedTable:
    """The table of current totals, kept up with the changed ones."""
    return KeyedTable(path, "word STRING, count BIGINT", ("word",))


def word_count_per_minute_stream(
    messages: DataFrame, text: str = "line", at: str = "sent_at", max_lateness: str | None = None
) -> DataFrame:
    """minute, word, count; run in update mode."""
    if max_lateness is not None:
        messages = messages.withWatermark(at, max_lateness)
    minute = F.window(F.col(at), "1 minute").start.alias("minute")
    return (
        messages.select(minute, F.explode(tokens(text)).alias("word"))
        .groupBy("minute", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def minute_totals(path: str) -> KeyedTable:
    return KeyedTable(path, "minute TIMESTAMP, word STRING, count BIGINT", ("minute", "word"))


class _RunningTotals(StatefulProcessor):
    """Numbers every occurrence of a word; the state has one entry per word."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "word STRING", "total BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # All rows of a bucket's micro-batch must be there before they can be numbered in order.
        new = pd.concat(list(rows), ignore_index=True).sort_values(["seq", "token_no"], ignore_index=True)
        counts = new.groupby("word").size()
        before = {word: (self.totals.getValue((word,)) or (0,))[0] for word in counts.index}
        for word, n in counts.items():
            self.totals.updateValue((word,), (before[word] + int(n),))
        new["count"] = new["word"].map(before) + new.groupby("word").cumcount() + 1
        yield new[["seq", "token_no", "word", "count"]]

    def close(self) -> None:
        pass


def running_word_count_stream(messages: DataFrame, text: str = "line", buckets: int = STATE_BUCKETS) -> DataFrame:
    """seq, token_no, word, count (occurrences of the word so far, this one
    included); append mode.  Words are dealt to ``buckets`` groups, and each word has its own state."""
    keep_state_on_disk(messages.sparkSession)
    toks = tokenize(messages, text, keep=("seq",)).select("seq", "token_no", "word", bucket_of("word", buckets=buckets))
    return toks.groupBy(BUCKET).transformWithStateInPandas(_RunningTotals(), RUNNING_SCHEMA, "append", "none")


class _FirstSeen(StatefulProcessor):
    """Passes each word's first occurrence; the state has one entry per word."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "word STRING", "seq BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        firsts = [part.sort_values(["seq", "token_no"]).drop_duplicates("word") for part in rows]
        first = pd.concat(firsts).sort_values(["seq", "token_no"]).drop_duplicates("word")
        new = first[[not self.seen.containsKey((word,)) for word in first["word"]]]
        for word, seq in zip(new["word"], new["seq"].tolist(), strict=True):
            self.seen.updateValue((word,), (seq,))
        yield new[["word", "seq", "token_no", "sent_at", "host"]]

    def close(self) -> None:
        pass


def new_word_stream(messages: DataFrame, text: str = "line", buckets: int = STATE_BUCKETS) -> DataFrame:
    """Each word once, at its first occurrence: word, seq, token_no, sent_at, host;
    append mode.  Words are dealt to ``buckets`` groups, and each word seen has its own state."""
    keep_state_on_disk(messages.sparkSession)
    toks = tokenize(messages, text, keep=("seq", "sent_at", "host")).select(
        "word", "seq", "token_no", "sent_at", "host", bucket_of("word", buckets=buckets)
    )
    return toks.groupBy(BUCKET).transformWithStateInPandas(_FirstSeen(), NEW_WORD_SCHEMA, "append", "none")


# Reference SQL (DuckDB, tables as views under their names) for the final results
# of the streams above over a whole table.

_TOKENS = r"list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '\W+'), lambda x: x <> '')"

_MESSAGE_TOKENS_SQL = f"""
SELECT seq, sent_at, host, CAST(generate_subscripts(t, 1) AS INTEGER) AS token_no, unnest(t) AS word
FROM (SELECT seq, sent_at, host, {_TOKENS} AS t FROM feed_messages)
"""

STREAM_RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, token_no, word, row_number() OVER (PARTITION BY word ORDER BY seq, token_no) AS count
FROM ({_MESSAGE_TOKENS_SQL})
"""

STREAM_NEW_WORDS_SQL = f"""
SELECT word, seq, token_no, timezone('UTC', sent_at) AS sent_at, host
FROM ({_MESSAGE_TOKENS_SQL})
QUALIFY row_number() OVER (PARTITION BY word ORDER BY seq, token_no) = 1
"""

STREAM_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({_MESSAGE_TOKENS_SQL}) GROUP BY word
"""
