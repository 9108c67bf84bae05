"""Word tokens and word counts of text lines and messages.

Tokens follow ``roadlens.functions.text.tokens``.  Counting is a grouped count
with partial (map-side) aggregation, so a word that makes up a large share of all
tokens costs no more than any other.  Results whose size is the number of tokens
(running totals) are expanded or ranked in bounded pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.text import tokens
from roadlens.session import shared_dir

# Running totals of one word are produced in chunks of this many rows, spread over tasks.
RUNNING_CHUNK = 100_000
# Lines per block when numbering occurrences in line order; bounds the rows any
# one task ranks for a single word.
BLOCK_LINES = 50_000
TOP_WORDS = 100
TOP_PHRASES = 100
KEYWORDS = 10


def tokenize(lines: DataFrame, text: str = "line", keep: list[str] | tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, token_no (position among
    the line's tokens, from 1) and word.  Null and blank lines give no rows."""
    return lines.select(*keep, F.posexplode(tokens(text)).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("token_no"), "word"
    )


def words(lines: DataFrame, text: str = "line", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and word."""
    return lines.select(*keep, F.explode(tokens(text)).alias("word"))


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of every word: word, count.  Works on streams too (update mode)."""
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(lines: DataFrame, text: str = "line", chunk: int = RUNNING_CHUNK) -> DataFrame:
    """For a word occurring n times, the rows (word, 1) .. (word, n).

    Built from the word counts in two steps: each word's range is cut into chunks
    of ``chunk`` numbers, the chunks are spread over tasks, and each task expands
    its chunks.  No task holds more than one chunk of a frequent word at a time.
    """
    counts = word_count(lines, text)
    spark = lines.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = counts.select(
        "word",
        "count",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("count") - 1) / chunk))).alias("chunk"),
    ).repartition(parts, "word", "chunk")
    first = F.col("chunk") * chunk + 1
    last = F.least(F.col("count"), (F.col("chunk") + 1) * chunk)
    return chunks.select("word", F.explode(F.sequence(first, last)).alias("count"))


def running_word_count_in_order(
    lines: DataFrame, text: str = "line", order: str = "line_id", block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Each occurrence in (line order, token position) order with the word's total
    so far: line_id, token_no, word, count.

    Lines are grouped into blocks of ``block_lines`` consecutive line ids.  The
    occurrences of a word are ranked within each block, and each block adds the
    word's total over all earlier blocks, taken from a prefix sum over the small
    table of per-block counts.
    """
    toks = tokenize(lines, text, keep=(order,)).withColumn("block", F.floor(F.col(order) / block_lines))
    in_block = Window.partitionBy("block", "word").orderBy(order, "token_no")
    ranked = toks.withColumn("rank", F.row_number().over(in_block))
    earlier = Window.partitionBy("word").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        toks.groupBy("word", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("word", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    # The ranked occurrences are already hash-partitioned and sorted by (block,
    # word); a merge join reuses both, so only the offsets move.
    return ranked.join(offsets.hint("merge"), ["block", "word"], "inner").select(
        order, "token_no", "word", (F.col("before") + F.col("rank")).alias("count")
    )


def top_words(lines: DataFrame, text: str = "line", k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words, ranked by count descending, then by word in
    code-point order: rank, word, count."""
    ranking = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines, text).orderBy(*ranking).limit(k)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*ranking)).cast("int").alias("rank"),
        "word",
        "count",
    )


def top_phrases(lines: DataFrame, text: str = "line", k: int = TOP_PHRASES) -> DataFrame:
    """The ``k`` pairs of neighbouring words that stand together most beyond chance: rank, word1, word2, count, score.

    With N pairs in all, of which a start with word1 and b end with word2, the score is
    count * ln(count * N / (a * b)), rounded to six decimals.  Ties are ranked by the words.
    Pairs are counted once and stored in the shared folder, as three sums are taken from the counts.
    """
    shared_dir(lines.sparkSession)
    pair = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct(a.alias("word1"), b.alias("word2")))
    pairs = lines.select(tokens(text).alias("words")).where(F.size("words") > 1).select(F.inline(pair)).where("word2 is not null")
    counts = pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    starts = counts.groupBy("word1").agg(F.sum("count").cast("double").alias("a"))
    ends = counts.groupBy("word2").agg(F.sum("count").cast("double").alias("b"))
    beyond = F.col("count") * F.log(F.col("count") * F.lit(float(total)) / (F.col("a") * F.col("b")))
    scored = counts.join(starts, "word1").join(ends, "word2").select("word1", "word2", "count", F.round(beyond, 6).alias("score"))
    ranking = [F.col("score").desc(), F.col("word1").asc(), F.col("word2").asc()]
    top = scored.orderBy(*ranking).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*ranking)).cast("int").alias("rank")
    return top.select(rank, "word1", "word2", "count", "score")


def word_count_per_doc(lines: DataFrame, text: str = "line", doc: str = "doc") -> DataFrame:
    """Occurrences of every word in every document: doc, word, count."""
    return words(lines, text, keep=(doc,)).groupBy(doc, "word").agg(F.count(F.lit(1)).alias("count"))


def word_document_frequency(lines: DataFrame, text: str = "line", doc: str = "doc") -> DataFrame:
    """Per word: the number of documents containing it and its total occurrences."""
    return (
        word_count_per_doc(lines, text, doc)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("count").cast("bigint").alias("count"))
    )


def document_keywords(lines: DataFrame, text: str = "line", doc: str = "doc", k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words that best tell each document from all others: doc, rank, word, count, docs, score.

    A word's score is its count in the document times ln(documents / documents with the
    word), to six decimals; ties go to the word that sorts first.  Documents without words
    have no rows but count as documents.  Each task keeps ``k`` words of a document before
    they meet, so no task holds all words of a large one.
    """
    documents = lines.agg(F.count_distinct(doc)).first()[0]
    counts = word_count_per_doc(lines, text, doc)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    score = F.round(F.col("count") * F.log(F.lit(float(documents)) / F.col("docs")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    best = Window.partitionBy(doc).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(doc, "rank", "word", "count", "docs", "score")


def line_token_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Per line, null and blank ones included: line_id, doc, line_no, the number of
    tokens and of distinct tokens.  A projection; nothing is shuffled."""
    t = tokens(text)
    return lines.select(
        "line_id",
        "doc",
        "line_no",
        F.coalesce(F.array_size(t), F.lit(0)).cast("int").alias("tokens"),
        F.coalesce(F.array_size(F.array_distinct(t)), F.lit(0)).cast("int").alias("distinct_words"),
    )


def word_count_by_host(messages: DataFrame, text: str = "line") -> DataFrame:
    """Word counts per sending host: host, word, count."""
    return words(messages, text, keep=("host",)).groupBy("host", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_minute(messages: DataFrame, text: str = "line", at: str = "sent_at") -> DataFrame:
    """Word counts per UTC minute of sending time: minute, word, count."""
    return (
        words(messages, text, keep=(F.date_trunc("minute", F.col(at)).alias("minute"),))
        .groupBy("minute", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_distinct_words(lines: DataFrame, text: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog estimate of the distinct words, and the exact number
    of token occurrences."""
    return words(lines, text).agg(
        F.approx_count_distinct("word", rsd).alias("words"), F.count(F.lit(1)).alias("tokens")
    )


# Reference SQL (DuckDB, tables as views under their names) for the exact results above.
# Java lower-cases U+0130 (capital I with dot) to "i" plus a combining dot, DuckDB
# to a bare "i"; the replace gives DuckDB Java's result.

_TOKENS = r"list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '\W+'), lambda x: x <> '')"

TOKENIZE_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS token_no, unnest(t) AS word
FROM (SELECT line_id, {_TOKENS} AS t FROM text_lines)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word) AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines)
"""

RUNNING_WORD_COUNT_IN_ORDER_SQL = f"""
SELECT line_id, token_no, word, row_number() OVER (PARTITION BY word ORDER BY line_id, token_no) AS count
FROM ({TOKENIZE_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL})
ORDER BY count DESC, word LIMIT 100
"""

TOP_PHRASES_SQL = f"""
WITH t AS (SELECT {_TOKENS} AS t FROM text_lines),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM t WHERE len(t) > 1),
c AS (SELECT p[1] AS word1, p[2] AS word2, count(*) AS count FROM p GROUP BY ALL),
s AS (
  SELECT *, round(count * ln(count * (SELECT CAST(sum(count) AS DOUBLE) FROM c)
    / (CAST(sum(count) OVER (PARTITION BY word1) AS DOUBLE) * sum(count) OVER (PARTITION BY word2))), 6) AS score
  FROM c
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, word1, word2) AS INTEGER) AS rank, word1, word2, count, score
FROM s ORDER BY score DESC, word1, word2 LIMIT 100
"""

WORD_COUNT_PER_DOC_SQL = f"""
SELECT doc, word, count(*) AS count
FROM (SELECT doc, unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY doc, word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT doc) AS docs, count(*) AS count
FROM (SELECT doc, unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_DOC_SQL}),
d AS (SELECT word, count(*) AS docs FROM c GROUP BY word),
s AS (
  SELECT doc, word, count, docs,
         round(count * ln((SELECT count(DISTINCT doc) FROM text_lines)::DOUBLE / docs), 6) AS score
  FROM c JOIN d USING (word)
)
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, docs, score
FROM s QUALIFY rank <= 10
"""

LINE_TOKEN_COUNTS_SQL = f"""
SELECT line_id, doc, line_no,
       CAST(coalesce(len(t), 0) AS INTEGER) AS tokens,
       CAST(coalesce(len(list_distinct(t)), 0) AS INTEGER) AS distinct_words
FROM (SELECT line_id, doc, line_no, {_TOKENS} AS t FROM text_lines)
"""

WORD_COUNT_BY_HOST_SQL = f"""
SELECT host, word, count(*) AS count
FROM (SELECT host, unnest({_TOKENS}) AS word FROM feed_messages)
GROUP BY host, word
"""

WORD_COUNT_PER_MINUTE_SQL = f"""
SELECT minute, word, count(*) AS count
FROM (SELECT date_trunc('minute', timezone('UTC', sent_at)) AS minute, unnest({_TOKENS}) AS word
      FROM feed_messages)
GROUP BY minute, word
"""
