"""Phrases whose words stand together more often than apart, found by fingerprints.

A phrase of two to four words is known by a rolling fingerprint: with prefix sums of a
polynomial over a text's words, any run of words is hashed by one subtraction.  Counting
shuffles fingerprints, not words.  Each carries its count, a checksum, and a pointer to a
text in which it occurs.  Longer phrases are counted only where all their word pairs may be
frequent.  The text of frequent fingerprints alone is then looked up at their pointers.

The checksum of a fingerprint must be its count times that of the text found.  Where it
isn't, different phrases share the fingerprint, and these are counted by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import broadcast_if_small, store, text_of

LONGEST = 4
PRECISION = 2_000_000  # scores are parts of this number
AT_ONCE = 1 << 21  # bytes of text worked on at once
FILTER_BITS = 27  # the filter of frequent word pairs has 2 ** 27 bits

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAP = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))

_RANDOM = np.random.default_rng(12)
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(1 << 16, BASE, "uint64"))
INVERSES = np.cumprod(np.full(1 << 16, pow(BASE, -1, 2**64), "uint64"))
#: Random numbers of the bytes, for fingerprints and for checksums; gaps count as nothing.
BYTES = np.where(GAP, 0, _RANDOM.integers(1, 2**63, (2, 256), dtype="uint64"))


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the base and of its inverse."""
    steps = -(-count // len(POWERS))
    grown = [np.concatenate([table * np.uint64(pow(int(table[-1]), i, 2**64)) for i in range(steps)])[:count] for table in (POWERS, INVERSES)]
    return grown[0], grown[1]


class Words:
    """The words of a lower-cased text: where they start and end, in which piece, and their hashes."""

    def __init__(self, raw: bytes):
        self.raw = raw
        symbols = np.frombuffer(raw, "uint8")
        gap = np.concatenate([[True], GAP[symbols], [True]])
        self.starts = np.flatnonzero(gap[:-2] & ~gap[1:-1])
        self.ends = np.flatnonzero(~gap[1:-1] & gap[2:]) + 1
        ends_piece = np.flatnonzero(ENDS_PIECE[symbols])
        self.piece = np.searchsorted(ends_piece, self.starts)
        self.hashes = np.zeros((2, len(self.starts)), "uint64")
        at = 0
        while at < len(self.starts):  # runs of words that the table of powers covers
            low = self.starts[at]
            last = max(at + 1, int(np.searchsorted(self.ends, low + len(POWERS), "right")))
            part = symbols[low : self.ends[last - 1]]
            first = self.starts[at:last] - low
            up, down = (POWERS, INVERSES) if len(part) <= len(POWERS) else powers(len(part))
            for side in (0, 1):
                self.hashes[side, at:last] = mixed(np.add.reduceat(BYTES[side][part] * up[: len(part)], first) * down[first])
            at = last

    def phrases(self, n: int, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of all phrases of ``n`` words within a piece, their fingerprints and their checksums (30 bits).

        ``salt`` is the number of each word's language.  The phrase of no words stands before every word.
        """
        count = len(self.starts) - max(n, 1) + 1
        if count <= 0:
            return (np.zeros(0, "int64"), *[np.zeros(0, "uint64")] * 2)
        up, down = powers(len(self.starts) + 1)
        inside = np.flatnonzero(self.piece[max(n, 1) - 1 :] == self.piece[:count])
        made = []
        for side in (0, 1):
            prefix = np.concatenate([np.zeros(1, "uint64"), np.cumsum(self.hashes[side] * up[:-1])])
            made.append(mixed(mixed((prefix[inside + n] - prefix[inside]) * down[inside] + np.uint64(n)) + salt[inside]))
        return inside, made[0], made[1] >> np.uint64(34)

    def text(self, first: int, n: int) -> str:
        return b" ".join(self.raw[self.starts[i] : self.ends[i]] for i in range(first, first + n)).decode()


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches of texts into runs of about AT_ONCE characters."""
    for batch in batches:
        run = (batch["text"].str.len() + 1).cumsum() // AT_ONCE
        for _, part in batch.groupby(run.to_numpy(), sort=False):
            yield part


def read(part: pd.DataFrame) -> tuple[Words, np.ndarray]:
    """The words of all texts of ``part``, and each word's row.  A text ends the piece before the next one."""
    texts = [t.encode().translate(LOWER) for t in part["text"]]
    words = Words(b"\n".join(texts))
    return words, np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), words.starts, "right")


def summed(keys: np.ndarray, *columns) -> list[np.ndarray]:
    """Distinct ``keys`` with their number, and for each of ``columns`` (values, function) the function over each key's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, "int64")
    out = [keys[starts].view("int64"), np.diff(np.append(starts, len(keys)))]
    return out + [how.reduceat(values[order], starts) if len(keys) else values for values, how in columns]


def language_salt(langs: pd.Series) -> np.ndarray:
    """A number for each text's language, so that every language has its own fingerprints."""
    return pd.util.hash_array(langs.to_numpy(dtype=object), categorize=True)


def count_phrases(texts: DataFrame, lengths: tuple[int, ...], min_count: int, bits: int, pairs=None) -> DataFrame:
    """Fingerprints of phrases that occur ``min_count`` times or more: print, n_words, count, checksum and pointer.

    ``pairs`` filters longer phrases: bits set for the fingerprints of frequent word pairs.
    """
    keep_bits = np.uint64(2**64 - 2 ** (64 - bits))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in portions(batches):
            words, row = read(part)
            salt, pointer = language_salt(part["lang"])[row], part["pointer"].to_numpy("int64")[row]
            if pairs is not None:
                first, prints, _ = words.phrases(2, salt)
                passes = np.zeros(len(row) + 1, bool)
                passes[first] = has_bits(pairs.value, prints & keep_bits)
            for n in lengths:
                first, prints, checks = words.phrases(n, salt)
                if pairs is not None:
                    chosen = np.logical_and.reduce([passes[first + i] for i in range(n - 1)])
                    first, prints, checks = first[chosen], prints[chosen], checks[chosen]
                keys, counts, checksum, least = summed(prints & keep_bits, (checks.astype("int64"), np.add), (pointer[first], np.minimum))
                yield pd.DataFrame({"print": keys, "n_words": np.int32(n), "count": counts, "checksum": checksum, "pointer": least})

    made = texts.mapInPandas(count, "print long, n_words int, count long, checksum long, pointer long")
    grouped = made.groupBy("print", "n_words").agg(F.sum("count").alias("count"), F.sum("checksum").alias("checksum"), F.min("pointer").alias("pointer"))
    return store(grouped.where(F.col("count") >= min_count), "phrase-prints")


def has_bits(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints >> np.uint64(64 - FILTER_BITS)
    return (table[(at >> np.uint64(6)).astype("int64")] >> (at & np.uint64(63))) & np.uint64(1) == 1


def pair_filter(found: DataFrame) -> np.ndarray:
    """A bit for the fingerprint of every frequent word pair: 16 MB, whatever their number."""
    at = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    rows = found.where("n_words = 2").groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) & 63 as int))")).alias("set"))
    table = np.zeros(1 << (FILTER_BITS - 6), "uint64")
    filled = rows.toArrow()
    table[filled.column("at").to_numpy()] = filled.column("set").to_numpy().view("uint64")
    return table


def look_up(texts: DataFrame, found: DataFrame, bits: int) -> DataFrame:
    """The phrase behind each fingerprint of ``found``, with its language: print, n_words, lang, phrase and check."""
    keep_bits = np.uint64(2**64 - 2 ** (64 - bits))
    wanted = found.groupBy("pointer").agg(F.collect_list(F.struct("print", "n_words")).alias("of")).select("pointer", "of.print", "of.n_words")
    ids = broadcast_if_small(found.select("pointer").distinct())
    chosen = texts.join(ids, "pointer", "left_semi").groupBy("pointer").agg(F.first("lang").alias("lang"), F.first("text").alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in portions(batches):
            for i, lang, asked, lengths in zip(part.index, part["lang"], part["print"], part["n_words"], strict=True):
                words, row = read(part.loc[[i]])
                salt = language_salt(pd.Series([lang]))[row]
                for n in np.unique(lengths).tolist():
                    first, prints, checks = words.phrases(n, salt)
                    prints, at = np.unique(prints & keep_bits, return_index=True)
                    wanted = np.asarray(asked)[np.asarray(lengths) == n]
                    at = at[np.searchsorted(prints, wanted.view("uint64"))]
                    phrases = [words.text(w, n) for w in first[at].tolist()]
                    yield pd.DataFrame({"print": wanted, "n_words": np.int32(n), "lang": lang, "phrase": phrases, "check": checks[at].astype("int64")})

    return chosen.join(wanted, "pointer").mapInPandas(cut, "print long, n_words int, lang string, phrase string, check long")


def count_by_text(texts: DataFrame, shared: DataFrame, min_count: int, bits: int) -> DataFrame:
    """Count the phrases of ``shared`` fingerprints by their text; these are few, about one in 2 ** ``bits`` pairs of phrases."""
    keep_bits = np.uint64(2**64 - 2 ** (64 - bits))
    prints = {n: np.array(sorted(p), "int64") for n, p in shared.groupBy("n_words").agg(F.collect_set("print")).collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in portions(batches):
            words, row = read(part)
            langs = part["lang"].to_numpy(dtype=object)
            for n, wanted in prints.items():
                first, found, _ = words.phrases(n, language_salt(part["lang"])[row])
                first = first[np.isin((found & keep_bits).view("int64"), wanted)]
                yield pd.DataFrame({"n_words": np.int32(n), "lang": langs[row[first]], "phrase": [words.text(i, n) for i in first.tolist()]})

    made = texts.mapInPandas(count, "n_words int, lang string, phrase string")
    return made.groupBy("n_words", "lang", "phrase").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)


def frequent_phrases(docs: DataFrame, min_count: int = 30, bits: int = 64) -> DataFrame:
    """All words and phrases of up to four words that occur ``min_count`` times or more in a language: lang, phrase, n_words, count.

    The phrase of no words counts all words of its language.

    ``docs`` has text and lang.  A-Z count as a-z; marks and line ends part a text into
    pieces, and phrases lie within one.  Null texts are empty, a null lang is ``und``, and
    repeated rows count each time.
    """
    lang = F.coalesce(docs["lang"], F.lit("und"))
    texts = docs.select(lang.alias("lang"), text_of(docs).alias("text")).withColumn("pointer", F.xxhash64("lang", "text"))
    short = count_phrases(texts, (0, 1, 2), min_count, bits)
    pairs = docs.sparkSession.sparkContext.broadcast(pair_filter(short))
    found = short.union(count_phrases(texts, tuple(range(3, LONGEST + 1)), min_count, bits, pairs))
    known = store(found.join(look_up(texts, found, bits), ["print", "n_words"]), "phrases")
    alone = F.col("checksum") == F.col("count") * F.col("check")
    phrases = known.where(alone).select("lang", "phrase", "n_words", "count")
    shared = known.where(~alone)
    if shared.limit(1).count():
        phrases = phrases.union(count_by_text(texts, shared, min_count, bits).select("lang", "phrase", "n_words", "count"))
    return phrases


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, contained: int = 80, bits: int = 64) -> DataFrame:
    """Per language the ``top`` phrases of two to four words that are hardest to cut.

    Cutting a phrase that occurs a times leaves two parts that occur l and r times; the score
    is a / (l + r) in parts of PRECISION, rounded down, at the cut where it is lowest.  A phrase that lies
    within a longer one is dropped if the longer one makes up ``contained`` percent of its occurrences.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.  See
    ``frequent_phrases`` for how texts are read.
    """
    counted = store(frequent_phrases(docs, min_count, bits), "phrase-counts")
    words = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    longer = counted.where("n_words > 1")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "k", F.col("count").alias("a"), part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.col("n_words")).alias("tail"))
    side = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    score = F.expr(f"cast(cast({PRECISION} as decimal(10,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as long)")
    scored = cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("n_words") - n + 1), lambda at: part(at, n))))
    within = longer.where("n_words > 2").select("lang", F.explode(places).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("most"))
    kept = lowest.join(within, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {contained} * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(counted.where("n_words = 0").select("lang", F.col("count").alias("n")), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
