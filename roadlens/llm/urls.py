"""Accept or reject web addresses by rules, and by the characters of the address where no rule fits.

The addresses that rules decide are the examples.  Two Markov models of characters are
counted over all of them, one for accepted and one for rejected addresses.  Their contexts
have variable length: a context counts where it makes up a least share of the examples' text,
and shorter ones smooth it.  An address is judged by the difference of its two log
likelihoods per character, against a threshold that separates held-out examples best.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LONGEST = 6  # characters of a context and the one that follows
LEAST_SHARE = 1 / 250_000  # of a class's characters that a sequence must make up to be kept
START, END = b"\x02", b"\x03"
AT_ONCE = 1 << 20
SCORE_STEPS = 1000  # steps per unit of score when looking for the threshold


def host_of(url: Column) -> Column:
    """The host in lower case A-Z; empty for null and where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host, ``/`` and the path's start) that fits the host or a domain above it; else null."""

    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))


def sequences(texts: Sequence[str]) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """The number of each byte's text, and per length the bytes' last so many characters as numbers, where there are so many.

    The start mark of a text counts as a context only.
    """
    raw = [START + t.encode().replace(b"\0", b" ") + END for t in texts]
    sizes = np.array([len(r) for r in raw], "int64")
    text = np.repeat(np.arange(len(raw)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols = np.frombuffer(b"".join(raw), "uint8").astype("uint64")

    def by_length():
        number = np.zeros(len(symbols), "uint64")
        for n in range(1, min(LONGEST, len(symbols)) + 1):
            number[n - 1 :] |= symbols[: len(symbols) - n + 1] << np.uint64(8 * (n - 1))
            yield n, number, (place >= n - 1) & (place > 0)

    return text, by_length()


def portions(texts: pd.Series) -> Iterator[slice]:
    """Cut ``texts`` into runs of about AT_ONCE characters, which bounds the memory of a batch of long addresses."""
    run = texts.str.len().cumsum() // AT_ONCE
    ends = np.flatnonzero(np.diff(run.to_numpy(), append=-1)) + 1
    return map(slice, [0, *ends[:-1]], ends)


def places_in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and whether they do."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


class UrlModel:
    """Log-likelihood ratios of kept sequences, and the ratio that an unseen follower adds to a context."""

    def __init__(self, grams: np.ndarray, accepted: np.ndarray, rejected: np.ndarray, threshold: float = 0.0):
        """``grams`` are sequences as numbers, with their counts in both classes."""
        self.threshold = threshold
        self.levels = []
        shorter = None
        for n in range(1, LONGEST + 1):
            of_length = np.flatnonzero((grams >> np.uint64(8 * (n - 1)) > 0) & (grams >> np.uint64(8 * n) == 0))
            order = of_length[np.argsort(grams[of_length])]
            keys = grams[order]
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            suffix = keys & np.uint64((1 << (8 * (n - 1))) - 1)
            chances, unseen = [], []
            for side, counts in enumerate((accepted[order], rejected[order])):
                total = np.bincount(of, counts, len(contexts))
                kinds = np.bincount(of, counts > 0, len(contexts))
                rest = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
                base = shorter[1][side][places_in(shorter[0], suffix)[0]] if shorter else 1 / 256
                chances.append(np.where(total[of] > 0, counts / np.maximum(total + kinds, 1)[of], 0.0) + rest[of] * base)
                unseen.append(rest)
            ratio = np.log(chances[0]) - np.log(chances[1]) if len(keys) else np.zeros(0)
            self.levels.append((keys, ratio, contexts, np.log(unseen[0]) - np.log(unseen[1])))
            shorter = (keys, chances)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Difference of the log likelihoods per character, less the threshold; 0 and more: accepted."""
        text, by_length = sequences(texts)
        ratio = np.zeros(len(text))
        for n, number, usable in by_length:
            keys, ratios, contexts, unseen = self.levels[n - 1]
            if not len(keys):
                break
            at, known = places_in(keys, number)
            context, seen = places_in(contexts, number >> np.uint64(8))
            longer = np.where(known, ratios[at], ratio + np.where(seen, unseen[context], 0.0))
            ratio = np.where(usable, longer, ratio)
        count = np.maximum(np.bincount(text, minlength=len(texts)) - 1, 1)
        return np.bincount(text, ratio, len(texts)) / count - self.threshold


def count_sequences(examples: DataFrame, least_share: float = LEAST_SHARE) -> UrlModel:
    """Count both models over all ``examples`` (address, accepted).

    At most 2 / ``least_share`` sequences of each length can be kept, which bounds the model.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[part] for whole in batches for part in portions(whole["address"])):
            text, by_length = sequences(batch["address"].tolist())
            accepted = batch["accepted"].to_numpy(bool)[text]
            for _, number, usable in by_length:
                grams, of = np.unique(number[usable], return_inverse=True)
                good = np.bincount(of, accepted[usable], len(grams)).astype("int64")
                yield pd.DataFrame({"gram": grams.astype("int64"), "accepted": good, "rejected": np.bincount(of, minlength=len(grams)) - good})

    counted = examples.select("address", "accepted").mapInPandas(count, "gram long, accepted long, rejected long")
    summed = counted.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    size = F.sum(F.octet_length("address") + 1)
    sizes = {r["accepted"]: r["size"] for r in examples.groupBy("accepted").agg(size.alias("size")).collect()}
    kept = [F.col(c) >= max(1, sizes.get(c == "accepted", 0) * least_share) for c in ("accepted", "rejected")]
    found = summed.where(kept[0] | kept[1]).toArrow()
    numbers = [found.column(c).to_numpy() for c in ("gram", "accepted", "rejected")]
    return UrlModel(numbers[0].astype("uint64"), *numbers[1:])


def score_of(address: Column, model: UrlModel, df: DataFrame) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *[shared.value.scores(texts[part].tolist()) for part in portions(texts)]]))

    return score(address)


def best_threshold(scored: DataFrame) -> float:
    """The score that separates accepted from rejected examples best, both classes weighing the same; 0 with one class only."""
    step = F.round(F.col("score") * SCORE_STEPS).cast("long").alias("step")
    rows = sorted(scored.groupBy(step).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).collect())
    steps, good, bad = (np.array([r[i] for r in rows], dtype=float) for i in range(3))
    if not len(rows) or not good.sum() or not bad.sum():
        return 0.0
    # Everything below a threshold is rejected.
    right = np.concatenate([[0], np.cumsum(bad)]) / bad.sum() - np.concatenate([[0], np.cumsum(good)]) / good.sum()
    ends = np.concatenate([steps[:1] - 1, (steps[1:] + steps[:-1]) / 2, steps[-1:] + 1])
    return float(ends[right.argmax()] / SCORE_STEPS)


def fit_urls(examples: DataFrame, least_share: float = LEAST_SHARE) -> UrlModel:
    """Learn from all ``examples`` (address, accepted); a fifth of the addresses is kept back to set the threshold."""
    held_out = F.crc32(F.col("address")) % 5 == 0
    model = count_sequences(examples.where(~held_out), least_share)
    kept_back = examples.where(held_out)
    model.threshold = best_threshold(kept_back.select("accepted", score_of(F.col("address"), model, examples).alias("score")))
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], least_share: float = LEAST_SHARE) -> DataFrame:
    """Judge every address of ``pages`` (page_id, url).

    ``rules`` maps rules such as ``net/es/`` to "allow" or "block".  A rule fits its host and
    all hosts below it where the path starts with the rule's; the longest rule wins.
    Returns page_id, host, path, rule (null if none fits), verdict and score (0 and more
    speaks for allowing).  Null addresses and those without ``://`` have an empty host and
    path.  Without any example of one kind, the models say nothing: addresses that no rule
    fits are then allowed.
    """
    known = pages.select("page_id", host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    ruled = known.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == ALLOW])
    address = F.concat("host", "path")
    examples = ruled.where("rule is not null").select(address.alias("address"), allowed.alias("accepted"))
    kinds = {r["accepted"] for r in examples.select("accepted").distinct().collect()}
    score = score_of(address, fit_urls(examples, least_share), pages) if len(kinds) == 2 else F.lit(0.0)
    scored = ruled.withColumn("score", score)
    by_model = F.when(F.col("score") >= 0, ALLOW).otherwise(BLOCK)
    by_rule = F.when(allowed, ALLOW).otherwise(BLOCK)
    verdict = F.when(F.col("rule").isNull(), by_model).otherwise(by_rule)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
