"""Toxicity of texts whose words may be disguised.

A disguised word is taken as a word sent through a noisy channel that swaps letters
for look-alikes, puts marks or spaces between them, or repeats them.  Each suspicious
span becomes a lattice of possible letters, and a Viterbi search finds the likeliest
reading under a character language model counted over the whole corpus.  The text is then
scored by the words that set toxic documents apart in labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import labelled_sample, text_of

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 27  # the letters, and 0 for anything between words
#: Letters that a look-alike can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Log probabilities of the channel: a letter swapped, a letter repeated, a mark put in.
SWAPPED, REPEATED, PUT_IN = -0.7, -0.7, -0.3
LONGEST = 48  # characters read at once; longer runs are read in parts that overlap by half

WORD = re.compile(r"[^\W\d_]+")
SPACED = re.compile(r"(?<![^\W_])[a-z0-9@$!|](?:[ .\-_*]+[a-z0-9@$!|]){3,}(?![^\W_])")
BETWEEN = re.compile(r"[ .\-_]+")
#: A look-alike or a mark beside a letter, or a letter three times.
SUSPICIOUS = re.compile(r"[013457890@$!|+*._\-][a-z]|[a-z][013457890@$!|+*]|([a-z])\1\1")
END_MARKS = re.compile(r"[$!|+*]*")
#: Digits in place of marks, which the channel can't take for marks put in.
AS_LETTERS = str.maketrans("$!|+", "5117")
REPEATED_LETTER = re.compile(r"([a-z])\1+")
CODES = np.zeros(256, "int64")
CODES[97:123] = np.arange(1, 27)


def count_letters(docs: DataFrame) -> np.ndarray:
    """Counts of three consecutive symbols over all texts of ``docs``: a table of 27 x 27 x 27."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, "int64")
        for batch in batches:
            for text in batch["text"]:
                c = CODES[np.frombuffer(f"  {text.lower()} ".encode("latin-1", "replace"), "uint8")]
                total += np.bincount(c[:-2] * SYMBOLS**2 + c[1:-1] * SYMBOLS + c[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    counts = docs.select(text_of(docs).alias("text")).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = np.zeros(SYMBOLS**3)
    for r in counts.collect():  # at most 27 ** 3 rows
        table[r["gram"]] = r["n"]
    return table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Channel:
    """Reads disguised spans with a character language model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(0) + 0.5
        backoff = pairs / pairs.sum(1, keepdims=True)
        self.log_p = np.log((counts + 5 * backoff[None]) / (counts.sum(2, keepdims=True) + 5)).tolist()
        self.read: dict[str, str] = {}

    def decode(self, span: str) -> str:
        """The likeliest word behind ``span``; the best path for each pair of last letters is kept."""
        if span not in self.read:
            if len(self.read) > 200_000:
                self.read.clear()
            self.read[span] = self._viterbi(span)
        return self.read[span]

    def _viterbi(self, span: str) -> str:
        paths = {(0, 0): (0.0, "")}
        for ch in span:
            options = [(ch, 0.0)] if "a" <= ch <= "z" else [(c, SWAPPED) for c in LOOK_ALIKES.get(ch, "")]
            is_mark = not ch.isalnum()
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, word) in paths.items():
                steps = [((b, ord(c) - 96), score + p + self.log_p[a][b][ord(c) - 96], word + c) for c, p in options]
                if is_mark:
                    steps.append(((a, b), score + PUT_IN, word))
                if any(ord(c) - 96 == b for c, _ in options):
                    steps.append(((a, b), score + REPEATED, word))
                for state, s, w in steps or [((a, b), score, word)]:
                    if state not in ahead or ahead[state][0] < s:
                        ahead[state] = (s, w)
            paths = ahead
        return max((s + self.log_p[a][b][0], w) for (a, b), (s, w) in paths.items())[1]

    def parts_read(self, span: str) -> list[str]:
        """Readings of ``span``, in overlapping parts if it is long."""
        half = LONGEST // 2
        parts = {span[i : i + LONGEST] for i in range(0, max(1, len(span) - half), half)}
        return [self.decode(p) for p in parts]

    def restored(self, text: str) -> list[str]:
        """Readings of all suspicious spans of a lower-cased text."""
        found = []
        for m in SPACED.finditer(text):
            found += self.parts_read(BETWEEN.sub("", m[0]))
        for whole in set(text.split()):
            if SUSPICIOUS.search(whole):
                span = whole.rstrip("*$&%#!?.,;:|+-_'\")")
                for s in {span, span + END_MARKS.match(whole, len(span))[0].translate(AS_LETTERS)}:  # marks at the end may be letters too
                    if len(s) > 2 and any("a" <= c <= "z" for c in s):
                        found += [r for r in self.parts_read(s) if r != span]  # plain words are no disguise
        return found


def squeeze(text: str) -> str:
    """``text`` with each repeated letter once."""
    return REPEATED_LETTER.sub(r"\1", text)


class ToxicWords:
    """Weights of words that mark toxic documents.

    A word also counts with letters repeated, unless that makes one of the ``usual`` words, as "looser" of "loser".
    """

    def __init__(self, channel: Channel, weights: dict[str, float], prior: float, usual: frozenset[str] = frozenset()):
        self.channel, self.weights, self.prior = channel, weights, prior
        self.bounded = {w: re.compile(rf"(?<![^\W\d_]){re.escape(w)}(?![^\W\d_])") for w in weights}
        self.usual = usual
        self.squeezed = {w: squeeze(w) for w in weights}
        self.stretched = {w: re.compile(rf"(?<![^\W\d_]){''.join(re.escape(c) + '+' for c in w)}(?![^\W\d_])") for w in weights}

    def score(self, text: str) -> float:
        text = text.lower()
        found = {w for w in self.weights if w in text and self.bounded[w].search(text)}
        squeezed = squeeze(text)
        for w in self.weights.keys() - found:
            if self.squeezed[w] in squeezed and any(m[0] not in self.usual for m in self.stretched[w].finditer(text)):
                found.add(w)
        restored = self.channel.restored(text)
        readings = "\n".join(restored)
        # The channel may take a double letter for a repeated one.
        words = {squeeze(r) for r in restored if r not in self.usual}
        found |= {w for w in self.weights if w in readings or self.squeezed[w] in words}
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + sum(self.weights[w] for w in found)))))


def learn_words(channel: Channel, texts: list[str], labels: list[int], least: float = 2.0) -> ToxicWords:
    """Keep the words that are surely more frequent in toxic texts.

    A document counts once for a word, and documents in which the same word stands
    before it count as one, so neither long documents nor copies make their words look
    toxic.  It must count three times at least, and its log odds must exceed ``least``
    after two standard errors.
    """
    contexts = (defaultdict(set), defaultdict(set))
    for text, label in zip(texts, labels, strict=True):
        text = text.lower()
        words = WORD.findall(text)
        first: dict[str, str] = {}
        for before, word in zip(["", *words], words, strict=False):
            first[word] = min(before, first.get(word, before))
        for word, before in first.items():
            contexts[label][word].add(before)
        for word in channel.restored(text):
            contexts[label][word].add("")
    clean, toxic = contexts
    n_clean, n_toxic = (1 + sum(map(len, c.values())) for c in (clean, toxic))
    weights = {}
    for word, seen in toxic.items():
        t, n = len(seen) + 0.5, len(clean.get(word, ())) + 0.5
        odds = math.log(t / n_toxic) - math.log(n / n_clean)
        if len(word) > 2 and len(seen) > 2 and odds - 2 * math.sqrt(1 / t + 1 / n) > least:
            weights[word] = odds
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    squeezed = {squeeze(w) for w in weights}
    usual = frozenset(w for w, seen in clean.items() if len(seen) > 1 and squeeze(w) in squeezed)
    return ToxicWords(channel, weights, math.log(share / (1 - share)) - 1, usual)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2_500, sample_chars: int = 16_384) -> ToxicWords:
    """Count the language model over all of ``docs`` and learn words from labelled ones.

    ``labels`` has doc_id and label (1: toxic).  Words are learned from about ``sample``
    documents per label, each with at most ``sample_chars`` characters, which bounds what
    the session holds.
    """
    channel = Channel(count_letters(docs))
    rows = labelled_sample(docs, labels, sample, sample_chars)
    return learn_words(channel, [r["text"] for r in rows], [int(r["label"]) for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicWords, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier toxic) and predicted for every row of ``docs`` (doc_id, text).

    Null texts are scored as empty ones, and repeated rows alike; other columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.score(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": pd.Series(scores, dtype="float64")})

    scored = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicWords, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; columns unchanged.

    Null texts are scored as empty ones, and every row by its own text, so neither null nor
    repeated doc_ids matter.  Rows are filtered in the pass that scores them, without a shuffle.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            yield batch.filter(pa.array([model.score(t.as_py() or "") < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
