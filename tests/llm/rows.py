"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, rep string, words int"
SYLLABLES = "ka to mi re su no la vi pe du ga hi zo ne fu".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, sources=None):
    """Documents with the given texts, and columns whose names operators use themselves."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, "xx", s, len(t or ""), -1, "x", 5) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    long = sentence(rng, 30_000)
    return [None, "", " ", "\n", "one", "one", "two words", "\t two words ", "ÀÉ ß 漢字 🙂", "a  b \n\n c\r\n", long, long + " end", "x" * 70_000, "The\nThe\nThe"]
