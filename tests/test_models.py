"""Line validation and tokens against plain-Python models of their rules, on
random made-up lines with odd characters."""

from __future__ import annotations

import random
import re

from roadlens.operators import words

INT32 = range(-(2**31), 2**31)
FIELD = re.compile(r"[+-]?[0-9]+")


def reason_model(line: str):
    fields = line.split(",")  # keeps trailing empty fields, like the rule
    if len(fields) < 8:
        return "too_short"
    if not all(FIELD.fullmatch(f) for f in fields[:8]) or any(not f.isascii() for f in fields[:8]):
        return "not_integer"
    if any(int(f) not in INT32 for f in fields[:8]):
        return "out_of_range"
    return None


def random_line(rnd: random.Random) -> str:
    pieces = ["0", "7", "42", "+5", "-3", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
              "", " 1", "1 ", "9.0", '"3"', "x", "١٢", "99999999999", "1\r", "-", "+"]
    n = rnd.choice([0, 1, 5, 7, 8, 8, 8, 9, 12])
    fields = [rnd.choice(pieces) if rnd.random() < 0.3 else str(rnd.randint(-50, 600000)) for _ in range(n)]
    line = ",".join(fields)
    if rnd.random() < 0.05:
        line += ","
    return line


def tokens_model(text):
    if text is None:
        return []
    return [t for t in re.split(r"[^A-Za-z0-9_]+", text.lower()) if t]


def random_text(rnd: random.Random) -> str:
    alphabet = list("abcXYZ019_ ,.;:-'\t") + ["é", "İ", "K", "ß", "Σ", "’", "ı", "ǅ", "Ⅻ", "ﬁ", "  "]
    return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40)))


def test_tokens_match_model(spark):
    rnd = random.Random(11)
    texts = [random_text(rnd) for _ in range(2000)] + [None, "", "   "]
    df = spark.createDataFrame([(i, "d", 1, t) for i, t in enumerate(texts)], "line_id BIGINT, doc STRING, line_no INT, line STRING")
    got = {}
    for r in words.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.token_no, r.word))
    for i, t in enumerate(texts):
        assert [w for _, w in sorted(got.get(i, []))] == tokens_model(t), t
