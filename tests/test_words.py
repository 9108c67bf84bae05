"""Tokens, word counts and running totals on small made-up texts."""

from __future__ import annotations

from collections import Counter

import pytest
from fixtures import SAMPLE_LINES

from roadlens.operators import sketches, words


def lines_df(spark, texts):
    return spark.createDataFrame(
        [(i, f"doc{i % 2}", i + 1, t) for i, t in enumerate(texts)], "line_id BIGINT, doc STRING, line_no INT, line STRING"
    )


def test_sample_counts(spark):
    wc = {r.word: r["count"] for r in words.word_count(lines_df(spark, SAMPLE_LINES)).collect()}
    assert sum(wc.values()) == 38 and len(wc) == 29
    assert (wc["to"], wc["the"], wc["a"], wc["of"], wc["or"]) == (4, 3, 3, 2, 2)


def test_token_rules(spark):
    df = lines_df(spark, ["Café naïve_x 3.14 don’t", "--", "", None, "İstanbul KELVIN"])
    got = [(r.line_id, r.token_no, r.word) for r in words.tokenize(df).orderBy("line_id", "token_no").collect()]
    assert got == [
        (0, 1, "caf"),
        (0, 2, "na"),
        (0, 3, "ve_x"),
        (0, 4, "3"),
        (0, 5, "14"),
        (0, 6, "don"),
        (0, 7, "t"),
        (4, 1, "i"),
        (4, 2, "stanbul"),
        (4, 3, "kelvin"),
    ]


def test_line_token_counts_keeps_empty_lines(spark):
    df = lines_df(spark, ["a b a", None, "  "])
    got = sorted((r.line_id, r.tokens, r.distinct_words) for r in words.line_token_counts(df).collect())
    assert got == [(0, 3, 2), (1, 0, 0), (2, 0, 0)]


@pytest.mark.parametrize("chunk", [1, 2, 100])
def test_running_word_count(spark, chunk):
    df = lines_df(spark, ["to be to", "to"])
    got = sorted((r.word, r["count"]) for r in words.running_word_count(df, chunk=chunk).collect())
    assert got == [("be", 1), ("to", 1), ("to", 2), ("to", 3)]


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_running_word_count_in_order(spark, block):
    df = lines_df(spark, ["to be to", "or not", "to be"])
    got = sorted(
        (r.line_id, r.token_no, r.word, r["count"])
        for r in words.running_word_count_in_order(df, block_lines=block).collect()
    )
    assert got == [
        (0, 1, "to", 1),
        (0, 2, "be", 1),
        (0, 3, "to", 2),
        (1, 1, "or", 1),
        (1, 2, "not", 1),
        (2, 1, "to", 3),
        (2, 2, "be", 2),
    ]


def test_top_words_ties_by_code_point(spark):
    df = lines_df(spark, ["b a c b a c d"])
    got = [(r["rank"], r.word, r["count"]) for r in words.top_words(df, k=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_heavy_hitters_against_exact_counts(spark):
    # A skewed vocabulary: word i occurs about 2000 / (i + 1) times.
    tokens = []
    for i in range(400):
        tokens += [f"w{i}"] * (2000 // (i + 1))
    df = spark.createDataFrame([(t,) for t in tokens], "word STRING").repartition(7)
    exact = Counter(tokens)
    n = len(tokens)
    got = {r.word: r["count"] for r in sketches.heavy_hitters(df, support=0.02, slack=0.01, counters=300).collect()}
    for w, c in exact.items():
        if c >= 0.02 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.01 * n
        assert exact[w] - n / 301 <= est <= exact[w]


def test_approx_distinct_words(spark):
    df = lines_df(spark, [" ".join(f"w{i}" for i in range(j, j + 50)) for j in range(0, 3000, 25)])
    r = words.approx_distinct_words(df).first()
    assert abs(r.words - 3049) <= 0.05 * 3049
    assert r.tokens == 120 * 50
