"""Vector search and source mixing against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from roadlens.llm import mixing, search

from .rows import SCHEMA, documents, odd_texts, sentence


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(search, "VECTORS_PER_BLOCK", 40)
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.7, rng.gauss(0, 1)]) for _ in range(20)]) for i in range(150)]
    rows += [(200, rows[0][1]), (205, None), (210, [1.0, None]), (215, [math.nan]), (220, [math.inf]), (225, [2.0]), (230, [])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = search.top_inner_products(vectors, F.col("vec_id") % 5 == 0, k=6).collect()
    usable = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:6], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert search.top_inner_products(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_search_streams_blocks_past_queries_and_breaks_ties_by_id(spark, monkeypatch, capsys):
    """Many equal vectors in several blocks; no join collects the blocks that a query block meets."""
    monkeypatch.setattr(search, "VECTORS_PER_BLOCK", 64)
    monkeypatch.setattr(search, "CELLS", 2)
    vectors = spark.range(600).selectExpr("id as vec_id", "array(1D, double(int(id % 3 = 0)), 0.5D) as embedding")
    found = search.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=5)
    expected = set()
    for q in range(0, 600, 100):
        best = [i for i in range(600) if i != q and (q % 3 or i % 3 == 0)][:5]
        expected |= {(q, rank, i, 64 * 64 + 32 * 32 + (0 if q % 3 else 64 * 64)) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    found.explain()
    assert "Join" not in capsys.readouterr().out


def expected_targets(sizes):
    """Share by weight, capping sources and sharing the excess anew until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, total, out = set(names), 1.5 * sum(sizes.values()), {}
    while left:
        level = total / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 2 * sizes[s]}
        for s in over or left:
            out[s] = 2.0 * sizes[s] if over else level * weight[s]
        total -= sum(2 * sizes[s] for s in over)
        left = left - over if over else set()
    return out


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    sources = [rng.choice(["a", "a", "a", "b", "c", "d", None, "é"]) for _ in range(400)]
    texts = [sentence(rng, rng.randint(1, 300)) for _ in sources]
    docs = documents(spark, texts + odd_texts(), sources + ["c"] * len(odd_texts()))
    rows = mixing.mix_counts(docs, block_words=16).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = {}, {}, {}
    by_id = dict(enumerate(sources + ["c"] * len(odd_texts())))
    for r in rows:
        s = by_id[r["doc_id"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        target[s] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert target == pytest.approx(expected_targets(sizes))
    assert all(abs(taken[s] / target[s] - 1) < 0.03 for s in target)
    assert {tuple(r) for r in mixing.mix_counts(docs, block_words=16).collect()} == {tuple(r) for r in rows}


def test_permutation_visits_every_block_once_a_turn(spark):
    for n in (1, 2, 7, 1000, 4096):
        slots = spark.range(2 * n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(12345)).alias("b"))
        assert [r["count"] for r in slots.groupBy("b").count().collect()] == [2] * n


def test_mixed_documents_hold_the_counted_words(spark):
    rng = random.Random(6)
    texts = [sentence(rng, rng.randint(1, 90)) for _ in range(60)] + [None, ""]
    docs = documents(spark, texts, ["a", "b"] * 31)
    mixed = mixing.mix_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    got = {}
    for r in mixed.collect():
        assert r["n_chars"] == len(r["text"]) and set(r["text"].split()) <= set(texts[r["doc_id"]].split())
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + len(r["text"].split())
    assert got == {r["doc_id"]: r["taken"] for r in mixing.mix_counts(docs, block_words=16).collect() if r["taken"]}
    assert mixing.mix_counts(spark.createDataFrame([], SCHEMA)).count() == 0
