"""Exact copies and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from roadlens.llm import exact, near

from .rows import SCHEMA, documents, odd_texts, sentence


def expected_copies(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
        for k, g in groups.items()
        for _, i in g
    }


def test_exact_copies_match_brute_force(spark):
    rng = random.Random(2)
    texts = odd_texts() + [f" {w} " * rng.randint(1, 2) for w in rng.choices("abcdef", k=200)]
    found = exact.exact_copies(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == expected_copies(enumerate(texts))


def test_frequent_and_ordinary_digests_take_different_ways_to_one_result(spark):
    docs = documents(spark, ["a"] * 50 + ["b", "b ", "c"])
    few = {tuple(r) for r in exact.exact_copies(docs, frequent=1, counters=8).collect()}
    assert few == {tuple(r) for r in exact.exact_copies(docs).collect()}
    assert exact.drop_exact_copies(docs).count() == 3
    assert exact.drop_exact_copies(docs).columns == docs.columns


def test_copies_of_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact.exact_copies(empty).count() == 0
    assert near.near_duplicates(empty).count() == 0


def shingles(text, width):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))
    n = min(width, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def expected_classes(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(25):
        base = sentence(rng, 120)
        texts += [base, base.upper(), *(edited(rng, base, rng.randint(1, 9)) for _ in range(4))]
    chain = sentence(rng, 100).split()  # each text near the next, the ends far apart
    texts += [" ".join(chain[i : i + 70]) for i in range(0, 30, 2)]
    for width, percent in ((3, 85), (5, 80)):
        found = {tuple(r) for r in near.near_duplicates(documents(spark, texts), width, percent).collect()}
        assert found == expected_classes(texts, width, percent)


def test_a_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(4)
    base = sentence(rng, 300)
    texts = [edited(rng, base, 1) for _ in range(300)] + [sentence(rng, 50) for _ in range(20)]
    found = near.near_duplicates(documents(spark, texts)).where("component_id = 0").count()
    assert found == 300
    assert near.drop_near_duplicates(documents(spark, texts)).count() == 21


@pytest.mark.parametrize("percent", [85, 60])
def test_copies_around_the_threshold_match_brute_force(spark, percent):
    """Copies of one text, most of them just too far from it, in families that share some of their changes."""
    rng = random.Random(6)
    base = sentence(rng, 150)
    texts = [base]
    for _ in range(12):
        parent = edited(rng, base, rng.randint(1, 14))
        texts += [parent, *(edited(rng, parent, rng.randint(0, 4)) for _ in range(9))]
    texts += [edited(rng, base, rng.randint(0, 20)) for _ in range(200)]
    rng.shuffle(texts)
    found = {tuple(r) for r in near.near_duplicates(documents(spark, texts), 3, percent).collect()}
    expected = expected_classes(texts, 3, percent)
    assert percent < 85 or 20 < len({r[2] for r in expected}) < len(texts) - 50
    assert found == expected


def test_copies_that_share_changes_are_not_all_paired(spark, monkeypatch):
    """Changes to three frequent words recur in many copies of a text; a few pairs per copy still find every link."""
    rng = random.Random(7)
    base = sentence(rng, 150).split()
    texts = []
    for _ in range(600):
        changed = set(rng.sample(range(len(base)), rng.randint(0, 14)))
        texts.append(" ".join(rng.choice(("ka", "to", "mi")) if i in changed else w for i, w in enumerate(base)))
    crowded_pairs, made = near.crowded_pairs, []

    def counted(*args):
        pairs = near.stored(crowded_pairs(*args))
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(near, "crowded_pairs", counted)
    found = {tuple(r) for r in near.near_duplicates(documents(spark, texts), 3, 85).collect()}
    assert found == expected_classes(texts, 3, 85)
    assert 0 < sum(made) < 10 * len(texts)


def test_documents_alone_in_their_nodes_are_left_out_early(spark, monkeypatch):
    """Only the two similar documents go on to the steps that work on nodes."""
    rng = random.Random(8)
    texts = [sentence(rng, 80) for _ in range(200)]
    texts.append(texts[0] + " end")
    stored, rows = near.stored, []

    def counted(df):
        table = stored(df)
        if "node" in table.columns:
            rows.append(table.count())
        return table

    monkeypatch.setattr(near, "stored", counted)
    assert near.near_duplicates(documents(spark, texts)).where("not kept").count() == 1
    assert 0 < max(rows) <= 2 * near.TREES


def test_rows_without_an_id_are_not_linked(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert {tuple(r)[2] for r in near.near_duplicates(docs).collect()} == {None, 1}
    assert near.drop_near_duplicates(docs).count() == 2
