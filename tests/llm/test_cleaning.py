"""Recurring lines, licences, quality and toxicity on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from roadlens.llm import licenses, lines, quality, toxicity

from .rows import SCHEMA, documents, odd_texts, sentence


def test_recurring_lines_go_and_the_first_stays(spark):
    rng = random.Random(1)
    passage = sentence(rng, 60)
    words = passage.split()
    varied = " ".join([*words[:20], "other", *words[21:]])
    own = [sentence(rng, 9) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", f"{own[2]}\n{varied}\n{own[2]}", own[3], own[3], "page 1 of 9 seen\nx", "page 2 of 9 seen\ny"]
    cleaned = {r["doc_id"]: r for r in lines.drop_recurring_lines(documents(spark, texts)).collect()}
    expected = [texts[0], own[1], f"{own[2]}\n{own[2]}", own[3], own[3], texts[5], "y"]
    assert [cleaned[i]["text"] for i in range(len(texts))] == expected
    assert [cleaned[i]["n_chars"] for i in range(len(texts))] == [len(t) for t in expected]
    assert [cleaned[i]["dropped_lines"] for i in range(len(texts))] == [0, 1, 1, 0, 0, 0, 1]


def test_long_lines_recur_with_words_changed_all_over(spark):
    words = sentence(random.Random(6), 60).split()
    changed = lambda every, new: " ".join(new if i % every == 5 else w for i, w in enumerate(words))
    texts = [" ".join(words), f"{changed(12, 'other')}\nfirst", f"{changed(6, 'more')}\nsecond"]
    assert [r["text"] for r in lines.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [texts[0], "first", texts[2]]


def test_lines_of_numbers_recur_only_with_the_same_numbers(spark):
    names = "north east south west upper lower"
    rows = ["1 2 3 4", "sum 10 20 30 40", f"{names} 1 2 3 4 5 6", " ".join(map(str, range(30)))]
    others = ["5 6 7 8", "sum 11 21 31 41", "north east blue black white lower 6 5 4 3 2 1", " ".join(map(str, range(30, 60)))]
    texts = ["\n".join(rows), "\n".join(others), "\n".join([rows[0], others[1], "end"])]
    assert [r["text"] for r in lines.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [*texts[:2], "end"]


def test_short_lines_recur_with_the_same_text(spark):
    texts = ["All rights reserved.\nPage 1", "one\n\nAll rights reserved. \nPage 2", "All rights reserved.\nPage 2\n"]
    assert [r["text"] for r in lines.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [texts[0], "one\n\nPage 2", ""]


def test_lines_of_odd_documents(spark):
    texts = odd_texts()
    docs = documents(spark, texts[:10])
    assert {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(docs).collect()} == dict(enumerate(texts[:10]))
    no_id = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e\nx"), (1, "a b c d e\ny")], "doc_id long, text string")
    assert sorted(r["text"] for r in lines.drop_recurring_lines(no_id).collect()) == ["a b c d e", "a b c d e\nx", "a b c d e\ny"]
    assert lines.drop_recurring_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def expected_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(licenses.UPPER, licenses.LOWER)))
    found = []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_licence_phrases_match_brute_force(spark):
    texts = odd_texts() + [
        "Under the MIT License. under the mit license under the MIT, license",
        "CC BY-NC 4.0, cc by nc cc by nc Apache License, Version 2.0",
        "under the mit licensed apache license version",
        "é under the MIT License",
        "pre " * 500 + "CC-BY-NC",
    ]
    rows = licenses.scan_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == expected_base(texts[r["doc_id"]])
        assert 0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changed_notices_are_found_on_neighbouring_diagonals(spark):
    notice = next(iter(licenses.NOTICES)).split()
    changed = [*notice[:12], "truly", *notice[12:25], *notice[26:]]
    texts = ["before " * 30 + " ".join(changed) + " after", " ".join(notice[:8]), sentence(random.Random(1), 200)]
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found == {0: "mit", 1: "", 2: ""}


def test_quality_learns_marks_and_reads_whole_texts(spark):
    rng = random.Random(2)
    good = [sentence(rng, 80) for _ in range(60)]
    bad = [" ".join(w + "#%&" for w in t.split()) for t in good]  # deliberately spoilt texts
    texts = [x for pair in zip(good, bad, strict=True) for x in pair]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(81, None)], "doc_id long, label int")
    network = quality.fit_quality(docs, labels)
    rows = {r["doc_id"]: r["predicted"] for r in quality.score_quality(docs, network).collect()}
    assert np.mean([rows[i] == 1 - i % 2 for i in range(80, 120)]) > 0.9
    long = sentence(rng, 60_000)
    assert network.probability((long + " " + bad[0] * 3).encode()) < network.probability(long.encode())
    odd = quality.score_quality(documents(spark, odd_texts()), network).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in odd)


def test_quality_without_labels_answers_evenly(spark):
    empty = spark.createDataFrame([], "doc_id long, label int")
    network = quality.fit_quality(documents(spark, ["a"]), empty)
    assert abs(network.probability(b"anything") - 0.5) < 1e-6


def test_gradient_matches_finite_differences():
    network = quality.ByteNetwork()
    raw = sentence(random.Random(3), 200).encode()

    def loss():
        p = network.probability(raw)
        return -np.log(p)

    for p, g in zip(network.parameters()[2:], network.gradient(raw, 1.0, 1.0)[2:], strict=True):
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        before, p[at] = p[at], p[at] + 1e-2
        up = loss()
        p[at] = before - 1e-2
        down = loss()
        p[at] = before
        assert abs((up - down) / 2e-2 - g[at]) < 0.05 * abs(g[at]) + 1e-3


def toxic_model(spark):
    """Trained on made-up texts in which the insults "grobnik" and "smelfar" mark toxic ones."""
    rng = random.Random(4)
    texts = []
    for i in range(300):
        words = sentence(rng, 60).split()
        if i % 3 == 0:
            for insult in ("grobnik", "smelfar"):
                words.insert(rng.randrange(60), insult)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, label int")
    return docs, toxicity.fit_toxicity(docs, labels)


def test_toxicity_finds_disguised_words(spark):
    docs, model = toxic_model(spark)
    rows = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(rows[i] == int(i % 3 == 0) for i in range(240, 300))
    for disguised in ("gr0bn1k", "g r o b n i k", "g.r.o.b.n.i.k", "groooobnik", "$melf@r", "SMELFAR", "sm3lf4r!!"):
        assert model.score(f"kato mire {disguised} suno") > 0.3, disguised
    clean = "kato mire 2024 suno a b 10.5 la vi x1"
    assert model.score(clean) < 0.3
    assert toxicity.drop_toxic(docs, model).count() == 200
    odd = toxicity.score_toxicity(documents(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(r["score"] < 0.3 for r in odd)


def test_toxicity_finds_further_disguises(spark):
    _, model = toxic_model(spark)
    # Made-up disguises of the made-up insults: look-alikes at the end, doubled letters, wide gaps, long runs.
    spaced = " ".join("katomiresunolavi" + "grobnik" + "katomire")
    disguises = ["smelf4r", "grobn!k", "5me1far", "groobnik", "smelfarr", "g  r  o  b  n  i  k", "g - r - o - b - n - i - k", spaced, "kato_" * 12 + "gr0bnik" + "_mire" * 6]
    for disguised in disguises:
        assert model.score(f"kato mire {disguised} suno") > 0.3, disguised
    words = toxicity.ToxicWords(model.channel, {"worthless": 9.0, "idiot": 9.0, "loser": 9.0}, -5.0, frozenset({"looser"}))
    for disguised in ("worthle55", "worthle$$", "idi0t5", "iddiot"):
        assert words.score(f"a {disguised} thing") > 0.3, disguised
    assert words.score("a loserr") > 0.3 > words.score("a looser fit")


def test_copies_do_not_make_their_words_toxic():
    channel = toxicity.Channel(np.ones((27, 27, 27)))
    rng = random.Random(5)
    copied = sentence(rng, 40)
    texts = [copied] * 100 + [sentence(rng, 40) for _ in range(200)]
    assert not toxicity.learn_words(channel, texts, [1] * 100 + [0] * 200).weights
