"""Vector codes, address verdicts and collocations against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from roadlens.llm import codes, phrases, urls

from .rows import documents, odd_texts

NAN, INF = float("nan"), float("inf")
VECTORS = "vec_id long, embedding array<float>, label int, code string"


def expected_codes(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label, _ in rows)
    width = len(kept[0][1])
    cut = lambda v: [v[p * width // parts : (p + 1) * width // parts] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min((distance(part, entry), e) for e, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[nearest(cut(v)[p], book)[1]].append(cut(v)[p])
            for e, found in members.items():
                book[e] = [sum(c) // len(found) for c in zip(*found, strict=True)]
    coded, per_label = [], Counter()
    for i, v, label in kept:
        found = [nearest(part, book) for part, book in zip(cut(v), books, strict=True)]
        error = sum(d for d, _ in found)
        coded.append((i, "".join(f"{e:02x}" for _, e in found), error, label))
        per_label[label] += error
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return sorted((i, c, e, per_label[label]) for i, c, e, label in coded), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("scale", [4096, 1 << 24])  # the larger one needs numbers beyond 64 bits
def test_vector_codes_match_brute_force(spark, scale):
    rng = random.Random(5)
    value = lambda: rng.choice([0.0, -0.0, 0.5, 1 / 3, -1.75, 2.0, rng.gauss(0, 1)])
    rows = [(i, [rng.choice([value(), 0.25]) for _ in range(16)], rng.choice([None, 1, 2]), "x") for i in range(300)]
    rows = [(i, spark_floats(v), label, x) for i, v, label, x in rows]
    rows += [rows[3], rows[3], (400, rows[0][1], None, "x")]
    odd = [(900, None, 1, "x"), (901, [None] * 16, 1, "x"), (902, [NAN] * 16, 1, "x"), (903, [INF] + [0.0] * 15, 1, "x"), (904, [1.0], 1, "x"), (905, [], 1, "x")]
    coded, books = codes.compress_vectors(spark.createDataFrame(rows + odd, VECTORS), parts=4, entries=5, rounds=3, scale=scale)
    expected, digest = expected_codes(rows, 4, 5, 3, scale)
    assert sorted(tuple(r) for r in coded.collect()) == expected
    assert codes.codebook_digest(books) == digest


def spark_floats(values):
    import numpy as np

    return [float(np.float32(v)) for v in values]


def test_vector_codes_of_few_or_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0] * 8, None, "x"), (None, [1.0] * 8, None, "x")], VECTORS)
    assert [tuple(r) for r in codes.compress_vectors(one)[0].collect()] == [(1, "00" * 8, 0, 0)]
    none = codes.compress_vectors(one.limit(0))
    assert none[0].count() == 0 and codes.codebook_digest(none[1]) == hashlib.sha256(b"").hexdigest()


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_parts_of_addresses(spark):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/en/": ("", "", None),
        "http://EXAMPLE.com/en/1?x=/#y": ("example.com", "/en/1", "example.com/en/"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://com": ("com", "", None),
        "x://a://b.net/es/\n?q": ("a:", "//b.net/es/\n", None),
        "https://b.NET/es/É?q": ("b.net", "/es/É", "net/es/"),
        "https://b.net#/es/": ("b.net", "", None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, score string")
    found = {r["page_id"]: r for r in urls.judge_urls(pages, RULES).collect()}
    for i, expected in enumerate(cases.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == expected
        if expected[2]:
            assert found[i]["verdict"] == RULES[expected[2]]
        else:
            assert found[i]["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in urls.judge_urls(pages.where("page_id < 3"), RULES).collect()} == {"allow"}


def expected_ratio(examples, text):
    """Log-likelihood difference per character by the definition, one context after the other."""
    total = 0.0
    for side, sign in ((True, 1), (False, -1)):
        follow = defaultdict(Counter)
        for example, accepted in examples:
            marked = f"\2{example}\3"
            for i in range(1, len(marked)):
                for n in range(min(i, urls.LONGEST - 1) + 1):
                    follow[marked[i - n : i]][marked[i]] += accepted is side
        marked = f"\2{text}\3"
        for i in range(1, len(marked)):
            chance = 1 / 256
            for n in range(min(i, urls.LONGEST - 1) + 1):
                seen = +follow[marked[i - n : i]]
                kinds, count = len(seen), sum(seen.values())
                if count:
                    chance = (seen[marked[i]] + kinds * chance) / (count + kinds)
            total += sign * math.log(chance)
    return total / (len(text) + 1)


def test_address_model_matches_its_definition(spark):
    rng = random.Random(8)
    examples = [("".join(rng.choices("ab/.", k=rng.randint(0, 9))), rng.random() < 0.5) for _ in range(60)]
    model = urls.count_sequences(spark.createDataFrame(examples, "address string, accepted boolean"))
    texts = ["", "a", "abab", "zz", "ab/zab", examples[0][0], "b" * 30]
    for text, score in zip(texts, model.scores(texts), strict=True):
        assert score == pytest.approx(expected_ratio(examples, text))


def test_addresses_without_a_rule_follow_similar_ones(spark):
    rng = random.Random(9)
    good, bad = ["garden", "library", "museum"], ["casino", "jackpot", "winbig"]
    # Made-up addresses; the rules decide those under .com and .net, and the models those under .org.
    rows = [f"https://{rng.choice(words)}{rng.randint(1, 99)}.{end}/p/{rng.randint(1, 999)}" for words, end in [(good, "com"), (bad, "net")] * 200]
    new = [f"https://{w}{rng.randint(100, 999)}.org/p/{rng.randint(1, 999)}" for w in good + bad]
    pages = spark.createDataFrame(list(enumerate(rows + new)), "page_id long, url string")
    found = urls.judge_urls(pages, {"com/": "allow", "net/": "block"}).where(f"page_id >= {len(rows)}").orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["allow"] * 3 + ["block"] * 3


def expected_collocations(rows, min_count, top, contained):
    counts, n = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        most = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    most[p[i : i + size]] = max(most[p[i : i + size]], a)
        ranked = []
        for p, a in candidates.items():
            score, k = min((phrases.PRECISION * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * most[p] < contained * a:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            out.append((lang, i + 1, p.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.mark.parametrize("bits", [64, 9])  # with nine bits, most fingerprints are shared by several phrases
def test_collocations_match_brute_force(spark, bits):
    rng = random.Random(7)
    words = [*"abcdefgh", "É", "漢字", "The", "x" * 70_000]
    weights = [20, 15, 10, 8, 5, 4, 3, 2, 2, 2, 2, 0.02]
    text = lambda: "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "?!"]) for w in rng.choices(words, weights, k=rng.randint(1, 60)))
    texts = odd_texts() + [text() for _ in range(150)] + ["new york is new"] * 40
    docs = documents(spark, texts).selectExpr("doc_id", "text", "case doc_id % 3 when 0 then 'en' when 1 then 'de' end as lang", "'x' as phrase", "1 as pointer")
    rows = [(t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    found = phrases.collocations(docs, min_count=4, top=70, bits=bits).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected_collocations(rows, 4, 70, 80))


def test_collocations_of_empty_tables(spark):
    assert phrases.collocations(documents(spark, ["a b"]).limit(0)).count() == 0
    assert phrases.collocations(documents(spark, [None, "", "a b"])).count() == 0
