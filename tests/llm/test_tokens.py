"""Encoding, decoding and packing: exact round trips against the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from roadlens.llm import bpe, packing, tokens
from roadlens.llm.queries import ranks
from roadlens.llm.tokens import PATTERN, Encoder

from .rows import SCHEMA, documents, odd_texts

EXTRA = [" a", "a  b", "a   b", "a \n b", "a\n  b", "a  ", " ", "  ", "it's 12  3's", "a  b \x1c c", "<|endoftext|> x", "\t\tx  \n"]


@pytest.fixture(scope="module")
def vocabulary():
    return ranks(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})


def ids_of(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, vocabulary, library):
    texts = [t for t in odd_texts() if t != "x" * 70_000] + EXTRA
    encoded = bpe.encode_documents(documents(spark, texts), vocabulary)
    rows = bpe.decode_documents(encoded, vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert ids_of(r["ids"]) == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_empty_tables_and_repeated_rows(spark, vocabulary):
    assert bpe.encode_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["ids"])) for r in bpe.encode_documents(docs, vocabulary).collect()) == [(0, 0), (1, 8), (1, 8)]


def test_pieces_encode_like_whole_texts(vocabulary, library):
    encoder = Encoder(vocabulary, most=3)
    for text in [*EXTRA, "a b c d e f a b", ""]:
        assert ids_of(encoder.encode_text(text)) == library.encode_ordinary(text)


def test_packing_loses_nothing(spark, vocabulary, library):
    texts = [t for t in odd_texts() if t != "x" * 70_000] + EXTRA
    length, end = 64, len(vocabulary)
    rows = packing.pack_documents(documents(spark, texts), vocabulary, length=length).collect()
    found = {}
    for r in rows:
        ids, cu = ids_of(r["input_ids"]), r["cu_seqlens"]
        assert len(ids) == length and cu[0] == 0 and cu[-1] <= length and len(cu) == len(r["doc_ids"]) + 1
        assert all(i == end for i in ids[cu[-1] :])
        positions = packing.position_ids(cu, r["resets"])
        for doc_id, a, b in zip(r["doc_ids"], cu, cu[1:], strict=False):
            found.setdefault(doc_id, {}).update(zip(positions[a:b].tolist(), ids[a:b], strict=True))
    for i, text in enumerate(texts):
        assert [found[i][p] for p in range(len(found[i]))] == [*library.encode_ordinary(text or ""), end]


def test_best_fit_takes_the_fullest_sequence_with_room():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 65, 500).tolist()
    sequences = packing.best_fit(lengths, 64)
    expected, free = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [f for f in free if f >= lengths[i]]
        room = min(fits, default=64)
        if fits:
            free.remove(room)
        free.append(room - lengths[i])
        expected.append(room)
    assert sorted(i for s in sequences for i in s) == list(range(len(lengths)))
    assert sorted(64 - sum(lengths[i] for i in s) for s in sequences) == sorted(free)


def test_pipeline_decodes_what_it_encoded(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.queries, "ranks", lambda: {bytes([i]): i for i in range(256)})
    texts = ["one two", "ÀÉ ß 漢字", "a  b\n"]
    rows = corpus_pipeline.encode(spark, documents(spark, texts), "").collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}


def test_long_gaps_are_encoded_as_by_the_library(vocabulary, library, monkeypatch):
    encoder = Encoder(vocabulary)
    for text in ("\n" * 2_000_000, "a" + " " * 2_000_000 + "b"):
        assert library.decode(ids_of(encoder.encode_text(text))) == text
    monkeypatch.setattr(tokens, "LONG_GAP", re.compile(tokens.LONG_GAP.pattern.replace("100000", "3")))
    for text in ("a   b", "   ", "a    \n\n\n\tb  c", "\n\n\n\n", "x \xa0 \u3000y", "   a   ", "   \n"):
        assert ids_of(encoder.encode(text)) == library.encode_ordinary(text)
