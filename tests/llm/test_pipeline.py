"""The corpus pipeline as a whole and stage by stage, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadlens.llm import lines, mixing

from .rows import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = "you are a worthless idiot and a disgusting loser"


@pytest.fixture(scope="module")
def corpus():
    """Clean documents, toxic ones, a shared passage and a near copy; the insults are invented."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    texts = [f"{sentence(rng, 80)}\n{sentence(rng, 30)}" for _ in range(60)]
    texts[5] += "\n" + passage
    texts[9] += "\n" + passage
    texts[20] = texts[19].replace("\n", " ")  # other lines, so that only the document as a whole recurs
    toxic = {i: f"{sentence(rng, 10)} {INSULTS} {sentence(rng, 10)}" for i in range(60, 90)}
    return texts + list(toxic.values()) + ["", None], set(toxic), passage


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    texts, toxic, _ = corpus
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "xx", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_every_stage_does_its_part(spark, corpus, folder):
    texts, toxic, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        rows = result.collect()
        assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
        kept[name] = rows
        docs = spark.createDataFrame(rows, SCHEMA)
    ids = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    assert ids["toxicity"] == set(range(len(texts))) - toxic
    assert ids["line_dedup"] == ids["toxicity"]
    assert [r["doc_id"] for r in kept["line_dedup"] if passage in (r["text"] or "")] == [5]
    assert ids["toxicity"] - ids["near_dedup"] == {20}
    assert ids["mixing"] <= ids["near_dedup"]


def test_the_pipeline_returns_ids_of_the_mixed_texts(spark, folder, corpus):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and not {r["doc_id"] for r in rows} & corpus[1]
    whole = {hashlib.sha256((t or "").encode()).hexdigest() for t in corpus[0]}
    assert sum(r["decoded_sha256"] in whole for r in rows) > len(rows) / 2


def test_the_pipeline_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_any_column_name_may_be_there_already(spark):
    names = ["cut_lines", "cut_doc", "cleaned_text", "taken_doc", "mixed_text", "turn", "shard", "parts", "words", "line_no"]
    docs = spark.createDataFrame([(1, "one line here now\nb"), (2, "one line here now\nc")], "doc_id long, text string").withColumn("source", F.lit("s"))
    docs = docs.select("*", *[F.lit("kept").alias(n) for n in names])
    cleaned = lines.drop_recurring_lines(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in cleaned] == ["one line here now\nb", "c"]
    mixed = mixing.mix_documents(docs).collect()
    assert mixed and all(r[n] == "kept" for r in [*cleaned, *mixed] for n in names)


def test_shards_draw_from_all_sources_by_their_share(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 50), "xx", "ab"[i % 2], 0) for i in range(600)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), block_words=50, shard_words=9_000, shard_column="part")
    counts = Counter((r["part"], r["source"]) for r in mixed.collect())
    shards = {part for part, _ in counts}
    assert shards == set(range(5))
    share = sum(n for (_, s), n in counts.items() if s == "a") / sum(counts.values())
    for part in shards:
        a, b = counts[part, "a"], counts[part, "b"]
        assert abs(a - share * (a + b)) < 4 * (share * (1 - share) * (a + b)) ** 0.5
    places = mixed.select("part", F.spark_partition_id().alias("p")).distinct().groupBy("part").count().collect()
    assert all(r["count"] == 1 for r in places)
