"""Find licence statements in documents by diagonal voting.

All runs of three words of a text are hashed and joined with those of the licence
texts below.  A match votes for its diagonal: the place in the document minus the
place in the licence text.  Many votes on one diagonal, or on neighbouring ones where
words were added or left out, mark a span that follows the licence text.  Spans are
then verified word by word against the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.common import broadcast_if_small, keep, text_of

GRAM = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices found by their wording as a whole, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation": "gpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "all rights reserved": "all-rights-reserved",
}


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), NOT_WORD), "")


def templates(spark: SparkSession) -> DataFrame:
    """The fixed table of licence texts: template, label, exact, wording (its words)."""
    rows = [(p, label, True) for p, label in PHRASES.items()] + [(p, label, False) for p, label in NOTICES.items()]
    made = [
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.split(F.lit(p), " ").alias("wording"))
        for i, (p, label, exact) in enumerate(rows)
    ]
    return spark.range(1).select(F.inline(F.array(*made)))


def grams(words: Column) -> Column:
    """Hashes of all runs of three words, in order."""
    return F.when(
        F.size(words) >= GRAM,
        F.transform(F.sequence(F.lit(0), F.size(words) - GRAM), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)])),
    ).otherwise(F.array().cast("array<bigint>"))


def license_spans(docs: DataFrame, min_score: float = 0.7, gap: int = 3) -> DataFrame:
    """Candidate spans: doc_id, template, first_word, n_words and votes (share of the template's hashes that hit)."""
    spark = docs.sparkSession
    known = templates(spark)
    placed = known.select("template", "exact", F.size("wording").alias("length"), F.posexplode(grams(F.col("wording"))).alias("t_pos", "gram"))
    found = docs.select("doc_id", words_of(text_of(docs)).alias("words")).select("doc_id", F.posexplode(grams(F.col("words"))).alias("pos", "gram"))
    hits = found.join(F.broadcast(placed), "gram").withColumn("diagonal", F.col("pos") - F.col("t_pos"))
    votes = hits.groupBy("doc_id", "template", "exact", "length", "diagonal").agg(
        F.count_distinct("t_pos").alias("votes"), F.min("pos").alias("from_pos"), F.max("pos").alias("to_pos")
    )
    # Neighbouring diagonals of a notice are one span; a phrase needs its diagonal whole.
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    new = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(in_order) > gap)
    spans = (
        votes.withColumn("span", F.sum(new.cast("int")).over(in_order))
        .groupBy("doc_id", "template", "exact", "length", "span")
        .agg(F.sum("votes").alias("votes"), F.min("from_pos").alias("first_word"), (F.max("to_pos") + GRAM).alias("end"))
    )
    share = F.least(F.lit(1.0), F.col("votes") / (F.col("length") - GRAM + 1))
    return spans.select("doc_id", "template", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), share.alias("votes")).where(
        (F.col("votes") >= 1.0) | (~F.col("exact") & (F.col("votes") >= min_score * 0.8))
    )


def scan_licenses(docs: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Licences named in each document of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the exact phrases), first_word and
    last_word (their smallest and largest start, from 0, else null), base_labels and
    labels (distinct, sorted, joined by commas; empty if none), score (1 for an exact
    phrase, else the share of a notice's words that stand in its span) and spans.
    Null texts are empty.  doc_id must be unique; rows without one get no findings.
    """
    by_doc = license_spans(docs, min_score).groupBy(F.col("doc_id").alias("span_doc")).agg(
        F.collect_list(F.struct("template", "first_word", "n_words")).alias("candidates")
    )
    known = templates(docs.sparkSession).agg(F.sort_array(F.collect_list(F.struct("template", "label", "exact", "wording"))).alias("known"))
    found = broadcast_if_small(keep(by_doc.join(F.broadcast(known))))
    words = F.col("words")

    def verified(c: Column) -> Column:
        t = F.get("known", c["template"])
        there = F.slice(words, c["first_word"] + 1, c["n_words"])
        share = F.when(t["exact"], (there == t["wording"]).cast("double")).otherwise(
            F.size(F.array_intersect(t["wording"], there)) / F.size(F.array_distinct(t["wording"]))
        )
        return F.struct(t["label"].alias("label"), t["exact"].alias("exact"), c["first_word"].alias("first_word"), c["n_words"].alias("n_words"), share.alias("score"))

    scanned = docs.select("doc_id", words_of(text_of(docs)).alias("words")).join(found, F.col("doc_id") == F.col("span_doc"), "left")
    checked = scanned.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.filter(F.transform("candidates", verified), lambda s: s["score"] >= min_score), F.array()).alias("spans"),
    )
    base = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(base, lambda s: s["first_word"].cast("long"))
    named = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return checked.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        named(base).alias("base_labels"),
        named(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
        "spans",
    )
