"""Exact deduplication of documents whose texts differ in white space only.

Frequent texts and ordinary ones take different ways to the same result.  A
frequent-items summary (Misra-Gries counters, merged over all tasks) proposes the
digests that many rows share; their winners are settled by one aggregation that
combines rows before the shuffle, and are broadcast, so rows of large groups are
decided where they are read.  All other digests are grouped and joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import WHITE_SPACE, keep, text_of

#: Digests the summary reports, which bounds the broadcast, and counters each task holds.
FREQUENT = 1_000
COUNTERS = 8_192


def winners(rows: DataFrame) -> DataFrame:
    """Per digest: the row with the most code points, then the smallest doc_id (null last), and the group's size."""
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id")))
    return rows.groupBy("digest").agg(first["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def exact_copies(docs: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Null texts count as
    empty, and empty texts are equal to each other.  Rows that repeat a doc_id are
    counted each and share its decision.  Other columns are ignored.
    """
    text = text_of(docs)
    rows = keep(
        docs.select(
            "doc_id",
            F.length(text).alias("chars"),
            F.sha2(F.regexp_replace(text, WHITE_SPACE + "+", ""), 256).alias("digest"),
        )
    )
    proposed = rows.select(
        F.explode(F.expr(f"approx_top_k(digest, {frequent}, {counters})")).alias("item")
    ).where("item.count > 1").select(F.col("item.item").alias("digest"))
    settled = keep(winners(rows.join(F.broadcast(proposed), "digest", "left_semi")))
    seen = rows.join(F.broadcast(settled), "digest", "left")
    large = seen.where(F.col("group_size").isNotNull())
    rest = seen.where(F.col("group_size").isNull()).select("doc_id", "chars", "digest")
    decided = large.select("digest", "doc_id", "keep_id", "group_size").unionByName(
        rest.join(winners(rest), "digest").select("digest", "doc_id", "keep_id", "group_size")
    )
    return decided.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns unchanged."""
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("kept_doc")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_doc"]), "left_semi")
