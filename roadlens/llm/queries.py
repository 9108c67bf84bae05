"""The training-data operators applied to whole tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, codes, exact, licenses, lines, mixing, near, packing, phrases, quality, search, toxicity, urls
from roadlens.llm.common import table
from roadlens.llm.tokens import read_ranks

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Which addresses to take or leave; the longest rule that fits decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def labelled(spark: SparkSession, folder: str, column: str, held_out) -> DataFrame:
    """Labels of the rows that a model may learn from."""
    return table(spark, folder, "labels").where(~held_out).select("doc_id", F.col(column).alias("label"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), ranks())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = quality.fit_quality(docs, labelled(spark, folder, "quality", held_out))
    return quality.score_quality(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, labelled(spark, folder, "toxic", toxicity_held_out()))
    return toxicity.score_toxicity(docs, model).select("doc_id", toxicity_held_out().alias("held_out"), "score", "predicted")


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return lines.drop_recurring_lines(table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents")).drop("spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, similarity 0.85."""
    return near.near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return search.top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes decoded from them."""
    return bpe.digests(table(spark, folder, "documents"), ranks())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix_counts(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, among those that differ in white space only."""
    return exact.exact_copies(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take or leave every page, by its address."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of eight parts, with the digest of the codebooks."""
    coded, codebooks = codes.compress_vectors(table(spark, folder, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(codes.codebook_digest(codebooks)))
