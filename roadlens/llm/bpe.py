"""Byte-level BPE encoding and decoding with a global shuffle of distinct words.

Texts are cut into words, and every block of documents sends each of its distinct words
once, in one packed list per word bucket.  All lists of a bucket meet in one task, which
encodes each distinct word of the corpus once.  The ids go back to the blocks that asked
for them, where the texts are put together by position.  Decoding looks ids up in the table
of token bytes.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import text_of
from roadlens.llm.tokens import Encoder, pieces

BLOCK_CHARS = 4_000_000


def blocks(batches: Iterator[pa.RecordBatch]):
    """Group a task's rows into blocks: name, doc_ids, word places of each text, and the words.

    The name holds a digest of the texts, so the two readings of a block can't be mixed up.
    Texts are taken out of a batch one at a time, so a task holds words and places only.
    """
    partition, number = TaskContext.get().partitionId(), count()

    def empty():
        return defaultdict(count().__next__), blake2b(digest_size=8), [], []

    def made():
        words = [w[0] if isinstance(w, tuple) else " " + w for w in seen]
        return f"{partition}-{next(number)}-{digest.hexdigest()}", ids, places, words

    (seen, digest, ids, places), chars = empty(), 0
    for batch in batches:
        for doc_id, value in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            text = value.as_py()
            digest.update(text.encode() + b"\xff")
            first, *rest = pieces(text)
            ids.append(doc_id.as_py())
            places.append(np.fromiter([seen[(first,)], *map(seen.__getitem__, rest)], "<i4"))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield made()
                (seen, digest, ids, places), chars = empty(), 0
    if ids:
        yield made()


def packed(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers byte by byte: all lowest bytes first, all highest last, as those are mostly equal."""
    return zlib.compress(numbers.astype("<u4").view("uint8").reshape(-1, 4).T.tobytes(), 1)


def unpacked(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(raw), "uint8").reshape(4, -1).T).view("<u4").ravel()


def buckets_of(words: list[str], buckets: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), "int64", len(words))


def decoder(table: list[bytes]) -> Callable[[bytes], bytes]:
    """The function that turns a text's ids back into its bytes, by the table of token bytes."""
    return lambda ids: b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of every token by id."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        table[i] = token
    return table


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], round_trip: bool = False) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every row of ``docs`` (doc_id, text).

    With ``round_trip``, the ids are decoded again where they are put together, and
    decoded_sha256 has the SHA-256 of the decoded bytes.

    Null texts are empty and have no ids; repeated rows give repeated results; other
    columns are ignored.  ``docs`` is read twice and must give the same rows in the same
    order each time, as a stored table does; a difference raises an error.
    """
    spark = docs.sparkSession
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    tokens = spark.sparkContext.broadcast(token_table(ranks)) if round_trip else None
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, words in blocks(batches):
            lists = defaultdict(list)
            for bucket, word in zip(buckets_of(words, buckets).tolist(), words, strict=True):
                lists[bucket].append(word)
            made = [zlib.compress(json.dumps(part, ensure_ascii=False).encode(), 1) for part in lists.values()]
            columns = [pa.array([name] * len(made), pa.string()), pa.array(list(lists), pa.int32()), pa.array(made, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "words"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, ids, places, words in blocks(batches):
            columns = [
                pa.array([name], pa.string()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(p) for p in places]], pa.list_(pa.int32())),
                pa.array([packed(np.concatenate(places))], pa.binary()),
                pa.array([packed(buckets_of(words, buckets))], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "doc_ids", "lengths", "places", "buckets"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, last = Encoder(vocabulary.value), None
        for batch in batches:
            rows = []
            for bucket, words in zip(batch["bucket"], batch["words"], strict=True):
                if bucket != last:  # no other bucket has these words
                    encoder.clear()
                    last = bucket
                ids = [encoder[w[1:]] if w.startswith(" ") else encoder.encode(w) for w in json.loads(zlib.decompress(words))]
                rows.append((packed(np.array([len(i) for i in ids])), packed(np.frombuffer(b"".join(ids), "<u4"))))
            yield batch[["block", "bucket"]].assign(sizes=[r[0] for r in rows], ids=[r[1] for r in rows])

    def assemble(asked: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        if len(asked) != 1:
            raise ValueError("the documents changed between two readings; store them as a table first")
        row = asked.iloc[0]
        # Within a bucket the words kept their order.
        order = np.argsort(unpacked(row["buckets"]), kind="stable").tolist()
        by_place = [b""] * len(order)
        at = iter(order)
        for sizes, ids in answered.sort_values("bucket")[["sizes", "ids"]].itertuples(index=False):
            ends, raw = np.cumsum(unpacked(sizes)).tolist(), unpacked(ids).tobytes()
            for start, end in zip([0, *ends], ends, strict=False):
                by_place[next(at)] = raw[start:end]
        if next(at, None) is not None:
            raise ValueError("the documents changed between two readings; store them as a table first")
        places, ends = unpacked(row["places"]), np.cumsum(row["lengths"])
        ids = [b"".join(map(by_place.__getitem__, places[e - n : e].tolist())) for e, n in zip(ends, row["lengths"], strict=True)]
        made = pd.DataFrame({"doc_id": pd.Series([None if pd.isna(i) else int(i) for i in row["doc_ids"]], dtype="Int64"), "ids": ids})
        if tokens is None:
            return made
        decode = decoder(tokens.value)
        return made.assign(decoded_sha256=[sha256(decode(i)).hexdigest() for i in ids])

    words = texts.mapInArrow(word_lists, "block string, bucket int, words binary")
    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(encode, "block string, bucket int, sizes binary, ids binary")
    asked = texts.mapInArrow(positions, "block string, doc_ids array<long>, lengths array<int>, places binary, buckets binary")
    return asked.groupBy("block").cogroup(encoded.groupBy("block")).applyInPandas(
        assemble, "doc_id long, ids binary" + (", decoded_sha256 string" if round_trip else "")
    )


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded`` (the texts' bytes) to ``encoded`` (doc_id, ids) from the table of token bytes."""
    table = encoded.sparkSession.sparkContext.broadcast(token_table(ranks))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(decoded=list(map(decoder(table.value), batch["ids"])))

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, decoded binary")


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the bytes decoded from them, for every row of ``docs``."""
    return encode_documents(docs, ranks, round_trip=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )
