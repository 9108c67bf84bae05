"""Pack token ids of documents into sequences of one length for training.

Documents are tokenised and packed where they are read, so no text is shuffled.
Overlong documents are split without loss.  Pieces go, longest first, into the fullest
sequence that still has room (best fit decreasing); a segment tree over the free
capacities finds it in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roadlens.llm.common import text_of
from roadlens.llm.tokens import Encoder


class FreeSpace:
    """Open sequences by free capacity; a segment tree finds the smallest capacity of at least n."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)  # of open sequences below each node
        self.open: dict[int, list[int]] = {}

    def add(self, free: int, sequence: int) -> None:
        self.open.setdefault(free, []).append(sequence)
        self._change(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (free, sequence) of the best fit, or None."""
        node = needed + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.size
        self._change(free, -1)
        return free, self.open[free].pop()

    def _change(self, free: int, by: int) -> None:
        node = free + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` (each at most ``capacity``) by sequence, longest first."""
    free, sequences = FreeSpace(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, at = free.take(lengths[i]) or (capacity, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
        if room > lengths[i]:
            free.add(room - lengths[i], at)
    return sequences


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], length: int = 2048, end_id: int | None = None, pieces_at_once: int = 8192) -> DataFrame:
    """Pack every text of ``docs`` (doc_id, text) into rows of ``length`` token ids.

    One row per sequence: shard and sequence (its place in the output), input_ids (the
    row of the id matrix, little-endian unsigned 32-bit integers, filled up with
    ``end_id``), cu_seqlens (cumulative segment lengths from 0), and per segment doc_ids and
    resets, the position in its document at which the segment starts: 0, or the place where a long
    document goes on.  Each document ends with ``end_id``, by default the first id
    after the vocabulary.  Null and empty texts hold that id alone.  At most ``pieces_at_once`` short pieces are
    packed together, which bounds a task's memory.
    """
    end = len(ranks) if end_id is None else end_id
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = "shard int, sequence long, input_ids binary, cu_seqlens array<int>, doc_ids array<long>, resets array<int>"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, made = Encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        stop, size = np.asarray([end], "<u4").tobytes(), 4 * length

        def rows(parts: list[tuple], groups: list[list[int]]) -> pd.DataFrame:
            nonlocal made
            out = []
            for group in groups:
                chosen = [parts[i] for i in group]
                ids = b"".join(p[2] for p in chosen)
                ends = np.cumsum([0, *(len(p[2]) // 4 for p in chosen)]).tolist()
                out.append((shard, made, ids + stop * (length - len(ids) // 4), ends, [p[0] for p in chosen], [p[1] for p in chosen]))
                made += 1
            return pd.DataFrame(out, columns=["shard", "sequence", "input_ids", "cu_seqlens", "doc_ids", "resets"])

        short: list[tuple] = []
        for batch in batches:
            full: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids = encoder.encode_text(text) + stop
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                for at in range(0, len(ids), size):
                    part = (doc_id, at // 4, ids[at : at + size])
                    (full if len(part[2]) == size else short).append(part)
                if len(full) >= 256:
                    yield rows(full, [[i] for i in range(len(full))])
                    full = []
                if len(short) >= pieces_at_once:
                    groups = best_fit([len(p[2]) // 4 for p in short], length)
                    yield rows(short, groups)
                    short = []
            if full:
                yield rows(full, [[i] for i in range(len(full))])
        if short:
            yield rows(short, best_fit([len(p[2]) // 4 for p in short], length))

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
    return texts.mapInPandas(pack, schema)


def position_ids(cu_seqlens: list[int], resets: list[int]) -> np.ndarray:
    """Positions of a sequence's tokens, starting anew with each segment."""
    return np.concatenate([np.arange(r, r + b - a) for a, b, r in zip(cu_seqlens[:-1], cu_seqlens[1:], resets, strict=True)])


def write_packed(packed: DataFrame, path: str) -> None:
    """Store packed sequences as Parquet files, one row of the id matrix per record."""
    packed.write.parquet(path)
