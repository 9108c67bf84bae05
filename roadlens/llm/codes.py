"""Compress vectors to short codes with integer arithmetic on value dictionaries.

A vector's components become integers, and the vector is cut into equal parts.  Each part
is replaced by the nearest entry of that part's codebook, which is learned from all
vectors.

Vectors are stored once in blocks.  A block keeps, for each dimension, the dictionary of
its distinct integers and every vector's place in it.  To compare all vectors with a
codebook, the squared differences of the distinct integers to all entries are tabulated;
the distance of a part is then a sum of looked-up table rows.  The rounds of learning and
the final coding all work on these blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import store

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
BLOCK = 8192  # vectors of a block; places fit into 16 bits
PLAIN = 1 << 24  # integers below this size can't overflow 64 bits in distances and sums


def exact(numbers) -> np.ndarray:
    """``numbers`` (whole floats or integers) as 64-bit integers, or as unbounded ones if any is large."""
    numbers = np.asarray(numbers)
    if numbers.size == 0 or np.abs(numbers).max() < PLAIN:
        return numbers.astype("int64")
    return np.array([int(n) for n in numbers.ravel()], dtype=object).reshape(numbers.shape)


def stored_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Store ``vectors`` (vec_id, label, vector) as blocks: ids, labels, sizes and values of the dictionaries, places."""
    label = vectors.schema["label"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                numbers = np.floor(part.column("vector").flatten().to_numpy(zero_copy_only=False) * scale).reshape(len(part), -1)
                found = [np.unique(column, return_inverse=True) for column in numbers.T]
                row = {
                    "ids": part.column("vec_id"),
                    "labels": part.column("label"),
                    "sizes": [len(values) for values, _ in found],
                    "values": b"".join(values.tobytes() for values, _ in found),
                    "places": b"".join(places.astype("<u2").tobytes() for _, places in found),
                }
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], "int32"), row[c]) for c in ("ids", "labels")]
                rest = [pa.array([row["sizes"]], pa.list_(pa.int32())), pa.array([row["values"]]), pa.array([row["places"]])]
                yield pa.RecordBatch.from_arrays([*lists, *rest], names=list(row))

    schema = f"ids array<bigint>, labels array<{label}>, sizes array<int>, values binary, places binary"
    return store(vectors.select("vec_id", "label", "vector").mapInArrow(encode, schema), "vector-blocks")


def dimensions(row) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The dictionary and the places of each dimension of a stored block."""
    values = np.frombuffer(row.values)
    places = np.frombuffer(row.places, "<u2").reshape(len(row.sizes), -1) if len(row.sizes) else []
    ends = np.cumsum(row.sizes)
    for size, end, place in zip(row.sizes, ends, places, strict=True):
        yield exact(values[end - size : end]), place


def nearest(part: list, entries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for ``count`` parts, ties to the lower index, and the squared distance."""
    distance = np.zeros((count, len(entries)), "int64")
    for (values, places), entry in zip(part, entries.T, strict=True):
        entry = exact(entry)
        if values.dtype != entry.dtype:
            values, entry = values.astype(object), entry.astype(object)
        distance = distance + ((values[:, None] - entry) ** 2)[places]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(count), best]


def bounds(width: int, parts: int) -> list[tuple[int, int]]:
    return [(i * width // parts, (i + 1) * width // parts) for i in range(parts)]


def learn_round(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Move every entry to the mean, rounded down, of the parts nearest to it; entries without any stay."""
    cuts = bounds(sum(c.shape[1] for c in codebooks), len(codebooks))

    def totals(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int, int], list[int]] = {}
        for frame in rows:
            for row in frame.itertuples():
                found = list(dimensions(row))
                for p, (start, end) in enumerate(cuts):
                    entries = codebooks[p]
                    best, _ = nearest(found[start:end], entries, row.n)
                    members = np.bincount(best, minlength=len(entries))
                    for d, (values, places) in enumerate(found[start:end]):
                        table = np.bincount(places.astype("int64") * len(entries) + best, minlength=len(values) * len(entries))
                        total = values @ table.reshape(len(values), -1).astype(values.dtype)
                        for e in np.flatnonzero(members).tolist():
                            s = sums.setdefault((p, e, d), [0, 0])
                            s[0] += int(members[e])
                            s[1] += int(total[e])
        rows = [(*key, n, str(total)) for key, (n, total) in sums.items()]
        yield pd.DataFrame(rows, columns=["part", "entry", "position", "n", "total"])

    made = blocks.select(F.size("ids").alias("n"), "sizes", "values", "places").mapInPandas(totals, "part int, entry int, position int, n long, total string")
    summed = made.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = [c.copy() for c in codebooks]
    for r in summed.collect():  # one row per component of the codebooks
        moved[r["part"]][r["entry"], r["position"]] = int(r["total"]) // r["n"]
    return moved


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Code every vector of ``vectors`` (vec_id, embedding, label), and return the codebooks too.

    Component x counts as floor(``scale`` * x).  Each part's codebook starts as that part of
    the vectors with the smallest vec_ids and is learned in ``rounds`` rounds over all
    vectors.  The codes are rows of vec_id, code (two hex digits a part), error (the
    squared distances to the entries, summed) and label_error (error summed over the rows
    with the same label; null labels count as one).  An error beyond 64 bits is null.

    Left out are vectors that are null, hold a null or non-finite component or one whose
    integer doesn't fit into 64 bits, and those of another length than most.  Repeated rows are
    coded alike.  With fewer vectors than entries, the codebooks are smaller.
    """
    fits = lambda x: x.isNotNull() & (F.abs(x) * scale < float(2**63))  # false for NaN, which Spark sorts above all numbers
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = known.where(F.col("vector").isNotNull() & F.forall("vector", fits) & F.col("vec_id").isNotNull())
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 0
    usable = usable.where(F.size("vector") == width)
    first = [r["vector"] for r in usable.orderBy("vec_id", "vector").limit(entries).collect()]
    start = np.array([[int(x) for x in np.floor(np.array(v) * scale)] for v in first], dtype=object).reshape(len(first), width)
    codebooks = [start[:, a:b] for a, b in bounds(width, parts)]
    blocks = stored_blocks(usable, scale)
    for _ in range(rounds if first else 0):
        codebooks = learn_round(blocks, codebooks)

    def code(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for row in frame.itertuples():
                found = list(dimensions(row))
                coded = [nearest(found[a:b], entry, len(row.ids)) for (a, b), entry in zip(bounds(width, parts), codebooks, strict=True)]
                digits = np.stack([best for best, _ in coded], axis=1).astype("uint8").tobytes().hex()
                errors = [int(e) if e < 2**63 else None for e in sum(e for _, e in coded)]
                codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pd.DataFrame({"vec_id": row.ids, "code": codes, "error": pd.Series(errors, dtype="Int64"), "label": list(row.labels)})

    label = vectors.schema["label"].dataType.simpleString()
    coded = store(blocks.mapInPandas(code, f"vec_id long, code string, error long, label {label}"), "vector-codes")
    total = F.when(F.count("error") == F.count(F.lit(1)), F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long"))
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    joined = coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error"), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for entry in c for x in entry).encode()).hexdigest()
