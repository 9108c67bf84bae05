"""Exact search for the vectors with the largest inner products.

Vectors are packed into blocks.  A cell is a block of queries and a group of vectors, which pass
by block after block, so a task holds one block of each and the best vectors found so far.
The mean and the deviation of each segment
of a vector bound its distance to a query from below; with the lengths known, a lower
bound of the distance is an upper bound of the inner product.  Bounds are computed
coarse to fine, and only what could still enter a query's list is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 8192
VECTORS_PER_BLOCK = 4096
CELLS = 256  # at least, if there are as many blocks
TILE = 512  # queries that meet a block of vectors at once
#: Numbers of segments, coarse to fine.
RESOLUTIONS = (4, 16)


def as_integers(vector: Column, scale: int = 64) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows, in the smallest integer type that holds them; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    low, high = (values.min(), values.max()) if len(values) else (0, 0)
    out = np.zeros((len(lengths), max(1, lengths.max(initial=0))), np.promote_types(np.min_scalar_type(min(low, -1)), np.min_scalar_type(min(-high, -1) - 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack (part, vec_id, vector) into rows of at most ``size`` vectors of one part: part, ids, numbers, type."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "vec_id"))
            numbers = matrix(batch.column("vector"))
            order = np.argsort(part, kind="stable")
            for of_part in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                for i in range(0, len(of_part), size):
                    at = of_part[i : i + size]
                    row = {"part": int(part[at[0]]), "ids": ids[at].astype("int64").tobytes(), "numbers": numbers[at].tobytes(), "type": numbers.dtype.str}
                    yield pa.RecordBatch.from_pylist([row])

    return vectors.select(F.col("part").cast("long"), F.col("vec_id").cast("long"), "vector").mapInArrow(pack, "part long, ids binary, numbers binary, type string")


def unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row.ids, "int64")
    return ids, np.frombuffer(row.numbers, row.type).reshape(len(ids), -1)


def fitted(x: np.ndarray, width: int) -> np.ndarray:
    """``x`` with ``width`` columns: the first ones, or filled up with zeros."""
    return np.pad(x[:, :width], ((0, 0), (0, max(0, width - x.shape[1]))))


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that their inner product bounds that of the vectors."""
    width = -(-x.shape[1] // segments)
    x = np.pad(x, ((0, 0), (0, segments * width - x.shape[1]))).reshape(len(x), segments, width)
    return np.hstack([x.mean(2), x.std(2)]) * width**0.5


def strongest(scores: np.ndarray, alive: np.ndarray, k: int) -> np.ndarray:
    """Which of the ``alive`` are among the ``k`` largest of their row, ties to the earlier ones; some more ties may stay."""
    if scores.shape[1] <= k:
        return alive
    scores = np.where(alive, scores, -np.inf)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    ties = alive & (scores == least)
    return (scores > least) | (ties & (np.cumsum(ties, axis=1) <= k))


class Best:
    """The ``k`` best vectors so far of every query of a block, ties to the smaller vec_id; never the query's own row."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]], k: int):
        width = max(x.shape[1] for _, x in parts)
        self.own, self.k = np.concatenate([ids for ids, _ in parts]), k
        self.exact = np.vstack([fitted(x, width).astype("float64") for _, x in parts])
        self.short = self.exact.astype("float32")
        self.largest = np.abs(self.exact).max()
        self.bounds = [statistics(self.exact, s).astype("float32") for s in RESOLUTIONS]
        self.scores = np.full((len(self.own), k), -np.inf)
        self.ids = np.full((len(self.own), k), np.iinfo("int64").max)

    def meet(self, ids: np.ndarray, x: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], fitted(x[order], self.exact.shape[1]).astype("float64")
        bounds = [statistics(x, s).astype("float32") for s in RESOLUTIONS]
        # Sums of integers below 2**24 are exact in the short type, too.
        is_short = self.largest * np.abs(x).max() * x.shape[1] < 2**24
        q, x = (self.short, x.astype("float32")) if is_short else (self.exact, x)
        for start in range(0, len(q), TILE):
            self._meet(slice(start, start + TILE), q, ids, x, bounds)

    def _meet(self, rows: slice, q: np.ndarray, ids: np.ndarray, x: np.ndarray, bounds: list[np.ndarray]) -> None:
        q, own, least = q[rows], self.own[rows], self.scores[rows, -1]
        columns, alive = np.arange(len(ids)), np.ones((len(q), len(ids)), bool)
        if np.isfinite(least).any():
            for mine, others in zip(self.bounds, bounds, strict=True):
                mine, others = mine[rows], others[columns]
                slack = 1e-5 * (1 + np.linalg.norm(mine, axis=1) * np.linalg.norm(others, axis=1).max(initial=0))
                alive &= mine @ others.T >= (least - slack).astype("float32")[:, None]
                some = alive.any(0)
                columns, alive = columns[some], alive[:, some]
        same = np.flatnonzero(np.isin(ids[columns], own))
        alive[:, same] &= ids[columns[same]] != own[:, None]
        if np.count_nonzero(alive) * 50 < alive.size:
            r, c = np.nonzero(alive)
            scores = np.einsum("ij,ij->i", q[r], x[columns[c]])
        else:
            products = q @ x[columns].T
            alive &= products >= least[:, None]
            if np.count_nonzero(alive) > 2 * self.k * len(q):
                alive = strongest(products, alive, self.k)
            r, c = np.nonzero(alive)
            scores = products[r, c]
        found = ids[columns[c]]
        better = (scores > least[r]) | ((scores == least[r]) & (found < self.ids[rows][r, -1]))
        if better.any():
            self._enter(r[better] + rows.start, found[better], scores[better])

    def _enter(self, r: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, at = np.unique(r, return_inverse=True)
        at = np.concatenate([np.repeat(np.arange(len(rows)), self.k), at])
        ids, scores = np.concatenate([self.ids[rows].ravel(), ids]), np.concatenate([self.scores[rows].ravel(), scores])
        order = np.lexsort((ids, -scores, at))
        first = np.searchsorted(at[order], np.arange(len(rows)))
        kept = order[first[:, None] + np.arange(self.k)]
        self.ids[rows], self.scores[rows] = ids[kept], scores[kept]

    def table(self) -> pd.DataFrame:
        r, c = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({"query_id": self.own[r], "vec_id": self.ids[r, c], "score": self.scores[r, c].astype("int64")})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` largest inner products of every query vector with all others.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries among its
    rows.  Components x count as floor(scale * x), below 2**24 in size, so products are exact
    integers.  Returns query_id, rank (from 1; ties to the smaller vec_id), vec_id and
    score.  Vectors that are null, or hold a null or non-finite component, take no part; shorter ones are
    filled up with zeros.  Rows with the query's own vec_id are not its results.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull())
    n, n_queries = usable.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    n_blocks = max(1, -(-n_queries // QUERIES_PER_BLOCK))
    groups = max(1, min(-(-n // VECTORS_PER_BLOCK), -(-CELLS // n_blocks)))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    vector = as_integers(F.col("embedding"), scale).alias("vector")
    dealt = usable.where(is_query).select(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("part"), "vec_id", vector)
    packed = ["ids", "numbers", "type"]
    queries = blocks(dealt, QUERIES_PER_BLOCK).withColumn("group", numbers(groups))
    queries = queries.select((F.col("part") * groups + F.col("group")).alias("cell"), F.lit(False).alias("passing"), *packed)
    passing = blocks(usable.select(F.lit(0).alias("part"), "vec_id", vector), VECTORS_PER_BLOCK).withColumn("block", numbers(n_blocks))
    passing = passing.select((F.col("block") * groups + F.pmod(F.xxhash64("ids"), F.lit(groups))).alias("cell"), F.lit(True).alias("passing"), *packed)
    cells = queries.union(passing).repartition(n_blocks * groups, "cell").sortWithinPartitions("cell", "passing")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, parts, best = None, [], None
        for row in (row for batch in batches for row in batch.itertuples()):
            if row.cell != cell:
                if best:
                    yield best.table()
                cell, parts, best = row.cell, [], None
            if not row.passing:
                parts.append(unpacked(row))
            elif parts:
                best = best or Best(parts, k)
                best.meet(*unpacked(row))
        if best:
            yield best.table()

    found = cells.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
