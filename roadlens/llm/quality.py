"""Text quality from raw bytes: a small convolutional network in numpy.

Each byte is embedded by fixed traits of its character.  Learned filters slide over
the embedded text in steps.  Their maxima over overlapping chunks of it feed a hidden
layer, whose maxima over all chunks, whatever the length of the text, are combined
into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import labelled_sample, text_of

STEP = 4  # bytes between two positions of a filter; a filter spans two steps
BLOCK = 64  # positions in half a chunk; chunks overlap by half
FILTERS = 24
HIDDEN = 12
PIECE = 1 << 18  # bytes embedded at once, which bounds memory for long texts


def byte_traits() -> np.ndarray:
    """256 x 8 table: letter case, digits, spaces, marks, bytes beyond ASCII, and three spreading numbers."""
    b = np.arange(256)
    lower, upper = (b >= 97) & (b <= 122), (b >= 65) & (b <= 90)
    digit, space, high = (b >= 48) & (b <= 57), np.isin(b, [9, 10, 13, 32]), b >= 128
    mark = ~(lower | upper | digit | space | high)
    low = b & 31
    waves = [np.sin(low * 2.4), np.cos(low * 0.9), np.sin(low * 0.5 + 1)]
    return np.stack([upper, digit, space, mark, high, *[w * (lower | upper | mark) for w in waves]], 1).astype("float32")


TRAITS = byte_traits()
WIDTH = 2 * STEP * TRAITS.shape[1]


def windows(raw: bytes) -> np.ndarray:
    """Embedded bytes, one row of STEP bytes per position, filled up to whole chunks of spaces."""
    unit = STEP * BLOCK
    size = max(2 * unit, -(-len(raw) // unit) * unit)
    filled = np.full(size, 32, "uint8")
    filled[: len(raw)] = np.frombuffer(raw, "uint8")
    return TRAITS[filled].reshape(size // STEP, -1)


class ByteNetwork:
    """Weights of the network; ``probability`` covers every byte of a text."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.25, (WIDTH, FILTERS)).astype("float32")
        self.filter_bias = np.zeros(FILTERS, "float32")
        self.hidden = rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype("float32")
        self.hidden_bias = np.full(HIDDEN, 0.1, "float32")
        self.out = rng.normal(0, 0.3, HIDDEN).astype("float32")
        self.out_bias = np.zeros(1, "float32")

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def block_maxima(self, raw: bytes) -> np.ndarray:
        """Largest response of each filter in each half chunk."""
        found = []
        half = WIDTH // 2
        both = np.hstack([self.filters[:half], self.filters[half:]])
        for at in range(0, max(len(raw), 1), PIECE):
            y = windows(raw[at : at + PIECE + STEP]) @ both
            response = y[:, :FILTERS].copy()
            response[:-1] += y[1:, FILTERS:]
            blocks = response.reshape(-1, BLOCK, FILTERS).max(1)
            found.append(blocks[: PIECE // (STEP * BLOCK)] if at + PIECE < len(raw) else blocks)
        return np.vstack(found)

    def probability(self, raw: bytes) -> float:
        m = self.block_maxima(raw)
        chunks = np.tanh(np.maximum(m[:-1], m[1:]) + self.filter_bias) if len(m) > 1 else np.tanh(m + self.filter_bias)
        pooled = np.maximum(chunks @ self.hidden + self.hidden_bias, 0).max(0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.out + self.out_bias[0], -30, 30))))

    def gradient(self, raw: bytes, label: float, weight: float) -> list[np.ndarray]:
        """Gradient of the weighted log loss; maxima pass it to the positions that set them."""
        x = windows(raw)
        pairs = np.hstack([x, np.vstack([x[1:], np.zeros_like(x[:1])])])
        response = (pairs @ self.filters).reshape(-1, BLOCK, FILTERS)
        at = response.argmax(1)
        m = np.take_along_axis(response, at[:, None], 1)[:, 0]
        second = m[1:] > m[:-1]
        chunks = np.tanh(np.where(second, m[1:], m[:-1]) + self.filter_bias)
        h = chunks @ self.hidden + self.hidden_bias
        top = h.argmax(0)
        pooled = np.maximum(h[top, np.arange(HIDDEN)], 0)
        p = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.out_bias[0], -30, 30)))
        error = np.float32(weight * (p - label))
        d_pooled = error * self.out * (pooled > 0)
        d_hidden = chunks[top].T * d_pooled
        d_response = (self.hidden * d_pooled).T * (1 - chunks[top] ** 2)  # hidden units x filters
        rows = top[:, None] + second[top]
        positions = rows * BLOCK + at[rows, np.arange(FILTERS)]
        d_filters = np.einsum("hfw,hf->wf", pairs[positions], d_response)
        return [d_filters, d_response.sum(0), d_hidden, d_pooled, error * pooled, np.array([error])]


def train(texts: list[bytes], labels: list[int], epochs: int = 12, batch: int = 16, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit a network by Adam steps; both classes weigh the same.

    With one class only, or no rows, the network keeps its start but answers with the share of label 1.
    """
    net, rng = ByteNetwork(), np.random.default_rng(seed)
    y = np.asarray(labels, "float32")
    share = float(y.mean()) if len(y) else 0.5
    if share in (0.0, 1.0) or not len(y):
        net.out[:] = 0
        net.out_bias[:] = np.log((share + 0.01) / (1.01 - share))
        return net
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    steps = 0
    total = epochs * -(-len(y) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at : at + batch]
            grads = [net.gradient(texts[i], y[i], weight[i]) for i in rows]
            steps += 1
            now = rate * (1 - steps / (total + 1))
            for p, a, b, g in zip(net.parameters(), first, second, map(sum, zip(*grads, strict=True)), strict=True):
                g = g / len(rows)
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= now * (a / (1 - 0.9**steps)) / (np.sqrt(b / (1 - 0.999**steps)) + 1e-6)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 1_500, sample_chars: int = 8_192) -> ByteNetwork:
    """Learn from about ``sample`` labelled documents per label, ``labels`` having doc_id and label.

    Each gives at most ``sample_chars`` characters, which bounds what the session holds
    while it trains.  Scoring reads whole texts.
    """
    rows = labelled_sample(docs, labels, sample, sample_chars)
    return train([r["text"].encode() for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, network: ByteNetwork, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 likelier) and predicted for every row of ``docs`` (doc_id, text).

    Null texts are scored as empty ones, and repeated rows alike; other columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [network.probability(t.encode()) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": pd.Series(scores, dtype="float64")})

    scored = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
