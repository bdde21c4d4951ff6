"""Text quality by a byte-level convolutional network, in numpy.

A text is read as bytes in overlapping chunks that cover all of it. Learned
filters, each as wide as a few bytes, slide over every chunk; the largest
response of a filter in a chunk is kept. A small dense layer scores each chunk
from its filters, the chunk scores are averaged, and a logistic function turns
the average into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyrisk.llm.texts import held_out, keep_texts, map_texts, text_table, training_rows

CHUNK = 256          # bytes per chunk, without the overlap of one filter width
WIDTH = 5            # bytes that a filter sees
FILTERS = 24
HIDDEN = 16
SAMPLE_ROWS = 4000   # labelled rows that the network is trained on, half of each class
SAMPLE_BYTES = 1 << 16
STEPS = 400          # training steps of about BATCH chunks each, however small the sample is
BATCH = 512
KEEP_AT = 0.3        # a score from here on counts as good


@dataclass
class ByteCnn:
    """Weights: one row per (offset in the filter, byte), then the dense layers."""

    taps: np.ndarray     # WIDTH x 256 x FILTERS
    hidden: np.ndarray   # FILTERS + 1 x HIDDEN, last row the offsets
    out: np.ndarray      # HIDDEN + 1

    @classmethod
    def fresh(cls, seed: int) -> ByteCnn:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
                   np.vstack([rng.normal(0, 0.4, (FILTERS, HIDDEN)), np.zeros(HIDDEN)]).astype(np.float32),
                   np.append(rng.normal(0, 0.4, HIDDEN), 0).astype(np.float32))

    def pool(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter per chunk row, and where it was."""
        best = np.full((len(codes), FILTERS), -np.inf, np.float32)
        where = np.zeros((len(codes), FILTERS), np.int32)
        step = 32
        for at in range(0, CHUNK, step):
            window = self.taps[0][codes[:, at:at + step]]
            for k in range(1, WIDTH):
                window += self.taps[k][codes[:, at + k:at + k + step]]
            top = window.argmax(1)
            value = np.take_along_axis(window, top[:, None], 1)[:, 0]
            better = value > best
            best[better] = value[better]
            where[better] = top[better] + at
        return best, where

    def strongest(self, codes: np.ndarray) -> np.ndarray:
        """As ``pool``, without the places."""
        best = np.full((len(codes), FILTERS), -np.inf, np.float32)
        step = 32
        for at in range(0, CHUNK, step):
            window = self.taps[0].take(codes[:, at:at + step], 0)
            for k in range(1, WIDTH):
                window += self.taps[k].take(codes[:, at + k:at + k + step], 0)
            np.maximum(best, window.max(1), out=best)
        return best

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is good; null reads as empty."""
        codes, bounds = chunks(texts)
        logits = np.empty(len(codes), np.float32)
        for at in range(0, len(codes), 256):
            pooled = np.tanh(self.strongest(codes[at:at + 256]))
            logits[at:at + 256] = np.tanh(pooled @ self.hidden[:-1] + self.hidden[-1]) @ self.out[:-1] + self.out[-1]
        mean = np.add.reduceat(logits.astype(np.float64), bounds[:-1]) / np.diff(bounds)
        return 1 / (1 + np.exp(-mean))


def chunks(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Chunk rows of all texts and the first chunk of each text.

    A chunk shows CHUNK filter positions and the WIDTH - 1 bytes after them, so
    that every run of WIDTH bytes is seen once. Short ends are filled with zero bytes;
    an empty text is one chunk of them.
    """
    counts = np.array([max(1, -(-len(t or b"") // CHUNK)) for t in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    flat = np.frombuffer(b"".join((t or b"").ljust(n * CHUNK, b"\0") for t, n in zip(texts, counts.tolist())), np.uint8)
    rows = flat.reshape(-1, CHUNK)
    after = np.zeros((len(rows), WIDTH - 1), np.uint8)
    after[:-1] = rows[1:, :WIDTH - 1]
    after[bounds[1:] - 1] = 0
    return np.hstack([rows, after]), bounds


def train(texts: list[bytes | None], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> ByteCnn:
    """Fit by Adam on the log loss; each class weighs the same."""
    net = ByteCnn.fresh(seed)
    if len(texts) == 0 or labels.min() == labels.max():
        net.out[:] = 0
        net.out[-1] = 0 if len(texts) == 0 else (4 if labels[0] else -4)
        return net
    codes, bounds = chunks(texts)
    counts = np.diff(bounds)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    params = [net.taps, net.hidden, net.out]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    rng, batches = np.random.default_rng(seed), []
    for step in range(1, steps + 1):
        if not batches:
            order = rng.permutation(len(texts))
            batches = np.split(order, np.flatnonzero(np.diff(np.cumsum(counts[order]) // BATCH)) + 1)
        some = batches.pop()
        rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in some])
        owner = np.repeat(np.arange(len(some)), counts[some])
        x = codes[rows]
        best, where = net.pool(x)
        pooled = np.tanh(best)
        inner = np.tanh(pooled @ net.hidden[:-1] + net.hidden[-1])
        logit = np.bincount(owner, inner @ net.out[:-1] + net.out[-1], len(some)) / counts[some]
        slope = (1 / (1 + np.exp(-logit)) - labels[some]) * weight[some] / len(some)
        up = (slope / counts[some])[owner].astype(np.float32)
        d_inner = up[:, None] * net.out[:-1] * (1 - inner ** 2)
        d_best = (d_inner @ net.hidden[:-1].T) * (1 - pooled ** 2)
        d_taps = np.zeros_like(net.taps)
        for k in range(WIDTH):
            np.add.at(d_taps[k], (np.take_along_axis(x, where + k, 1), np.arange(FILTERS)), d_best)
        grads = [d_taps, np.vstack([pooled.T @ d_inner, d_inner.sum(0)]), np.append(inner.T @ up, up.sum())]
        rate = 0.01 * (1 - step / (steps + 1))
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, steps: int = STEPS) -> ByteCnn:
    """Train on a bounded, class-balanced sample of the labelled documents.

    At most ``sample_rows`` texts of up to ``SAMPLE_BYTES`` bytes come to the
    driver. Held-out documents never do. Without labels every score is 0.5.
    """
    rows = training_rows(docs, labels, "quality", sample_rows, SAMPLE_BYTES, per_class=True).toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    texts = rows["text"].cast(pa.binary()).to_pylist()
    marks = rows["label"].to_numpy().astype(np.float64)
    return train([texts[i] for i in order], marks[order], steps)


def score_quality(docs: DataFrame, net: ByteCnn) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document, by its whole text.

    Null and empty texts get the score of an empty chunk; a null id is never held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    scored = map_texts(text_table(docs), lambda: lambda texts: [shared.value.scores(texts)],
                       [("score", pa.float64(), "double")])
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, net: ByteCnn) -> DataFrame:
    """The documents that score at least ``KEEP_AT``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return keep_texts(docs, lambda: lambda texts: shared.value.scores(texts) >= KEEP_AT)
