"""Text quality by attention over passages, learned from labels of whole documents.

A text is a bag of passages. Each passage is encoded from its bytes and byte
pairs; gated attention weighs the passages, and a logistic unit scores their
weighted sum. Only whole documents need labels: attention finds the passages
that tell. The model is small, is fitted on a bounded sample, and scores any
number of documents in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_BYTES = 1500
_CELLS = 512


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the row of each text's first passage. An empty text has one passage."""
    raw = [t.encode() or b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    size = np.array([len(r) for r in raw])
    passages = -(-size // PASSAGE_BYTES)
    first = np.cumsum(passages) - passages
    within = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    row = np.repeat(first, size) + within // PASSAGE_BYTES
    before = np.r_[np.uint8(32), data[:-1]].astype(np.int64)
    before[within == 0] = 32
    pair = (before * 37 + data * 101) % 256 + 256
    cells = sum(np.bincount(row * _CELLS + cell, minlength=passages.sum() * _CELLS) for cell in (data, pair))
    counts = cells.reshape(-1, _CELLS).astype(np.float32)
    return np.sqrt(counts * (2 / counts.sum(1, keepdims=True))), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Weights: encoder (w, b), attention (v, u, a) and output (c, d)."""

    w: np.ndarray
    b: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray
    d: np.ndarray

    @classmethod
    def start(cls, rng: np.random.Generator, width: int) -> PassageModel:
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls(draw(_CELLS, width) * 4, np.zeros(width, np.float32), draw(width, width), draw(width, width),
                   draw(width), draw(width), np.zeros(1, np.float32))

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        h = np.tanh(x @ self.w + self.b)
        t, g = np.tanh(h @ self.v), _sigmoid(h @ self.u)
        of = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(x)]))
        e = (t * g) @ self.a
        e = np.exp(e - np.maximum.reduceat(e, first)[of])
        weight = e / np.add.reduceat(e, first)[of]
        z = np.add.reduceat(weight[:, None] * h, first, axis=0)
        return h, t, g, of, weight, z, _sigmoid(z @ self.c + self.d)

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance that each text is good."""
        return self.forward(*encode_passages(texts))[-1].astype(np.float64)

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        h, t, g, of, weight, z, p = self.forward(x, first)
        out = (p - y) / len(y)
        dz = out[:, None] * self.c
        pull = (h * dz[of]).sum(1)
        de = weight * (pull - np.add.reduceat(weight * pull, first)[of])
        dt, dg = (de[:, None] * self.a * g) * (1 - t * t), (de[:, None] * self.a * t) * g * (1 - g)
        dh = (weight[:, None] * dz[of] + dt @ self.v.T + dg @ self.u.T) * (1 - h * h)
        return {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ de,
                "c": z.T @ out, "d": out.sum(keepdims=True)}


def fit(examples: list[tuple[str, int]], width: int = 16, epochs: int = 20, batch: int = 64,
        rate: float = 0.005, seed: int = 7) -> PassageModel:
    """Learn from (text, label) examples with Adam. The same examples give the same model.

    Examples of one label, or none, teach nothing: the model then scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    model = PassageModel.start(rng, width)
    if len({label for _, label in examples}) < 2:
        return PassageModel(**{k: np.zeros_like(v) for k, v in vars(model).items()})
    # A few texts at a time: encoding takes many times a text's size.
    parts = [encode_passages([t for t, _ in examples[i:i + 100]]) for i in range(0, len(examples), 100)]
    before = np.cumsum([0, *(len(x) for x, _ in parts)])
    x, first = np.concatenate([x for x, _ in parts]), np.concatenate([f + b for (_, f), b in zip(parts, before)])
    last, y = np.r_[first[1:], len(x)], np.array([label for _, label in examples], np.float32)
    mean, spread = ({k: np.zeros_like(v) for k, v in vars(model).items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for part in np.split(order, range(batch, len(order), batch)):
            rows = np.concatenate([np.arange(first[i], last[i]) for i in part])
            size = last[part] - first[part]
            step += 1
            for k, grad in model.gradients(x[rows], np.cumsum(size) - size, y[part]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                spread[k] = 0.999 * spread[k] + 0.001 * grad * grad
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
                setattr(model, k, (getattr(model, k) - rate * change).astype(np.float32))
    return model


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a third of all ids, by checksum. A null id is not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chars: int = 50_000) -> PassageModel:
    """Learn from labelled documents that are not held out.

    `docs` has doc_id and text, `labels` has doc_id and quality (0 or 1; others
    are left out). The sample is bounded: at most `max_documents`, chosen by a
    hash of the id, and only texts of up to `max_chars` characters. If it doesn't
    hold both labels, every text scores 0.5, which counts as good.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = (docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("quality").alias("quality"))
            .orderBy("doc_id").collect())
    return fit([(r.text, r.quality) for r in rows])


def quality_score(model: PassageModel, text_column: str = "text") -> Column:
    """The chance, 0 to 1, that a text is good. A null text counts as empty; a text is scored whole."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        values, scores, at = texts.to_pylist(), [], 0
        while at < len(values):
            end, size = at, 0
            # Encoding takes some kilobytes per passage, so short texts count too.
            while end < len(values) and (end == at or size < 500_000 and end - at < 500):
                size += len(values[end])
                end += 1
            scores.append(model.score(values[at:end]))
            at = end
        return pa.array(np.concatenate(scores) if scores else np.empty(0))

    return score(F.coalesce(F.col(text_column), F.lit("")))
