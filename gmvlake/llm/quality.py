"""A byte-level convolutional quality classifier in numpy.

Bytes are embedded and read by learned filters, eight bytes wide, every two
bytes over the whole text. The strongest response of each filter in every
overlapping chunk of 256 bytes feeds a small hidden layer, whose largest values
over all chunks are combined into one probability. Chunks see what is
missing in them (ordinary words, sentence ends) as well as what is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmvlake.llm.texts import blocks

EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 8, 32, 24
#: Bytes by which chunks advance; a chunk is two of these.
HALF_CHUNK = 128
#: Labelled documents that a model is trained on at most.
TRAINING_DOCUMENTS = 3000
#: Share of the score above which a document passes.
LEAST_SCORE = 0.3


@dataclass
class Model:
    embedding: np.ndarray  # byte, dimension
    filters: np.ndarray  # width * dimension, filter
    filter_bias: np.ndarray
    hidden: np.ndarray  # filter, hidden
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses every two bytes of ``data``; the last ones read zeros."""
        pairs = np.concatenate([self.embedding[data], np.zeros((WIDTH - 2, EMBEDDING), np.float32)]).reshape(-1, 2 * EMBEDDING)
        n, parts = len(data) // 2, self.filters.reshape(WIDTH // 2, 2 * EMBEDDING, FILTERS)
        out = pairs[:n] @ parts[0]
        for i in range(1, WIDTH // 2):
            out += pairs[i:n + i] @ parts[i]
        return out

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Largest hidden values over the chunks of each text."""
        halves = (np.diff(offsets) + WIDTH) // HALF_CHUNK + 1  # leaves zeros between texts
        first = np.concatenate([[0], np.cumsum(halves)])
        laid = np.zeros(first[-1] * HALF_CHUNK, np.uint8)
        for i, start in enumerate(first[:-1] * HALF_CHUNK):
            laid[start:start + offsets[i + 1] - offsets[i]] = data[offsets[i]:offsets[i + 1]]
        responses = self.responses(laid).reshape(first[-1], HALF_CHUNK // 2, FILTERS)
        last = np.zeros(len(responses), bool)
        last[first[1:] - 1] = True
        # The last filters of a text would reach into the next one; what they should read is zeros.
        responses[last, 1 - WIDTH // 2:] = np.tile(self.embedding[0], WIDTH) @ self.filters
        best = responses.max(axis=1)
        chunks = np.where(last[:, None], best, np.maximum(best, np.roll(best, -1, axis=0)))
        # The half chunk at a text's end is part of the chunk before it, unless it is the only one.
        chunks[last & ~np.isin(np.arange(len(best)), first[:-1])] = -np.inf
        values = np.maximum(np.maximum(chunks + self.filter_bias, 0) @ self.hidden + self.hidden_bias, 0)
        values[np.isneginf(chunks[:, 0])] = 0
        return np.maximum.reduceat(values, first[:-1])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(data, offsets) @ self.output + self.output_bias)))


def _laid(text: str) -> np.ndarray:
    raw = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros(max(2, (len(raw) + WIDTH) // HALF_CHUNK + 1) * HALF_CHUNK + WIDTH, np.uint8)
    out[:len(raw)] = raw
    return out


def train(texts: list[str], labels: np.ndarray, steps: int = 900, documents: int = 32, chunks: int = 6, seed: int = 1) -> Model:
    """Fit a model to labels 0 and 1: random chunks of random documents per step, then the output layer on whole texts."""
    random = np.random.default_rng(seed)
    labels = labels.astype(np.float32)
    normal = lambda *shape: random.normal(0, 1, shape).astype(np.float32)
    weights = [normal(256, EMBEDDING) * 0.5, normal(WIDTH * EMBEDDING, FILTERS) / 4, np.zeros(FILTERS, np.float32),
               normal(FILTERS, HIDDEN) / 5, np.full(HIDDEN, 0.1, np.float32), normal(HIDDEN) / 5, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    laid = [_laid(t) for t in texts]
    groups = [g for g in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)) if len(g)]
    span = np.arange(2 * HALF_CHUNK + WIDTH - 2)
    for step in range(1, steps + 1 if len(groups) == 2 else 1):
        model = Model(*weights[:6], float(weights[6][0]))
        chosen = np.concatenate([random.choice(g, documents // 2) for g in groups])
        rows = np.stack([laid[i][random.integers(0, len(laid[i]) // HALF_CHUNK - 1) * HALF_CHUNK + span] for i in chosen for _ in range(chunks)])
        embedded = model.embedding[rows].reshape(len(rows), -1)
        size = WIDTH * EMBEDDING
        windows = np.lib.stride_tricks.sliding_window_view(embedded, size, axis=1)[:, ::2 * EMBEDDING]
        response = windows.reshape(-1, size) @ model.filters
        response = response.reshape(len(rows), -1, FILTERS)
        at = response.argmax(axis=1)
        best = np.take_along_axis(response, at[:, None], axis=1)[:, 0] + model.filter_bias
        active = np.maximum(best, 0)
        hidden = np.maximum(active @ model.hidden + model.hidden_bias, 0)
        hidden = hidden.reshape(len(chosen), chunks, HIDDEN)
        top = hidden.argmax(axis=1)
        pooled = np.take_along_axis(hidden, top[:, None], axis=1)[:, 0]
        error = (1 / (1 + np.exp(-(pooled @ model.output + model.output_bias))) - labels[chosen]) / len(chosen)

        back = np.zeros_like(hidden)
        np.put_along_axis(back, top[:, None], (error[:, None] * model.output * (pooled > 0))[:, None], axis=1)
        back = back.reshape(len(rows), HIDDEN)
        into = (back @ model.hidden.T) * (best > 0)
        row = np.arange(len(rows))[:, None]
        read = windows[row, at]  # chunk, filter, window
        bytes_read = rows[row[:, :, None], 2 * at[:, :, None] + np.arange(WIDTH)]
        to_bytes = (into[:, :, None] * model.filters.T).reshape(-1, EMBEDDING)
        embedding = np.stack([np.bincount(bytes_read.reshape(-1), to_bytes[:, d], 256) for d in range(EMBEDDING)], axis=1)
        gradients = [embedding, np.einsum("cf,cfw->wf", into, read), into.sum(0), active.T @ back, back.sum(0), pooled.T @ error, error.sum(keepdims=True)]
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            weights[i] = (weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    model = Model(*weights[:6], float(weights[6][0]))
    return _fit_output(model, texts, labels)


def _fit_output(model: Model, texts: list[str], labels: np.ndarray) -> Model:
    """Logistic regression of the labels on whole texts' pooled values, by Newton steps with a ridge."""
    if not texts:
        return model
    pooled = []
    for text in texts:
        raw = np.frombuffer(text.encode(), np.uint8)
        pooled.append(model.pooled(raw, np.array([0, len(raw)]))[0])
    values = np.column_stack([np.array(pooled, float), np.ones(len(texts))])
    scale = values.std(axis=0) + 1e-6
    scale[-1] = 1
    x, w = values / scale, np.zeros(values.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (labels - p) - w)
    w /= scale
    model.output, model.output_bias = w[:-1], float(w[-1])
    return model


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """A model of ``labels.quality``, from at most ``most`` labelled documents outside the held-out fifth.

    The documents with the smallest hashes of their ids are taken. Null labels and ids are left out; null texts are empty.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").where(~held_out()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()  # at most ``most`` documents
    rows = sorted(((r.doc_id, r.text or "", r.quality) for r in rows))
    return train([r[1] for r in rows], np.array([r[2] for r in rows], float))


def held_out():
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.scores(data, offsets) for _, _, data, offsets in blocks(batch, size=1 << 18)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=[*batch.schema.names, "quality_score"])


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``quality_score``, the probability of label 1 from the whole ``text``.

    A null text scores like an empty one. An existing column ``quality_score`` is replaced.
    """
    rows = documents.drop("quality_score")
    return rows.mapInArrow(partial(_score, model=model), T.StructType([*rows.schema, T.StructField("quality_score", T.DoubleType())]))
