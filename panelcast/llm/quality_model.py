"""Quality classifier on random-indexing word vectors.

Every token has a fixed sparse random vector; a token's context vector sums those of its neighbours
over the whole corpus.  Tokens share 4,096 cells by hash, so the vectors have one size for any
corpus.  A document is the mean of both vectors over its tokens, and a network with one hidden
layer turns that into a probability, whose temperature is set on documents that it was not fitted
to.  Tokens are runs of letters and digits or of punctuation, with their case.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelcast.llm import text
from panelcast.llm.store import prepare

CELL_BITS, DIMS, ENTRIES = 12, 64, 4
CELLS = 1 << CELL_BITS
HIDDEN, STEPS, RATE, DECAY = 32, 400, 0.01, 1e-4
SAMPLE = 10_000
_random = np.random.default_rng(11)
_AT = _random.permuted(np.tile(np.arange(DIMS), (CELLS, 1)), axis=1)[:, :ENTRIES]
_SIGNS = _random.choice([-1, 1], (CELLS, ENTRIES))
_KIND = np.array([0 if text.SPACE[c] else 1 if c >= 128 or chr(c).isalnum() else 2 for c in range(256)], np.uint8)


@dataclass
class Classifier:
    """Token vectors, feature scaling, the two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(pooled(self.vectors, texts)) / self.temperature)


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Word vectors from all rows of ``docs``, the network from labelled ones.

    ``labels`` has the id and a label of 0 or 1; nulls are left out, and of several labels of one id
    the smallest counts.  At most ``SAMPLE`` labelled documents are used, those with the smallest
    hash of their id.  With no labels every score is 0.5."""
    prepare(docs.sparkSession)
    vectors = word_vectors(docs, text_col)
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        rows = pooled(shared.value, texts).astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    found = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    found = found.select(features(text_col).alias("x"), F.col("_label").cast("double").alias("y"), F.xxhash64(id_col).alias("order")).toArrow().sort_by("order")
    if not len(found):
        width = 2 * DIMS
        return Classifier(vectors, np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    x = found.column("x").combine_chunks().values.to_numpy().reshape(-1, 2 * DIMS).astype(float)
    return _fitted(vectors, x, found.column("y").to_numpy())


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The random and the context vector of each cell, side by side, both of length 1."""
    sums = docs.select(F.col(text_col).alias("text")).mapInArrow(_contexts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    context = np.zeros(CELLS * DIMS)
    context[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    own = np.zeros((CELLS, DIMS))
    np.put_along_axis(own, _AT, _SIGNS, axis=1)
    context = context.reshape(CELLS, DIMS)
    return np.hstack([own / np.sqrt(ENTRIES), context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)])


def _tokens(texts: pa.Array):
    """Runs of texts: the first row, the cell of each token and each text's first token."""
    for first, bounds, data in text.chunks(texts):
        kind = _KIND[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        if not len(data):
            edges = edges[:1]
        token = kind[edges[:-1]] > 0
        starts, ends = edges[:-1][token], edges[1:][token]
        cells = (text.spans(data, starts, ends, exact=True) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        yield first, cells, np.searchsorted(starts, bounds)


def _contexts(batches):
    """Sums of the neighbours' random vectors over all texts of a task."""
    sums = np.zeros(CELLS * DIMS)
    for batch in batches:
        for _, cells, firsts in _tokens(batch.column("text")):
            row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            left = np.flatnonzero(row[1:] == row[:-1])
            for a, b in ((left, left + 1), (left + 1, left)):
                for k in range(ENTRIES):
                    sums += np.bincount(cells[a] * DIMS + _AT[cells[b], k], _SIGNS[cells[b], k], len(sums))
    slots = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(sums[slots].astype(np.int64))], ["slot", "n"])


def pooled(vectors: np.ndarray, texts: pa.Array, rows: int = 256) -> np.ndarray:
    """The mean vector of each text's tokens; zeros for a text without any."""
    means = np.zeros((len(texts), vectors.shape[1]))
    for first, cells, firsts in _tokens(texts):
        for a in range(0, len(firsts) - 1, rows):
            part = firsts[a : a + rows + 1]
            n = np.diff(part)
            own = np.repeat(np.arange(len(n)), n) * CELLS + cells[part[0] : part[-1]]
            counts = np.bincount(own, minlength=len(n) * CELLS).reshape(len(n), CELLS)
            means[first + a : first + a + len(n)] = counts @ vectors / np.maximum(n, 1)[:, None]
    return means


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fitted(vectors: np.ndarray, x: np.ndarray, y: np.ndarray) -> Classifier:
    """Fit the layers to four fifths of the rows by Adam, the temperature to the others."""
    held = np.arange(len(x)) % 5 == 4
    fit_x, fit_y = (x[~held], y[~held])
    rng = np.random.default_rng(12)
    model = Classifier(vectors, fit_x.mean(axis=0), fit_x.std(axis=0) + 1e-6,
                       [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    z = (fit_x - model.centre) / model.scale
    mean, square = ([np.zeros_like(w) for w in model.layers] for _ in range(2))
    for step in range(1, STEPS + 1):
        w1, b1, w2, b2 = model.layers
        hidden = np.tanh(z @ w1 + b1)
        error = (_sigmoid(hidden @ w2 + b2[0]) - fit_y) / len(z)
        inner = error[:, None] * w2 * (1 - hidden**2)
        slopes = [z.T @ inner + DECAY * w1, inner.sum(axis=0), hidden.T @ error + DECAY * w2, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            model.layers[k] = model.layers[k] - RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        logits, truth = model.logits(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).sum()
        model.temperature = float(min(np.geomspace(0.25, 16, 97), key=loss))
    return model


def classify(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, score: how likely label 1 is, from 0 to 1.  Null texts count as
    empty ones."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn("score", score(text_col))
