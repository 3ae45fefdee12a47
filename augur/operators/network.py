"""Feed-forward classifiers trained over all rows, with early stopping and resumable state.

In each epoch every block of rows takes gradient steps over its own shuffled mini-batches, from the same
weights; the resulting weights and optimiser states are averaged by the number of rows. Up to one
block (some 50,000 rows) that is plain mini-batch training. After each epoch the whole state is
written to a file, so a run that was stopped goes on where it ended.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from augur.core.blocks import Block, row_blocks, uniform
from augur.core.files import file_names, read_file, write_file
from augur.core.frames import col


@dataclass(frozen=True)
class Settings:
    """``weights`` of the classes count in the loss; ``cosine`` lets the rate fall to 0 over all epochs."""

    classes: int
    hidden: tuple[int, ...] = (32, 32)
    dropout: float = 0.0
    decay: float = 0.0
    rate: float = 0.001
    cosine: bool = False
    epochs: int = 100
    patience: int = 10
    batch: int = 32
    weights: tuple[float, ...] = ()
    seed: int = 42

    def rate_at(self, epoch: int) -> float:
        return self.rate * (0.5 + 0.5 * np.cos(np.pi * (epoch - 1) / self.epochs)) if self.cosine else self.rate


def _layers(w: np.ndarray, sizes: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and offsets of each layer, as views of one vector."""
    out, at = [], 0
    for a, b in zip(sizes, sizes[1:]):
        out.append((w[at:at + a * b].reshape(a, b), w[at + a * b:at + a * b + b]))
        at += a * b + b
    return out


def start_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Uniform weights within one over the root of a layer's inputs."""
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.uniform(-1, 1, a * b + b) / np.sqrt(a) for a, b in zip(sizes, sizes[1:])])


def probabilities(w: np.ndarray, sizes: Sequence[int], x: np.ndarray) -> np.ndarray:
    layers = _layers(w, sizes)
    for matrix, offset in layers[:-1]:
        x = np.maximum(x @ matrix + offset, 0)
    x = x @ layers[-1][0] + layers[-1][1]
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _losses(p: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return -weights[y] * np.log(np.maximum(p[np.arange(len(y)), y], 1e-300))


def gradient(w: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray, weights: np.ndarray,
             dropout: float = 0.0, rng: np.random.Generator | None = None) -> tuple[np.ndarray, float]:
    """Gradient and sum of the weighted cross-entropy, the gradient of its mean."""
    layers, inputs, masks = _layers(w, sizes), [x], []
    for matrix, offset in layers[:-1]:
        x = x @ matrix + offset
        mask = (x > 0).astype(float)
        if dropout:
            mask *= (rng.random(x.shape) >= dropout) / (1 - dropout)
        x = x * mask
        masks.append(mask)
        inputs.append(x)
    x = x @ layers[-1][0] + layers[-1][1]
    p = np.exp(x - x.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    loss = _losses(p, y, weights).sum()
    p[np.arange(len(y)), y] -= 1
    back, out = p * weights[y][:, None] / len(y), np.empty_like(w)
    for i, (matrix, offset) in reversed(list(enumerate(_layers(out, sizes)))):
        matrix[:], offset[:] = inputs[i].T @ back, back.sum(axis=0)
        if i:
            back = back @ layers[i][0].T * masks[i - 1]
    return out, loss


@dataclass
class State:
    """All that a run needs to go on: weights, optimiser moments and steps, the history so far."""

    w: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float = 0.0
    best: np.ndarray | None = None
    history: list[tuple[float, ...]] = field(default_factory=list)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, w=self.w, mean=self.mean, square=self.square, steps=self.steps, best=self.best, history=self.history)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> State:
        f = np.load(io.BytesIO(data))
        return State(f["w"], f["mean"], f["square"], float(f["steps"]), f["best"], [tuple(h) for h in f["history"].tolist()])


def _epoch(block: Block, state: State, sizes: Sequence[int], epoch: int, s: Settings, weights: np.ndarray) -> np.ndarray:
    """A block's weights, moments, steps, loss and row after an epoch, times its rows."""
    w, mean, square, steps, total = state.w.copy(), state.mean.copy(), state.square.copy(), state.steps, 0.0
    order = np.argsort(uniform(block.names, s.seed, epoch), kind="stable")
    rng = np.random.default_rng([s.seed, epoch, int(block.names[0])])
    for at in range(0, len(order), s.batch):
        rows = order[at:at + s.batch]
        g, loss = gradient(w, sizes, block.x[rows], block.y[rows], weights, s.dropout, rng)
        g += s.decay * w
        total, steps = total + loss, steps + 1
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        w -= s.rate_at(epoch) * mean / (1 - 0.9 ** steps) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
    n = len(order)
    return np.concatenate([w * n, mean * n, square * n, [steps * n, total, n]])


def _tested(block: Block, w: np.ndarray, sizes: Sequence[int], weights: np.ndarray, threshold: float | None) -> np.ndarray:
    """Loss, then rows by (class, predicted class)."""
    p, k = probabilities(w, sizes, block.x), sizes[-1]
    predicted = p.argmax(axis=1) if threshold is None else (p[:, 1] > threshold).astype(int)
    return np.append(_losses(p, block.y, weights).sum(), np.bincount(block.y * k + predicted, minlength=k * k))


@dataclass
class Model:
    """The best weights, how to standardise features, and the history.

    ``history`` has for each epoch the train loss, the validation loss, the rate, and the validation
    rows by class and predicted class, one after another.
    """

    features: list[str]
    center: np.ndarray
    scale: np.ndarray
    sizes: list[int]
    w: np.ndarray
    history: list[tuple[float, ...]]

    @property
    def best_epoch(self) -> int:
        return int(np.argmin([h[1] for h in self.history])) + 1

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns to keep and ``probabilities`` of all classes."""
        shared, n = df.sparkSession.sparkContext.broadcast(self), len(keep)
        schema = df.select(*[col(k) for k in keep]).schema.add("probabilities", ArrayType(DoubleType()))

        def to_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            m = shared.value
            for rows in batches:
                x = (rows.iloc[:, n:].to_numpy(np.float64) - m.center) / m.scale
                yield rows.iloc[:, :n].assign(probabilities=list(probabilities(m.w, m.sizes, x)))

        return df.select(*[col(k) for k in keep], *[col(f).cast("double").alias(f"_x{i}") for i, f in
                                                    enumerate(self.features)]).mapInPandas(to_scores, schema)


def fit(train: DataFrame, valid: DataFrame, features: Sequence[str], label: str, key: str, settings: Settings,
        folder: str, threshold: float | None = None) -> Model:
    """Train on rows without nulls, with classes from 0, until the validation loss stops falling.

    The state after each epoch is kept in ``folder``, below a name made from the settings and the
    training rows; a later call with the same ones goes on from the last epoch. With a
    ``threshold``, class 1 is predicted when its probability is above it.
    """
    s, features, spark = settings, list(features), train.sparkSession
    stats = train.agg(*[f(col(c).cast("double")) for f in (F.avg, F.stddev_pop) for c in features]).first()
    if stats[0] is None:
        raise ValueError("no rows to fit")
    center, scale = np.array(stats, float).reshape(2, -1)
    scale[scale == 0] = 1

    def ready(block: Block) -> Block:
        return block._replace(x=(block.x - center) / scale, y=block.y.astype(int))

    rows, others = (row_blocks(df, features, label, key).map(ready).persist(StorageLevel.MEMORY_AND_DISK)
                    for df in (train, valid))
    content = rows.map(lambda b: np.array([b.names.sum(), (b.x.view(np.uint64) >> np.uint64(8)).sum()])).treeReduce(np.add)
    folder = os.path.join(folder, sha256(repr((s, features, threshold, content.tolist())).encode()).hexdigest()[:24])
    sizes, weights = [len(features), *s.hidden, s.classes], np.array(s.weights or [1.0] * s.classes)
    done = file_names(spark, folder)
    if done:
        state = State.from_bytes(read_file(spark, os.path.join(folder, done[-1])))
    else:
        w = start_weights(sizes, s.seed)
        state = State(w, np.zeros_like(w), np.zeros_like(w))
    while len(state.history) < s.epochs:
        losses = [h[1] for h in state.history]
        if losses and len(losses) - 1 - int(np.argmin(losses)) >= s.patience:
            break
        epoch = len(losses) + 1
        total = rows.map(lambda b, a=(state, sizes, epoch, s, weights): _epoch(b, *a)).treeReduce(np.add)
        w, mean, square = (total[:-3] / total[-1]).reshape(3, -1)
        tested = others.map(lambda b, a=(w, sizes, weights, threshold): _tested(b, *a)).treeReduce(np.add)
        loss = tested[0] / max(tested[1:].sum(), 1)
        best = w if not losses or loss < min(losses) else state.best
        entry = tuple(map(float, (total[-2] / total[-1], loss, s.rate_at(epoch), *tested[1:])))
        state = State(w, mean, square, total[-3] / total[-1], best, [*state.history, entry])
        write_file(spark, os.path.join(folder, f"epoch-{epoch:06d}"), state.to_bytes())
    rows.unpersist()
    others.unpersist()
    return Model(features, center, scale, sizes, state.best, state.history)
