"""Mini-batch training of multi-layer perceptrons (sigmoid hidden layers, softmax
output) on rows dealt over tasks.

In every round each task runs Adam steps (Kingma and Ba, 2015) over its own rows,
starting from the same weights, and the results are averaged. A tenth of the rows
first only tells when to stop; the last round learns from all. Tasks add up whole
numbers, so the order in which they end does not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 200
# Steps that a task takes at least in a round, and passes over its rows at most for that.
ROUND_STEPS, ROUND_PASSES = 100, 25
# Rounds without improvement after which training ends.
PATIENCE = 3
# Weights are averaged in units of 1 / UNIT.
UNIT = float(1 << 30)


def layers_of(flat: np.ndarray, sizes: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the weights and biases of each layer (per layer: weights, then biases)."""
    out, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append((flat[at : at + a * b].reshape(a, b), flat[at + a * b : at + a * b + b]))
        at += a * b + b
    return out


def activations(net: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> list[np.ndarray]:
    """The input, what each hidden layer makes of it, and the class probabilities."""
    out = [x]
    for weights, biases in net[:-1]:
        out.append(0.5 + 0.5 * np.tanh(0.5 * (out[-1] @ weights + biases)))
    scores = out[-1] @ net[-1][0] + net[-1][1]
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return [*out, e / e.sum(axis=1, keepdims=True)]


def loss_of(net: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray, y: np.ndarray) -> float:
    """Sum over the rows of what the network's surprise at their class is."""
    parts = [slice(at, at + 4096) for at in range(0, len(x), 4096)]
    return float(sum(-np.log(activations(net, x[p])[-1][np.arange(len(y[p])), y[p]] + 1e-12).sum() for p in parts))


def adam_passes(start: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray, rate: float, passes: int, seed: int) -> np.ndarray:
    """Weights after ``passes`` over the rows, in a new order each time."""
    flat, slope = start.copy(), np.zeros_like(start)
    net, slopes = layers_of(flat, sizes), layers_of(slope, sizes)
    mean, square, step = np.zeros_like(start), np.zeros_like(start), 0
    order = np.random.default_rng(seed)
    for _ in range(passes):
        rows = order.permutation(len(x))
        for at in range(0, len(x), BATCH):
            some = rows[at : at + BATCH]
            acts = activations(net, x[some])
            error = acts[-1]
            error[np.arange(len(some)), y[some]] -= 1
            error /= len(some)
            for k in range(len(net) - 1, -1, -1):
                np.matmul(acts[k].T, error, out=slopes[k][0])
                error.sum(axis=0, out=slopes[k][1])
                if k:
                    error = (error @ net[k][0].T) * acts[k] * (1 - acts[k])
            step += 1
            mean += np.float32(0.1) * (slope - mean)
            square += np.float32(0.001) * (slope * slope - square)
            pace = np.float32(rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step))
            flat -= pace * mean / (np.sqrt(square) + np.float32(1e-8))
    return flat


def train_round(
    rows: DataFrame, start: np.ndarray, sizes: Sequence[int], rate: float, passes: int, seed: int, everything: bool
) -> tuple[np.ndarray, float]:
    """Average of what the tasks learn from ``rows`` (x array<float>, y int, held
    boolean), and the mean loss of ``start`` on the held rows, or on all if none is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).flatten().to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
        if parts:
            x, y, held = (np.concatenate(p) for p in zip(*parts))
            x = x.reshape(len(y), -1)
            judged = held if held.any() else np.ones(len(y), bool)
            loss = 0.0 if everything else loss_of(layers_of(start, sizes), x[judged], y[judged])
            learned = np.ones(len(y), bool) if everything or held.all() else ~held
            flat = adam_passes(start, sizes, x[learned], y[learned], rate, passes, seed)
            totals = np.rint(np.concatenate([flat.astype(float), [1, loss / judged.sum()]]) * UNIT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals)), pa.int32()), pa.array(totals)], names=["at", "total"])

    learned = rows.mapInArrow(run, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    totals = np.empty(len(learned))
    totals[learned["at"].to_numpy()] = learned["total"].to_numpy()
    means = totals[:-2] / totals[-2]
    return means.astype(np.float32), float(totals[-1] / totals[-2])


def train_perceptron(
    rows: DataFrame, start: np.ndarray, sizes: Sequence[int], rate: float, max_iter: int, tol: float, seed: int
) -> tuple[np.ndarray, int]:
    """Weights learned from cached ``rows`` in at most ``max_iter`` passes, and the
    number of passes taken. Training ends when the loss on held rows has not
    fallen by ``tol`` for some rounds."""
    per_task = rows.count() / rows.rdd.getNumPartitions()
    passes = min(ROUND_PASSES, max(1, math.ceil(ROUND_STEPS * BATCH / max(per_task, 1))))
    now = best = np.asarray(start, np.float32)
    least, idle, done = math.inf, 0, 0
    while True:
        last = idle == PATIENCE or max_iter - done <= passes
        now, before = best if idle == PATIENCE else now, now
        taken = min(passes, max_iter - done)
        found, loss = train_round(rows, now, sizes, rate, taken, seed + done, everything=last)
        done += taken
        if last:
            return found, done
        if loss < least - tol:
            best, least, idle = before, loss, 0
        else:
            idle += 1
        now = found
