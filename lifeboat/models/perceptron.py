"""Weights of a perceptron with sigmoid hidden layers and softmax output, fitted to counted rows.

Every step sums the loss and its gradient over all rows. Where there are many, each step is a Spark job of
its own, and only the sums reach the driver. Up to ``HELD_ROWS`` are summed faster than such a job
starts, so there a single task takes all steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from lifeboat.models.counted_rows import COUNT

BLOCK_ROWS = 8192
HELD_ROWS = 200_000  # some 15 MB
REMEMBERED = 10  # steps from which the curvature is estimated
COMPARED = 20  # values among which the loss must still fall
TRIALS = 20  # lengths tried for one step

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # features, label, count


def _blocks(rows: DataFrame, features: str, label: str) -> RDD:
    def pack(part: Iterator) -> Iterator[Block]:
        held = []
        for row in part:
            held.append((*row[0], row[1], row[2]))
            if len(held) == BLOCK_ROWS:
                yield _block(held)
                held = []
        if held:
            yield _block(held)

    return rows.select(vector_to_array(features), label, COUNT).rdd.mapPartitions(pack)


def _block(held: list[tuple]) -> Block:
    values = np.array(held, float).T.copy()
    return values[:-2].T, values[-2].astype(int), values[-1]


def _layers(weights: np.ndarray, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix and bias, which stand one after the other in ``weights``."""
    at = 0
    for inputs, outputs in zip(sizes, sizes[1:]):
        end = at + inputs * outputs
        yield weights[at:end].reshape(inputs, outputs), weights[end : end + outputs]
        at = end + outputs


def loss(weights: np.ndarray, sizes: Sequence[int], block: Block) -> np.ndarray:
    """The summed cross entropy of a block's rows, followed by its gradient."""
    features, label, count = block
    layers, seen = list(_layers(weights, sizes)), [features.T]
    for matrix, bias in layers[:-1]:
        seen.append(0.5 + 0.5 * np.tanh(0.5 * (matrix.T @ seen[-1] + bias[:, None])))
    matrix, bias = layers[-1]
    scores = matrix.T @ seen[-1] + bias[:, None]
    scores -= scores.max(axis=0)
    logs = scores - np.log(np.exp(scores).sum(axis=0))
    places = np.arange(len(label))
    error = np.exp(logs)
    error[label, places] -= 1
    error *= count
    parts = []
    for (matrix, _), given in zip(reversed(layers), reversed(seen)):
        parts += [error.sum(axis=1), (given @ error.T).ravel()]
        error = (matrix @ error) * given * (1 - given)
    return np.concatenate([[-(logs[label, places] * count).sum()], *reversed(parts)])


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill, by the curvature that the last ``steps`` (move, change of gradient) showed."""
    way, shares = -gradient, []
    for move, change in reversed(steps):
        shares.append(move @ way / (move @ change))
        way = way - shares[-1] * change
    if steps:
        move, change = steps[-1]
        way = way * (move @ change / (change @ change))
    for (move, change), share in zip(steps, reversed(shares)):
        way = way + (share - change @ way / (move @ change)) * move
    return way


def minimum(f: Callable, x: np.ndarray, most: int, tol: float) -> tuple[np.ndarray, int]:
    """Where L-BFGS ends on ``f`` (value and gradient) when it starts at ``x``, and after how many steps.

    It ends after ``most`` steps, or when the value no longer falls or the gradient is flat, both to within ``tol``.
    """
    value, gradient = f(x)
    first, values, steps = value, [value], []
    for done in range(most):
        if np.linalg.norm(gradient) <= max(tol * abs(value), 1e-8):
            return x, done
        way = _direction(gradient, steps)
        slope, low, high = gradient @ way, 0.0, np.inf
        length = 1.0 if steps else 1 / np.linalg.norm(way)
        for _ in range(TRIALS):
            new_value, new_gradient = f(x + length * way)
            if not new_value <= value + 1e-4 * length * slope:
                high = length
            elif new_gradient @ way < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 2 * low
        if not new_value < value:
            return x, done
        move, change = length * way, new_gradient - gradient
        if move @ change > 0:
            steps = [*steps, (move, change)][-REMEMBERED:]
        x, value, gradient = x + move, new_value, new_gradient
        if max(values[-COMPARED:]) - value <= tol * abs(first):
            return x, done + 1
        values.append(value)
    return x, most


def fitted_weights(
    rows: DataFrame, features: str, label: str, sizes: Sequence[int], start: np.ndarray, most: int, tol: float
) -> tuple[np.ndarray, int]:
    """The weights after at most ``most`` steps from ``start``, and the number of steps, for ``counted`` rows."""
    blocks = _blocks(rows, features, label)
    if rows.count() <= HELD_ROWS:

        def fit(held: Iterator[Block]) -> Iterator[tuple[np.ndarray, int]]:
            own = list(held)
            total = sum(float(block[2].sum()) for block in own)

            def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
                found = reduce(np.add, [loss(weights, sizes, block) for block in own]) / total
                return found[0], found[1:]

            yield minimum(mean_loss, start, most, tol)

        return blocks.coalesce(1).mapPartitions(fit).first()
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = blocks.map(lambda block: float(block[2].sum())).sum()

        def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            def part(held: Iterator[Block]) -> Iterator[np.ndarray]:
                sums = [loss(weights, sizes, block) for block in held]
                return iter([reduce(np.add, sums)] if sums else [])

            found = reduce(np.add, blocks.mapPartitions(part).collect()) / total
            return found[0], found[1:]

        return minimum(mean_loss, start, most, tol)
    finally:
        blocks.unpersist()
