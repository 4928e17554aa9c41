"""Class-balanced, L2-regularised logistic regressions over the same sparse rows, fitted together.

Each step reads the rows twice for all models: for its way and for the slopes at its end. Tasks add up slopes
of a fixed size, and further tasks add up theirs, so that what reaches the driver depends on the number of terms,
not on that of rows. Steps follow the curvature of the loss, so that more rows do not need more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VALUES_PER_BLOCK = 1 << 18
VALUES_PER_TASK = 1 << 20
PIECES = 8
# Second derivative of the logistic loss at the margins that most rows end up with.
TYPICAL_BEND = 0.05
BLOCK = {"length": np.int32, "fold": np.int32, "label": np.int32, "idx": np.int32, "weight": np.float64}


def packed(rows: DataFrame) -> DataFrame:
    """Rows (fold, label, idx, weight), the last two arrays or null, as blocks of many rows in binary columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(batch["idx"]), 0))
            block = (np.cumsum(lengths, dtype=np.int64) - lengths) // VALUES_PER_BLOCK
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(lengths)] if len(lengths) else []
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                columns = {"length": lengths[start:end], "fold": part["fold"], "label": part["label"], "idx": part["idx"].flatten(), "weight": part["weight"].flatten()}
                yield pa.RecordBatch.from_arrays([pa.array([np.asarray(columns[name]).astype(kind).tobytes()], pa.binary()) for name, kind in BLOCK.items()], list(BLOCK))

    return rows.select("fold", "label", "idx", "weight").mapInArrow(run, ", ".join(f"{name} binary" for name in BLOCK))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row in zip(*(batch[name] for name in BLOCK)):
            yield tuple(np.frombuffer(value.as_buffer(), kind) for value, kind in zip(row, BLOCK.values()))


def margins(length: np.ndarray, idx: np.ndarray, weight: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Margin of each row under each model; the last row of ``models`` holds the intercepts."""
    out = np.repeat(models[-1:], len(length), 0)
    some = length > 0
    if some.any():
        out[some] += np.add.reduceat(weight[:, None] * models[idx], (np.cumsum(length) - length)[some])
    return out


def balanced_weights(counts: np.ndarray, held: list[int]) -> np.ndarray:
    """Weight of a row by fold, label and model, from the rows of each fold and label.

    Model k does not see fold ``held[k]``. In what it sees, both classes weigh the same.
    """
    seen = np.arange(len(counts))[:, None] != np.array(held)
    n = counts.T @ seen
    return seen[:, None] * np.where(n > 0, n.sum(0) / (2 * np.maximum(n, 1)), 0)


def spread(length: np.ndarray, idx: np.ndarray, weight: np.ndarray, pull: np.ndarray, size: int) -> np.ndarray:
    """Sum of all rows, each times its ``pull`` under each model; the last of ``size`` rows is for the intercepts."""
    terms = [np.bincount(idx, weight * np.repeat(of_model, length), size - 1) for of_model in pull.T]
    return np.append(np.stack(terms, 1), pull.sum(0)[None], 0)


def summed(rows: DataFrame, part: Callable[[Iterator[tuple[np.ndarray, ...]]], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the table that ``part`` makes of a task's blocks; its last dimension is the number of models."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(blocks(batches))
        for piece, values in enumerate(np.array_split(found.ravel(), PIECES)):
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([values.tobytes()], pa.binary())], ["piece", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, values in zip(batch["piece"].to_pylist(), batch["total"]):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(values.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["piece", "total"])

    schema = "piece long, total binary"
    found = rows.mapInArrow(run, schema).repartition("piece").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(row.total) for row in sorted(found)])


def slopes(rows: DataFrame, models: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted logistic loss of each model over the packed ``rows``, and its slopes."""
    sent = rows.sparkSession.sparkContext.broadcast(models)

    def part(found: Iterator[tuple[np.ndarray, ...]]) -> np.ndarray:
        now = sent.value
        total = np.zeros((len(now) + 1, now.shape[1]))
        for length, fold, label, idx, weight in found:
            side = 1.0 - 2.0 * label[:, None]
            wrong = side * margins(length, idx, weight, now)
            loss, worth = np.logaddexp(0, wrong), weights[fold, label]
            total[:-1] += spread(length, idx, weight, side * worth * np.exp(wrong - loss), len(now))
            total[-1] += (worth * loss).sum(0)
        return total

    total = summed(rows, part).reshape(-1, models.shape[1])
    sent.destroy()
    return total[-1], total[:-1]


def solve(curve: Callable[[np.ndarray], np.ndarray], slope: np.ndarray, steps: int = 20, tolerance: float = 0.1) -> np.ndarray:
    """About the columns that ``curve``, linear and positive in each, turns into ``slope``, by conjugate gradients."""
    out, left = np.zeros_like(slope), slope.copy()
    way, size = left.copy(), (left * left).sum(0)
    enough = tolerance ** 2 * size
    for _ in range(steps):
        if (size <= enough).all():
            break
        bent = curve(way)
        share = size / np.maximum((way * bent).sum(0), 1e-300)
        out, left = out + share * way, left - share * bent
        size, before = (left * left).sum(0), size
        way = left + size / np.maximum(before, 1e-300) * way
    return out


def newton_way(rows: DataFrame, models: np.ndarray, weights: np.ndarray, scale: np.ndarray, slope: np.ndarray, c: float, n_rows: float) -> np.ndarray:
    """About how far each scaled model is from its least loss, if its ``slope`` is that.

    Each task solves this by the curvature of its first ``VALUES_PER_TASK`` values, and the mean
    of all is taken. So the work does not grow with the rows. It only directs a step: loss and slopes are those of all rows.
    """
    sent = rows.sparkSession.sparkContext.broadcast((models, slope))
    ridge = np.append(scale[:-1] ** 2, [[1e-6]], 0)

    def part(found: Iterator[tuple[np.ndarray, ...]]) -> np.ndarray:
        now, steep = sent.value
        kept, seen, values = [], 0, 0
        for length, fold, label, idx, weight in found:
            if values < VALUES_PER_TASK:
                margin = np.maximum(np.abs(margins(length, idx, weight, now)), 1e-6)
                # A parabola this wide lies nowhere below the loss, so that a step does not go too far.
                kept.append((length, idx, weight, weights[fold, label] * np.tanh(margin / 2) / (2 * margin)))
                seen, values = seen + len(length), values + len(idx)

        def curve(way: np.ndarray) -> np.ndarray:
            bent = sum(spread(length, idx, weight, bend * margins(length, idx, weight, scale * way), len(way)) for length, idx, weight, bend in kept)
            return ridge * way + c * n_rows / seen * scale * bent

        return np.append(seen * solve(curve, steep) if seen else 0 * steep, np.full((1, steep.shape[1]), float(seen)), 0)

    total = summed(rows, part).reshape(-1, models.shape[1])
    sent.destroy()
    return total[:-1] / total[-1]


def minimise(target: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], newton: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray,
             tolerance: float = 1e-6, steps: int = 1000, memory: int = 10) -> np.ndarray:
    """Columns that minimise a convex ``target`` each, by L-BFGS steps that all columns take at the same time.

    ``target`` returns the value of each column and its slopes, and ``newton`` about how far a column with
    such slopes is from its least value. It ends with a step from which no column can gain more than ``tolerance`` of its first value.
    """
    at, (value, slope) = start, target(start)
    past, first = [], value
    for _ in range(steps):
        way, shares = slope.copy(), []
        for moved, turned, inverse in reversed(past):
            shares.append(inverse * (moved * way).sum(0))
            way -= shares[-1] * turned
        way = newton(at, way)
        for (moved, turned, inverse), share in zip(past, reversed(shares)):
            way += moved * (share - inverse * (turned * way).sum(0))
        gain, length = (slope * way).sum(0), np.ones(start.shape[1])
        while True:
            then = at - length * way
            new_value, new_slope = target(then)
            far = (new_value > value - 1e-4 * length * gain + 1e-12 * np.abs(value)) & (length > 1e-9)
            if not far.any():
                break
            length = np.where(far, length / 2, length)
        moved, turned = then - at, new_slope - slope
        bend, turn = (moved * turned).sum(0), (turned * turned).sum(0)
        sound = bend > 1e-12 * turn
        past = [*past, (moved, turned, np.where(sound, 1 / np.where(sound, bend, 1), 0))][-memory:]
        at, value, slope = then, new_value, new_slope
        if (gain <= tolerance * first).all():
            break
    return at


def fit_balanced(rows: DataFrame, squares: np.ndarray, counts: np.ndarray, held: list[int], c: float) -> np.ndarray:
    """Coefficients of all terms, then the intercept, for one model without each of the folds ``held`` (-1: with all).

    ``rows`` are packed, and ``counts`` has their number by fold and label. A model that sees one class only always answers that.
    ``squares`` is about the sum of each term's squared weights, by which steps are scaled.
    """
    weights = balanced_weights(counts, held)
    seen = weights.any(0)
    both = seen.all(0)
    out = np.zeros((len(squares) + 1, len(held)))
    out[-1] = np.where(seen[1], np.inf, -np.inf)
    if not both.any():
        return out
    scale = 1 / np.sqrt(1 + c * TYPICAL_BEND * np.append(squares, counts.sum()))[:, None]

    def target(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        models = scale * scaled
        loss, slope = slopes(rows, models, weights[:, :, both])
        terms = np.append(models[:-1], np.zeros((1, models.shape[1])), 0)
        return c * loss + (terms * terms).sum(0) / 2, scale * (c * slope + terms)

    def newton(scaled: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return newton_way(rows, scale * scaled, weights[:, :, both], scale, slope, c, counts.sum())

    out[:, both] = scale * minimise(target, newton, np.zeros((len(scale), int(both.sum()))))
    return out


def held_out_margins(rows: DataFrame, models: np.ndarray) -> DataFrame:
    """(fold, label, margin) of each packed row under the model of its fold's number."""
    sent = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, fold, label, idx, weight in blocks(batches):
            margin = margins(length, idx, weight, sent.value)[np.arange(len(fold)), fold]
            yield pa.RecordBatch.from_arrays([pa.array(fold), pa.array(label), pa.array(margin)], ["fold", "label", "margin"])

    return rows.mapInArrow(run, "fold int, label int, margin double")
