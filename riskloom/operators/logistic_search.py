"""Logistic regressions of many settings and folds, fitted together.

A pass over the rows gives every model its gradient and its matrix of second derivatives at once, as products of a few matrices
per block of rows. The step itself is solved on the driver, where only features x features numbers arrive, with L1 penalties by
coordinate descent. So the passes grow with the steps of the slowest model and not with the number of models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.forest import known_values
from riskloom.operators.sums import array_sums
from riskloom.session import ship_library

ROWS_AT_ONCE = 512  # so that a block's numbers for all models stay in a core's cache


@dataclass(frozen=True)
class Penalty:
    """Log-loss plus the L1 or half the squared L2 norm of the slopes / ``C``, features in their own units."""

    C: float = 1.0
    l1: bool = False
    balanced: bool = False  # both classes weigh the same


def _blocks(batches: Iterator[pa.RecordBatch], most: int = ROWS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Label, fold and [1, features] of some rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            part = batch.slice(at, most)
            label, fold = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            yield label, fold, np.column_stack([np.ones(len(label)), known_values(part.columns[2:], len(label))])


def penalised_step(coefs: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: Penalty) -> np.ndarray:
    """The step that minimises the quadratic model of the loss plus the penalty; the intercept (first) is free."""
    if not penalty.l1:
        ridge = np.r_[0.0, np.full(len(coefs) - 1, 1 / penalty.C)]
        return -np.linalg.lstsq(hessian + np.diag(ridge), gradient + ridge * coefs, rcond=None)[0]
    new, own = coefs.copy(), np.maximum(np.diag(hessian), 1e-12)
    slope = gradient.copy()
    for _ in range(10_000):
        moved = 0.0
        for j in range(len(coefs)):
            free = own[j] * new[j] - slope[j]
            to = free / own[j] if j == 0 else np.sign(free) * max(abs(free) - 1 / penalty.C, 0) / own[j]
            change = to - new[j]
            slope += hessian[:, j] * change
            new[j] = to
            moved = max(moved, change * change * own[j])
        if moved < 1e-16:
            break
    return new - coefs


def penalised_size(coefs: np.ndarray, penalty: Penalty) -> float:
    slopes = coefs[1:]
    return float(np.abs(slopes).sum() if penalty.l1 else slopes @ slopes / 2) / penalty.C


def fit_folds(folded: DataFrame, features: Sequence[str], penalties: Sequence[Penalty], k: int, label: str = "label", most: int = 200,
              tol: float = 1e-5) -> np.ndarray:
    """(penalty, fold, 1 + features) coefficients of every penalty on the rows outside each of ``k`` folds: intercept, then slopes.
    A model is done after a step below ``tol``; as each step squares the error, its own is far smaller."""
    ship_library(folded.sparkSession)
    n, held = len(features), np.tile(np.arange(k), len(penalties))
    each = [p for p in penalties for _ in range(k)]
    doubles = [F.col(f"`{f}`").cast("double") for f in features]
    rows = folded.select(F.col(label).cast("int"), F.col("fold").cast("int"), *[d.alias(f"_x{i}") for i, d in enumerate(doubles)])
    shape = folded.agg(*[F.avg(d).alias(f"m{i}") for i, d in enumerate(doubles)], *[F.stddev_pop(d).alias(f"s{i}") for i, d in enumerate(doubles)]).first() or []
    middle, spread = np.r_[0.0, [v or 0.0 for v in shape[:n]]], np.r_[1.0, [v or 1.0 for v in shape[n:]]]
    found = {(r["fold"], r["y"]): r["n"] for r in folded.groupBy("fold", F.col(label).alias("y")).agg(F.count(F.lit(1)).alias("n")).collect()}
    outside = np.array([[sum(c for (f, y), c in found.items() if y == side and f != fold) for side in (0, 1)] for fold in range(k)], dtype=float)
    weight = np.stack([outside[f].sum() / 2 / np.maximum(outside[f], 1) if p.balanced else np.ones(2) for p, f in zip(each, held)], axis=1)
    upper = np.triu_indices(n + 1)

    def sums(coefs: np.ndarray, going: np.ndarray) -> dict[int, np.ndarray]:
        """Loss, gradient and upper half of the second derivatives per model, for centred features."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(going), 1 + n + 1 + len(upper[0])))
            for y, fold, x in _blocks(batches):
                x = x - middle
                own = weight[:, going][y] * (fold[:, None] != held[going])
                score = x @ coefs[going].T
                small = np.exp(-np.abs(score))
                chance = np.where(score >= 0, 1.0, small) / (1 + small)
                total[:, 0] += (own * (np.log1p(small) + np.maximum(score, 0) - score * y[:, None])).sum(axis=0)
                total[:, 1:n + 2] += (own * (chance - y[:, None])).T @ x
                total[:, n + 2:] += (own * chance * (1 - chance)).T @ (x[:, upper[0]] * x[:, upper[1]])
            for i, part in zip(going, total):
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part])], ["slot", "part"])
        return {r["slot"]: np.array(r["part"]) for r in array_sums(rows.mapInArrow(run, "slot int, part array<double>"), ["slot"]).collect()}

    coefs, going = np.zeros((len(each), n + 1)), np.arange(len(each))
    best, steps = np.full(len(each), np.inf), np.zeros((len(each), n + 1))
    for _ in range(most):
        still = []
        for i, part in sorted(sums(coefs, going).items()):
            loss = part[0] + penalised_size(coefs[i], each[i])
            if loss > best[i] * (1 + 1e-10):  # too far: go back half of the way
                steps[i] /= 2
                coefs[i] -= steps[i]
            else:
                best[i], hessian = loss, np.zeros((n + 1, n + 1))
                hessian[upper] = part[n + 2:]
                hessian = hessian + np.triu(hessian, 1).T
                steps[i] = penalised_step(coefs[i], part[1:n + 2], hessian, each[i])
                coefs[i] += steps[i]
            if np.abs(steps[i] * spread).max() > tol * (1 + np.abs(coefs[i] * spread).max()):
                still.append(i)
        going = np.array(still, dtype=int)
        if not still:
            break
    coefs[:, 0] -= coefs[:, 1:] @ middle[1:]
    return coefs.reshape(len(penalties), k, n + 1)


def held_out_scores(folded: DataFrame, features: Sequence[str], coefs: np.ndarray, label: str = "label") -> DataFrame:
    """(slot, label, score): the class-1 probability of every row by each penalty's model that was fitted without its fold. ``slot`` is
    the penalty's place times the number of folds plus the fold."""
    penalties, k, _ = coefs.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for y, fold, x in _blocks(batches, 1 << 14):
            for p in range(penalties):
                score = 1 / (1 + np.exp(-np.clip((x * coefs[p][fold]).sum(axis=1), -700, 700)))
                yield pa.RecordBatch.from_arrays([pa.array(p * k + fold, pa.int32()), pa.array(y, pa.int32()), pa.array(score)], ["slot", "label", "score"])

    rows = folded.select(F.col(label).cast("int"), F.col("fold").cast("int"), *[F.col(f"`{f}`").cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    return rows.mapInArrow(run, "slot int, label int, score double")
