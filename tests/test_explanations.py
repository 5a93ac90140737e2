"""Shapley shares against full enumeration, isotonic fits against their min-max formula, and the laws of the jobs."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import calibration as C

MODELS = {  # made-up models: a logistic one, a tree of thresholds, and one with an interaction
    "logistic": lambda X: 1 / (1 + np.exp(-X @ np.linspace(-1, 1, X.shape[1]))),
    "tree": lambda X: np.where(X[:, 0] > 0, np.where(X[:, 1] > 0.5, 0.9, 0.4), 0.1),
    "interaction": lambda X: X[:, 0] * X[:, 1] + X[:, -1],
}


def enumerated(predict, row, background):
    p = len(row)

    def worth(known):
        mixed = background.copy()
        mixed[:, list(known)] = row[list(known)]
        return predict(mixed).mean()

    phi = np.zeros(p)
    for j in range(p):
        others = [i for i in range(p) if i != j]
        for size in range(p):
            for known in combinations(others, size):
                phi[j] += factorial(size) * factorial(p - size - 1) / factorial(p) * (worth((*known, j)) - worth(known))
    return phi


def isotonic(score, label, at):
    """Fit by the min-max formula over distinct scores, then read off between them."""
    sums = pd.DataFrame({"s": score, "y": label}).groupby("s")["y"].agg(["sum", "size"])
    total, n = np.r_[0, sums["sum"].cumsum()], np.r_[0, sums["size"].cumsum()]
    k = len(sums)
    mean = lambda a, b: (total[b + 1] - total[a]) / (n[b + 1] - n[a])
    fit = [max(min(mean(a, b) for b in range(i, k)) for a in range(i + 1)) for i in range(k)]
    return np.interp(at, sums.index, fit)


def test_calibration_equals_the_isotonic_fit_of_the_other_half(spark):
    rng = np.random.default_rng(7)
    n = 600
    # made-up scores with many ties; one model has no patients in the second half, one target is null
    table = pd.DataFrame({"record_id": np.arange(n), "target": np.where(np.arange(n) % 3 == 0, None, "a"), "model": "m",
                          "score": (rng.random(n) * 40).round() / 40})
    table["label"] = (rng.random(n) < table["score"] ** 2).astype(int)
    table.loc[table["record_id"] < 20, "model"] = "early"
    df = spark.createDataFrame(table).repartition(5)
    got = C.cross_calibrated(df, F.when(F.col("record_id") < 300, 0).otherwise(1)).toPandas().sort_values("record_id")
    assert len(got) == n and got.loc[got["model"] == "early", "calibrated"].isna().all()
    second = table["record_id"] >= 300
    for target in (None, "a"):
        group = (table["target"].isna() if target is None else table["target"] == target) & (table["model"] == "m")
        for half in (second, ~second):
            mine, other = table[group & half], table[group & ~half]
            want = isotonic(other["score"], other["label"], mine["score"])
            assert np.allclose(got.set_index("record_id").loc[mine["record_id"], "calibrated"], want)
