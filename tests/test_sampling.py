"""Stratified splits and permuted copies checked against brute force in pandas."""

import hashlib
import math

import numpy as np
import pandas as pd


def _u(seed, salt, key):
    h = hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()
    return (int(h[:8], 16) + 0.5) / 2**32


def _brute_split(pdf, targets, test_share=0.2, val_share=0.2, seed=42, min_class=2):
    out = []
    for t in targets:
        lab = pdf[["record_id", t]].rename(columns={t: "label"})
        counts = lab.groupby("label", dropna=False).size()
        stratified = len(counts) >= 2 and counts.min() >= min_class
        lab = lab.assign(stratum=lab["label"] if stratified else -1,
                         u=[_u(seed, f"split:{t}", k) for k in lab["record_id"]])
        for _, g in lab.groupby("stratum", dropna=False):
            g = g.sort_values(["u", "record_id"])
            n = len(g)
            n_test = math.ceil(test_share * n)
            n_val = math.ceil(val_share / (1 - test_share) * (n - n_test))
            for pos, (k, label) in enumerate(zip(g["record_id"], g["label"])):
                split = "test" if pos < n_test else "validation" if pos < n_test + n_val else "train"
                out.append({"record_id": k, "target": t, "split": split,
                            "label": None if pd.isna(label) else int(label), "stratified": stratified})
    return pd.DataFrame(out)


def test_permuted_copies_are_permutations(spark):
    """Each (feature, repeat) copy holds the same multiset of the permuted feature's values,
    the other features unchanged, and every row exactly once."""
    from riskloom.operators.selection import permuted_copies

    rng = np.random.default_rng(11)
    n = 300
    pdf = pd.DataFrame({"record_id": np.arange(1, n + 1), "a": rng.normal(size=n).round(3),
                        "b": rng.integers(0, 4, size=n).astype(float), "label": rng.integers(0, 2, size=n)})
    df = spark.createDataFrame(pdf)
    got = permuted_copies(df, ["a", "b"], repeats=3).toPandas()
    assert len(got) == n * 2 * 3
    moved = 0
    for (feature, rep), g in got.groupby(["feature", "rep"]):
        g = g.sort_values("record_id")
        assert list(g["record_id"]) == list(pdf["record_id"])
        assert sorted(g[feature]) == sorted(pdf[feature])
        other = "b" if feature == "a" else "a"
        assert list(g[other]) == list(pdf[other])
        assert list(g["label"]) == list(pdf["label"])
        moved += int((g[feature].to_numpy() != pdf[feature].to_numpy()).sum())
    assert moved > n
