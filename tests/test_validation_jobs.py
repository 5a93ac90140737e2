"""Site ratios, yearly validation and permutation importance against numpy on the smallest tables."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import selection as S


def probability(beta, X):
    return 1 / (1 + np.exp(-(beta[0] + X @ beta[1:])))


def area(label, score):
    gt = score[label == 1][:, None] - score[label == 0][None, :]
    return np.nan if gt.size == 0 else float(((gt > 0) + 0.5 * (gt == 0)).mean())


def test_shuffling_by_the_stated_rule(spark):
    rng = np.random.default_rng(4)
    n = 400
    pdf = pd.DataFrame({"record_id": rng.permutation(10**10 + np.arange(n)), "a": rng.normal(size=n).round(1), "b": rng.integers(0, 3, n) * 1.0, "c": 2.0})
    pdf["label"] = (rng.random(n) < 1 / (1 + np.exp(-2 * pdf["a"] - pdf["b"] + 1))).astype(int)
    features, coefs, intercept = ["a", "b", "c"], [2.0, 1.0, 0.5], -1.0
    table = spark.createDataFrame(pdf).repartition(4)
    got = S.linear_permutation_importance(table, features, coefs, intercept).toPandas().set_index("feature")
    rows = pdf.sort_values("record_id").reset_index(drop=True)
    score = lambda r: (intercept + r[features].to_numpy() @ coefs).round(9)
    whole = area(rows["label"].to_numpy(), score(rows))
    for f in features:
        aucs = []
        for rep in range(1, 11):
            order = sorted(rows["record_id"], key=lambda k: (hashlib.md5(f"{rep}:{k}".encode()).hexdigest(), k))
            aucs.append(area(rows["label"].to_numpy(), score(rows.assign(**{f: rows.set_index("record_id").loc[order, f].to_numpy()}))))
        want = [whole, np.mean(aucs), whole - np.mean(aucs), np.std(aucs)]
        assert np.allclose(got.loc[f, ["auc", "shuffled_auc", "importance_mean", "importance_std"]].astype(float), want, atol=1e-4)
    assert got.loc["c", "importance_mean"] == 0
    one_class = S.linear_permutation_importance(table.withColumn("label", F.lit(1)), features, coefs, intercept).toPandas()
    assert len(one_class) == 3 and one_class.drop(columns="feature").isna().all().all()


def test_encoded_columns_tell_who_but_not_where(spark, small_dir):
    from riskloom.plans.feature_jobs import encode_detected

    columns = {r["column"] for r in encode_detected(spark, small_dir).select("column").distinct().collect()}
    assert {"gender", "marital_status", "language"} <= columns
    assert not columns & {"mrn", "admission_id", "surname", "first_name", "dob", "pcode", "phone1", "email", "gp_name"}
