"""Bootstrap replicate metrics and intervals equal a numpy brute force given the same
Poisson weights."""

import numpy as np
import pandas as pd
import pytest

B = 25


def _scored(spark):
    """Made-up scored rows: one group with both classes and tied scores, one group with only
    negatives (its areas are undefined)."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        label = int(rng.random() < 0.3)
        score = float(np.round(np.clip(rng.normal(0.35 + 0.3 * label, 0.2), 0, 1), 2))
        rows.append((1000 + i, "t", "m1", label, score))
    for i in range(60):
        rows.append((5000 + i, "t", "m2", 0, float(np.round(rng.random(), 1))))
    return spark.createDataFrame(rows, "record_id long, target string, model string, label int, score double")


def _metrics(label, score, w):
    pos, neg = (label == 1), (label == 0)
    pred = score > 0.5
    tp, fp = w[pred & pos].sum(), w[pred & neg].sum()
    fn, tn = w[~pred & pos].sum(), w[~pred & neg].sum()
    ratio = lambda a, b: 0.0 if b == 0 else a / b
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    out = {"accuracy": ratio(tp + tn, tp + fp + fn + tn), "precision": precision, "recall": recall,
           "f1": ratio(2 * precision * recall, precision + recall)}
    P, N = w[pos].sum(), w[neg].sum()
    if P > 0 and N > 0:
        sp, wp, sn, wn = score[pos], w[pos], score[neg], w[neg]
        gt = (sp[:, None] > sn[None, :]) + 0.5 * (sp[:, None] == sn[None, :])
        out["roc_auc"] = float((wp[:, None] * wn[None, :] * gt).sum() / (P * N))
    else:
        out["roc_auc"] = None
    if P > 0:
        area, r0, p0 = 0.0, 0.0, 1.0
        for t in sorted(set(score[w > 0]), reverse=True):
            at = score >= t
            tpk, fpk = w[at & pos].sum(), w[at & neg].sum()
            r, p = tpk / P, tpk / (tpk + fpk)
            area += (r - r0) * (p + p0) / 2
            r0, p0 = r, p
        out["pr_auc"] = area
    else:
        out["pr_auc"] = None
    return out


@pytest.fixture(scope="module")
def brute(spark):
    from riskloom.operators.metrics import bootstrap_weights

    scored = _scored(spark)
    pdf = scored.toPandas()
    weights = bootstrap_weights(scored.select("record_id"), B, fast=True).toPandas()
    wide = weights.pivot(index="record_id", columns="b", values="weight")
    reps = []
    for (t, m), g in pdf.groupby(["target", "model"]):
        lab, sc = g["label"].to_numpy(), g["score"].to_numpy()
        for b in range(1, B + 1):
            w = wide.loc[g["record_id"], b].to_numpy().astype(float)
            reps.append({"target": t, "model": m, "b": b, **_metrics(lab, sc, w)})
    point = [{"target": t, "model": m, **_metrics(g["label"].to_numpy(), g["score"].to_numpy(), np.ones(len(g)))}
             for (t, m), g in pdf.groupby(["target", "model"])]
    return scored, pd.DataFrame(reps), pd.DataFrame(point)


def test_replicate_metrics_match(spark, brute):
    from compare import assert_same
    from riskloom.operators.metrics import METRICS, replicate_metrics

    scored, want, _ = brute
    got = replicate_metrics(scored, B).toPandas()
    got["b"] = got["b"].astype(int)
    assert_same(got[["target", "model", "b", *METRICS]], want[["target", "model", "b", *METRICS]])


def test_ranges_and_shared_scores_do_not_change_replicates(spark, brute, monkeypatch):
    from compare import assert_same
    from riskloom.operators import metrics

    monkeypatch.setattr(metrics, "RANGE_ROWS", 50)
    scored, want, _ = brute
    got = metrics.replicate_metrics(scored, 5).toPandas()  # most scores are shared by five rows or more
    got["b"] = got["b"].astype(int)
    columns = ["target", "model", "b", *metrics.METRICS]
    assert_same(got[columns], want.loc[want["b"] <= 5, columns])


def test_draws_inside_tasks_equal_the_columns(spark):
    from riskloom.functions.random import PoissonDraws
    from riskloom.operators.metrics import bootstrap_weights

    keys = np.array([-5, 0, 1, 77, 2**40 + 3, *range(10**6, 10**6 + 500)])
    rows = spark.createDataFrame(pd.DataFrame({"record_id": keys}))
    want = bootstrap_weights(rows, 6, seed=9, fast=True).toPandas().pivot(index="record_id", columns="b", values="weight").loc[keys]
    draws = PoissonDraws(keys, 9)
    assert np.array_equal(np.stack([draws.weights(b) for b in range(1, 7)], axis=1), want.to_numpy())


def test_intervals_match(spark, brute):
    from compare import assert_same
    from riskloom.operators.metrics import METRICS, evaluate_with_ci

    scored, reps, point = brute
    rows = []
    for (t, m), g in reps.groupby(["target", "model"]):
        p = point[(point["target"] == t) & (point["model"] == m)].iloc[0]
        for metric in METRICS:
            vals = g[metric].dropna().astype(float).to_numpy()
            lo, hi = (np.percentile(vals, [2.5, 97.5]) if len(vals) else (None, None))
            rows.append({"target": t, "model": m, "metric": metric, "value": p[metric], "lo": lo, "hi": hi})
    want = pd.DataFrame(rows)
    got = evaluate_with_ci(scored, B).toPandas()
    assert_same(got[["target", "model", "metric", "value", "lo", "hi"]], want)


def test_areas_of_many_slots_move_no_row_per_score(spark):
    from pyspark.sql import functions as F

    from riskloom.operators.metrics import curve_areas, score_cuts, slot_areas

    rows = spark.range(6000).select((F.col("id") % 7).cast("int").alias("slot"), (F.xxhash64("id") % 3 == 0).cast("int").alias("label"),
                                    (F.xxhash64("id", F.lit(1)) % 500 / 100).alias("score"))
    rows = rows.withColumn("label", F.when(F.col("slot") == 6, 0).otherwise(F.col("label")))
    got = {r["slot"]: r["roc_auc"] for r in slot_areas(rows, score_cuts(rows)).collect()}
    assert got == {r["slot"]: r["roc_auc"] for r in curve_areas(rows, ["slot"]).collect()}
    assert got[6] is None and got == {r["slot"]: r["roc_auc"] for r in slot_areas(rows, []).collect()}
