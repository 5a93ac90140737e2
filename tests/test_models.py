"""Model fits checked against small numpy solvers, and attribution laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import models as M
from riskloom.plans import model_jobs


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return model_jobs.model_table(spark, small_dir).cache()


def _xy(table):
    pdf = table.toPandas()
    return pdf[model_jobs.FEATURES].to_numpy(float), pdf["label"].to_numpy(float)


def newton_logistic(X, y, C=1.0, iters=100):
    """Minimise sum log-loss + |beta|^2 / (2C), intercept unpenalised, by Newton steps."""
    Xa = np.hstack([np.ones((len(X), 1)), X])
    b = np.zeros(Xa.shape[1])
    pen = np.eye(Xa.shape[1]) / C
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xa @ b))
        g = Xa.T @ (p - y) + pen @ b
        H = Xa.T @ (Xa * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(H, g)
        b -= step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_logistic_matches_newton(spark, table):
    X, y = _xy(table)
    want = newton_logistic(X, y)
    model = M.fit_logistic(table, model_jobs.FEATURES, "label", C=1.0)
    coefs, intercept = M.logistic_terms(model, model_jobs.FEATURES)
    got = np.array([intercept] + coefs)
    assert np.allclose(got, want, rtol=1e-4, atol=1e-5), (got, want)


def lasso_cd(X, y, alpha, iters=5000):
    """Coordinate descent for (1/2n) RSS + alpha |beta|_1 on X in its own units, intercept free."""
    n, p = X.shape
    Z = X - X.mean(0)
    b = np.zeros(p)
    b0 = y.mean()
    for _ in range(iters):
        old = b.copy()
        for j in range(p):
            r = y - b0 - Z @ b + Z[:, j] * b[j]
            rho = Z[:, j] @ r / n
            zz = Z[:, j] @ Z[:, j] / n
            b[j] = 0.0 if zz == 0 else np.sign(rho) * max(abs(rho) - alpha, 0) / zz
        b0 = (y - Z @ b).mean()
        if np.abs(b - old).max() < 1e-12:
            break
    return b0 - X.mean(0) @ b, b


def test_linear_attributions_add_up_to_log_odds(spark, table):
    model = M.fit_logistic(table, model_jobs.FEATURES, "label", C=1.0)
    coefs, intercept = M.logistic_terms(model, model_jobs.FEATURES)
    phi = M.linear_attributions(table, model_jobs.FEATURES, coefs)
    means = table.agg(*[F.avg(f).alias(f) for f in model_jobs.FEATURES]).first()
    base = intercept + sum(b * means[f] for f, b in zip(model_jobs.FEATURES, coefs))
    sums = phi.groupBy("record_id").agg(F.sum("phi").alias("s")).join(table, "record_id").toPandas()
    logodds = intercept + sum(b * sums[f] for f, b in zip(model_jobs.FEATURES, coefs))
    assert np.allclose(sums["s"] + base, logodds, atol=1e-9)


def test_term_types_rule(spark):
    # made-up columns: a 3-level whole-number factor, a fractional column, a wide integer column
    df = spark.createDataFrame(
        [(i, float(i % 3), i / 7.0, float(i)) for i in range(1, 31)] + [(99, None, None, None)],
        "record_id long, a double, b double, c double",
    )
    got = {r["feature"]: (r["distinct"], r["term"]) for r in M.gam_term_types(df, ["a", "b", "c"]).collect()}
    assert got == {"a": (3, "factor"), "b": (30, "spline"), "c": (30, "spline")}
