"""Normal and empirical imputation and binned mutual information, against brute force in
numpy and against the laws they promise on the registry tables."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest


def _u(seed, salt, key):
    h = hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()
    return (int(h[:8], 16) + 0.5) / 2**32


def test_impute_normal_matches_box_muller(spark):
    from riskloom.operators.transform import impute_normal

    # made-up columns: one with gaps, one with a single value, one empty, one floored at 0
    rows = []
    for k in range(1, 121):
        rows.append((k, None if k % 4 == 0 else float(k % 9) - 2.0, 5.0 if k == 7 else None, None,
                     None if k % 3 == 0 else float(k % 5) * 0.1))
    df = spark.createDataFrame(rows, "record_id long, a double, single double, empty double, pos double")
    got = impute_normal(df, ["a", "single", "empty", "pos"], floored=["pos"], text=False).toPandas()

    pdf = pd.DataFrame(rows, columns=["record_id", "a", "single", "empty", "pos"])
    want = []
    for c in ["a", "single", "empty", "pos"]:
        seen = pdf[c].dropna()
        for k, v in zip(pdf["record_id"], pdf[c]):
            if not pd.isna(v):
                fill = v
            elif len(seen) >= 2:
                z = math.sqrt(-2 * math.log(_u(42, f"normal1:{c}", k))) * math.cos(2 * math.pi * _u(42, f"normal2:{c}", k))
                fill = seen.mean() + seen.std(ddof=1) * z
            else:
                fill = seen.mean() if len(seen) == 1 else 0.0
            if c == "pos" and pd.isna(v):
                fill = max(fill, 0.0)
            want.append({"record_id": k, "column": c, "value": fill})
    from compare import assert_same
    assert_same(got, pd.DataFrame(want))


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_normal_fills_follow_the_observed_mean(spark, sf_dir):
    """Filled values' mean lies within 4 standard errors of the observed mean; observed
    values are kept."""
    from riskloom.operators.transform import numeric_long
    from riskloom.plans import feature_jobs
    from riskloom.sources import registry as R

    got = feature_jobs.impute_normal(spark, sf_dir).toPandas()
    assert got["value"].notna().all()
    cols = sorted(got["column"].unique())
    raw = numeric_long(R.current_index_rows(R.read_export(spark, sf_dir), cols), cols, text=True).toPandas()
    m = got.merge(raw, on=["record_id", "column"], suffixes=("", "_raw"))
    observed = m[m["value_raw"].notna()]
    assert np.allclose(observed["value"], observed["value_raw"])
    for c in cols:
        seen = m.loc[(m["column"] == c) & m["value_raw"].notna(), "value_raw"]
        filled = m.loc[(m["column"] == c) & m["value_raw"].isna(), "value"]
        if len(filled) < 30 or len(seen) < 2 or seen.std() == 0:
            continue
        floored = filled.min() == 0.0 and seen.min() >= 0
        if floored:
            continue
        assert abs(filled.mean() - seen.mean()) <= 4 * seen.std() / math.sqrt(len(filled)), c


def test_empirical_fills_follow_observed_shares(spark, sf_dir):
    """Over filled rows each value's share lies within 3 binomial standard errors of its
    observed share; observed values are kept."""
    from riskloom.plans import feature_jobs
    from riskloom.sources import registry as R

    got = feature_jobs.impute_empirical(spark, sf_dir).toPandas()
    cols = ["gender", "schedule_priority"]
    raw = R.current_index_rows(R.read_export(spark, sf_dir), cols).select("record_id", *cols).toPandas()
    m = got.merge(raw, on="record_id", suffixes=("", "_raw"))
    assert len(m) == len(got) == len(raw)
    for c in ["gender", "schedule_priority"]:
        seen, filled_rows = m[f"{c}_raw"].notna(), m[f"{c}_raw"].isna()
        assert (m.loc[seen, c] == m.loc[seen, f"{c}_raw"]).all()
        assert m[c].notna().all()
        shares = m.loc[seen, f"{c}_raw"].value_counts(normalize=True)
        filled = m.loc[filled_rows, c]
        n = len(filled)
        if n < 30:
            continue
        got_shares = filled.value_counts(normalize=True)
        for value, p in shares.items():
            se = math.sqrt(p * (1 - p) / n)
            assert abs(got_shares.get(value, 0.0) - p) <= 3 * se + 1e-12, (c, value)


def test_empirical_draws_with_very_many_values(spark):
    """Half the rows share one value and the other half have one each, so half of the fills must be the common
    value and almost all others different; made up for the test."""
    from pyspark.sql import functions as F
    from riskloom.operators.transform import impute_empirical

    n, missing = 300_000, 20_000
    value = F.when(F.col("id") >= 2 * n, None).when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id"))
    table = spark.range(2 * n + missing).select(F.col("id").alias("record_id"), value.alias("code"), F.lit(None).cast("double").alias("blank"))
    got = impute_empirical(table, ["code", "blank"])
    assert got.dtypes == table.dtypes and got.filter("blank is not null").isEmpty()
    kept = got.filter(f"record_id < {2 * n}").exceptAll(table.filter(f"record_id < {2 * n}"))
    assert kept.isEmpty()
    fills = got.filter(f"record_id >= {2 * n}").toPandas()["code"]
    assert len(fills) == missing and fills.notna().all()
    assert abs((fills == -1).mean() - 0.5) < 3 * math.sqrt(0.25 / missing)
    rare = fills[fills != -1]
    assert rare.isin(range(1, 2 * n, 2)).all() and rare.nunique() > 0.95 * len(rare)


def test_mutual_information_matches_numpy(spark):
    from riskloom.operators.models import mutual_information

    rng = np.random.default_rng(5)
    n = 500
    y = (rng.random(n) < 0.3).astype(int)
    # made-up features: informative with ties, pure noise, a few levels only
    pdf = pd.DataFrame({"record_id": np.arange(1, n + 1), "label": y,
                        "signal": np.round(rng.normal(size=n) + 1.5 * y, 1),
                        "noise": rng.normal(size=n), "levels": rng.integers(0, 3, size=n).astype(float)})
    got = mutual_information(spark.createDataFrame(pdf), ["signal", "noise", "levels"], "label").toPandas()

    def mi(x):
        cuts = np.percentile(x, [10 * i for i in range(1, 10)])
        b = 1 + (cuts[None, :] < x[:, None]).sum(axis=1)
        total = 0.0
        for bb in np.unique(b):
            for yy in (0, 1):
                n_by = ((b == bb) & (y == yy)).sum()
                if n_by:
                    total += n_by / n * math.log(n_by * n / ((b == bb).sum() * (y == yy).sum()))
        return total

    want = {f: mi(pdf[f].to_numpy()) for f in ["signal", "noise", "levels"]}
    for f, v in want.items():
        assert got.loc[got["feature"] == f, "mi"].iloc[0] == pytest.approx(v, abs=1e-9)
    order = sorted(want, key=lambda f: (-want[f], f))
    assert list(got.sort_values("rank")["feature"]) == order


def test_boxcox_fit_multiplies_no_rows(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from riskloom.operators.transform import boxcox_lambdas

    rng = np.random.default_rng(3)
    values = {"skewed": np.exp(rng.normal(4, 0.6, 3000)), "plain": rng.normal(50, 5, 3000), "constant": np.full(3000, 0.1)}
    long = spark.createDataFrame([(c, float(v)) for c, x in values.items() for v in x], "column string, value double").repartition(5)
    found = boxcox_lambdas(long.unionByName(long.select("column", F.lit(-1.0).alias("value")).limit(9)))
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = {r["column"]: r["lambda"] for r in found.collect()}
    grid = np.round(np.arange(-200, 201) / 100, 10)

    def likelihood(x, lam):
        y = np.log(x) if lam == 0 else (x**lam - 1) / lam
        return -len(x) / 2 * np.log(y.var()) + (lam - 1) * np.log(x).sum()

    for c in ("skewed", "plain"):
        assert got[c] == grid[np.argmax([likelihood(values[c], lam) for lam in grid])]
    assert got["constant"] == -2.0  # no likelihood anywhere
