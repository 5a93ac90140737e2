"""Logistic models fitted together equal models fitted one by one."""

import numpy as np
import pandas as pd
from test_models import newton_logistic


def test_all_penalties_and_folds_are_solved_together(spark):
    from riskloom.operators.logistic_search import Penalty, fit_folds, held_out_scores

    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(70, 10, 900), rng.normal(0, 1, 900), rng.integers(0, 2, 900)])  # made-up patients
    y = (rng.random(900) < 1 / (1 + np.exp(6 - 0.07 * x[:, 0] - x[:, 1]))).astype(int)
    fold = np.arange(900) % 3
    table = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "label": y, "fold": fold}))
    penalties = [Penalty(0.5), Penalty(0.05, l1=True), Penalty(2.0, balanced=True), Penalty(0.001, l1=True)]
    coefs = fit_folds(table, ["a", "b", "c"], penalties, 3)
    for f in range(3):
        own, seen = x[fold != f], y[fold != f]
        assert np.allclose(coefs[0, f], newton_logistic(own, seen, 0.5), rtol=1e-6, atol=1e-7)
        for penalty, found in zip(penalties, coefs[:, f]):
            weight = len(seen) / 2 / np.bincount(seen)[seen] if penalty.balanced else 1.0
            rest = weight * (1 / (1 + np.exp(-found[0] - own @ found[1:])) - seen)
            pull, slopes = -own.T @ rest * penalty.C, found[1:]
            assert abs(rest.sum()) < 1e-5
            if penalty.l1:  # the loss pulls each slope with its sign, or too weakly to leave zero
                assert np.allclose(pull[slopes != 0], np.sign(slopes[slopes != 0]), atol=1e-5) and (abs(pull) < 1 + 1e-5).all()
            else:
                assert np.allclose(pull, slopes, atol=1e-4)
    scored = held_out_scores(table, ["a", "b", "c"], coefs).toPandas()
    want = 1 / (1 + np.exp(-coefs[1, 2, 0] - x[fold == 2] @ coefs[1, 2, 1:]))
    assert np.allclose(np.sort(scored["score"][scored["slot"] == 5]), np.sort(want))
