"""The forest learner: large nodes are split in passes over the rows, small ones by one task, with the same trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import forest as FO


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4))
    x[:, 3] = x[:, 3] > 2  # a rare flag
    label = (x[:, 0] + x[:, 1] * x[:, 2] + 3 * x[:, 3] + 0.5 * rng.normal(size=len(x)) > 0).astype(int)
    rows = [(i, *map(float, r), int(y)) for i, (r, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "record_id long, a double, b double, c double, d double, label int").cache()


def same(one: FO.Tree, other: FO.Tree) -> bool:
    """Equal nodes, whatever order they are stored in."""
    order = lambda t: np.lexsort((t.value, t.threshold, t.feature, t.cover))
    return all(np.allclose(getattr(one, c)[order(one)], getattr(other, c)[order(other)]) for c in ("feature", "threshold", "cover", "value"))


def test_trees_do_not_depend_on_where_rows_lie(spark, table):
    names = ["a", "b", "c", "d"]
    for least in (1, 5):
        at_once = FO.fit_forest(table, names, "label", num_trees=5, max_depth=8, min_instances=least)
        in_passes = FO.fit_forest(table.repartition(7), names, "label", num_trees=5, max_depth=8, min_instances=least, node_rows=200)
        assert all(len(a.value) == len(b.value) and same(a, b) for a, b in zip(at_once.trees, in_passes.trees))
    assert any((t.feature == 3).any() for t in at_once.trees)


def test_first_split_removes_most_impurity(spark, table):
    (tree,) = FO.fit_forest(table, ["a", "b"], "label", num_trees=1, max_depth=1, subset="all").trees
    pdf = table.toPandas()
    y, gini = pdf["label"].to_numpy(), lambda v: 2 * len(v) * v.mean() * (1 - v.mean()) if len(v) else 0.0
    left = lambda f, cut: pdf[f].to_numpy() <= cut
    found = gini(y[left("ab"[tree.feature[0]], tree.threshold[0])]) + gini(y[~left("ab"[tree.feature[0]], tree.threshold[0])])
    for f in "ab":
        for cut in np.quantile(pdf[f], np.arange(1, 32) / 32):
            assert found <= gini(y[left(f, cut)]) + gini(y[~left(f, cut)]) + 1.5  # quantiles may differ by a row
    assert tree.cover[0] == len(y) and tree.value[0] == pytest.approx(y.mean())


def test_saved_forest_scores_alike(spark, table, tmp_path):
    forest = FO.fit_forest(table, ["a", "b", "c", "d"], "label", num_trees=10, max_depth=6)
    forest.save(spark, f"{tmp_path}/forest")
    again = FO.Forest.load(spark, f"{tmp_path}/forest")
    assert again.features == forest.features
    one, other = (f.score(table, ["record_id", "label"]).orderBy("record_id").toPandas() for f in (forest, again))
    assert one.equals(other) and ((one["score"] > 0.5) == (one["label"] == 1)).mean() > 0.8
    assert forest.importances().sum() == pytest.approx(1)


def test_gaps_are_refused(spark, table):
    with pytest.raises(Exception, match="null or NaN"):
        FO.fit_forest(table.withColumn("a", F.when(F.col("record_id") > 5, F.col("a"))), ["a", "b"], "label", num_trees=2)
