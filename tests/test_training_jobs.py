"""Fold completeness and importance flags."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import selection as S


def test_missing_folds_are_not_averaged(spark):
    folds = spark.createDataFrame([("whole", 0.7), ("whole", 0.6), ("part", 0.9)], "candidate string, roc_auc double")
    got = {r["candidate"]: r["m"] for r in folds.groupBy("candidate").agg(S.full_mean(2).alias("m")).collect()}
    assert got["part"] is None and got["whole"] == pytest.approx(0.65)
    with pytest.raises(ValueError):
        S.completed([1, ValueError("a fold failed")])


def test_negative_importance_is_significant(spark):
    table = spark.createDataFrame([("a", 0.2, 0.1), ("b", 0.05, 0.1), ("c", -0.3, 0.1)],
                                  "feature string, importance_mean double, importance_std double")
    flags = {r["feature"]: r["significant"] for r in S.importance_significance(table).collect()}
    assert flags == {"a": True, "b": False, "c": True}


def test_feature_table_holds_code_counts(spark, small_dir):
    from riskloom.plans.feature_jobs import build_feature_table
    from riskloom.sources.registry import read_code_features

    table = build_feature_table(spark, small_dir)
    code = next(c for c in read_code_features(spark, small_dir).columns if c in table.columns and c != "record_id")
    codes = read_code_features(spark, small_dir).dropDuplicates(["record_id"]).select("record_id", F.col(code).alias("want"))
    joined = table.join(codes, "record_id", "left")
    assert joined.filter(F.col(code) != F.coalesce("want", F.lit(0.0))).count() == 0
