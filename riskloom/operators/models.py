"""Model fitting, scoring and explanation on Spark ML; forests are those of ``riskloom.operators.forest``.

Feature tables stay keyed DataFrames; a ``VectorAssembler`` is applied only at the model
boundary. Fits run on the executors (MLlib's distributed L-BFGS / OWL-QN),
and every explanation that can be written as column arithmetic (linear attributions, binned
mutual information, term types) is a DataFrame plan rather than driver code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.parsing import nan_to_null, to_number
from riskloom.operators.forest import Forest, fit_forest
from riskloom.operators.ordering import exact_percentiles
from riskloom.operators.transform import numeric_long

FEATURES_VEC = "features"


# ------------------------------------------------------------------------------- feature table

def median_filled(df: DataFrame, numeric: Sequence[str], text: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Key, ``keep`` columns and the features with NaN and junk as null, then each null
    filled with its column's exact interpolated median (a fit of one value per column)."""
    conv = [nan_to_null(F.col(c).cast("double")).alias(c) for c in numeric] + [to_number(F.col(c)).alias(c) for c in text]
    base = df.select(P.KEY, *keep, *conv)
    cols = list(numeric) + list(text)
    med = exact_percentiles(numeric_long(base, cols), ["column"], "value", [0.5]).collect()
    medians = {r["column"]: r["value"] for r in med}
    return base.select(P.KEY, *keep, *[F.coalesce(F.col(c), F.lit(medians.get(c))).alias(c) for c in cols])


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_VEC, handleInvalid="error")


def class_weight_column(df: DataFrame, label: str, name: str = "class_weight") -> DataFrame:
    """Balanced weight n / (2 n_c) per row (1 for an empty class), from one small aggregate."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = df.select(F.count(F.lit(1))).scalar()
    w = counts.select(label, (total / (2.0 * F.col("_nc"))).alias(name))
    return df.join(F.broadcast(w), label, "left")


def positive_probability(df: DataFrame, prob_col: str = "probability", name: str = "score") -> DataFrame:
    return df.withColumn(name, vector_to_array(F.col(prob_col))[1])


# ----------------------------------------------------------------------------------- logistic

def logistic_estimator(label: str, C: float, n_weight: float, l1: bool = False, weight_col: str | None = None,
                       max_iter: int = 1000, tol: float = 1e-12) -> LogisticRegression:
    """MLlib logistic regression minimising sum of log-loss + penalty / C, features unscaled.

    MLlib minimises mean weighted loss + regParam * penalty, so regParam = 1 / (C * sum of
    weights); ``standardization=False`` keeps the penalty on the original scale.
    """
    lr = LogisticRegression(
        featuresCol=FEATURES_VEC, labelCol=label, regParam=1.0 / (C * n_weight),
        elasticNetParam=1.0 if l1 else 0.0, standardization=False, fitIntercept=True,
        maxIter=max_iter, tol=tol, family="binomial",
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, C: float = 1.0, l1: bool = False,
                 weight_col: str | None = None) -> PipelineModel:
    """Assemble and fit; the fitted pipeline carries its feature list."""
    n = df.select(F.sum(F.col(weight_col)) if weight_col else F.count(F.lit(1))).first()[0]
    pipe = Pipeline(stages=[assembler(features), logistic_estimator(label, C, float(n), l1, weight_col)])
    return pipe.fit(df)


def coefficients_table(spark, features: Sequence[str], coefs: Sequence[float], intercept: float | None) -> DataFrame:
    """(term, coefficient) rows: the intercept (if any) then each feature."""
    rows = ([("intercept", float(intercept))] if intercept is not None else []) + [(f, float(c)) for f, c in zip(features, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def logistic_terms(model: PipelineModel, features: Sequence[str]) -> tuple[list[float], float]:
    lr = model.stages[-1]
    return list(lr.coefficients.toArray()), float(lr.intercept)


def linear_attributions(df: DataFrame, features: Sequence[str], coefs: Sequence[float]) -> DataFrame:
    """phi = beta_f (x_f - mean of x_f) per (key, feature); the means are one aggregate."""
    means = df.agg(*[F.avg(f).alias(f) for f in features]).first()
    parts = [F.struct(F.lit(f).alias("feature"), (F.lit(float(b)) * (F.col(f) - F.lit(float(means[f])))).alias("phi"))
             for f, b in zip(features, coefs)]
    return df.select(P.KEY, F.explode(F.array(*parts)).alias("a")).select(P.KEY, "a.feature", "a.phi")


def attribution_summary(phi: DataFrame, top_n: int = 20) -> DataFrame:
    """Top features by mean absolute attribution; ties by feature name."""
    agg = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs"))
    top = agg.orderBy(F.col("mean_abs").desc(), F.col("feature")).limit(top_n)
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs")


def rank_importance(table: DataFrame, value_col: str = "importance", name_col: str = "feature") -> DataFrame:
    """Rank rows of a per-feature table by value descending, ties by name (bounded by features)."""
    w = Window.orderBy(F.col(value_col).desc(), F.col(name_col))
    return table.select(name_col, value_col, F.row_number().over(w).cast("int").alias("rank"))


# ------------------------------------------------------------------------------------- forest

def forest_importance(model: Forest, features: Sequence[str], spark) -> DataFrame:
    table = spark.createDataFrame([(f, float(v)) for f, v in zip(features, model.importances())], "feature string, importance double")
    return rank_importance(table)


def score(model: PipelineModel | Forest, df: DataFrame, keep: Sequence[str] = (P.KEY,)) -> DataFrame:
    """Class-1 probability per row."""
    if isinstance(model, Forest):
        return model.score(df, keep)
    return positive_probability(model.transform(df)).select(*keep, "score")


# --------------------------------------------------------------------------- feature statistics

def gam_term_types(df: DataFrame, features: Sequence[str], max_levels: int = 10) -> DataFrame:
    """Factor term when a feature has fewer than ``max_levels`` distinct non-null values, all
    whole numbers; otherwise a spline."""
    long = numeric_long(df, features).filter(F.col("value").isNotNull())
    dv = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    per = dv.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"), F.bool_and(F.col("value") == F.floor("value")).alias("whole"))
    term = F.when((F.col("distinct") < max_levels) & F.col("whole"), F.lit("factor")).otherwise(F.lit("spline"))
    return per.select(F.col("column").alias("feature"), F.col("distinct").cast("long"), term.alias("term"))


def decile_bins(df: DataFrame, features: Sequence[str], n_bins: int = 10, carry: Sequence[str] = ()) -> DataFrame:
    """Long (key, carry..., feature, bin) with bin = 1 + number of interpolated quantile cuts
    below the value (a value on a cut goes to the lower bin)."""
    long = numeric_long(df, features, carry=carry)
    probs = [i / n_bins for i in range(1, n_bins)]
    cuts = exact_percentiles(long, ["column"], "value", probs)
    arr = cuts.groupBy("column").agg(F.array_sort(F.collect_list(F.struct("p", "value"))).alias("_c"))
    arr = arr.select("column", F.transform("_c", lambda s: s["value"]).alias("_cuts"))
    j = long.join(F.broadcast(arr), "column", "left")
    b = F.size(F.filter("_cuts", lambda c: c < F.col("value"))) + 1
    return j.select(P.KEY, *carry, F.col("column").alias("feature"), F.when(F.col("value").isNotNull(), b).alias("bin"))


def mutual_information(df: DataFrame, features: Sequence[str], label: str, n_bins: int = 10) -> DataFrame:
    """Binned mutual information (nats) of each feature with the label, ranked."""
    bins = decile_bins(df.withColumn("_y", F.col(label)), features, n_bins, carry=["_y"])
    cells = bins.groupBy("feature", "bin", "_y").agg(F.count(F.lit(1)).alias("n_by"))
    wf = Window.partitionBy("feature")
    cells = cells.select(
        "feature", "bin", "_y", "n_by",
        F.sum("n_by").over(wf).alias("n"),
        F.sum("n_by").over(Window.partitionBy("feature", "bin")).alias("n_b"),
        F.sum("n_by").over(Window.partitionBy("feature", "_y")).alias("n_y"),
    )
    term = (F.col("n_by") / F.col("n")) * F.log(F.col("n_by") * F.col("n") / (F.col("n_b") * F.col("n_y")))
    mi = cells.groupBy("feature").agg(F.sum(term).alias("mi"))
    return rank_importance(mi, "mi")
