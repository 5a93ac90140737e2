"""Model jobs for one outcome on the index-visit model table: logistic and lasso fits,
forest, saved-model scoring, attributions, mutual information and additive-model term types.

The model table is written once per job to the shared folder and read back, so iterative
fits re-read a compact columnar table instead of re-running the export's shuffle, and a lost
executor only recomputes from that table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.random import uniform
from riskloom.operators import models as M
from riskloom.session import run_folder
from riskloom.sources import registry as R

TARGET = "dd_3month"
FEATURES = list(P.MODEL_FEATURES)


def build_model_table(spark: SparkSession, data_dir: str, target: str = TARGET, extra_raw=()) -> DataFrame:
    """Current index rows joined to the distinct label file (missing or null label -> 0), with
    the numeric features and the text ASA grade median-filled; ``extra_raw`` columns are kept
    as they are (NaN as null)."""
    label_col = P.TARGET_TO_LABEL_COLUMN.get(target, target)
    cols = list(P.MODEL_NUMERIC_FEATURES) + ["asa"] + list(extra_raw)
    idx = R.current_index_rows(R.read_export(spark, data_dir), cols)
    labels = R.distinct_labels(R.read_labels(spark, data_dir)).select(P.KEY, F.col(label_col).alias("_lab"))
    rows = idx.join(labels, P.KEY, "left").withColumn("label", F.coalesce(F.col("_lab"), F.lit(0)).cast("int"))
    rows = rows.select(P.KEY, "label", *cols, *[F.col(c).alias(f"_raw_{c}") for c in extra_raw])
    table = M.median_filled(rows, P.MODEL_NUMERIC_FEATURES, ["asa"], keep=["label"] + [f"_raw_{c}" for c in extra_raw])
    for c in extra_raw:
        table = table.withColumnRenamed(f"_raw_{c}", c)
    return table


def model_table(spark: SparkSession, data_dir: str, target: str = TARGET, extra_raw=()) -> DataFrame:
    """The model table materialised in the shared folder and read back."""
    path = f"{run_folder(spark, 'model-table')}/table"
    build_model_table(spark, data_dir, target, extra_raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _logistic(spark: SparkSession, data_dir: str):
    table = model_table(spark, data_dir)
    model = M.fit_logistic(table, FEATURES, "label", C=1.0)
    coefs, intercept = M.logistic_terms(model, FEATURES)
    return table, model, coefs, intercept


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, unscaled features) of dd_3month: its coefficients."""
    _, _, coefs, intercept = _logistic(spark, data_dir)
    return M.coefficients_table(spark, FEATURES, coefs, intercept)


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute logistic coefficients as importance, ranked."""
    _, _, coefs, _ = _logistic(spark, data_dir)
    table = spark.createDataFrame([(f, abs(float(c))) for f, c in zip(FEATURES, coefs)], "feature string, importance double")
    return M.rank_importance(table)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient log-odds attribution of each feature for the logistic model."""
    table, _, coefs, _ = _logistic(spark, data_dir)
    return M.linear_attributions(table, FEATURES, coefs)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top features by mean absolute linear attribution."""
    return M.attribution_summary(linear_attributions(spark, data_dir))


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 linear model (alpha 0.1) of dd_3month on the features in their own units: its coefficients."""
    from riskloom.operators.linear_search import fit_lasso as fit

    coefs, intercept = fit(model_table(spark, data_dir), FEATURES, "label", alpha=0.1)
    return M.coefficients_table(spark, FEATURES, coefs, intercept)


def gam_term_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor or spline term for each model feature (and the comorbidity index)."""
    table = model_table(spark, data_dir, extra_raw=("cci_total",))
    return M.gam_term_types(table, FEATURES + ["cci_total"])


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned mutual information of each model feature with dd_3month."""
    return M.mutual_information(model_table(spark, data_dir), FEATURES, "label")


def train_mask(share: float = 0.8, seed: int = P.SEED):
    return uniform(F.col(P.KEY), "train", seed) < F.lit(share)


def _forest(spark: SparkSession, data_dir: str, num_trees: int = 200, max_depth: int = 15):
    table = model_table(spark, data_dir)
    train = M.class_weight_column(table.filter(train_mask()), "label")
    model = M.fit_forest(train, FEATURES, "label", weight_col="class_weight", num_trees=num_trees, max_depth=max_depth)
    return table, model


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted forest (200 trees, depth 15) for dd_3month; held-out patients' scores."""
    table, model = _forest(spark, data_dir)
    return M.score(model, table.filter(~train_mask()))


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the class-weighted forest, ranked."""
    _, model = _forest(spark, data_dir)
    return M.forest_importance(model, FEATURES, spark)


def tree_attributions(spark: SparkSession, data_dir: str, num_trees: int = 100, max_depth: int = 8) -> DataFrame:
    """Exact Shapley values (path-dependent TreeSHAP) of a class-weighted forest's class-1
    probability for every patient of the model table, per feature. The forest is trained on
    the training share of patients; its size, not the data, bounds what is shipped to tasks."""
    from riskloom.operators import treeshap as T

    table, model = _forest(spark, data_dir, num_trees, max_depth)
    return T.tree_attributions(table, model, FEATURES)


def save_scoring_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Fit the logistic pipeline (its assembler holds the feature list) and save it."""
    _, model, _, _ = _logistic(spark, data_dir)
    model.write().overwrite().save(path)
    return path


def score_with_saved_model(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Load a saved pipeline and score every index visit with the features it names."""
    model = PipelineModel.load(path)
    features = model.stages[0].getInputCols()
    table = model_table(spark, data_dir)
    return M.score(model, table.select(P.KEY, *features))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the logistic model, then score all index visits."""
    path = save_scoring_model(spark, data_dir, f"{run_folder(spark, 'saved-model')}/model")
    return score_with_saved_model(spark, data_dir, path)


# --------------------------------------------------------------------------- selection jobs

def _forest_fit(num_trees: int = 100, max_depth: int = 10, subset: str = "sqrt", min_instances: int = 1,
                features=None, weighted: bool = True):
    feats = list(features or FEATURES)

    def fit(df):
        train = M.class_weight_column(df, "label") if weighted else df
        return M.fit_forest(train, feats, "label", weight_col="class_weight" if weighted else None,
                            num_trees=num_trees, max_depth=max_depth, subset=subset, min_instances=min_instances)
    return fit


def _logistic_fit(C: float = 1.0, l1: bool = False, balanced: bool = False, features=None, tol: float = 1e-6):
    feats = list(features or FEATURES)

    def fit(df):
        train = M.class_weight_column(df, "label") if balanced else df
        n = train.agg(F.sum("class_weight") if balanced else F.count(F.lit(1))).first()[0]
        lr = M.logistic_estimator("label", C, float(n), l1, "class_weight" if balanced else None, max_iter=200, tol=tol)
        from pyspark.ml import Pipeline
        return Pipeline(stages=[M.assembler(feats), lr]).fit(train)
    return fit


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of a class-weighted forest for dd_3month."""
    from riskloom.operators import selection as S

    return S.cross_validate(model_table(spark, data_dir), _forest_fit(), k=5)


def _bagged(spark: SparkSession, data_dir: str):
    from riskloom.operators import selection as S

    table = model_table(spark, data_dir)

    def member(df, m):
        return M.fit_forest(df, FEATURES, "label", weight_col="weight", num_trees=30, max_depth=6, seed=P.SEED + m)
    return S.fit_bagging(table, FEATURES, member, members=10)


def fit_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten forests on Poisson bootstrap replicates with each member's out-of-bag accuracy."""
    return _bagged(spark, data_dir)[1]


def ensemble_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean impurity importance of each feature across the bagged forests."""
    from riskloom.operators import selection as S

    models, _ = _bagged(spark, data_dir)
    return S.ensemble_importance(models, FEATURES, spark)


def fit_pca_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the model features, then balanced logistic regression:
    explained variance and coefficient per component, and the intercept."""
    from riskloom.operators import selection as S

    model = S.fit_pca_logistic(model_table(spark, data_dir), FEATURES)
    pca, lr = model.stages[2], model.stages[3]
    var = pca.explainedVariance.toArray()
    rows = [("intercept", None, float(lr.intercept))] + [
        (f"pc{i + 1}", float(v), float(c)) for i, (v, c) in enumerate(zip(var, lr.coefficients.toArray()))
    ]
    return spark.createDataFrame(rows, "term string, explained_variance double, coefficient double")


def _permutation(spark: SparkSession, data_dir: str, repeats: int = 10):
    from riskloom.operators import selection as S

    table = model_table(spark, data_dir)
    model = _logistic_fit(C=1.0)(table.filter(train_mask()))
    return S.permutation_importance(lambda rows, keep: M.score(model, rows, keep), table.filter(~train_mask()), FEATURES, repeats)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC lost on held-out patients when each feature is shuffled, over ten repeats."""
    return _permutation(spark, data_dir)


def importance_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty features by mean permutation importance, flagged when mean exceeds std."""
    from riskloom.operators import selection as S

    return S.importance_significance(_permutation(spark, data_dir))


LOGISTIC_GRID = {"C": [0.001, 0.01, 0.1, 1.0, 10.0], "penalty": ["l1", "l2"], "class_weight": ["balanced", "none"]}


def _logistic_candidates(grid=LOGISTIC_GRID):
    from riskloom.operators.logistic_search import Penalty

    return {f"C={C},penalty={pen},class_weight={cw}": Penalty(C, pen == "l1", cw == "balanced")
            for C in grid["C"] for pen in grid["penalty"] for cw in grid["class_weight"]}


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid over C, L1/L2 and class weighting by five-fold ROC AUC for dd_3month."""
    from riskloom.operators import selection as S

    return S.grid_search(model_table(spark, data_dir), FEATURES, _logistic_candidates(), k=5)


# ------------------------------------------------------------------------------ additive model

def _gam(spark: SparkSession, data_dir: str, lam: float = 0.6, n_splines: int = 10):
    from riskloom.operators import gam as G

    table = model_table(spark, data_dir)
    spec = G.make_spec(table, FEATURES, n_splines)
    (beta,) = G.fit_many(table, [G.FitTask(spec, lam)])
    return table, spec, beta


def fit_gam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised logistic additive model (splines and factor terms, lambda 0.6) for dd_3month:
    its coefficients per term and basis function."""
    from riskloom.operators import gam as G

    _, spec, beta = _gam(spark, data_dir)
    return G.coefficients(spark, spec, beta)


def tune_gam(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Coarse grid over spline count and penalty, then a fine one around the best, by five-fold ROC AUC."""
    from riskloom.operators import gam as G
    from riskloom.operators import selection as S

    found = G.search_settings(S.with_folds(model_table(spark, data_dir), "label", k), FEATURES, k)
    rows = [(stage, f"splines={n},lambda={lam:g}", mean, std, i) for i, (stage, n, lam, mean, std) in enumerate(found, start=1)]
    return spark.createDataFrame(rows, "stage string, candidate string, mean_auc double, std_auc double, rank int")


def background_rows(table: DataFrame, rows: int = 100):
    """A repeatable sample of rows that stand for unknown feature values."""
    return table.orderBy(uniform(F.col(P.KEY), "background"), F.col(P.KEY)).limit(rows).select(*FEATURES).toPandas()


def model_agnostic_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley attributions of the additive model's probability against 100 background rows."""
    from riskloom.operators import gam as G

    table, spec, beta = _gam(spark, data_dir)
    return G.shapley_attributions(table, spec, beta, background_rows(table))[0]
