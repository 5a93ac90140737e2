"""Evaluation jobs over a table of model scores on held-out patients: per target and model,
confusion counts, threshold metrics, curves, areas, the Youden threshold, model comparison,
bootstrap intervals, ensembles and repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.random import uniform
from riskloom.operators import metrics as M
from riskloom.sources import registry as R

BOOTSTRAP_REPLICATES = 200


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.clean_scored(R.read_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted class counts per target and model at 0.5."""
    return M.confusion_matrix(_scored(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per target and model at 0.5."""
    return M.classification_metrics(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct score per target and model."""
    return M.roc_curve(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per target and model."""
    return M.curve_areas(_scored(spark, data_dir)).select("target", "model", F.col("roc_auc").alias("auc"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score per target and model."""
    return M.pr_curve(_scored(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve per target and model."""
    return M.curve_areas(_scored(spark, data_dir)).select("target", "model", "pr_auc")


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold maximising sensitivity + specificity - 1 per target and model."""
    return M.youden_threshold(_scored(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked per target by ROC AUC, with PR AUC and the gap to the best."""
    return M.compare_models(_scored(spark, data_dir))


def bootstrap_sample(spark: SparkSession, data_dir: str, target: str = "dd_3month", model: str = "random_forest",
                     replicates: int = 50) -> DataFrame:
    """Poisson bootstrap weights of one model's test predictions; weight 0 is out of bag."""
    scored = R.read_scored(spark, data_dir).dropDuplicates([P.KEY, "target", "model"])
    rows = scored.filter((F.col("target") == target) & (F.col("model") == model)).select(P.KEY)
    w = M.bootstrap_weights(rows, replicates)
    return w.select(F.col("b").cast("int"), P.KEY, F.col("weight").cast("int"), (F.col("weight") == 0).alias("oob"))


def bootstrap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals of six metrics per target and model, without refitting."""
    reps = M.replicate_metrics(_scored(spark, data_dir), BOOTSTRAP_REPLICATES)
    return M.percentile_interval(reps)


def evaluate_with_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six point metrics with their bootstrap intervals per target and model."""
    return M.evaluate_with_ci(_scored(spark, data_dir), BOOTSTRAP_REPLICATES)


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the models per patient and target."""
    return M.ensemble_vote(R.read_scored(spark, data_dir).dropDuplicates([P.KEY, "target", "model"]))


def ensemble_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean model probability per patient and target."""
    return M.ensemble_probability(R.read_scored(spark, data_dir).dropDuplicates([P.KEY, "target", "model"]))


def score_rows(spark: SparkSession, data_dir: str, threshold: float = 0.4) -> DataFrame:
    """Class labels at the default rule (> 0.5) and at a given threshold (>= t) for every
    scored row, identical repeats numbered."""
    scored = R.read_scored(spark, data_dir)
    w = Window.partitionBy(P.KEY, "target", "model").orderBy("label", "score")
    return scored.select(
        P.KEY,
        "target",
        "model",
        F.row_number().over(w).cast("int").alias("n"),
        M.predict(F.col("score")).alias("pred_default"),
        M.predict(F.col("score"), threshold, inclusive=True).alias("pred_t"),
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """At most ``n`` test patients drawn without replacement, repeatably (top-n of U)."""
    ids = R.read_scored(spark, data_dir).select(P.KEY).distinct()
    return ids.orderBy(uniform(F.col(P.KEY), "sample"), F.col(P.KEY)).limit(n)


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking and mean score of each model per age band and per gender. A prediction counts once in each of
    the two dimensions; patients without a usable age, gender or index visit are 'unknown'."""
    scored = _scored(spark, data_dir).filter(~F.isnan("score"))
    patients = R.current_index_rows(R.read_export(spark, data_dir), ["age", "gender"]).select(P.KEY, "age", "gender")
    age, gender = F.col("age"), F.lower(F.regexp_replace("gender", r"^\s+|\s+$", ""))
    band = (F.when(age.isNull() | F.isnan(age) | (age < 0), "unknown").when(age < 71, "[0,71)").when(age < 79, "[71,79)")
            .when(age < 88, "[79,88)").otherwise("[88,inf)"))
    sex = F.when(gender.isin("f", "female"), "female").when(gender.isin("m", "male"), "male").otherwise("unknown")
    both = F.array(F.struct(F.lit("age").alias("dimension"), band.alias("group")),
                   F.struct(F.lit("gender").alias("dimension"), sex.alias("group")))
    rows = scored.join(patients, P.KEY, "left").select("target", "model", "label", "score", F.inline(both))
    group = ["target", "model", "dimension", "group"]
    counts = rows.groupBy(*group).agg(F.count("*").alias("patients"), F.count_if(F.col("label") == 1).alias("positives"),
                                      F.avg("score").alias("mean_score"))
    return counts.join(M.curve_areas(rows, group).select(*group, "roc_auc"), group, "left")
