"""Cross-validation, bagging, tuning, forward selection and permutation importance.

Every search is a set of independent fits on one materialised, fold-labelled table.
Fits are submitted concurrently from a small thread pool (Spark runs concurrent jobs from one
session), and all candidates are scored in one grouped metric job over the union of their
predictions, so the number of metric jobs does not grow with the number of candidates.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.random import poisson_inverse_cdf, uniform
from riskloom.operators import metrics as MT
from riskloom.operators import models as M
from riskloom.operators.forest import Forest
from riskloom.operators.logistic_search import Penalty, fit_folds, held_out_scores
from riskloom.operators.ordering import positions
from riskloom.operators.sampling import stratified_folds
from riskloom.session import materialize

FitFn = Callable[[DataFrame], PipelineModel | Forest]
PARALLEL_FITS = 8


def run_parallel(tasks: Sequence[Callable], workers: int = PARALLEL_FITS) -> list:
    """Run independent fit tasks concurrently; a failed task returns its exception."""
    def safe(task):
        try:
            return task()
        except Exception as exc:  # one failed candidate must not stop the search
            return exc
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(safe, tasks))


def with_folds(table: DataFrame, label: str = "label", k: int = 5, salt: str = "fold") -> DataFrame:
    """The table with a stratified ``fold`` column, materialised once for repeated fits."""
    return materialize(stratified_folds(table, label, k, salt=salt))


def cross_validated_scores(table: DataFrame, fit: FitFn, k: int, label: str = "label",
                           tag: dict | None = None) -> list[Callable[[], DataFrame]]:
    """Tasks that each fit on k-1 folds and return the held-out fold's scores."""
    def task(f):
        def run():
            model = fit(table.filter(F.col("fold") != f))
            scored = M.score(model, table.filter(F.col("fold") == f), keep=(P.KEY, label, "fold"))
            scored = scored.withColumnRenamed(label, "label")
            for name, value in (tag or {}).items():
                scored = scored.withColumn(name, F.lit(value))
            return scored
        return run
    return [task(f) for f in range(k)]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fold_metrics(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """The six metrics per (group, fold), long."""
    return MT.point_metrics(scored, list(group) + ["fold"])


def summarize_folds(per_fold: DataFrame, group: Sequence[str]) -> DataFrame:
    """Mean and population std over folds per (group, metric)."""
    return per_fold.groupBy(*group, "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def completed(results: Sequence) -> list:
    """The results of parallel tasks; the first failure is raised, so no mean is taken over fewer folds
    or members than asked."""
    for r in results:
        if isinstance(r, Exception):
            raise r
    return list(results)


def full_mean(k: int) -> Column:
    """Mean fold ROC AUC, null unless all ``k`` folds have one, so that such a candidate ranks last."""
    return F.when(F.count("roc_auc") == k, F.avg("roc_auc"))


def cross_validate(table: DataFrame, fit: FitFn, k: int = 5, label: str = "label") -> DataFrame:
    """Per-fold metrics and their mean and population std, as (fold, metric, value) rows with
    fold '0'..'k-1', 'mean' and 'std'."""
    folded = with_folds(table, label, k)
    scored = union_all(completed(run_parallel(cross_validated_scores(folded, fit, k, label))))
    per_fold = fold_metrics(scored.withColumn("_g", F.lit(1)), ["_g"])
    summary = summarize_folds(per_fold, ["_g"])
    folds = per_fold.select(F.col("fold").cast("string").alias("fold"), "metric", "value")
    stats = summary.select(F.explode(F.array(
        F.struct(F.lit("mean").alias("fold"), F.col("metric"), F.col("mean").alias("value")),
        F.struct(F.lit("std").alias("fold"), F.col("metric"), F.col("std").alias("value")),
    )).alias("s")).select("s.*")
    return folds.unionByName(stats)


def grid_search(table: DataFrame, features: Sequence[str], candidates: dict[str, Penalty], k: int = 5, label: str = "label") -> DataFrame:
    """Mean and std of fold ROC AUC per logistic candidate, with rank (ties by candidate name). All candidates and folds are
    fitted in shared passes over the rows."""
    folded = with_folds(table, label, k)
    coefs = fit_folds(folded, features, list(candidates.values()), k, label)
    areas = MT.slot_areas(held_out_scores(folded, features, coefs, label), MT.score_cuts(held_out_scores(folded, features, coefs[:1], label)))
    per_fold = areas.select(F.element_at(F.array(*map(F.lit, candidates)), F.floor(F.col("slot") / k).cast("int") + 1).alias("candidate"), "roc_auc")
    summary = per_fold.groupBy("candidate").agg(full_mean(k).alias("mean_auc"), F.stddev_pop("roc_auc").alias("std_auc"))
    w = Window.orderBy(F.col("mean_auc").desc_nulls_last(), F.col("candidate"))
    return summary.select("candidate", "mean_auc", "std_auc", F.row_number().over(w).cast("int").alias("rank"))


# ------------------------------------------------------------------------------------ bagging

def bootstrap_member_weights(table: DataFrame, member: int, seed: int = P.SEED) -> DataFrame:
    """The table with this member's Poisson(1) replicate weight per row."""
    return table.withColumn("weight", poisson_inverse_cdf(uniform(F.col(P.KEY), F.lit(f"bag{member}"), seed)).cast("double"))


def fit_bagging(table: DataFrame, features: Sequence[str], fit_member: Callable[[DataFrame, int], PipelineModel | Forest],
                members: int = 10, label: str = "label") -> tuple[list[PipelineModel | Forest], DataFrame]:
    """Fit one model per bootstrap replicate (weights as ``weightCol``) and report each
    member's in-bag size and out-of-bag accuracy."""
    def task(m):
        def run():
            weighted = bootstrap_member_weights(table, m)
            model = fit_member(weighted.filter(F.col("weight") > 0), m)
            oob = M.score(model, weighted.filter(F.col("weight") == 0), keep=(P.KEY, label))
            acc = oob.agg(F.avg((MT.predict(F.col("score")) == F.col(label)).cast("double")).alias("a"),
                          F.count(F.lit(1)).alias("n")).first()
            in_bag = weighted.agg(F.sum("weight")).first()[0]
            return model, (m, float(in_bag or 0), int(acc["n"]), acc["a"])
        return run
    ok = completed(run_parallel([task(m) for m in range(1, members + 1)]))
    report = table.sparkSession.createDataFrame(
        [r[1] for r in ok], "member int, in_bag_weight double, oob_rows long, oob_accuracy double"
    )
    return [r[0] for r in ok], report


def ensemble_importance(models: Sequence[PipelineModel | Forest], features: Sequence[str], spark) -> DataFrame:
    """Mean and population std of each feature's importance across members, by name."""
    rows = []
    for i, m in enumerate(models):
        imp = m.importances() if isinstance(m, Forest) else abs(m.stages[-1].coefficients.toArray())
        rows += [(i, f, float(v)) for f, v in zip(features, imp)]
    df = spark.createDataFrame(rows, "member int, feature string, importance double")
    agg = df.groupBy("feature").agg(F.avg("importance").alias("importance"), F.stddev_pop("importance").alias("std"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return agg.select("feature", "importance", "std", F.row_number().over(w).cast("int").alias("rank"))


# -------------------------------------------------------------------------------- PCA logistic

def fit_pca_logistic(table: DataFrame, features: Sequence[str], label: str = "label", C: float = 1.0):
    """Centre, project on all principal components, then class-balanced logistic regression."""
    weighted = M.class_weight_column(table, label)
    k = len(features)
    n = weighted.agg(F.sum("class_weight")).first()[0]
    pipe = Pipeline(stages=[
        M.assembler(features).setOutputCol("raw"),
        StandardScaler(inputCol="raw", outputCol="centred", withMean=True, withStd=False),
        PCA(k=k, inputCol="centred", outputCol=M.FEATURES_VEC),
        M.logistic_estimator(label, C, float(n), weight_col="class_weight"),
    ])
    return pipe.fit(weighted)


# ------------------------------------------------------------------------ permutation importance

def with_donors(rows: DataFrame, features: Sequence[str], repeats: int) -> DataFrame:
    """Every row once per repeat r = 1, 2, ... with the features of another row as ``_donor``.

    The i-th row by key is paired with the i-th row by the MD5 of 'r:key' (ties by key). One pairing
    serves all features; positions come from range-split running counts, so no task ranks a whole repeat."""
    by_key = positions(rows.withColumn("_kk", F.col(P.KEY).cast("double")), [], ["_kk", P.KEY], name="_pos").drop("_kk")
    dealt = rows.select(P.KEY, F.struct(*features).alias("_donor"), F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("rep"))
    dealt = dealt.withColumn("_md5", F.md5(F.concat_ws(":", F.col("rep").cast("string"), F.col(P.KEY).cast("string"))))
    dealt = dealt.withColumn("_u", F.conv(F.substring("_md5", 1, 12), 16, 10).cast("double"))
    donors = positions(dealt, ["rep"], ["_u", "_md5", P.KEY], name="_pos")
    return by_key.join(donors.select("rep", "_pos", "_donor"), "_pos").drop("_pos")


def permuted_copies(rows: DataFrame, features: Sequence[str], repeats: int) -> DataFrame:
    """For each (feature, repeat), every row with that feature's value taken from its donor; other features unchanged."""
    paired = with_donors(rows, features, repeats).select("*", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return paired.withColumns({f: F.when(F.col("feature") == f, F.col(f"_donor.{f}")).otherwise(F.col(f)) for f in features}).drop("_donor")


def shuffled_areas(scored: DataFrame, features: Sequence[str], cuts: Sequence[float]) -> DataFrame:
    """(feature, rep, roc_auc) of rows whose ``slot`` is the repeat times the number of features plus the feature's place."""
    areas, n = MT.slot_areas(scored, cuts), len(features)
    return areas.select(F.element_at(F.array(*map(F.lit, features)), F.col("slot") % n + 1).alias("feature"),
                        F.floor(F.col("slot") / n).cast("int").alias("rep"), "roc_auc")


def permutation_importance(score: Callable[..., DataFrame], rows: DataFrame, features: Sequence[str], repeats: int = 10) -> DataFrame:
    """Mean and population std of the ROC AUC lost when each feature is shuffled, for any model: ``score(rows, keep)`` gives
    the columns ``keep`` and the ``score`` of rows with a ``label``."""
    plain = score(rows, ("label",))
    base_auc = MT.curve_areas(plain.withColumn("_g", F.lit(1)), ["_g"]).select("roc_auc").scalar()
    place = F.array_position(F.array(*map(F.lit, features)), F.col("feature")) - 1
    copies = permuted_copies(rows, features, repeats).withColumn("slot", (F.col("rep") * len(features) + place).cast("int"))
    aucs = shuffled_areas(score(copies, ("slot", "label")), features, MT.score_cuts(plain))
    drops = aucs.select("feature", (base_auc - F.col("roc_auc")).alias("drop"))
    return drops.groupBy("feature").agg(F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std"))


def linear_permutation_importance(rows: DataFrame, features: Sequence[str], coefs: Sequence[float], intercept: float,
                                  repeats: int = 10) -> DataFrame:
    """Per feature of a linear model: ROC AUC of all rows, its mean over the repeats with the feature shuffled, and mean
    and population std of the loss; null if only one class occurs. Scores are plain column arithmetic."""
    def score(shuffled: str | None = None) -> Column:
        total = F.lit(float(intercept))
        for f, b in zip(features, coefs):
            total = total + F.lit(float(b)) * F.col(f"_donor.{f}" if f == shuffled else f)
        return F.round(total, 10)  # equal sums may differ in their last digits, but count as ties

    plain = rows.select(F.lit(1).alias("_g"), "label", score().alias("score"))
    whole = MT.curve_areas(plain, ["_g"]).select(F.col("roc_auc").alias("auc"))
    each = F.inline(F.array(*[F.struct((F.col("rep") * len(features) + i).alias("slot"), score(f).alias("score")) for i, f in enumerate(features)]))
    aucs = shuffled_areas(with_donors(rows, features, repeats).select("label", each), features, MT.score_cuts(plain))
    aucs = aucs.withColumn("auc", whole.scalar())
    return aucs.groupBy("feature").agg(F.first("auc").alias("auc"), F.avg("roc_auc").alias("shuffled_auc"),
                                       F.avg(F.col("auc") - F.col("roc_auc")).alias("importance_mean"), F.stddev_pop("roc_auc").alias("importance_std"))


def importance_significance(imp: DataFrame, top_n: int = 20) -> DataFrame:
    """Top features by mean importance, flagged when zero lies outside mean ± standard
    deviation."""
    top = imp.orderBy(F.col("importance_mean").desc(), F.col("feature")).limit(top_n)
    w = Window.orderBy(F.col("importance_mean").desc(), F.col("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance_mean", "importance_std",
                      (F.abs("importance_mean") > F.col("importance_std")).alias("significant"))


# ------------------------------------------------------------------------- settings

def sample_settings(space: dict[str, Sequence], n: int, seed: int = P.SEED) -> list[dict]:
    """``n`` settings drawn repeatably from a grid (all of it when smaller), ordered by a hash."""
    import hashlib

    keys = sorted(space)
    grid = [dict(zip(keys, vals)) for vals in itertools.product(*[space[k] for k in keys])]
    ranked = sorted(grid, key=lambda s: hashlib.md5(f"{seed}:{sorted(s.items())}".encode()).hexdigest())
    return ranked[:n]
