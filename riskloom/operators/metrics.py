"""Evaluation of scored rows: confusion counts, threshold metrics, ROC and PR curves and
areas, the Youden threshold and bootstrap intervals.

Inputs are long tables of (group columns..., label, score[, weight]); every metric is computed
for all groups (target, model, fold, replicate, ...) in one job. Curves are built from the
table of distinct scores per group with running totals split by score range, so no group is
ever sorted in a single task, however many rows it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from riskloom import presets as P
from riskloom.functions.random import PoissonDraws, fast_uniform, poisson_inverse_cdf, uniform
from riskloom.session import materialize, ship_library

GROUP = ("target", "model")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")


def clean_scored(scored: DataFrame) -> DataFrame:
    """Scored rows made distinct (repeats share their key) and rows without a score dropped."""
    return scored.dropDuplicates([P.KEY, "target", "model"]).filter(F.col("score").isNotNull())


def predict(score: Column, threshold: float = 0.5, inclusive: bool = False) -> Column:
    """Class label from a probability: ``score > t`` by default, ``score >= t`` if inclusive."""
    return (score >= F.lit(threshold) if inclusive else score > F.lit(threshold)).cast("int")


def _w(weight: str | None) -> Column:
    return F.col(weight).cast("double") if weight else F.lit(1.0)


def confusion_matrix(df: DataFrame, group: Sequence[str] = GROUP, threshold: float = 0.5) -> DataFrame:
    """Rows per (group, label, prediction) with n > 0."""
    pred = predict(F.col("score"), threshold).alias("prediction")
    return df.groupBy(*group, F.col("label").cast("int").alias("label"), pred).agg(F.count(F.lit(1)).alias("n"))


def confusion_counts(df: DataFrame, group: Sequence[str], threshold: float = 0.5, weight: str | None = None) -> DataFrame:
    """(Weighted) TP, FP, FN, TN per group."""
    pred = predict(F.col("score"), threshold) == 1
    pos = F.col("label") == 1
    w = _w(weight)
    return df.groupBy(*group).agg(
        F.sum(F.when(pred & pos, w).otherwise(0.0)).alias("tp"),
        F.sum(F.when(pred & ~pos, w).otherwise(0.0)).alias("fp"),
        F.sum(F.when(~pred & pos, w).otherwise(0.0)).alias("fn"),
        F.sum(F.when(~pred & ~pos, w).otherwise(0.0)).alias("tn"),
    )


def _ratio0(num: Column, den: Column) -> Column:
    """num / den, 0 on a zero denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def threshold_metrics(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 from confusion counts; 0 on a zero
    denominator."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    out = counts.select(
        *group,
        _ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    return out.select(*group, "accuracy", "precision", "recall",
                      _ratio0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"))


def classification_metrics(df: DataFrame, group: Sequence[str] = GROUP, threshold: float = 0.5,
                           weight: str | None = None) -> DataFrame:
    return threshold_metrics(confusion_counts(df, group, threshold, weight), group)


N_RANGES = 64
RANGE_ROWS = 1 << 15  # rows of a group whose replicates one task draws together, about


def _with_score_range(df: DataFrame, group: Sequence[str], n_ranges: int = N_RANGES) -> DataFrame:
    """Attach ``_range``: which of ``n_ranges`` score ranges (highest scores first) a row's
    score falls in, cut at approximate quantiles of the group's distinct scores. The cut table
    holds ``n_ranges - 1`` values per group and is broadcast."""
    probs = [i / n_ranges for i in range(1, n_ranges)]
    distinct = df.select(*group, "score").distinct()
    cuts = distinct.groupBy(*group).agg(F.percentile_approx(-F.col("score"), probs, 10000).alias("_cuts"))
    out = df.join(F.broadcast(cuts), list(group), "left")
    return out.withColumn("_range", F.size(F.filter("_cuts", lambda c: c < -F.col("score")))).drop("_cuts")


def _cumulate(per_score: DataFrame, group: Sequence[str]) -> DataFrame:
    """Running (pos, neg) totals from the highest score down, per group: range sums become
    offsets on the small range table, then a window per (group, range) finishes the sums."""
    part = list(group) + ["_range"]
    sums = per_score.groupBy(*part).agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = sums.select(
        *part,
        F.coalesce(F.sum("_rp").over(before), F.lit(0.0)).alias("_op"),
        F.coalesce(F.sum("_rn").over(before), F.lit(0.0)).alias("_on"),
        F.sum("_rp").over(whole).alias("P"),
        F.sum("_rn").over(whole).alias("N"),
    )
    w = Window.partitionBy(*part).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = per_score.join(offsets, part, "left")
    return j.select(
        *group, "score", "pos", "neg", "P", "N",
        (F.sum("pos").over(w) + F.col("_op")).alias("pos_cum"),
        (F.sum("neg").over(w) + F.col("_on")).alias("neg_cum"),
    )


def per_score_counts(df: DataFrame, group: Sequence[str], weight: str | None = None) -> tuple[DataFrame, list[str]]:
    """(Weighted) positives and negatives per (group, score range, score)."""
    g = list(group)
    ranged = _with_score_range(df, g)
    w = _w(weight)
    pos = F.when(F.col("label") == 1, w).otherwise(0.0)
    neg = F.when(F.col("label") == 1, 0.0).otherwise(w)
    return ranged.groupBy(*g, "_range", "score").agg(F.sum(pos).alias("pos"), F.sum(neg).alias("neg")), g


def score_points(df: DataFrame, group: Sequence[str], weight: str | None = None) -> DataFrame:
    """Per (group, distinct score): (weighted) positives and negatives at that score, the
    cumulative counts at or above it, and the group totals P and N."""
    per, g = per_score_counts(df, group, weight)
    return _cumulate(per, g)


def roc_curve(df: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """(group, threshold, fpr, tpr) at every distinct score, plus the (null, 0, 0) start."""
    pts = score_points(df, group)
    curve = pts.select(
        *group,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("neg_cum"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("pos_cum"), F.col("P")).alias("tpr"),
    )
    start = df.select(*group).distinct().select(*group, F.lit(None).cast("double").alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(curve)


def _auc_terms(pts: DataFrame) -> tuple[Column, Column]:
    """Per-point ROC and PR trapezoid terms (distinct scores, previous point = cum - own)."""
    P_, N_ = F.col("P"), F.col("N")
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    roc = F.col("pos") * (N_ - fp + F.col("neg") * 0.5)
    prec = F.try_divide(tp, tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(F.try_divide(tp0, tp0 + fp0))
    pr = F.try_divide(tp - tp0, P_) * (prec + prec0) / 2.0
    return roc, pr


def areas_from_points(pts: DataFrame, group: Sequence[str]) -> DataFrame:
    roc, pr = _auc_terms(pts)
    agg = pts.groupBy(*group).agg(F.sum(roc).alias("_roc"), F.sum(pr).alias("_pr"), F.first("P").alias("P"), F.first("N").alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *group,
        F.when(ok, F.col("_roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_pr")).alias("pr_auc"),
    )


def curve_areas(df: DataFrame, group: Sequence[str] = GROUP, weight: str | None = None) -> DataFrame:
    """ROC AUC (ties earn half credit) and trapezoid PR AUC with the (0, 1) anchor per group;
    null when a group lacks positives or negatives."""
    return areas_from_points(score_points(df, group, weight), group)


def score_cuts(scored: DataFrame, n_ranges: int = N_RANGES) -> list[float]:
    """Scores that cut a table into ranges of about equal size. They only spread the work of ``slot_areas``."""
    return scored.select(F.percentile_approx("score", [i / n_ranges for i in range(1, n_ranges)], 1000)).first()[0] or []


def _packed_scores(cuts: np.ndarray, most: int = 1 << 20):
    """Task that packs the scores of each slot and score range into two binary values, positives and negatives."""
    def packed(parts: list[pa.RecordBatch]):
        slot, label, score = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in parts]) for c in ("slot", "label", "score"))
        key = (slot.astype(np.int64) * (len(cuts) + 1) + np.searchsorted(cuts, score)) * 2 + (label == 1)
        order = np.argsort(key, kind="stable")
        key, score = key[order], score[order].astype(float)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        values = [score[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(key)])]
        place, positive = key[starts] // 2, key[starts] % 2 == 1
        where = place // (len(cuts) + 1), place % (len(cuts) + 1)
        return pa.RecordBatch.from_arrays([pa.array(where[0], pa.int32()), pa.array(where[1], pa.int32()), pa.array(positive), pa.array(values, pa.binary())],
                                          ["slot", "range", "positive", "scores"])

    def run(batches):
        parts, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                parts.append(batch)
                rows += batch.num_rows
            if rows >= most:
                yield packed(parts)
                parts, rows = [], 0
        if parts:
            yield packed(parts)
    return run


def _pairs_won(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per slot and range: positives, negatives, and the pairs of both in which the positive has the higher score (ties: half)."""
    found = []
    for (slot, place), own in pdf.groupby(["slot", "range"]):
        pos, neg = (np.frombuffer(b"".join(own["scores"][own["positive"] == side])) for side in (True, False))
        neg = np.sort(neg)
        won = (np.searchsorted(neg, pos, "left").sum() + np.searchsorted(neg, pos, "right").sum()) / 2
        found.append((slot, place, float(len(pos)), float(len(neg)), float(won)))
    return pd.DataFrame(found, columns=["slot", "range", "pos", "neg", "won"])


def slot_areas(scored: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """(slot, roc_auc) of the rows (slot, label, score), for many slots with scores that hardly repeat. Tied scores earn half
    credit; null when a slot lacks positives or negatives.

    Scores travel packed by slot and range, so that Spark moves a few binary values instead of a row per score."""
    packed = scored.select(F.col("slot").cast("int"), "label", F.col("score").cast("double")).mapInArrow(
        _packed_scores(np.unique(np.array(cuts, dtype=float))), "slot int, range int, positive boolean, scores binary")
    ship_library(scored.sparkSession)
    return packed_areas(packed, 8)


def packed_areas(packed: DataFrame, groups: int) -> DataFrame:
    """(slot, roc_auc) of packed scores (slot, range, positive, scores). The slots of a score range are ranked in up to ``groups`` groups."""
    won = packed.groupBy("range", (F.col("slot") % groups).alias("_some")).applyInPandas(_pairs_won, "slot int, range int, pos double, neg double, won double")
    below = Window.partitionBy("slot").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = won.withColumn("_below", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    total = placed.groupBy("slot").agg(F.sum(F.col("won") + F.col("pos") * F.col("_below")).alias("_won"), (F.sum("pos") * F.sum("neg")).alias("_pairs"))
    return total.select("slot", F.when(F.col("_pairs") > 0, F.col("_won") / F.col("_pairs")).alias("roc_auc"))


def pr_curve(df: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """(group, threshold, precision, recall) at every distinct score plus the (recall 0,
    precision 1) anchor with a null threshold."""
    pts = score_points(df, group)
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    curve = pts.select(*group, F.col("score").alias("threshold"), F.try_divide(tp, tp + fp).alias("precision"),
                       F.try_divide(tp, F.col("P")).alias("recall"))
    anchor = df.select(*group).distinct().select(*group, F.lit(None).cast("double").alias("threshold"),
                                                 F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return anchor.unionByName(curve)


def youden_threshold(df: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Threshold maximising tpr - fpr (in doubles); ties go to the highest threshold."""
    pts = score_points(df, group)
    j = F.try_divide(F.col("pos_cum"), F.col("P")) - F.try_divide(F.col("neg_cum"), F.col("N"))
    best = pts.groupBy(*group).agg(F.max(F.struct(j.alias("j"), F.col("score").alias("threshold"))).alias("b"))
    return best.select(*group, F.col("b.threshold").alias("threshold"), F.col("b.j").alias("j"))


def compare_models(df: DataFrame, within: str = "target", group: Sequence[str] = GROUP) -> DataFrame:
    """Models ranked per target by ROC AUC (ties by model name) with PR AUC and gap to best."""
    areas = curve_areas(df, group)
    w = Window.partitionBy(within).orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model").asc())
    best = F.max("roc_auc").over(Window.partitionBy(within))
    return areas.select(
        *group,
        F.col("roc_auc").alias("auc"),
        "pr_auc",
        F.row_number().over(w).cast("int").alias("rank"),
        (best - F.col("roc_auc")).alias("gap"),
    )


# ------------------------------------------------------------------------------------ bootstrap

def poisson_weight(replicate: Column, key: Column, seed: int = P.SEED) -> Column:
    """Repeatable Poisson(1) weight of a row in a replicate, by inverse CDF at U(seed:b:key)."""
    return poisson_inverse_cdf(uniform(key, replicate, seed))


def bootstrap_weights(df: DataFrame, replicates: int, seed: int = P.SEED, keep_zero: bool = True,
                      fast: bool = False) -> DataFrame:
    """Rows exploded over replicates b = 1..B with a Poisson(1) weight; weight 0 is out of bag.

    The default draw is U(seed:b:key) through md5, reproducible outside Spark; ``fast`` uses
    xxhash64 instead, for internal resampling where only repeatability matters."""
    ex = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("b"))
    u = fast_uniform(F.col("b"), F.col(P.KEY), seed=seed) if fast else uniform(F.col(P.KEY), F.col("b"), seed)
    ex = ex.withColumn("weight", poisson_inverse_cdf(u))
    return ex if keep_zero else ex.filter(F.col("weight") > 0)


def metrics_from_score_counts(per: DataFrame, group: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Threshold metrics and both areas from one table of per-score counts."""
    above = F.col("score") > F.lit(threshold)
    counts = per.groupBy(*group).agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0.0)).alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0.0)).alias("fp"),
        F.sum(F.when(above, 0.0).otherwise(F.col("pos"))).alias("fn"),
        F.sum(F.when(above, 0.0).otherwise(F.col("neg"))).alias("tn"),
    )
    thr = threshold_metrics(counts, group)
    return thr.join(areas_from_points(_cumulate(per, group), group), list(group), "full")


def _packed_draws(cuts: np.ndarray, replicates: int, seed: int, most: int = 1 << 20):
    """Task that packs its rows by slot and score range. Scores that at least as many rows share as there are replicates
    leave it as sums per replicate, so that a very frequent score is not a load for one task."""
    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        slot, key, side, score = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in parts]) for c in ("slot", "key", "side", "score"))
        place = slot.astype(np.int64) * (len(cuts) + 1) + np.searchsorted(cuts, score)
        order = np.lexsort((score, place))
        place, key, side, score = place[order], key[order], side[order].astype(np.uint8), score[order]
        starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (score[1:] != score[:-1])])
        lengths = np.diff(np.r_[starts, len(place)])
        shared, loose = lengths >= replicates, np.repeat(lengths < replicates, lengths)
        many = np.flatnonzero(~loose)
        cell = np.repeat(np.arange(shared.sum()), lengths[shared]) * 2 + side[many]
        draws = PoissonDraws(key[many], seed)
        sums = np.stack([np.bincount(cell, draws.weights(b), 2 * shared.sum()) for b in range(1, replicates + 1)], axis=1) if len(many) else np.zeros((0, replicates))
        sums, tied = sums.reshape(-1, 2, replicates), starts[shared]
        out = []
        for p in np.unique(place):
            rows, ties = slice(*np.searchsorted(place, [p, p + 1])), slice(*np.searchsorted(place[tied], [p, p + 1]))
            own = loose[rows]
            out.append((p // (len(cuts) + 1), p % (len(cuts) + 1), key[rows][own].tobytes(), side[rows][own].tobytes(), score[rows][own].tobytes(),
                        score[tied[ties]].tobytes(), sums[ties].tobytes()))
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["slot", "range", "key", "side", "score", "tied", "sums"])

    def run(batches):
        parts, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                parts.append(batch)
                rows += batch.num_rows
            if rows >= most:
                yield packed(parts)
                parts, rows = [], 0
        if parts:
            yield packed(parts)
    return run


def _replicate_points(pdf: pd.DataFrame, replicates: int, seed: int) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """The distinct scores of a range, highest first, and per replicate the drawn negatives and positives at each."""
    joined = lambda c, kind: np.frombuffer(b"".join(pdf[c]), kind)
    score, tied, side = joined("score", float), joined("tied", float), joined("side", np.uint8)
    points, place = np.unique(-np.concatenate([score, tied]), return_inverse=True)
    sums = np.zeros((len(points), 2, replicates))
    np.add.at(sums, place[len(score):], joined("sums", float).reshape(-1, 2, replicates))
    cell, draws = place[:len(score)] * 2 + side, PoissonDraws(joined("key", np.int64), seed)
    return -points, ((b, np.bincount(cell, draws.weights(b), 2 * len(points)).reshape(-1, 2) + sums[:, :, b - 1]) for b in range(1, replicates + 1))


def replicate_metrics(df: DataFrame, replicates: int = 200, group: Sequence[str] = GROUP, seed: int = P.SEED, threshold: float = 0.5) -> DataFrame:
    """The six metrics per (group, replicate) on Poisson-weighted rows, the weights being those of ``bootstrap_weights(fast=True)``.

    Rows travel once, packed by group and score range. Tasks draw the weights of a range twice: for its totals, and for its
    part of the areas once the totals of the ranges above it are known."""
    spark, g = df.sparkSession, list(group)
    ship_library(spark)
    score = F.col("score").cast("double")
    score = F.when(F.isnan(score), float("inf")).otherwise(score)
    quantiles = F.percentile_approx(score, [i / N_RANGES for i in range(1, N_RANGES)], 1000)
    groups = df.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), quantiles.alias("_cuts"))
    found = groups.collect()
    slots = spark.createDataFrame([(i, *r[:-2]) for i, r in enumerate(found)], StructType([StructField("slot", IntegerType()), *groups.schema.fields[:-2]]))
    ranges = math.ceil(max((r["_n"] for r in found), default=0) / RANGE_ROWS)
    cuts = np.unique(np.quantile(np.concatenate([r["_cuts"] or [] for r in found]), np.arange(1, ranges) / ranges)) if ranges > 1 else np.zeros(0)
    same = [df[c].eqNullSafe(slots[c]) for c in g]
    rows = df.join(F.broadcast(slots), reduce(and_, same)).select(
        "slot", F.coalesce(F.col(P.KEY).cast("long"), F.lit(0)).alias("key"), F.coalesce(F.col("label") == 1, F.lit(False)).cast("int").alias("side"), score.alias("score"))
    packed = materialize(rows.mapInArrow(_packed_draws(cuts, replicates, seed),
                                         "slot int, range int, key binary, side binary, score binary, tied binary, sums binary"))

    def totals(pdf: pd.DataFrame) -> pd.DataFrame:
        points, drawn = _replicate_points(pdf, replicates, seed)
        above = int((points > threshold).sum())
        found = [(b, *w[:above].sum(axis=0), *w[above:].sum(axis=0)) for b, w in drawn]
        return pd.DataFrame(found, columns=["b", "fp", "tp", "tn", "fn"]).assign(slot=pdf["slot"].iloc[0], range=pdf["range"].iloc[0])

    counts = materialize(packed.groupBy("slot", "range").applyInPandas(totals, "slot int, range int, b int, tp double, fp double, fn double, tn double"))
    whole = Window.partitionBy("slot", "b")
    before = whole.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    positives, negatives = F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")
    offsets = counts.select("slot", "range", "b", F.coalesce(F.sum(positives).over(before), F.lit(0.0)).alias("tp"), F.coalesce(F.sum(negatives).over(before), F.lit(0.0)).alias("fp"),
                            F.sum(positives).over(whole).alias("P"), F.sum(negatives).over(whole).alias("N"))

    def areas(pdf: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        found, above = [], above.sort_values("b")[["tp", "fp", "P", "N"]].to_numpy()
        for b, w in _replicate_points(pdf, replicates, seed)[1]:
            tp0, fp0, p, n = above[b - 1]
            neg, pos = w[w.any(axis=1)].T
            tp, fp = np.r_[tp0, tp0 + pos.cumsum()], np.r_[fp0, fp0 + neg.cumsum()]
            precision = np.divide(tp, tp + fp, out=np.ones(len(tp)), where=tp + fp > 0)
            found.append((b, float((pos * (n - fp[1:] + neg / 2)).sum()), float((pos * (precision[1:] + precision[:-1])).sum() / 2), p, n))
        return pd.DataFrame(found, columns=["b", "roc", "pr", "P", "N"]).assign(slot=pdf["slot"].iloc[0])

    parts = packed.groupBy("slot", "range").cogroup(offsets.groupBy("slot", "range")).applyInPandas(areas, "slot int, b int, roc double, pr double, P double, N double")
    total = parts.groupBy("slot", "b").agg(F.sum("roc").alias("roc"), F.sum("pr").alias("pr"), F.first("P").alias("P"), F.first("N").alias("N"))
    total = total.select("slot", "b", F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
                         F.when(F.col("P") > 0, F.col("pr") / F.col("P")).alias("pr_auc"))
    sides = counts.groupBy("slot", "b").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")])
    return threshold_metrics(sides, ["slot", "b"]).join(total, ["slot", "b"]).join(F.broadcast(slots), "slot").select(*g, "b", *METRICS)


def percentile_interval(reps: DataFrame, group: Sequence[str] = GROUP, ci: float = 0.95) -> DataFrame:
    """Interpolated (1 - ci)/2 and (1 + ci)/2 percentiles of each metric over replicates
    (null replicate values skipped). A group holds one value per replicate, so it is small."""
    long = reps.unpivot(list(group) + ["b"], list(METRICS), "metric", "value")
    lo, hi = (1 - ci) / 2, (1 + ci) / 2
    return long.groupBy(*group, "metric").agg(
        F.percentile(F.col("value"), F.lit(lo)).alias("lo"),
        F.percentile(F.col("value"), F.lit(hi)).alias("hi"),
    )


def point_metrics(df: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """The six metrics on all rows, as a long (group, metric, value) table."""
    per, g = per_score_counts(df, group)
    return metrics_from_score_counts(per, g).unpivot(list(group), list(METRICS), "metric", "value")


def evaluate_with_ci(df: DataFrame, replicates: int = 200, group: Sequence[str] = GROUP, ci: float = 0.95) -> DataFrame:
    """Point metrics with bootstrap intervals, one row per (group, metric)."""
    iv = percentile_interval(replicate_metrics(df, replicates, group), group, ci)
    return point_metrics(df, group).join(iv, list(group) + ["metric"], "left")


# --------------------------------------------------------------------------------- ensembles

def ensemble_vote(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Majority vote of the members' labels per (record_id, target); a tie goes to class 0."""
    members = scored.filter(F.col("score").isNotNull())
    agg = members.groupBy(P.KEY, "target").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(predict(F.col("score"), threshold)).alias("votes"),
    )
    return agg.select(P.KEY, "target", F.col("members").cast("int"), F.col("votes").cast("int"),
                      (2 * F.col("votes") > F.col("members")).cast("int").alias("vote"))


def ensemble_probability(scored: DataFrame) -> DataFrame:
    """Mean of the members' non-null probabilities per (record_id, target)."""
    return scored.groupBy(P.KEY, "target").agg(F.avg("score").alias("score"))
