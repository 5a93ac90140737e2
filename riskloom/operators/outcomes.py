"""Longitudinal outcomes: questionnaire totals per visit, death-or-disability, long stay and
readmission.

The three visits of a patient are lined up by conditional aggregation over the current
visit rows (one ``groupBy(record_id)``, which reuses the per-patient partitioning) instead of
joining index, 3-month and 6-month slices to each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.parsing import minutes_between, parse_day_first
from riskloom.functions.rowwise import any_of, sum_present

VISIT_ITEMS = {
    P.INDEX_EVENT: P.ITEMS_BASELINE,
    P.MONTH3_EVENT: P.ITEMS_90,
    P.MONTH6_EVENT: P.ITEMS_180,
}


def questionnaire_total(items) -> Column:
    """Raw sum of the non-null items of a visit, no prorating; null when all are null."""
    return sum_present(items)


def _on(event: str, value: Column) -> Column:
    return F.when(F.col(P.EVENT) == event, value)


def align_timepoints(current: DataFrame, extra_index=(), extra_month6=()) -> DataFrame:
    """One row per patient with an index visit: raw totals per visit and follow-up presence.

    A visit's total is computed when its item columns are present in ``current``.

    ``extra_index`` and ``extra_month6`` carry further columns of those visits along.
    """
    aggs = [
        F.max(_on(P.INDEX_EVENT, F.lit(1))).alias("_idx"),
        F.coalesce(F.max(_on(P.MONTH3_EVENT, F.lit(True))), F.lit(False)).alias("has_90"),
        F.coalesce(F.max(_on(P.MONTH6_EVENT, F.lit(True))), F.lit(False)).alias("has_180"),
    ]
    have = set(current.columns)
    for name, event, items in (("raw_0", P.INDEX_EVENT, P.ITEMS_BASELINE), ("raw_90", P.MONTH3_EVENT, P.ITEMS_90),
                               ("raw_180", P.MONTH6_EVENT, P.ITEMS_180)):
        if set(items) <= have:
            aggs.append(F.max(_on(event, questionnaire_total(items))).alias(name))
    aggs += [F.max(_on(P.INDEX_EVENT, F.col(c))).alias(c) for c in extra_index]
    aggs += [F.max(_on(P.MONTH6_EVENT, F.col(c))).alias(c) for c in extra_month6]
    wide = current.groupBy(P.KEY).agg(*aggs)
    return wide.filter(F.col("_idx") == 1).drop("_idx")


def scale_score(raw: Column) -> Column:
    """Raw total (0..60) to 0..100 points, dividing first then multiplying, in doubles."""
    return raw / F.lit(P.QUESTIONNAIRE_MAX) * F.lit(100.0)


def carry_forward(baseline: Column, day90: Column, day180: Column) -> tuple[Column, Column, Column]:
    """Null baseline -> 0; null day-90 takes baseline; null day-180 takes day-90."""
    b = F.coalesce(baseline, F.lit(0.0))
    d90 = F.coalesce(day90, b)
    d180 = F.coalesce(day180, d90)
    return b, d90, d180


def death_or_disability(death_day: Column, baseline: Column, score_h: Column, horizon: int) -> Column:
    """1 when death falls on day 1..H, or the score rose by >= 5 points, or reached >= 16."""
    died = (death_day >= F.lit(1)) & (death_day <= F.lit(float(horizon)))
    rise = (score_h - baseline) >= F.lit(P.DD_SCORE_RISE)
    level = score_h >= F.lit(P.DD_SCORE_LEVEL)
    return F.coalesce(died | rise | level, F.lit(False)).cast("int")


def prolonged_stay(age: Column, stay: Column, bands=P.LOS_BANDS) -> Column:
    """1 when the stay exceeds the age band's limit (> 5 under 71, > 6 to 88, > 7 from 88)."""
    expr = None
    for lower, limit in reversed(bands):
        cond = F.lit(True) if lower is None else (age >= F.lit(lower))
        expr = F.when(cond, stay > F.lit(limit)) if expr is None else expr.when(cond, stay > F.lit(limit))
    return F.coalesce(expr, F.lit(False)).cast("int")


def readmission_days(admission_text: Column, readmission_text: Column) -> Column:
    """Days from admission to a readmission, to the minute; null when either does not parse."""
    return minutes_between(parse_day_first(readmission_text), parse_day_first(admission_text)) / F.lit(1440.0)


def readmitted_within(admission_text: str, readmission_texts, days: int = P.READMISSION_DAYS) -> Column:
    """1 when any readmission parses and lies at most ``days`` after admission (no lower bound)."""
    hits = [
        F.coalesce(readmission_days(F.col(admission_text), F.col(c)) <= F.lit(float(days)), F.lit(False))
        for c in readmission_texts
    ]
    return any_of(hits).cast("int")


def age_band(age: Column, bands=P.AGE_BANDS, unknown: str = "unknown") -> Column:
    """Band label for an age; null age goes to ``unknown``; ages below every band give null."""
    expr = None
    for label, lo, hi in bands:
        cond = age >= F.lit(lo)
        if hi is not None:
            cond = cond & (age < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age.isNull(), F.lit(unknown)).otherwise(expr)


def outcome_table(eligible_current: DataFrame) -> DataFrame:
    """Outcome row per eligible patient from the current visit rows of eligible patients."""
    wide = align_timepoints(
        eligible_current,
        extra_index=("hospital_los", "days_death_surgery", "age", P.ICU_DATE, P.ADMISSION_DATE),
        extra_month6=P.READMISSION_DATES,
    )
    b, d90, d180 = carry_forward(scale_score(F.col("raw_0")), scale_score(F.col("raw_90")), scale_score(F.col("raw_180")))
    mean_age = wide.select(F.avg("age")).scalar()
    scored = wide.select(
        P.KEY,
        b.alias("score1"),
        d90.alias("score1_90"),
        d180.alias("score1_180"),
        F.coalesce(F.col("hospital_los"), F.lit(0.0)).alias("hospital_los"),
        F.coalesce(F.col("days_death_surgery"), F.lit(0.0)).alias("days_death_surgery"),
        F.coalesce(F.col("age"), mean_age).alias("age"),
        F.col(P.ICU_DATE).isNotNull().cast("int").alias(P.ICU_DATE),
        readmitted_within(P.ADMISSION_DATE, P.READMISSION_DATES).alias("180_readmission"),
    )
    return scored.select(
        P.KEY,
        "score1",
        "score1_90",
        "score1_180",
        "hospital_los",
        "days_death_surgery",
        "age",
        P.ICU_DATE,
        death_or_disability(F.col("days_death_surgery"), F.col("score1"), F.col("score1_90"), 90).alias("dd_3month"),
        death_or_disability(F.col("days_death_surgery"), F.col("score1"), F.col("score1_180"), 180).alias("dd_6month"),
        prolonged_stay(F.col("age"), F.col("hospital_los")).alias("los_target"),
        "180_readmission",
    )


def label_rates(df: DataFrame, labels=("dd_3month", "dd_6month", "los_target", "180_readmission")) -> DataFrame:
    """Positives, known (non-null) rows and rate per 0/1 label column, in one aggregate."""
    aggs = []
    for c in labels:
        aggs += [
            F.count_if(F.col(c) == 1).alias(f"{c}__pos"),
            F.count(F.col(c)).alias(f"{c}__known"),
        ]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__pos`, `{c}__known`" for c in labels)
    long = row.selectExpr(f"stack({len(labels)}, {stack}) as (label, positives, known)")
    return long.select(
        "label",
        F.col("positives").cast("long").alias("positives"),
        F.col("known").cast("long").alias("known"),
        F.try_divide(F.col("positives").cast("double"), F.col("known").cast("double")).alias("rate"),
    )


def presence_flags(current: DataFrame) -> DataFrame:
    """ICU admission and any-readmission indicators per patient with an index visit."""
    wide = align_timepoints(current, extra_index=(P.ICU_DATE,), extra_month6=P.READMISSION_DATES)
    any_readm = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in P.READMISSION_DATES])
    return wide.select(
        P.KEY,
        F.col(P.ICU_DATE).isNotNull().cast("int").alias("icu"),
        (F.col("has_180") & F.coalesce(any_readm, F.lit(False))).cast("int").alias("any_readmission"),
    )
