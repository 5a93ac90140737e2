"""Cleaning, imputation, encoding and scaling of the index-visit table.

Data-dependent transforms are split into a *fit* (one aggregate whose result is bounded by the
number of columns or category levels) and a lazy *apply*. Per-column statistics are joined
back as a small table; vocabularies are collected to the driver after checking their size and
applied as literal arrays, so no step pairs rows with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.parsing import nan_to_null, to_number
from riskloom.functions.random import fast_uniform, standard_normal, uniform
from riskloom.operators.ordering import exact_percentiles, running_totals
from riskloom.session import ship_library

MAX_LEVELS = 100_000


class TooManyLevelsError(ValueError):
    """A vocabulary is larger than the bound that allows it to be held by the driver."""


def _check_levels(n: int, limit: int, what: str) -> None:
    if n > limit:
        raise TooManyLevelsError(f"{what}: {n} levels exceed the limit of {limit}")


# ---------------------------------------------------------------------------------------- scalars

def normalize_height(height: Column, cutoff: float = 3.0) -> Column:
    """Heights above ``cutoff`` are centimetres: divide by 100."""
    return F.when(height > F.lit(cutoff), height / F.lit(100.0)).otherwise(height)


def bmi_from(weight: Column, height_m: Column) -> Column:
    """weight / height^2 when both are non-null and non-zero."""
    ok = weight.isNotNull() & height_m.isNotNull() & (weight != 0) & (height_m != 0)
    return F.when(ok, weight / (height_m * height_m))


def normalize_height_bmi(df: DataFrame) -> DataFrame:
    """Height in metres and BMI filled from weight and height; rows with unknown BMI dropped."""
    h = normalize_height(nan_to_null(F.col("height")))
    out = df.select(P.KEY, h.alias("height_m"), nan_to_null(F.col("bmi")).alias("_bmi"), nan_to_null(F.col("weight")).alias("_w"))
    out = out.select(P.KEY, "height_m", F.coalesce(F.col("_bmi"), bmi_from(F.col("_w"), F.col("height_m"))).alias("bmi_filled"))
    return out.filter(F.col("bmi_filled").isNotNull())


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns parsed as plain decimals; junk becomes null."""
    return df.select(P.KEY, *[to_number(F.col(c)).alias(c) for c in columns])


def valid_ranges(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows whose listed values are all non-null (and not NaN) and inside inclusive ranges."""
    conds = [
        F.coalesce(nan_to_null(F.col(c)).between(F.lit(lo), F.lit(hi)), F.lit(False))
        for c, (lo, hi) in ranges.items()
        if c in df.columns
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.filter(cond)


def missing_value(c: Column, is_text: bool, tokens: Sequence[str]) -> Column:
    """True when a value is null, NaN or (for text) one of the null tokens."""
    if is_text:
        return c.isNull() | c.isin(*tokens)
    return c.isNull() | F.isnan(c)


def drop_missing_rows(df: DataFrame, columns: Sequence[str], text_tokens: Sequence[str] = P.REQUIRED_TEXT_NULL_TOKENS,
                      tokenised: Sequence[str] = ("albumin", "inr")) -> DataFrame:
    """Drop rows with a missing value in any listed column."""
    types = dict(df.dtypes)
    missing = None
    for c in columns:
        if c not in types:
            continue
        if types[c] == "string":
            m = F.col(c).isNull() | (F.col(c).isin(*text_tokens) if c in tokenised else F.lit(False))
        else:
            m = missing_value(F.col(c), False, ())
        missing = m if missing is None else (missing | m)
    return df if missing is None else df.filter(~missing)


# ---------------------------------------------------------------------------------- binarisation

def single_value_columns(df: DataFrame, columns: Sequence[str], required_value=None) -> list[str]:
    """Columns whose non-null values are exactly one value (``required_value`` when given).

    The fit is one aggregate of min, max and count per column; its result is bounded by the
    number of columns.
    """
    if not columns:
        return []
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    row = df.agg(*aggs).first()
    out = []
    for c in columns:
        lo, hi, n = row[f"{c}__min"], row[f"{c}__max"], row[f"{c}__n"]
        if n and lo == hi and (required_value is None or lo == required_value):
            out.append(c)
    return out


def presence_long(df: DataFrame, columns: Sequence[str], fill_only: bool) -> DataFrame:
    """(key, column, value) rows: with ``fill_only`` the value is kept and null becomes 0,
    otherwise value is 1 for non-null, 0 for null."""
    if not columns:
        return df.sparkSession.createDataFrame([], "record_id bigint, column string, value int")
    cols = [
        (F.coalesce(F.col(c).cast("int"), F.lit(0)) if fill_only else F.col(c).isNotNull().cast("int")).alias(c)
        for c in columns
    ]
    return df.select(P.KEY, *cols).unpivot([P.KEY], list(columns), "column", "value").select(
        P.KEY, "column", F.col("value").cast("int")
    )


# ------------------------------------------------------------------------------------- imputation

def column_stats(long_df: DataFrame, median: bool = True) -> DataFrame:
    """Per column: mean, population and sample std, count and (optionally) exact median."""
    stats = long_df.groupBy("column").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_pop"),
        F.stddev_samp("value").alias("std_samp"),
        F.count("value").alias("n"),
    )
    if median:
        med = exact_percentiles(long_df, ["column"], "value", [0.5]).select("column", F.col("value").alias("median"))
        stats = stats.join(med, "column", "left")
    return stats


def numeric_long(df: DataFrame, columns: Sequence[str], text: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """(key, carry..., column, value) with numbers parsed from text (``text``) and NaN as null.
    ``carry`` columns ride along on every long row, so nothing has to be joined back by key."""
    conv = [(to_number(F.col(c)) if text else nan_to_null(F.col(c).cast("double"))).alias(c) for c in columns]
    ids = [P.KEY, *carry]
    return df.select(*ids, *conv).unpivot(ids, list(columns), "column", "value")


def impute_median_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each value, or the column's exact median and mean where it is missing."""
    long = numeric_long(df, columns)
    stats = column_stats(long)
    j = long.join(F.broadcast(stats), "column", "left")
    return j.select(
        P.KEY,
        "column",
        F.coalesce(F.col("value"), F.col("median")).alias("by_median"),
        F.coalesce(F.col("value"), F.col("mean")).alias("by_mean"),
    )


def impute_normal(df: DataFrame, columns: Sequence[str], floored: Sequence[str] = (), text: bool = True,
                  seed: int = P.SEED) -> DataFrame:
    """Nulls drawn from N(mean, sample std) of the column, repeatable per (seed, column, key).

    Columns in ``floored`` are floored at 0. With fewer than two values the mean is used, or 0.
    """
    long = numeric_long(df, columns, text=text)
    stats = column_stats(long, median=False)
    j = long.join(F.broadcast(stats), "column", "left")
    u1 = uniform(F.col(P.KEY), F.concat(F.lit("normal1:"), F.col("column")), seed)
    u2 = uniform(F.col(P.KEY), F.concat(F.lit("normal2:"), F.col("column")), seed)
    draw = F.col("mean") + F.col("std_samp") * standard_normal(u1, u2)
    fill = F.when(F.col("n") >= 2, draw).when(F.col("n") == 1, F.col("mean")).otherwise(F.lit(0.0))
    fill = F.when(F.col("column").isin(*floored), F.greatest(fill, F.lit(0.0))).otherwise(fill) if floored else fill
    return j.select(P.KEY, "column", F.coalesce(F.col("value"), fill).alias("value"))


def value_slots(observed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tables that turn a position among the observed values of a column into a value.

    Values that occur 2^k to 2^(k+1) - 1 times lie side by side in class k, which is cut into slots of 2^k
    positions, so that a slot meets at most two values however many a column has. Returns the slots
    (``column``, ``class``, ``slot``, ``start``, ``stop``, ``value``) and, per column, ``total`` and its at
    most 63 ``classes`` with their first positions.
    """
    levels = observed.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.withColumn("class", F.length(F.bin("n")) - 1).withColumn("_order", F.xxhash64("value"))
    placed = running_totals(levels, ["column", "class"], ["_order", "value"], ["n"])
    width = F.expr("shiftleft(1L, class)")
    ends = placed.select("column", "class", "value", (F.col("n_cum") - F.col("n")).alias("start"), F.col("n_cum").alias("stop"), width.alias("_w"))
    slots = ends.select("column", "class", "start", "stop", "value",
                        F.explode(F.sequence(F.floor(F.col("start") / F.col("_w")), F.floor((F.col("stop") - 1) / F.col("_w")))).alias("slot"))
    sizes = levels.groupBy("column", "class").agg(F.sum("n").alias("n"))
    first = F.sum("n").over(Window.partitionBy("column").orderBy("class")) - F.col("n")
    classes = (sizes.withColumn("first", first).groupBy("column")
               .agg(F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("first", "class"))).alias("classes")))
    return slots, classes


def impute_empirical(df: DataFrame, columns: Sequence[str], seed: int = P.SEED) -> DataFrame:
    """Each null drawn from the column's observed values with probability equal to their
    share, repeatable per (seed, column, key); observed values are kept, and a column without any stays null.

    A draw is the position of an observed value, looked up by a join, so the number of values is not limited."""
    types = dict(df.dtypes)
    long = df.select(P.KEY, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot([P.KEY], list(columns), "column", "value")
    slots, classes = value_slots(long.filter("value is not null"))
    position = F.floor(fast_uniform(F.lit("empirical"), F.col("column"), F.col(P.KEY), seed=seed) * F.col("total"))
    drawn = (long.filter("value is null").select(P.KEY, "column").join(F.broadcast(classes), "column")
             .withColumn("_at", position).withColumn("_c", F.element_at(F.filter("classes", lambda x: x["first"] <= F.col("_at")), -1))
             .select(P.KEY, "column", F.col("_c.class").alias("class"), (F.col("_at") - F.col("_c.first")).alias("_at"))
             .withColumn("slot", F.floor(F.col("_at") / F.expr("shiftleft(1L, class)")))
             .join(slots, ["column", "class", "slot"]).filter("_at >= start and _at < stop"))
    filled = drawn.groupBy(P.KEY).agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).cast(types[c]).alias(f"_new_{c}") for c in columns])
    return df.select(P.KEY, *columns).join(filled, P.KEY, "left").select(
        P.KEY, *[F.coalesce(F.col(c), F.col(f"_new_{c}")).alias(c) for c in columns])



# --------------------------------------------------------------------------------------- encoding

def sorted_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Sorted distinct non-null values of a column (the fitted vocabulary), size-checked."""
    levels = df.select(column).filter(F.col(column).isNotNull()).distinct()
    n = levels.count()
    _check_levels(n, max_levels, column)
    return [r[0] for r in levels.orderBy(column).collect()]


def one_hot_long(df: DataFrame, column: str, levels: Sequence) -> DataFrame:
    """(key, level, value) with value 1 where the row equals the level exactly, else 0."""
    if not levels:
        return df.sparkSession.createDataFrame([], "record_id bigint, level string, value int")
    lv = F.explode(F.array(*[F.lit(v) for v in levels])).alias("level")
    rows = df.select(P.KEY, F.col(column).alias("_v"), lv)
    return rows.select(P.KEY, F.col("level").cast("string"), F.coalesce((F.col("_v") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def encode_strings(df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS) -> DataFrame:
    """Two-level columns to sorted codes (null -1); wider ones one-hot without the first level."""
    parts = []
    for c in columns:
        levels = sorted_levels(df, c, max_levels)
        if len(levels) <= 2:
            code = F.lit(-1)
            expr = None
            for i, v in enumerate(levels):
                expr = F.when(F.col(c) == F.lit(v), F.lit(i)) if expr is None else expr.when(F.col(c) == F.lit(v), F.lit(i))
            code = F.coalesce(expr, F.lit(-1)) if expr is not None else code
            parts.append(df.select(P.KEY, F.lit(c).alias("column"), F.lit(None).cast("string").alias("level"), code.cast("int").alias("value")))
        else:
            oh = one_hot_long(df.select(P.KEY, c), c, levels[1:])
            parts.append(oh.select(P.KEY, F.lit(c).alias("column"), "level", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(key, column, kind, level, value), one row per key and column of text or numbers.

    A column with exactly two values is ``binary``: 0 for the value of the lowest key that has one, 1 for
    the other, null for null. Any other column is ``one_hot``: ``level`` is the row's own value as text, null
    being a level of its own and the last one, and ``value`` is 1, or 0 for the first level, which has
    no indicator. Levels stay a table, so their number is not limited.
    """
    types = dict(df.dtypes)

    def parts(c: str) -> Column:
        if types[c] == "string":
            number, text = F.lit(None).cast("double"), F.col(c)
        else:
            number = nan_to_null(F.col(c).cast("double"))
            text = F.when(number == F.rint(number), number.cast("decimal(38,0)").cast("string")).otherwise(number.cast("string"))
        return F.struct(number.alias("number"), text.alias("text")).alias(c)

    long = df.select(P.KEY, *[parts(c) for c in columns]).unpivot([P.KEY], list(columns), "column", "v")
    long = long.select(P.KEY, "column", "v.number", "v.text")
    levels = long.filter("text is not null").groupBy("column", "number", "text").agg(F.min(P.KEY).alias("key"))
    per_column = levels.groupBy("column").agg(
        (F.count("*") == 2).alias("two"), F.min_by("text", "key").alias("zero"), F.min(F.struct("number", "text"))["text"].alias("first"))
    two = F.coalesce("two", F.lit(False))
    return long.join(F.broadcast(per_column), "column", "left").select(
        P.KEY, "column", F.when(two, "binary").otherwise("one_hot").alias("kind"), F.when(~two, F.col("text")).alias("level"),
        F.when(two, F.col("text") != F.col("zero")).otherwise(~F.col("text").eqNullSafe(F.col("first"))).cast("int").alias("value"))


# ---------------------------------------------------------------------------------------- scaling

def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(key, column, z) with z = (x - mean) / population std; std 0 gives 0; null stays null."""
    long = numeric_long(df, columns)
    stats = column_stats(long, median=False)
    j = long.join(F.broadcast(stats), "column", "left")
    z = F.when(F.col("std_pop") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("std_pop"))
    return j.select(P.KEY, "column", F.when(F.col("value").isNotNull(), z).alias("z"))


def median_fill_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Median-fill each column, then z-score the filled column by population std."""
    long = numeric_long(df, columns)
    med = exact_percentiles(long, ["column"], "value", [0.5]).select("column", F.col("value").alias("median"))
    filled = long.join(F.broadcast(med), "column", "left").select(
        P.KEY, "column", F.coalesce(F.col("value"), F.col("median")).alias("value")
    )
    stats = filled.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_pop"))
    j = filled.join(F.broadcast(stats), "column", "left")
    z = F.when(F.col("std_pop") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("std_pop"))
    return j.select(P.KEY, "column", F.when(F.col("value").isNotNull(), z).alias("z"))


def robust_scale_clip(df: DataFrame, columns: Sequence[str], clip: float = 10.0) -> DataFrame:
    """Null to 0, then (x - median) / IQR (0 counts as 1), clipped to +-``clip``."""
    long = numeric_long(df, columns).withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    q = exact_percentiles(long, ["column"], "value", [0.25, 0.5, 0.75])
    qs = q.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    j = long.join(F.broadcast(qs), "column", "left")
    iqr = F.col("q3") - F.col("q1")
    iqr = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    v = (F.col("value") - F.col("median")) / iqr
    return j.select(P.KEY, "column", F.least(F.greatest(v, F.lit(-clip)), F.lit(clip)).alias("value"))


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(key, column, ln x) for x > 0, else null."""
    long = numeric_long(df, columns)
    return long.select(P.KEY, "column", F.when(F.col("value") > 0, F.log(F.col("value"))).alias("value"))


def power_moments(lambdas: np.ndarray, block: int = 4096):
    """Task that turns (column, x) rows into one row per column and lambda: ``n``, mean and squared deviations of the
    Box-Cox values, and the sum of the logarithms."""
    def run(batches):
        found: dict[str, tuple] = {}
        for pdf in batches:
            for column, x in pdf.groupby("column")["x"]:
                logs = np.log(x.to_numpy(dtype=float))
                for start in range(0, len(logs), block):
                    part = logs[start:start + block]
                    y = np.exp(np.multiply.outer(lambdas, part))
                    y[lambdas == 0] = part
                    first = y[:, 0].copy()
                    y -= first[:, None]  # equal values deviate by exactly 0
                    shift = y.mean(axis=1)
                    y -= shift[:, None]
                    here = (len(part), first + shift, np.einsum("ij,ij->i", y, y), part.sum())
                    found[column] = merged_moments(found[column], here) if column in found else here
        for column, (n, mean, squares, logs) in found.items():
            yield pd.DataFrame({"column": column, "lam": lambdas, "n": n, "mean": mean, "squares": squares, "slog": logs})
    return run


def merged_moments(a: tuple, b: tuple) -> tuple:
    """Count, mean, squared deviations and sum of logarithms of two parts together."""
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + apart**2 * (a[0] * b[0] / n), a[3] + b[3]


def boxcox_lambdas(long_df: DataFrame, lo: float = -2.0, hi: float = 2.0, step: float = 0.01) -> DataFrame:
    """Per column, the grid lambda maximising the Box-Cox profile log-likelihood over positive
    values (ties: smallest lambda). One pass: every task sums up all grid values for blocks of rows at
    once, and only these sums, one row per column and lambda, leave it."""
    n_steps = int(round((hi - lo) / step))
    grid = np.array([round(lo + i * step, 10) for i in range(n_steps + 1)])
    pos = long_df.filter(F.col("value") > 0).select("column", F.col("value").alias("x"))
    ship_library(long_df.sparkSession)
    parts = pos.mapInPandas(power_moments(grid), "column string, lam double, n long, mean double, squares double, slog double")
    apart = F.col("mean") - F.min("mean").over(Window.partitionBy("column", "lam"))
    agg = parts.withColumn("_d", apart).groupBy("column", "lam").agg(
        F.sum("n").alias("n"), F.sum("slog").alias("slog"),
        (F.sum(F.col("squares") + F.col("n") * F.col("_d") ** 2) - F.sum(F.col("n") * F.col("_d")) ** 2 / F.sum("n")).alias("_squares"))
    # the values are x^lambda; dividing by lambda gives the variance of (x^lambda - 1) / lambda
    scale = F.when(F.col("lam") == 0, F.lit(1.0)).otherwise(F.col("lam") ** 2)
    agg = agg.withColumn("var", F.col("_squares") / F.col("n") / scale)
    ll = -F.col("n") / 2.0 * F.log(F.col("var")) + (F.col("lam") - 1) * F.col("slog")
    scored = agg.select("column", "lam", F.when(F.col("var") > 0, ll).alias("ll"))
    best = scored.groupBy("column").agg(F.max(F.struct(F.col("ll"), (-F.col("lam")).alias("neg"))).alias("b"))
    return best.select("column", (-F.col("b.neg")).alias("lambda"))


def boxcox_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(key, column, lambda, value) with the fitted lambda; non-positive values give null."""
    long = numeric_long(df, columns)
    lam = boxcox_lambdas(long)
    j = long.join(F.broadcast(lam), "column", "left")
    x, la = F.col("value"), F.col("lambda")
    y = F.when(la == 0, F.log(x)).otherwise((F.pow(x, la) - 1) / la)
    return j.select(P.KEY, "column", "lambda", F.when(x > 0, y).alias("value"))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


# ------------------------------------------------------------------------------ imputation plan

def _column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """(mean, sample std, count) per numeric column from one aggregate (bounded by columns)."""
    if not columns:
        return {}
    row = df.agg(*[x for c in columns for x in (F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s"),
                                                 F.count(c).alias(f"{c}__n"))]).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"], row[f"{c}__n"]) for c in columns}


def _column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    if not columns:
        return {}
    med = exact_percentiles(numeric_long(df, columns), ["column"], "value", [0.5]).collect()
    return {r["column"]: r["value"] for r in med}


def impute_plan(df: DataFrame, drop: Sequence[str] = P.IMPUTE_DROP, median: Sequence[str] = P.IMPUTE_MEDIAN,
                empirical: Sequence[str] = P.IMPUTE_EMPIRICAL, formula: Sequence[str] = P.IMPUTE_FORMULA,
                mean: Sequence[str] = P.IMPUTE_MEAN, normal: Sequence[str] = P.IMPUTE_NORMAL,
                normal_floored: Sequence[str] = P.IMPUTE_NORMAL_FLOORED, zero: Sequence[str] = P.IMPUTE_ZERO,
                seed: int = P.SEED) -> DataFrame:
    """Apply per-column strategies in the order drop, median, empirical, formula, mean, normal,
    zero. Each strategy's statistics are computed on the rows that survived the earlier ones;
    text columns imputed numerically are parsed first. Statistics are one small fit per step."""
    have = set(df.columns)
    types = dict(df.dtypes)

    def numeric(c):
        return to_number(F.col(c)) if types.get(c) == "string" else nan_to_null(F.col(c).cast("double"))

    out = drop_missing_rows(df, [c for c in drop if c in have])
    med_cols = [c for c in median if c in have]
    if med_cols:
        out = out.withColumns({c: numeric(c) for c in med_cols})
        meds = _column_medians(out, med_cols)
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(meds.get(c))) for c in med_cols})
    emp_cols = [c for c in empirical if c in have]
    if emp_cols:
        filled = impute_empirical(out.select(P.KEY, *emp_cols), emp_cols, seed)
        out = out.drop(*emp_cols).join(filled, P.KEY)
    form_cols = [c for c in formula if c in have]
    if "bmi" in form_cols and {"height", "weight"} <= have:
        h = normalize_height(nan_to_null(F.col("height")))
        out = out.withColumn("bmi", F.coalesce(nan_to_null(F.col("bmi")), bmi_from(nan_to_null(F.col("weight")), h)))
        out = out.filter(F.col("bmi").isNotNull())
    for cols, kind in ((mean, "mean"), (normal, "normal")):
        cols = [c for c in cols if c in have]
        if not cols:
            continue
        out = out.withColumns({c: numeric(c) for c in cols})
        moments = _column_moments(out, cols)
        fills = {}
        for c in cols:
            m, s, n = moments[c]
            if kind == "mean" or not n or n < 2:
                fill = F.lit(float(m) if m is not None else 0.0)
            else:
                z = standard_normal(uniform(F.col(P.KEY), f"normal1:{c}", seed), uniform(F.col(P.KEY), f"normal2:{c}", seed))
                fill = F.lit(float(m)) + F.lit(float(s)) * z
            if c in normal_floored:
                fill = F.greatest(fill, F.lit(0.0))
            fills[c] = F.coalesce(F.col(c), fill)
        out = out.withColumns(fills)
    zero_cols = [c for c in zero if c in have]
    if zero_cols:
        out = out.withColumns({c: F.coalesce(numeric(c), F.lit(0.0)) for c in zero_cols})
    return out
