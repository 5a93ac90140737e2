"""Column profiles of wide tables: missingness, blanks, value distributions, distinct counts,
frequency ratios and the pruning rules built on them.

Every profile is one pass over the data: either a single wide aggregate (one partial
aggregate per task, one tiny final merge), or the *long* form ``(column, value)`` made with
``unpivot`` followed by ``groupBy(column, value)``, whose map-side combine collapses each
task's rows to its distinct values before the shuffle. The number of Spark jobs does not grow
with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.parsing import nan_to_null
from riskloom.operators.ordering import exact_median_by_column


def columns_of_type(df: DataFrame, types: tuple, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types) and f.name not in skip]


def wide_to_long(df: DataFrame, key: str | None, columns: Sequence[str], value_type: str,
                 column_name: str = "column", value_name: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to ``value_type``) into (key, column, value) rows."""
    cast = df.select(*([key] if key else []), *[F.col(c).cast(value_type).alias(c) for c in columns])
    ids = [key] if key else []
    return cast.unpivot(ids, list(columns), column_name, value_name)


def stack_wide_row(row: DataFrame, columns: Sequence[str], fields: Sequence[str], column_name: str = "column") -> DataFrame:
    """Turn a one-row frame with ``<col>__<field>`` cells into one row per column."""
    parts = ", ".join(f"'{c}', " + ", ".join(f"`{c}__{f}`" for f in fields) for c in columns)
    names = ", ".join([column_name] + list(fields))
    return row.selectExpr(f"stack({len(columns)}, {parts}) as ({names})")


def column_names_frame(df: DataFrame, columns: Sequence[str], column_name: str = "column") -> DataFrame:
    """A small frame listing ``columns`` (bounded by the schema width)."""
    return df.sparkSession.createDataFrame([(c,) for c in columns], T.StructType([T.StructField(column_name, T.StringType())]))


def value_counts(long_df: DataFrame, column_col: str = "column", value_col: str = "value") -> DataFrame:
    """Count of each non-null value per column."""
    return (
        long_df.filter(F.col(value_col).isNotNull())
        .groupBy(column_col, value_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ----------------------------------------------------------------------------------- missing values

def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column with a missing value (null or NaN): count, percent (half-even, 2
    places), and mean and exact interpolated median of the values present."""
    long = wide_to_long(df, None, columns, "double").withColumn("value", nan_to_null(F.col("value")))
    stats = long.groupBy("column").agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("value").alias("mean"),
    )
    medians = exact_median_by_column(long)
    out = stats.filter(F.col("missing") > 0).join(medians, "column", "left")
    return out.select(
        "column",
        F.col("missing").cast("long"),
        F.bround(F.col("missing") * F.lit(100.0) / F.col("rows"), 2).alias("missing_pct"),
        "mean",
        "median",
    )


def blank_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: nulls, exactly '' , exactly ' ', valid values and percent missing."""
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(col == F.lit("")).alias(f"{c}__empty"),
            F.count_if(col == F.lit(" ")).alias(f"{c}__space"),
            F.count(F.lit(1)).alias(f"{c}__rows"),
        ]
    long = stack_wide_row(df.agg(*aggs), columns, ["nulls", "empty", "space", "rows"])
    missing = F.col("nulls") + F.col("empty") + F.col("space")
    return long.select(
        "column",
        F.col("nulls").cast("long"),
        F.col("empty").cast("long"),
        F.col("space").cast("long"),
        (F.col("rows") - missing).cast("long").alias("valid"),
        F.try_divide(missing * F.lit(100.0), F.col("rows").cast("double")).alias("missing_pct"),
    )


def empty_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: true when every value is null, or every value is exactly ''."""
    aggs = []
    for c in columns:
        aggs += [
            F.coalesce(F.bool_and(F.col(c).isNull()), F.lit(True)).alias(f"{c}__all_null"),
            F.coalesce(F.bool_and(F.coalesce(F.col(c) == F.lit(""), F.lit(False))), F.lit(True)).alias(f"{c}__all_blank"),
        ]
    long = stack_wide_row(df.agg(*aggs), columns, ["all_null", "all_blank"])
    return long.select("column", (F.col("all_null") | F.col("all_blank")).alias("empty"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column and whether the table is complete (``valid`` on every row)."""
    columns = list(columns or df.columns)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in columns]
    long = stack_wide_row(df.agg(*aggs), columns, ["nulls"])
    total = long.select(F.sum("nulls")).scalar()
    return long.select("column", F.col("nulls").cast("long"), (F.coalesce(total, F.lit(0)) == 0).alias("valid"))


class IncompleteTableError(ValueError):
    """Raised when a table that must be complete holds nulls."""


def require_no_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null counts per column; raises ``IncompleteTableError`` listing them if any is non-zero."""
    counts = null_counts(df, columns)
    rows = counts.collect()
    bad = {r["column"]: r["nulls"] for r in rows if r["nulls"]}
    if bad:
        raise IncompleteTableError(f"null values found: {bad}")
    return counts


# ----------------------------------------------------------------------------------- distributions

def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and share of each non-null exact text value per column."""
    counts = value_counts(wide_to_long(df, None, columns, "string"))
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "column").select(
        "column", "value", F.col("n").cast("long"), (F.col("n") / F.col("_total")).alias("share")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number of distinct non-null values per column (every listed column appears)."""
    typed: dict[str, list[str]] = {}
    for f in df.schema.fields:
        if f.name in columns:
            typed.setdefault(f.dataType.simpleString(), []).append(f.name)
    longs = [wide_to_long(df, None, cols, "string") for cols in typed.values()]
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    per_col = value_counts(long).groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    names = column_names_frame(df, columns)
    return names.join(per_col, "column", "left").select("column", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))


def top_two_counts(long_df: DataFrame) -> DataFrame:
    """Counts of the most and second most frequent non-null value per column.

    ``row_number() <= 2`` lets Spark keep only two rows per column in each task before the
    shuffle. ``second`` is null with fewer than two distinct values.
    """
    counts = value_counts(long_df)
    w = Window.partitionBy("column").orderBy(F.col("n").desc())
    top2 = counts.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= 2)
    distinct = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("nonnull"))
    agg = top2.groupBy("column").agg(
        F.max(F.when(F.col("_rk") == 1, F.col("n"))).alias("top"),
        F.max(F.when(F.col("_rk") == 2, F.col("n"))).alias("second"),
    )
    return distinct.join(agg, "column", "left")


def frequency_ratio(df: DataFrame, columns: Sequence[str], value_type: str = "long") -> DataFrame:
    """Top count, second count and their ratio per column (null with < 2 distinct values).
    Values are compared after a cast to ``value_type``; "string" profiles columns of any type."""
    stats = top_two_counts(wide_to_long(df, None, columns, value_type))
    names = column_names_frame(df, columns)
    out = names.join(stats, "column", "left")
    return out.select(
        "column",
        F.col("top").cast("long"),
        F.col("second").cast("long"),
        F.try_divide(F.col("top").cast("double"), F.col("second").cast("double")).alias("ratio"),
    )


def near_zero_variance(df: DataFrame, columns: Sequence[str], max_ratio: float = 19.0,
                       value_type: str = "long") -> DataFrame:
    """Keep a column when its top-to-second frequency ratio is at most ``max_ratio``."""
    fr = frequency_ratio(df, columns, value_type)
    return fr.select("column", "ratio", F.coalesce(F.col("ratio") <= F.lit(max_ratio), F.lit(False)).alias("kept"))


def dominant_columns(df: DataFrame, columns: Sequence[str], max_share: float = 0.90) -> DataFrame:
    """Drop a column when it has < 2 distinct non-null values or its top value's share of the
    non-null values exceeds ``max_share``."""
    stats = top_two_counts(wide_to_long(df, None, columns, "long"))
    names = column_names_frame(df, columns)
    out = names.join(stats, "column", "left")
    share = F.try_divide(F.col("top").cast("double"), F.col("nonnull").cast("double"))
    constant = F.coalesce(F.col("distinct"), F.lit(0)) < 2
    return out.select("column", share.alias("top_share"), (constant | F.coalesce(share > F.lit(max_share), F.lit(True))).alias("dropped"))


def constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns with at most one distinct non-null value (so {1, null} and all-null count)."""
    dc = distinct_counts(df, columns)
    return dc.select("column", "distinct", (F.col("distinct") <= 1).alias("dropped"))


def detect_categorical(df: DataFrame, columns: Sequence[str], hints: Sequence[str], max_levels: int = 10,
                       max_share_std: float = 0.3) -> DataFrame:
    """Categorical when text; or a numeric column with exactly two values; or 2..``max_levels``
    values and a name hint or an even spread (sample std of value shares below the limit)."""
    text_cols = {f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)}
    # one projection renders every column as text (numbers through double, NaN as null), so
    # the rows are unpivoted and counted in a single pass
    as_text = df.select(*[(F.col(c) if c in text_cols else nan_to_null(F.col(c).cast("double"))).cast("string").alias(c)
                          for c in columns])
    counts = value_counts(wide_to_long(as_text, None, list(columns), "string"))
    per_col = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("k"),
        F.stddev_samp("n").alias("_sd"),
        F.sum("n").alias("_total"),
    )
    kinds = df.sparkSession.createDataFrame(
        [(c, c in text_cols, any(h in c.lower() for h in hints)) for c in columns],
        "column string, is_text boolean, hinted boolean",
    )
    out = kinds.join(per_col, "column", "left")
    k = F.coalesce(F.col("k"), F.lit(0))
    share_sd = F.col("_sd") / F.col("_total")
    categorical = (
        F.col("is_text")
        | (k == 2)
        | ((k >= 2) & (k <= max_levels) & (F.col("hinted") | F.coalesce(share_sd < F.lit(max_share_std), F.lit(False))))
    )
    return out.select("column", k.cast("long").alias("distinct"), categorical.alias("categorical"))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample std (null under 2 values), min and max per numeric column; NaN is null."""
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    long = stack_wide_row(df.agg(*aggs), columns, ["n", "mean", "std", "min", "max"])
    return long.select("column", F.col("n").cast("long"), "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "max")


def nonzero_counts(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """The ``top_n`` columns with the most values other than 0 (null counts as non-zero),
    with percent of rows; ties by column name."""
    aggs = [F.count_if(~F.col(c).eqNullSafe(F.lit(0))).alias(f"{c}__nonzero") for c in columns]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    row = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__nonzero`, `_rows`" for c in columns)
    long = row.selectExpr(f"stack({len(columns)}, {parts}) as (column, nonzero, rows)")
    top = long.orderBy(F.col("nonzero").desc(), F.col("column").asc()).limit(top_n)
    w = Window.orderBy(F.col("nonzero").desc(), F.col("column").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "column",
        F.col("nonzero").cast("long"),
        (F.col("nonzero") * F.lit(100.0) / F.col("rows")).alias("pct"),
    )
