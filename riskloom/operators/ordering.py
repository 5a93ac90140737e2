"""Order statistics that scale: running totals, ranks and exact percentiles.

A window ordered over a whole group runs in one task per group, and the groups here (a
target, a class, a column) are few and huge. ``running_totals`` therefore splits each group
into ranges of the order key (cut at approximate quantiles, so ranges hold similar numbers of
rows), sums each range, turns range sums into offsets on the small table of ranges, and
finishes with a window per (group, range). The only per-group state is the list of cut points, which
is sent to every task: rows never meet by group alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize

DEFAULT_RANGES = 64


def range_index(df: DataFrame, group_cols: Sequence[str], key: Column, n_ranges: int) -> DataFrame:
    """Attach ``_range``: the index of the approximate-quantile range holding ``key``.

    Equal keys always fall in the same range. The cut points are one small array per group.
    """
    probs = [i / n_ranges for i in range(1, n_ranges)]
    keyed = df.withColumn("_okey", key)
    if group_cols:
        cuts = keyed.groupBy(*group_cols).agg(F.percentile_approx("_okey", probs, 10000).alias("_cuts"))
        keyed = keyed.join(F.broadcast(cuts), list(group_cols), "left")
    else:
        cuts = keyed.select(F.percentile_approx("_okey", probs, 10000)).scalar()
        keyed = keyed.withColumn("_cuts", cuts)
    return keyed.withColumn("_range", F.size(F.filter("_cuts", lambda x: x < F.col("_okey")))).drop("_cuts")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
    n_ranges: int = DEFAULT_RANGES,
    suffix: str = "_cum",
    range_group_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within ``group_cols``, ordered by ``order_cols``.

    The first order column must be numeric; later ones break ties. Rows that tie on every
    order column get distinct running sums in an arbitrary order, so callers either
    aggregate ties first or add a unique tie-breaker.
    """
    first = F.col(order_cols[0]).cast("double")
    key = -first if descending else first
    cut_groups = list(group_cols) if range_group_cols is None else list(range_group_cols)
    # groups are keyed by a struct of their columns, which is never null and compares null
    # fields as equal, so rows whose group holds a null are ranked like any other group
    keyed = df
    if group_cols:
        keyed = keyed.withColumn("_gk", F.struct(*[F.col(c) for c in group_cols]))
    if cut_groups:
        keyed = keyed.withColumn("_cgk", F.struct(*[F.col(c) for c in cut_groups]))
    gk = ["_gk"] if group_cols else []
    ranged = range_index(keyed, ["_cgk"] if cut_groups else [], key, n_ranges)
    part = gk + ["_range"]
    sums = ranged.groupBy(*part).agg(*[F.sum(c).alias(f"_rs_{c}") for c in sum_cols])
    w_ranges = Window.partitionBy(*gk).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *part, *[F.coalesce(F.sum(f"_rs_{c}").over(w_ranges), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    joined = ranged.join(offsets, part, "left")
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.sum(c).over(w) + F.col(f"_off_{c}")).alias(f"{c}{suffix}") for c in sum_cols],
    )
    return out


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "position",
              n_ranges: int = DEFAULT_RANGES) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order (unique keys)."""
    with_one = df.withColumn("_one", F.lit(1))
    out = running_totals(with_one, group_cols, order_cols, ["_one"], n_ranges=n_ranges)
    return out.withColumn(name, (F.col("_one_cum") - 1).cast("long")).drop("_one", "_one_cum")


def rows_at_ranks(df: DataFrame, group_cols: Sequence[str], draw: str, key: str, ranks: DataFrame, bins: int = 4096) -> DataFrame:
    """The row at each 0-based rank of a group in (``draw``, ``key``) order, without ranking the rows.

    ``draw`` lies in [0, 1) and ``key`` is unique in a group. ``ranks`` (group columns, ``name``, ``rank``)
    comes back with ``at``, the (draw, key) struct at the rank; ranks past the end are left out. Counts
    per bin of the draw tell which bin holds a rank, and the bin is cut into finer ones; after two steps about one row
    in ``bins`` squared is left to be sorted. ``df`` is read once a step, so it should be a stored table.
    """
    group = list(group_cols)
    rows, wanted = df.select(*group, draw, key), ranks.select(*group, "name", F.col("rank").alias("_left"))
    for width in (bins, bins * bins):
        bin_of = rows.withColumn("_bin", F.floor(F.col(draw) * width))
        before = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
        filled = bin_of.groupBy(*group, "_bin").agg(F.count("*").alias("_n"))
        if width > bins:  # only bins that hold a rank are left, and each counts from its own start
            filled = filled.withColumn("_wide", F.floor(F.col("_bin") / bins))
            before = Window.partitionBy(*group, "_wide").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
            wanted = wanted.withColumnRenamed("_bin", "_wide")
        start = filled.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        inside = (F.col("_left") >= F.col("_start")) & (F.col("_left") < F.col("_start") + F.col("_n"))
        on = group + (["_wide"] if width > bins else [])
        wanted = materialize(start.join(F.broadcast(wanted), on).filter(inside)
                             .select(*group, "name", "_bin", (F.col("_left") - F.col("_start")).alias("_left")))
        rows = bin_of.join(F.broadcast(wanted.select(*group, "_bin").distinct()), [*group, "_bin"], "left_semi").drop("_bin")
    order = Window.partitionBy(*group, "_bin").orderBy(draw, key)
    ranked = rows.withColumn("_bin", F.floor(F.col(draw) * bins * bins)).withColumn("_left", F.row_number().over(order) - 1)
    return ranked.join(F.broadcast(wanted), [*group, "_bin", "_left"]).select(*group, "name", F.struct(draw, key).alias("at"))


def exact_percentiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    n_ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value_col`` per group (nulls ignored).

    Returns one row per (group, p) with ``value``. Works on the table of distinct values with
    their counts, so memory never holds a whole group.
    """
    dv = long_df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_totals(dv, group_cols, [value_col], ["_cnt"], n_ranges=n_ranges)
    totals = dv.groupBy(*group_cols).agg(F.sum("_cnt").alias("_n"))
    ranked = ranked.join(F.broadcast(totals), list(group_cols), "left")
    hits = []
    for p in probs:
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        start = F.col("_cnt_cum") - F.col("_cnt")
        for which, r in (("lo", lo), ("hi", hi)):
            hit = (start <= r) & (r < F.col("_cnt_cum"))
            hits.append(F.when(hit, F.struct(F.lit(float(p)).alias("p"), F.lit(which).alias("which"),
                                             h.alias("h"), F.col(value_col).cast("double").alias("v"))))
    exploded = ranked.select(*group_cols, F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("hit"))
    agg = exploded.groupBy(*group_cols, F.col("hit.p").alias("p")).agg(
        F.max(F.when(F.col("hit.which") == "lo", F.col("hit.v"))).alias("_lo"),
        F.max(F.when(F.col("hit.which") == "hi", F.col("hit.v"))).alias("_hi"),
        F.max("hit.h").alias("_h"),
    )
    frac = F.col("_h") - F.floor(F.col("_h"))
    return agg.select(*group_cols, "p", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value"))


def exact_median_by_column(long_df: DataFrame, column_col: str = "column", value_col: str = "value") -> DataFrame:
    """Exact interpolated median per column of a long (column, value) table."""
    return exact_percentiles(long_df, [column_col], value_col, [0.5]).select(column_col, F.col("value").alias("median"))
