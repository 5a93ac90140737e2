"""Isotonic calibration: scores turned into probabilities by non-decreasing least-squares fits.

Equal scores are added up first. Neighbouring scores whose label shares fall are pooled within sorted partitions, and the
remaining blocks are pooled again per group: pooling in parts gives the same fit as pooling at once. The label shares
of the blocks rise, so n labels of 0 and 1 leave at most some n^(2/3) blocks, which is what one task holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import DEFAULT_RANGES, range_index
from riskloom.session import ship_library


def pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Blocks (low, high, total, n) of one group, in order, pooled until their means rise with the score."""
    out: list[tuple[float, float, float, float]] = []
    for low, high, total, n in blocks[["low", "high", "total", "n"]].itertuples(index=False):
        while out and out[-1][2] * n >= total * out[-1][3]:
            low, _, before, rows = out.pop()
            total, n = total + before, n + rows
        out.append((low, high, total, n))
    same = blocks.drop(columns=["low", "high", "total", "n"]).iloc[[0] * len(out)].reset_index(drop=True)
    return pd.concat([same, pd.DataFrame(out, columns=["low", "high", "total", "n"])], axis=1)


def isotonic_blocks(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group..., low, high, total, n): the steps of each group's fit of ``label`` on ``score``. Null labels are ignored."""
    ship_library(scored.sparkSession)
    group = list(group)

    def pool_sorted(batches):
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            *done, held = [pool(g) for _, g in rows.groupby(group, dropna=False, sort=False)]
            yield from done
        if held is not None:
            yield held

    sums = scored.filter("label is not null").groupBy(*group, "score").agg(F.sum("label").cast("double").alias("total"),
                                                                           F.count("*").cast("double").alias("n"))
    steps = sums.select(*group, F.col("score").alias("low"), F.col("score").alias("high"), "total", "n")
    steps = steps.repartitionByRange(*group, "low").sortWithinPartitions(*group, "low").mapInPandas(pool_sorted, steps.schema)
    return steps.groupBy(*group).applyInPandas(lambda blocks: pool(blocks.sort_values("low")), steps.schema)


def interpolated(points: DataFrame, knots: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """``points`` (group..., x) with ``y`` on the line through the group's knots (group..., x, y), level beyond its ends;
    null where a group has no knots. Knots reach the points by ranges of ``x``, never by group alone."""
    events = points.select(*group, x, F.lit(None).cast("double").alias(y)).unionByName(knots.select(*group, x, y))
    events = range_index(events.withColumn("_group", F.struct(*group)), ["_group"], F.col(x), DEFAULT_RANGES)
    knot = F.when(F.col(y).isNotNull(), F.struct(F.col(x).alias("x"), F.col(y).alias("y")))
    ranges = Window.partitionBy("_group").orderBy("_range")
    ends = events.groupBy("_group", "_range").agg(F.max(knot).alias("_last"), F.min(knot).alias("_first")).select(
        "_group", "_range", F.max("_last").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.min("_first").over(ranges.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    inside = Window.partitionBy("_group", "_range").orderBy(x)
    near = events.join(F.broadcast(ends), ["_group", "_range"]).select(
        *group, x, y, F.coalesce(F.max(knot).over(inside.rangeBetween(Window.unboundedPreceding, 0)), "_earlier").alias("a"),
        F.coalesce(F.min(knot).over(inside.rangeBetween(0, Window.unboundedFollowing)), "_later").alias("b"))
    share = (F.col(x) - F.col("a.x")) / (F.col("b.x") - F.col("a.x"))
    value = (F.when(F.col("a").isNull(), F.col("b.y")).when(F.col("b").isNull() | (F.col("a.x") >= F.col("b.x")), F.col("a.y"))
             .otherwise(F.col("a.y") + share * (F.col("b.y") - F.col("a.y"))))
    return near.filter(F.col(y).isNull()).select(*group, x, value.alias(y))


def cross_calibrated(scored: DataFrame, half: Column, group: Sequence[str] = ("target", "model")) -> DataFrame:
    """``scored`` with ``calibrated``: the fit of the other half (``half`` is 0 or 1) at the row's score, so that no label
    has a say in its own patient's value."""
    halves, keys = scored.withColumn("_half", half.cast("int")), [*group, "_half"]
    blocks = isotonic_blocks(halves, keys).withColumn("_half", 1 - F.col("_half"))
    ends = F.explode(F.array_distinct(F.array("low", "high"))).alias("score")
    knots = blocks.select(*keys, ends, (F.col("total") / F.col("n")).alias("calibrated"))
    found = interpolated(halves.select(*keys, "score").distinct(), knots, keys, "score", "calibrated")
    place = F.struct(*keys, "score").alias("_place")
    return halves.select(*scored.columns, place).join(found.select(place, "calibrated"), "_place", "left").drop("_place")
