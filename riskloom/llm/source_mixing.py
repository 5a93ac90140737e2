"""Mixing sources to target weights, in words, as DataFrame expressions.

Every document gets a hash-random key. A source's documents are cut at its budget in key order, by
running totals over ranges of the key: keys are uniform, so equal ranges hold equal shares of any
source and the largest source is spread over all of them. Budgets above a source's size repeat it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.text import WHITE
from riskloom.session import run_folder

ROWS_PER_RANGE = 5_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources ordered by name (null last) take the weights in turn and divide ``share`` of all sizes. A
    target stops at ``most_repeats`` times its source and the rest is divided again by weight: with
    sources ordered by limit per weight, the stopped ones come first and all others share one level.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    rows = rows.withColumn("_limit", F.col("source_size") * F.lit(float(most_repeats)))
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_total": F.sum("source_size").over(whole) * share,
        "_stopped": F.coalesce(F.sum("_limit").over(before), F.lit(0.0)),
        "_open": F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)),
    })
    level = (F.col("_total") - F.col("_stopped")) / F.col("_open")
    # the first source that stays below its limit sets the level for itself and all after it
    rows = rows.withColumn("_level", F.min(F.when(level * F.col("_w") <= F.col("_limit"), F.struct(
        (F.col("_limit") / F.col("_w")).alias("order"), F.col("_open") * -1, level.alias("level")))).over(whole)["level"])
    target = F.least("_limit", F.coalesce(F.col("_level") * F.col("_w"), F.col("_limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_repeats: float = 2, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words of
    its source in the mix), ``taken`` (words the mix takes of it, repeats counted) and ``copies``.

    ``taken`` adds up to the target of each source, rounded down: at the cut, one document of a source
    is taken in part. ``copies`` counts whole documents and includes that one if at least half of it
    is taken. Null texts have size 0; null sources form one source; repeated rows are rows of their own.
    Keys depend on id and text alone, so reruns agree. Other input columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    size = F.size(F.filter(F.split(text, WHITE), lambda x: x != "")).cast("long")
    folder = run_folder(spark, "document-sizes")
    (documents.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, share, most_repeats)
    ranges = max(1, -(-rows.count() // ROWS_PER_RANGE))
    placed = rows.withColumn("_range", F.pmod(F.shiftright("_key", 20), F.lit(ranges)))
    totals = placed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    offsets = totals.select("source", "_range", F.coalesce(F.sum("_sum").over(
        Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    starts = (offsets.join(targets, offsets["source"].eqNullSafe(targets["source"]))
              .select(offsets["source"].alias("_source"), F.col("_range").alias("_r"), "_offset", "source_size", "target"))
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("_upto", F.sum("size").over(within))
    joined = summed.join(starts, summed["source"].eqNullSafe(starts["_source"]) & (F.col("_range") == F.col("_r")))
    full = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budget = F.floor(F.col("target") - full * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least("size", budget - (F.col("_offset") + F.col("_upto") - F.col("size"))))
    return joined.select(
        "doc_id", "source", "size", "_key", "source_size", "target",
        (full * F.col("size") + part).cast("long").alias("taken"),
        (full + F.when((part > 0) & (2 * part >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: whole rows of ``documents``, each repeated as ``mix_sources`` asks. Rows equal in
    id and text share their copies evenly, rounded up. Sources without any word are left out."""
    key = F.xxhash64(F.lit(settings.get("seed", 7)), "doc_id", "text")
    copies = (mix_sources(documents, **settings).groupBy(F.col("_key").alias("_wanted"))
              .agg(F.ceil(F.sum("copies") / F.count("*")).cast("int").alias("_copies")).filter("_copies > 0"))
    repeated = documents.select(F.struct("*").alias("_row"), key.alias("_key")).join(copies, F.col("_key") == F.col("_wanted"))
    return repeated.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, target and words taken of every document."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
