"""From raw documents to token files: quality rules, one document of each group of near duplicates, no
benchmark passages, sources mixed to their weights, token ids in binary files.

``run(spark, data_dir)`` applies ``STAGES`` to the table ``documents`` of a folder. Every stage gets
(spark, documents, data_dir), and its result is written to the shared folder before the next one reads
it. Documents keep their columns up to the last stage, which returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import benchmark_leaks
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.quality_rules import judge_quality
from riskloom.llm.source_mixing import mixed_documents
from riskloom.llm.token_files import tokenized_documents
from riskloom.session import run_folder

BROADCAST_ROWS = 1_000_000


def _row_key() -> Column:
    """Rows are told apart by id and text, because an id may be missing or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def _without(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents whose row key is not listed in ``rows.doc_id``. Up to a million keys go to every task, which
    saves a shuffle of the texts; more are joined by a shuffle."""
    folder = run_folder(documents.sparkSession, "rejected-rows")
    rows.select(F.col("doc_id").alias("_gone")).distinct().write.parquet(folder)
    gone = documents.sparkSession.read.parquet(folder)
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone
    return documents.join(gone, _row_key() == gone["_gone"], "left_anti")


def drop_low_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = documents.select(_row_key().alias("doc_id"), "text", "lang", "source")
    return _without(documents, judge_quality(rows).filter("not kept"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of repeated rows, one."""
    groups = near_duplicate_groups(documents.select(_row_key().alias("doc_id"), "text")).select("doc_id", "component_id").distinct()
    named = groups.join(documents.select(_row_key().alias("_row"), F.col("doc_id").alias("_id")).distinct(), F.col("doc_id") == F.col("_row"))
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row"))["_row"].alias("_first"))
    rest = _without(documents, groups.join(first, F.col("doc_id") == F.col("_first"), "left_anti"))
    # only rows that repeat id and text are shuffled with their texts
    keyed = rest.select(F.struct("*").alias("_row"), _row_key().alias("_key"))
    repeats = keyed.groupBy("_key").count().filter("count > 1").select("_key")
    once = keyed.join(repeats, "_key", "left_anti").select("_row.*")
    return once.unionByName(keyed.join(repeats, "_key", "left_semi").select("_row.*").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    rows = documents.select(_row_key().alias("doc_id"), "text")
    return _without(documents, benchmark_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed_documents(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, described per document."""
    return tokenized_documents(documents)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = run_folder(spark, "corpus-stage")
        stage(spark, documents, data_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
