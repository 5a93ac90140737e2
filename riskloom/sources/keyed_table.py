"""A keyed table maintained by upserts, stored merge-on-read.

Each upsert batch is reduced to its latest row per key and written into its own partition
with dynamic partition overwrite, so re-applying a batch replaces exactly that batch's output
and nothing else. Reading the table takes, per key, the row with the latest order value over
all partitions; because "latest wins" is associative and commutative, batches can be applied
again or in any order and the table reads the same. The cost of an upsert is proportional to
the batch, not to the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.registry import latest_per_key


def upsert(batches: DataFrame, table_dir: str, keys: Sequence[str], order_col: str, batch_col: str) -> None:
    """Merge the rows of one or more batches (named by ``batch_col``) into the table."""
    reduced = latest_per_key(batches, list(keys) + [batch_col], order_col, cluster_by=list(keys)[:1])
    (
        reduced.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(table_dir)
    )


def read_table(spark: SparkSession, table_dir: str, keys: Sequence[str], order_col: str, batch_col: str) -> DataFrame:
    """The current table: the latest row per key across all applied batches."""
    rows = spark.read.parquet(table_dir)
    return latest_per_key(rows, list(keys), order_col, cluster_by=list(keys)[:1]).drop(batch_col)
