"""Element-wise sums of the arrays that tasks produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BRANCHES = 64


def array_sums(parts: DataFrame, keys: Sequence[str] = (), column: str = "part") -> DataFrame:
    """Sum of the equally long arrays in ``column`` per key. Arrays meet in two steps, so that no task receives those
    of all partitions."""
    rows = parts.select(*keys, array_to_vector(column).alias("_v"), (F.spark_partition_id() % BRANCHES).alias("_branch"))
    some = rows.groupBy(*keys, "_branch").agg(Summarizer.sum(F.col("_v")).alias("_v"))
    return some.groupBy(*keys).agg(vector_to_array(Summarizer.sum(F.col("_v"))).alias(column))
