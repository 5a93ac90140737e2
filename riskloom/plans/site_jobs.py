"""Jobs whose results go back to the hospital sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.operators import site_checks
from riskloom.session import run_folder
from riskloom.sources import registry as R


def write_site_lists(entries: DataFrame, out_dir: str) -> DataFrame:
    """Write one folder per site (``list=<site>``) and return the written entries. Small sites get one file each,
    and adaptive execution splits the rows of large ones over several."""
    entries.withColumn("list", F.col("site")).hint("rebalance", "list").write.partitionBy("list").parquet(out_dir)
    return entries.sparkSession.read.schema(entries.schema).parquet(out_dir).select(*entries.columns)


def site_correction_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable, implausible or contradictory entries, written as one list per site."""
    return write_site_lists(site_checks.faulty_entries(R.read_export(spark, data_dir)), run_folder(spark, "site-corrections"))


def site_measurement_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each site's measurements of a year lie from those of its earlier years."""
    rows = R.current_index_rows(R.read_export(spark, data_dir), [P.SITE, *P.MONITORED_COLUMNS])
    return site_checks.yearly_shifts(rows, P.MONITORED_COLUMNS)
