"""Structured Streaming over registry export files as they land.

Two streaming jobs read the export with its fixed schema from a landing folder:

* ``start_current_visits`` keeps the current version of every visit. Repeated rows are
  dropped by a streaming ``dropDuplicates`` on (patient, visit, export time), and a streaming
  aggregation keeps per visit the latest export time, the number of distinct versions and the
  site of the latest row. Both operators keep their state in the checkpoint, so a restart
  neither loses nor re-counts rows.
* ``start_site_arrivals`` counts exported rows per site and export day, with distinct patients
  and rows exported more than 180 days after the patient's first index-visit export.

Sinks are keyed tables written per micro-batch id into their own partition, so a batch that
is replayed after a failure overwrites its own output and the result does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import presets as P
from riskloom.sources.registry import REGISTRY_SCHEMA, input_format, text_schema, typed_from_text

LATE_AFTER_DAYS = 180


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The export files in ``landing_dir`` as a stream, with the fixed export schema.

    Files are Parquet, or header CSV when the session's input format is "csv"; a CSV file
    whose header names other columns than the export's fails the stream rather than being
    read by position."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if input_format(spark) == "csv":
        raw = (reader.schema(text_schema(REGISTRY_SCHEMA)).option("header", True).option("enforceSchema", False)
               .option("escape", '"').csv(landing_dir))
        return typed_from_text(raw, REGISTRY_SCHEMA)
    return reader.schema(REGISTRY_SCHEMA).parquet(landing_dir)


def _write_batch_partition(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Overwrite the sink partition of one micro-batch (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")


def _start(stream: DataFrame, sink: callable, checkpoint_dir: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


# ------------------------------------------------------------------------------ current visits

def current_visits_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of the current version per (patient, visit)."""
    distinct = stream.select(P.KEY, P.EVENT, P.EXPORTED_AT, P.SITE).dropDuplicates([P.KEY, P.EVENT, P.EXPORTED_AT])
    return distinct.groupBy(P.KEY, P.EVENT).agg(
        F.max(P.EXPORTED_AT).alias(P.EXPORTED_AT),
        F.count(F.lit(1)).alias("versions"),
        F.max_by(P.SITE, P.EXPORTED_AT).alias(P.SITE),
    )


def start_current_visits(spark: SparkSession, landing_dir: str, checkpoint_dir: str, sink_dir: str,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the current-visit stream; each micro-batch's updated visits go to the sink."""
    updates = current_visits_updates(read_landing(spark, landing_dir, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, sink_dir, batch_id)

    return _start(updates, sink, checkpoint_dir, "update", available_now)


def read_current_visits(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The keyed current-visit table: for each visit, its row from the latest micro-batch."""
    updates = spark.read.parquet(sink_dir)
    latest = updates.groupBy(P.KEY, P.EVENT).agg(F.max_by(F.struct(P.EXPORTED_AT, "versions", P.SITE), "batch_id").alias("r"))
    return latest.select(
        P.KEY, P.EVENT, F.col(f"r.{P.EXPORTED_AT}").alias(P.EXPORTED_AT), F.col("r.versions").cast("long").alias("versions"),
        F.col(f"r.{P.SITE}").alias(P.SITE),
    )


# ------------------------------------------------------------------------------- site arrivals

def start_site_arrivals(spark: SparkSession, landing_dir: str, checkpoint_dir: str, sink_dir: str,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the arrivals stream.

    Each micro-batch records the earliest index-visit export per patient it contains and the rows
    per (site, patient, export time). Lateness is decided when the result is read, so files may
    land in any order and no batch reads an earlier one again.
    """
    stream = read_landing(spark, landing_dir, max_files_per_trigger).select(P.KEY, P.EVENT, P.EXPORTED_AT, P.SITE)
    index_dir, counts_dir = f"{sink_dir}/first_index", f"{sink_dir}/counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        here = batch.filter(F.col(P.EVENT) == P.INDEX_EVENT).groupBy(P.KEY).agg(F.min(P.EXPORTED_AT).alias("first_index"))
        _write_batch_partition(here, index_dir, batch_id)
        counts = batch.groupBy(P.SITE, P.KEY, P.EXPORTED_AT).agg(F.count(F.lit(1)).alias("rows"))
        _write_batch_partition(counts, counts_dir, batch_id)

    return _start(stream, sink, checkpoint_dir, "append", available_now)


def read_site_arrivals(spark: SparkSession, sink_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, distinct patients and late rows per (site, export day) over all micro-batches. A row is
    late when it was exported more than ``late_after_days`` after the earliest index-visit export of
    its patient."""
    counts = spark.read.parquet(f"{sink_dir}/counts")
    first = spark.read.parquet(f"{sink_dir}/first_index").groupBy(P.KEY).agg(F.min("first_index").alias("first_index"))
    late = F.col(P.EXPORTED_AT) > F.col("first_index") + F.make_dt_interval(F.lit(late_after_days))
    return counts.join(first, P.KEY, "left").groupBy(P.SITE, F.to_date(P.EXPORTED_AT).alias("export_day")).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct(P.KEY).alias("patients"),
        F.sum(F.when(late, F.col("rows")).otherwise(0)).cast("long").alias("late_rows"),
    )


def run_to_completion(query: StreamingQuery) -> None:
    """Wait until an available-now query has drained its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

