"""Registry jobs: ingest, cohort, visit alignment, outcomes and data-quality audits.

Each job takes the session and the folder holding the registry tables and returns a
DataFrame; jobs that publish a table write it under the shared folder and return the table
read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.parsing import nan_to_null, parse_day_first
from riskloom.operators import outcomes
from riskloom.session import run_folder
from riskloom.sources import registry as R

log = logging.getLogger(__name__)


def ingest_export(export: DataFrame, out_dir: str, known_events=P.KNOWN_EVENTS) -> tuple[str, str]:
    """Clean the raw export, quarantine rows with an unknown visit name and write the
    current version of every visit (all export columns plus ``versions``).

    Returns the paths of the current-visit table and of the quarantine table.
    """
    clean = R.clean_values(export)
    good = F.coalesce(F.col(P.EVENT).isin(*known_events), F.lit(False))
    current_path, quarantine_path = f"{out_dir}/current", f"{out_dir}/quarantine"
    clean.filter(~good).write.mode("overwrite").parquet(quarantine_path)
    current = R.latest_per_key(clean.filter(good), [P.KEY, P.EVENT], versions_col="versions")
    current.write.mode("overwrite").parquet(current_path)
    return current_path, quarantine_path


def ingest_registry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export and summarise the written current-visit table."""
    current_path, _ = ingest_export(R.read_export(spark, data_dir), run_folder(spark, "ingest"))
    return spark.read.parquet(current_path).select(P.KEY, P.EVENT, P.SITE, P.EXPORTED_AT, "versions")


def align_timepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, 3-month and 6-month questionnaire totals side by side per patient."""
    cols = P.ITEMS_BASELINE + P.ITEMS_90 + P.ITEMS_180
    cur = R.current_visits(R.read_export(spark, data_dir), cols)
    return outcomes.align_timepoints(cur).select(P.KEY, "raw_0", "raw_90", "raw_180", "has_90", "has_180")


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU admission and any recorded readmission, per patient with an index visit."""
    cur = R.current_visits(R.read_export(spark, data_dir), (P.ICU_DATE,) + P.READMISSION_DATES)
    return outcomes.presence_flags(cur)


def readmission_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from admission to each parsable readmission, for patients with both visits."""
    cur = R.current_visits(R.read_export(spark, data_dir), (P.ADMISSION_DATE,) + P.READMISSION_DATES)
    wide = outcomes.align_timepoints(cur, extra_index=(P.ADMISSION_DATE,), extra_month6=P.READMISSION_DATES)
    wide = wide.filter(F.col("has_180"))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(j + 1).alias("j"), F.col(c).alias("text")) for j, c in enumerate(P.READMISSION_DATES)])
    )
    long = wide.select(P.KEY, P.ADMISSION_DATE, pairs.alias("p"))
    days = outcomes.readmission_days(F.col(P.ADMISSION_DATE), F.col("p.text"))
    return long.select(P.KEY, F.col("p.j").cast("int").alias("j"), days.alias("days")).filter(F.col("days").isNotNull())


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date text column: present values, values that parse, and present values that fail."""
    cur = R.current_visits(R.read_export(spark, data_dir), P.DATE_COLUMNS)
    aggs = []
    for c in P.DATE_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNotNull() & (col != F.lit(""))).alias(f"{c}__present"),
            F.count_if(parse_day_first(col).isNotNull()).alias(f"{c}__parsed"),
        ]
    row = cur.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__present`, `{c}__parsed`" for c in P.DATE_COLUMNS)
    long = row.selectExpr(f"stack({len(P.DATE_COLUMNS)}, {stack}) as (column, present, parsed)")
    return long.select(
        "column",
        F.col("present").cast("long").alias("present"),
        F.col("parsed").cast("long").alias("parsed"),
        (F.col("present") - F.col("parsed")).cast("long").alias("failed"),
    )


def site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: patients, visits per event, follow-up completeness and revised visits."""
    cur = R.current_visits(R.read_export(spark, data_dir), [P.SITE], versions_col="versions")
    agg = cur.groupBy(P.SITE).agg(
        F.count_distinct(P.KEY).alias("patients"),
        F.count_if(F.col(P.EVENT) == P.INDEX_EVENT).alias("index"),
        F.count_if(F.col(P.EVENT) == P.MONTH3_EVENT).alias("m3"),
        F.count_if(F.col(P.EVENT) == P.MONTH6_EVENT).alias("m6"),
        F.count_if(F.col("versions") > 1).alias("revised"),
    )
    return agg.select(
        P.SITE,
        F.col("patients").cast("long"),
        F.col("index").cast("long"),
        F.col("m3").cast("long"),
        F.col("m6").cast("long"),
        F.try_divide(F.col("m3").cast("double"), F.col("index").cast("double")).alias("followup_3m"),
        F.try_divide(F.col("m6").cast("double"), F.col("index").cast("double")).alias("followup_6m"),
        F.col("revised").cast("long"),
    )


OUTCOME_INPUTS = (
    P.ITEMS_BASELINE + P.ITEMS_90 + P.ITEMS_180
    + ("hospital_los", "days_death_surgery", "age", P.ICU_DATE, P.ADMISSION_DATE) + P.READMISSION_DATES
)


def corrections(export: DataFrame) -> DataFrame:
    """Per site and column, how often a later export of a visit filled, blanked or changed the value of the
    export before it, and how many such pairs of exports the site has.

    Repeated rows are one version and NaN counts as null. Only columns that differ become rows, so what is
    shuffled after the versions have met grows with the corrections, not with the columns.
    """
    columns = [c for c in export.columns if c not in (P.KEY, P.EVENT, P.EXPORTED_AT)]
    clean = export.withColumns({c: nan_to_null(F.col(c)) for c, t in export.dtypes if t == "double"})
    versions = R.latest_per_key(clean, [P.KEY, P.EVENT, P.EXPORTED_AT], cluster_by=[P.KEY])
    visit = Window.partitionBy(P.KEY, P.EVENT).orderBy(P.EXPORTED_AT)
    pairs = versions.withColumn("_before", F.lag(F.struct(*columns)).over(visit)).filter("_before is not null")

    def difference(c: str) -> Column:
        now, before = F.col(c), F.col("_before")[c]
        kind = F.when(before.isNull(), "filled").when(now.isNull(), "blanked").otherwise("changed")
        return F.when(~now.eqNullSafe(before), F.struct(F.lit(c).alias("column"), kind.alias("kind")))

    # one entry without a column stands for the comparison itself
    itself = F.struct(F.lit(None).cast("string").alias("column"), F.lit("compared").alias("kind"))
    found = F.filter(F.array(itself, *[difference(c) for c in columns]), lambda x: x.isNotNull())
    counts = pairs.select(F.col(P.SITE).alias("site"), F.inline(found)).groupBy("site", "column").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("compared", "filled", "blanked", "changed")])
    return counts.withColumn("comparisons", F.max("compared").over(Window.partitionBy("site"))).filter("column is not null").select(
        "site", "column", "comparisons", "filled", "blanked", "changed")


def audit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns each site corrects after the first export of a visit."""
    return corrections(R.read_export(spark, data_dir))


def merge_registry_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export, month by month of export time, into a keyed current-visit table;
    the latest month is applied a second time to show that re-running a batch changes nothing."""
    from riskloom.sources import keyed_table

    table_dir = f"{run_folder(spark, 'current-visits')}/table"
    keys, batch = [P.KEY, P.EVENT], "export_month"
    export = R.read_export(spark, data_dir).withColumn(batch, F.date_format(P.EXPORTED_AT, "yyyy-MM"))
    keyed_table.upsert(export, table_dir, keys, P.EXPORTED_AT, batch)
    last = export.select(F.max(batch)).first()[0]
    if last is not None:
        keyed_table.upsert(export.filter(F.col(batch) == last), table_dir, keys, P.EXPORTED_AT, batch)
    current = keyed_table.read_table(spark, table_dir, keys, P.EXPORTED_AT, batch)
    return current.select(P.KEY, P.EVENT, P.EXPORTED_AT, "hb", "s1_90")
