"""What a hospital site should look into: entries to correct at the source, and measurements that
change from one year to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions.parsing import as_double, nan_to_null, parse_day_first, to_number
from riskloom.operators import cohort
from riskloom.operators.ordering import running_totals
from riskloom.operators.transform import missing_value

TOKENISED = ("albumin", "inr")


def faulty_entries(export: DataFrame) -> DataFrame:
    """One row per entry of an eligible patient's current visits that needs a correction.

    ``problem`` is ``missing`` (a required value of the index visit), ``unreadable`` (text that is
    neither a number nor a date where one belongs), ``out_of_range`` or ``before_admission`` (a
    readmission earlier than the admission). ``value`` is the entry as text, null if missing. The
    admission comes from a window over the patient's rows, so visits are shuffled once.
    """
    types = dict(export.dtypes)
    columns = [P.SITE, *P.REQUIRED_COLUMNS, *P.TEXT_NUMBER_COLUMNS, *P.VALID_RANGES, *P.DATE_COLUMNS]
    index = F.coalesce(F.col(P.EVENT) == P.INDEX_EVENT, F.lit(False))
    month6 = F.coalesce(F.col(P.EVENT) == P.MONTH6_EVENT, F.lit(False))
    patient = Window.partitionBy(P.KEY)
    visits = cohort.eligible_visits(export, columns).withColumns({
        "_indexed": F.max(index).over(patient),
        "_admission": F.max(F.when(index, parse_day_first(F.col(P.ADMISSION_DATE)))).over(patient),
    }).filter("_indexed")

    def entry(column: str, problem: str, found: Column) -> Column:
        value = F.lit(None) if problem == "missing" else F.col(column)
        return F.when(found, F.struct(F.lit(column).alias("column"), F.lit(problem).alias("problem"),
                                      value.cast("string").alias("value")))

    def unreadable(column: str, parsed: Column) -> Column:
        return ~missing_value(F.col(column), True, P.REQUIRED_TEXT_NULL_TOKENS) & parsed.isNull()

    found = [entry(c, "missing", index & missing_value(
        F.col(c), types[c] == "string", P.REQUIRED_TEXT_NULL_TOKENS if c in TOKENISED else ())) for c in P.REQUIRED_COLUMNS]
    found += [entry(c, "unreadable", index & unreadable(c, to_number(F.col(c)))) for c in P.TEXT_NUMBER_COLUMNS]
    found += [entry(c, "unreadable", unreadable(c, parse_day_first(F.col(c)))) for c in P.DATE_COLUMNS]
    found += [entry(c, "out_of_range", index & ~nan_to_null(F.col(c)).between(lo, hi)) for c, (lo, hi) in P.VALID_RANGES.items()]
    found += [entry(c, "before_admission", month6 & (parse_day_first(F.col(c)) < F.col("_admission"))) for c in P.READMISSION_DATES]
    return visits.select(F.col(P.SITE).alias("site"), P.KEY, P.EVENT, F.inline(F.array_compact(F.array(*found))))


def utc_year(moment: Column) -> Column:
    """Calendar year in UTC, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")))


def yearly_shifts(index_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each site's patients of a year against its patients of all earlier years, one row per feature.

    ``distance`` is the largest gap between the two groups' cumulative shares (the two-sample
    Kolmogorov-Smirnov statistic) and ``median_change`` the difference of medians; both are null if a
    group has no known value. Rows without an export time belong to no year. Values are counted before
    they are compared, and running totals are split into value ranges, so a site that holds most
    patients is not handled by one task.
    """
    types = dict(index_rows.dtypes)
    # a struct equals another one with the same null, so patients without a site form a group too
    rows = index_rows.select(
        F.struct(F.col(P.SITE).alias("site")).alias("place"), utc_year(F.col(P.EXPORTED_AT)).alias("year"),
        *[as_double(F.col(c), types[c] == "string").alias(c) for c in features]).filter("year is not null")
    past = Window.partitionBy("place").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("place", "year").agg(F.count("*").alias("patients"), *[F.count(c).alias(c) for c in features])
    per_feature = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("known"), F.col(f"_past_{c}").alias("earlier_known"))
                            for c in features])
    sizes = (counts.withColumns({"earlier_patients": F.sum("patients").over(past),
                                 **{f"_past_{c}": F.sum(c).over(past) for c in features}})
             .filter("earlier_patients > 0").select("place", "year", "patients", "earlier_patients", F.inline(per_feature)))

    long = rows.select("place", F.col("year").alias("_of"), F.inline(F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features]))).filter("value is not null")
    values = long.groupBy("place", "feature", "_of", "value").agg(F.count("*").alias("n"))
    group = ["place", "feature", "year", "known", "earlier_known"]
    both = (values.join(sizes.filter("known > 0 and earlier_known > 0").select(*group), ["place", "feature"]).filter("_of <= year")
            .groupBy(*group, "value").agg(F.sum(F.when(F.col("_of") == F.col("year"), F.col("n")).otherwise(0)).alias("now"),
                                          F.sum(F.when(F.col("_of") < F.col("year"), F.col("n")).otherwise(0)).alias("before")))
    totals = running_totals(both, group, ["value"], ["now", "before"], range_group_cols=["feature"])

    def median(total: str, size: str) -> Column:
        at = lambda position: F.min(F.when(F.col(total) > position, F.col("value")))
        return (at(F.floor((F.col(size) - 1) / 2)) + at(F.floor(F.col(size) / 2))) / 2

    gap = F.abs(F.col("now_cum") / F.col("known") - F.col("before_cum") / F.col("earlier_known"))
    compared = totals.groupBy("place", "feature", "year").agg(
        F.max(gap).alias("distance"), (median("now_cum", "known") - median("before_cum", "earlier_known")).alias("median_change"))
    return sizes.join(compared, ["place", "feature", "year"], "left").select(
        "place.site", "year", "feature", "patients", "earlier_patients", (1 - F.col("known") / F.col("patients")).alias("missing"),
        (1 - F.col("earlier_known") / F.col("earlier_patients")).alias("earlier_missing"), "distance", "median_change")
