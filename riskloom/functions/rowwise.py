"""Row-wise predicates over column lists, compiled to single Column expressions.

Columns absent from the schema are skipped, so a rule written for a full export still
compiles on a narrower table (an absent list folds to a constant).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(columns: Iterable[str], available: Iterable[str]) -> list[str]:
    have = set(available)
    return [c for c in columns if c in have]


def any_of(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    if not preds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, preds)


def any_non_null(columns: Iterable[str], available: Iterable[str]) -> Column:
    """True when any of the existing listed columns is non-null; false if none exists."""
    return any_of(F.col(c).isNotNull() for c in present(columns, available))


def any_equals(columns: Iterable[str], value, available: Iterable[str]) -> Column:
    """True when any existing listed column equals ``value`` (null compares false)."""
    return any_of(F.coalesce(F.col(c) == F.lit(value), F.lit(False)) for c in present(columns, available))


def any_filled_text(columns: Iterable[str], available: Iterable[str]) -> Column:
    """True when any existing listed text column is non-null and not exactly ''."""
    return any_of(
        F.coalesce(F.col(c).isNotNull() & (F.col(c) != F.lit("")), F.lit(False)) for c in present(columns, available)
    )


def any_filled(columns: Iterable[str], available: Iterable[str]) -> Column:
    """True when any existing listed column of any type has a value; an empty text is none."""
    return any_of(F.coalesce(F.col(c).cast("string") != "", F.lit(False)) for c in present(columns, available))


def sum_present(columns: Iterable[str]) -> Column:
    """Sum of the non-null values; null when every value is null."""
    cols = [F.col(c) for c in columns]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
    return F.when(any_of(c.isNotNull() for c in cols), total)
