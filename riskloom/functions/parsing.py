"""Text cleaning for registry exports: null tokens, numbers written as text, day-first dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing (the pandas CSV defaults, matched untrimmed).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# d/M/yy H:mm with one- or two-digit day, month and hour.
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"


def null_tokens_to_null(c: Column, tokens=NULL_TOKENS) -> Column:
    """Null where the untrimmed text is one of ``tokens``."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_number(c: Column) -> Column:
    """Text to double: trimmed plain decimals parse, anything else ('<0.5', '4,1', 'NA') is null."""
    t = F.trim(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def as_double(c: Column, is_text: bool) -> Column:
    """A numeric view of a column: parse text, turn NaN into null."""
    return to_number(c) if is_text else nan_to_null(c.cast("double"))


def parse_day_first(c: Column) -> Column:
    """Parse 'd/M/yy H:mm' text into a UTC timestamp; invalid dates and other layouts give null.

    Two-digit years 00-68 are 20xx and 69-99 are 19xx.
    """
    t = F.trim(c)
    ok = t.rlike(_DAY_FIRST)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DAY_FIRST, i).cast("int")

    yy = part(3)
    year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)
    ts = F.try_make_timestamp(year, part(2), part(1), part(4), part(5), F.lit(0), F.lit("UTC"))
    return F.when(ok, ts)


def minutes_between(later: Column, earlier: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later`` (timestamps), negative when earlier is later."""
    return (F.unix_seconds(later) - F.unix_seconds(earlier)) / F.lit(60.0)
