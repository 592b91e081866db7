"""Normalised keys shared by reports: companies, titles, states, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import WHITE_SPACE, first_line

EPOCH = "1970-01-01 00:00:00"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode separators included)."""
    return F.regexp_replace(_as_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def company(c: Column | str = "company_name") -> Column:
    """Company name up to its first line feed, stripped; null for null or ''."""
    return F.nullif(strip(first_line(c)), F.lit(""))


def normalized_title(c: Column | str = "job_title") -> Column:
    """Lower-cased, stripped title with inner white-space runs collapsed."""
    return F.regexp_replace(strip(F.lower(_as_col(c))), f"{WHITE_SPACE}+", " ")


def state_of(location: Column | str = "location") -> Column:
    """Text after the last comma, stripped; null without a comma."""
    loc = _as_col(location)
    return F.when(loc.contains(","), strip(F.substring_index(loc, ",", -1)))


def city_of(location: Column | str = "location") -> Column:
    """Text before the last comma, or the whole value, stripped."""
    loc = _as_col(location)
    before = F.regexp_extract(loc, r"(?s)^(.*),[^,]*$", 1)
    return F.when(loc.contains(","), strip(before)).otherwise(strip(loc))


def month_of(ts: Column | str = "scraped_at") -> Column:
    """yyyy-MM of a timestamp."""
    return F.date_format(_as_col(ts), "yyyy-MM")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), _as_col(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as double."""
    return (micros(end) - micros(start)).cast("double") / F.lit(3.6e9)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` as double."""
    return (micros(end) - micros(start)).cast("double") / F.lit(8.64e10)


def order_free_sum(hashes: Column | str) -> Column:
    """Exact sum of 64-bit hashes: equal for equal collections, in whatever order they come."""
    return F.sum(_as_col(hashes).cast("decimal(38,0)")).cast("decimal(38,0)")
