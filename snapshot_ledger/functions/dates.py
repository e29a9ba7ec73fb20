"""Snapshot dates and object keys (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_number(month: Column) -> Column:
    """1-12 for a month abbreviation matched case-insensitively, NULL otherwise."""
    names = F.array(*[F.lit(m.upper()) for m in MONTHS])
    pos = F.array_position(names, F.upper(F.trim(month)))
    return F.when(pos > 0, pos.cast("int"))


def snapshot_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of (year, month name, day); NULL when they name no real date."""
    m = month_number(month)
    text = F.concat_ws("-", year.cast("string"), m.cast("string"), day.cast("string"))
    return F.when(m.isNotNull() & year.isNotNull() & day.isNotNull(), F.try_to_date(text, "y-M-d"))


def snapshot_key(ts: Column, prefix: str, stem: str) -> Column:
    """Dated object key ``{prefix}/year=YYYY/month=Mon/day=DD/{stem}YYYY-MM-DD.csv`` of a UTC clock."""
    return F.concat(
        F.lit(f"{prefix}/year="),
        F.date_format(ts, "yyyy"),
        F.lit("/month="),
        F.date_format(ts, "MMM"),
        F.lit("/day="),
        F.date_format(ts, "dd"),
        F.lit(f"/{stem}"),
        F.date_format(ts, "yyyy-MM-dd"),
        F.lit(".csv"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session clock is pinned to UTC)."""
    return F.to_date(ts)
