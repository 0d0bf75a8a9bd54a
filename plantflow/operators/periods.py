"""Named and custom analysis periods of the daily table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_bounds(period_defs: DataFrame, as_of: datetime.date) -> DataFrame:
    """Periods with ``end_day``: the stored end, or ``as_of - 1`` when open."""
    return period_defs.select(
        "period", "start_excl",
        F.coalesce(F.col("end_incl"), F.date_sub(F.lit(as_of), 1)).alias("end_day"))


def named_bounds(period_defs: DataFrame, period: str,
                 as_of: datetime.date) -> tuple[datetime.date, datetime.date]:
    """(start_excl, end_incl) of one named period, read from the configuration."""
    rows = period_bounds(period_defs, as_of).filter(F.col("period") == period).collect()
    if not rows:
        raise ValueError(f"unknown period {period!r}")
    return rows[0]["start_excl"], rows[0]["end_day"]


def filter_period(df: DataFrame, period_defs: DataFrame, period: str,
                  as_of: datetime.date, day: str = "day") -> DataFrame:
    """Rows with ``start_excl < day <= end``; the start day is excluded.

    The bounds become literals so the predicate reaches the scan.
    """
    start, end = named_bounds(period_defs, period, as_of)
    return df.filter((F.col(day) > F.lit(start)) & (F.col(day) <= F.lit(end)))


def parse_user_day(text: str) -> datetime.date:
    """A ``dd/mm/yyyy`` bound typed by a user; raises when it does not parse."""
    return datetime.datetime.strptime(text.strip(), "%d/%m/%Y").date()


def slice_range(df: DataFrame, start: str, end: str, day: str = "day") -> DataFrame:
    """Custom period: rows with ``start <= day <= end``, both given as
    ``dd/mm/yyyy`` and both included."""
    lo, hi = parse_user_day(start), parse_user_day(end)
    return df.filter(F.col(day).between(F.lit(lo), F.lit(hi)))


def tag_periods(df: DataFrame, period_defs: DataFrame, as_of: datetime.date,
                day: str = "day") -> DataFrame:
    """One row per row and named period containing its day (range join
    against the broadcast period table)."""
    # One row for each named period, which analysts define by hand.
    bounds = F.broadcast(period_bounds(period_defs, as_of))
    return (df.join(bounds, (F.col(day) > bounds["start_excl"]) & (F.col(day) <= bounds["end_day"]))
            .drop("start_excl", "end_day"))
