"""Column expressions that parse dirty text: days, numbers and report dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Anything else is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted forms of a sheet's date cell and the pattern each is read with.
DAY_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
)


def strip_blanks(c: Column) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def coerce_number(c: Column) -> Column:
    """Double value of a cell's text; NULL unless it is a plain decimal number.

    Guards ``try_cast`` with a pattern because the cast alone accepts ``1d``,
    ``7f``, ``NaN`` and ``inf``.  Overflowing exponents give NULL, never
    infinity.
    """
    t = strip_blanks(c)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def parse_day(c: Column) -> Column:
    """Calendar day of a date cell, NULL when unreadable.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and day-first
    ``dd/MM/yyyy`` after trimming; the time of day is dropped and impossible
    dates give NULL.
    """
    t = strip_blanks(c)
    out = None
    for pattern, fmt in DAY_FORMATS:
        parsed = F.try_to_timestamp(t, F.lit(fmt)).cast("date")
        out = (F.when(t.rlike(pattern), parsed) if out is None
               else out.when(t.rlike(pattern), parsed))
    return out


def day_from_parts(y: Column, m: Column, d: Column) -> Column:
    """Date y-m-d when it exists in the calendar, else NULL (never an error)."""
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def report_day(c: Column) -> Column:
    """Day of a month-first short date ``M/d/yy`` with an optional ``h:mm AM``.

    Two-digit years 69-99 are 19xx and 00-68 are 20xx, the convention of the
    tools that write these reports.  The time, if present, is dropped.
    """
    t = strip_blanks(c)
    parts = F.regexp_extract_all(
        t, F.lit(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})( [0-9]{1,2}:[0-9]{2} [AP]M)?$"), 0)
    ok = F.size(parts) == 1
    m = F.regexp_extract(t, r"^([0-9]{1,2})/", 1).try_cast("int")
    d = F.regexp_extract(t, r"^[0-9]{1,2}/([0-9]{1,2})/", 1).try_cast("int")
    yy = F.regexp_extract(t, r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})", 1).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.when(ok, day_from_parts(year, m, d))


def epoch_millis(day: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00 UTC to the day's midnight."""
    return F.unix_date(day).cast("long") * F.lit(86_400_000)
