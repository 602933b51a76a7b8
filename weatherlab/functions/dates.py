"""Date and calendar column expressions.

Observation days arrive as ``M/d/yyyy`` text. A text is a valid day when,
with surrounding white space removed, it is month/day/four-digit year with a
one- or two-digit month and day (zero padding allowed) naming a real calendar
day. Anything else parses to NULL, so date-keyed operators drop it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherlab.functions.text import strip_ws

MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DIGIT_GROUPS_PATTERN = r"^([0-9]+)/([0-9]+)/([0-9]+)$"

SEPTEMBER_MARCH = "September-March"
APRIL_AUGUST = "April-August"
# Months of the north-east monsoon half of the year; the rest is April-August.
SEPTEMBER_MARCH_MONTHS = [9, 10, 11, 12, 1, 2, 3]


def parse_mdy(text: Column) -> Column:
    """Validated calendar parse of ``M/d/yyyy`` text; NULL when invalid."""
    t = strip_ws(text)
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def mdy_text_parts(text: Column) -> tuple[Column, Column, Column]:
    """Month, day and year read from the text without a calendar check.

    ``2/30/2019`` gives (2, 30, 2019). NULLs unless the trimmed text is three
    slash-separated digit groups.
    """
    t = strip_ws(text)
    ok = t.rlike(DIGIT_GROUPS_PATTERN)
    parts = []
    for i in (1, 2, 3):
        part = F.regexp_extract(t, DIGIT_GROUPS_PATTERN, i)
        parts.append(F.when(ok, part.try_cast("int")))
    return parts[0], parts[1], parts[2]


def year_month(date: Column) -> Column:
    """Zero-padded ``yyyy-MM`` label of a date."""
    return F.date_format(date, "yyyy-MM")


def week_of_month(date: Column) -> Column:
    """Days 1-7 are week 1, 8-14 week 2, ... and 29-31 week 5 (not ISO weeks)."""
    return (F.floor((F.dayofmonth(date) - 1) / 7) + 1).cast("int")


def season(month: Column) -> Column:
    """``September-March`` for months 9-12 and 1-3, ``April-August`` otherwise."""
    return F.when(month.isin(SEPTEMBER_MARCH_MONTHS), F.lit(SEPTEMBER_MARCH)).when(
        month.isNotNull(), F.lit(APRIL_AUGUST)
    )


def month_name(month: Column) -> Column:
    """Full English month name, e.g. ``September``."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def utc_calendar_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
