"""Date and time column expressions.

All of them give the same answer whatever the session time zone is: naive
timestamps are read as UTC and calendar days are taken in an explicit zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day text with 1 or 2 digit month and day, as hand-edited stores hold it.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_iso_date(c: Column) -> Column:
    """Read year-month-day text (surrounding spaces ignored); anything else is NULL."""
    text = F.trim(c)
    return F.when(
        text.rlike(_ISO_DATE_TEXT), F.call_function("try_to_date", text, F.lit("yyyy-M-d"))
    )


def iso_date(c: Column) -> Column:
    """A date as ISO ``yyyy-MM-dd`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def utc_timestamp_from_naive(c: Column) -> Column:
    """Read naive ISO date-time text as a UTC instant; unreadable text is NULL."""
    return F.call_function("try_to_timestamp", F.concat(c, F.lit("Z")))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of an instant in time zone ``tz``."""
    wall = F.call_function(
        "convert_timezone", F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz")
    )
    return wall.cast("date")


def day_number(date: Column, origin: dt.date) -> Column:
    """Whole days from ``origin`` to ``date``."""
    return F.datediff(date, F.lit(origin))
