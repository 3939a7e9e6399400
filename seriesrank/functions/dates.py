"""Parsing and rendering of calendar days.

Days are Spark ``DateType`` values throughout: arithmetic on them counts
calendar days, so no session time zone or daylight-saving change can add or
drop a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted report date forms: day first with two-digit day and month and a
# four-digit year, and ISO year-month-day. There is no year 0000.
DAY_FIRST_SHAPE = r"^([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"
ISO_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """Date spelled by ``text`` in ``dd/MM/yyyy`` or ``yyyy-MM-dd`` form, else null.

    The shape is checked first, so unpadded text such as ``4/3/2021`` is
    rejected rather than guessed. The cast to a date rejects impossible
    calendar dates such as ``31/02/2021`` without raising, whether or not ANSI
    mode is on, and never passes through a time of day, so no time zone matters.
    """
    text = _col(text)
    iso_text = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(text.rlike(DAY_FIRST_SHAPE), iso_text.try_cast("date")).when(
        text.rlike(ISO_SHAPE), text.try_cast("date")
    )


def format_day(day: Column | str) -> Column:
    """Zero-padded ``yyyy-MM-dd`` text of a date."""
    return _col(day).cast("string")
