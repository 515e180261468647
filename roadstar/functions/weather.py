"""The prose weather log: its line pattern, fields and report time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed line, matched against the whole value. Each field is either
# the word null or: an authority code of capitals and digits, a dd/dd/dddd
# date, a time of digits and colons, and conditions of letters and spaces.
WEATHER_LINE_PATTERN = (
    "^In the region of ([A-Z0-9]+|null) on ([0-9]{2}/[0-9]{2}/[0-9]{4}|null) "
    "at ([0-9:]+|null) the following weather conditions were reported: ([A-Za-z ]+|null)$"
)
# Java's ``$`` would also match before a final line break; ``\z`` does not.
_ANCHORED = WEATHER_LINE_PATTERN[:-1] + "\\z"

# Report dates are read month first, times as two-digit 24-hour clock.
REPORT_TIME_FORMAT = "MM/dd/yyyy HH:mm"
_DATE_SHAPE = "^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z"
_TIME_SHAPE = "^[0-9]{2}:[0-9]{2}\\z"


def is_well_formed(value: str | Column = "value") -> Column:
    """True if the whole line matches the log pattern (NULL for a NULL line)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(_ANCHORED)


def report_fields(value: str | Column = "value") -> list[Column]:
    """region, date, time and conditions captured from a well-formed line."""
    v = F.col(value) if isinstance(value, str) else value
    names = ["region", "date", "time", "conditions"]
    return [F.regexp_extract(v, _ANCHORED, i + 1).alias(n) for i, n in enumerate(names)]


def report_timestamp(date: str | Column = "date", time: str | Column = "time") -> Column:
    """W: the report instant, or NULL when the date or time is unusable.

    Dates such as 13/01/2019 (day first), times such as 7:05, 24:00 or
    10:00:30, and the word null all give NULL rather than an error.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    parsed = F.try_to_timestamp(F.concat(d, F.lit(" "), t), F.lit(REPORT_TIME_FORMAT))
    return F.when(d.rlike(_DATE_SHAPE) & t.rlike(_TIME_SHAPE), parsed)
