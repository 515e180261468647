"""Time expressions: the count hour and its calendar parts (session in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.schemas import LESS_THAN_4_AXLES


def count_hour(count_date: str | Column = "count_date", hour: str | Column = "hour") -> Column:
    """T: midnight of count_date's calendar date plus ``hour`` hours.

    Any time of day inside count_date is ignored; hour 24 rolls over to the
    next day; a NULL date or hour gives NULL.
    """
    d = F.col(count_date) if isinstance(count_date, str) else count_date
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.timestamp_add("HOUR", h, F.date_trunc("DAY", d))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def calendar_parts(ts: str | Column) -> list[Column]:
    """year, month, day (of month) and hour of a timestamp, as ints."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"),
    ]


def season(month: str | Column) -> Column:
    """Meteorological season of a month number."""
    m = F.col(month) if isinstance(month, str) else month
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def axle_class(vehicle_type: str | Column) -> Column:
    """Axle class label of a heavy-goods vehicle type."""
    v = F.col(vehicle_type) if isinstance(vehicle_type, str) else vehicle_type
    return F.when(v.isin(*LESS_THAN_4_AXLES), "less_than_4").otherwise("more_than_4")


def day_kind(ts: str | Column) -> Column:
    """weekend for Saturday and Sunday, else weekday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(F.dayofweek(c).isin(1, 7), "weekend").otherwise("weekday")
