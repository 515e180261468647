"""Column expressions shared by the jobs."""

from roadstar.functions.counts import all_sum, hgv_sum, motor_sum, sum_as_zero
from roadstar.functions.time import axle_class, calendar_parts, count_hour, day_kind, season, utc_date
from roadstar.functions.weather import (
    WEATHER_LINE_PATTERN,
    is_well_formed,
    report_fields,
    report_timestamp,
)

__all__ = [
    "WEATHER_LINE_PATTERN",
    "all_sum",
    "axle_class",
    "calendar_parts",
    "count_hour",
    "day_kind",
    "hgv_sum",
    "is_well_formed",
    "motor_sum",
    "report_fields",
    "report_timestamp",
    "season",
    "sum_as_zero",
    "utc_date",
]
