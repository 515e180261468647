"""Sums over the vehicle count columns of a count row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.schemas import COUNT_COLUMNS, HGV_COLUMNS, MOTOR_COLUMNS


def sum_as_zero(columns: list[str]) -> Column:
    """Row-wise sum of int columns as bigint, a NULL count adding nothing."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in columns])


def motor_sum() -> Column:
    """M: the ten motor vehicle columns (all but pedal cycles), NULL as 0."""
    return sum_as_zero(MOTOR_COLUMNS)


def hgv_sum() -> Column:
    """H: the six heavy-goods columns, NULL as 0."""
    return sum_as_zero(HGV_COLUMNS)


def all_sum() -> Column:
    """A: all eleven vehicle columns, NULL as 0."""
    return sum_as_zero(COUNT_COLUMNS)
