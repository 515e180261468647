"""What the text operators share: words, tables, and running totals that scale."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space, in Java's and Python's syntax alike.
WORD = r"[^\x20\x09-\x0D]+"

# Rows that one task orders by itself when totals run over a whole table.
ROWS_PER_SLICE = 10_000

# Ids that are sent to every executor (about 16 MB); longer lists are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A Parquet table below an input location; any path that Spark reads will do."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def small(ids: DataFrame) -> DataFrame:
    """A materialised table of ids, to be broadcast if it has no more than ``BROADCAST_IDS`` rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def shuffle_place(*keys: Column) -> Column:
    """A pseudo-random, repeatable place from 0 to 2**63 - 1 for a row."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 1)


def slice_of(place: Column, slices: int) -> Column:
    """Which of ``slices`` equal ranges of shuffle places a place lies in."""
    return F.least(F.floor(place / F.lit(2.0**63) * slices), F.lit(slices - 1)).cast("int")


def running_total(
    df: DataFrame, value: str, total: str, within: Sequence[str], part: str, order: Sequence[str]
) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows up to and including this one.

    Rows are ordered by ``part`` and then by ``order`` among the rows that are
    equal in ``within`` (columns without NULLs). ``part`` cuts that order into
    ranges, so that each range is summed by its own task and only one row per
    range is ordered across ranges: a group with a third of all rows is spread
    over as many tasks as it has ranges.
    """
    keys = [*within, part]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(before, keys).withColumn(total, F.col("_before") + F.sum(value).over(so_far)).drop("_before")
