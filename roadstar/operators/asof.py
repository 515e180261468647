"""Nearest-in-time joins between two keyed time series.

Spark has no as-of join, and joining on the key alone pairs every left row
with every right row of its key. These operators instead put both sides on
one timeline per key and read neighbours off running window aggregates:

1. Both sides are reduced to their distinct (key, instant) pairs, with map-side
   combining, so repeated rows and hot keys cost nothing extra.
2. The timeline is cut into (key, time bucket) partitions. A bucket of one day
   holds at most 25 whole count hours and 1,440 report minutes, so no window
   partition grows with the data, however hot a key is.
3. Inside a bucket, a running max / min over a range frame gives the latest
   right instant at or before, and the earliest at or after, each left
   instant. A range frame sees an equal right instant whatever the row order.
4. Left instants with no neighbour in their own bucket take one from earlier
   or later buckets: a per-bucket summary of right instants is scanned by a
   second window over (key, bucket), whose size is bounded by the calendar.
5. The chosen right instants are joined back to the right rows on
   (key, instant), which restores every right row at that instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def nearest_instants(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """For each distinct (by, left_time): the nearest right instants on each side.

    Returns ``by``, ``left_time``, ``before`` (latest right instant <= left
    time) and ``after`` (earliest right instant >= left time), each NULL when
    the key has no right instant on that side. Rows with a NULL key or time
    are left out on both sides, as an equi-join would.
    """
    micros = 1_000_000 * bucket_seconds
    lhs = (
        left.select(F.col(by).alias("_k"), F.unix_micros(F.col(left_time)).alias("_us"))
        .where(F.col("_k").isNotNull() & F.col("_us").isNotNull())
        .distinct()
        .withColumn("_right", F.lit(False))
    )
    rhs = (
        right.select(F.col(by).alias("_k"), F.unix_micros(F.col(right_time)).alias("_us"))
        .where(F.col("_k").isNotNull() & F.col("_us").isNotNull())
        .distinct()
        .withColumn("_right", F.lit(True))
    )
    timeline = lhs.unionByName(rhs).withColumn("_b", F.floor(F.col("_us") / F.lit(micros)))

    # Neighbours inside the same bucket.
    up = Window.partitionBy("_k", "_b").orderBy(F.col("_us").asc())
    down = Window.partitionBy("_k", "_b").orderBy(F.col("_us").desc())
    frame = (Window.unboundedPreceding, Window.currentRow)
    right_us = F.when(F.col("_right"), F.col("_us"))
    inner = (
        timeline.withColumn("_before", F.max(right_us).over(up.rangeBetween(*frame)))
        .withColumn("_after", F.min(right_us).over(down.rangeBetween(*frame)))
        .where(~F.col("_right"))
        .select("_k", "_b", "_us", "_before", "_after")
    )

    # Neighbours in earlier or later buckets, from a per-bucket summary.
    summary = rhs.withColumn("_b", F.floor(F.col("_us") / F.lit(micros))).groupBy("_k", "_b").agg(
        F.max("_us").alias("_last"), F.min("_us").alias("_first")
    )
    wanted = lhs.select("_k", F.floor(F.col("_us") / F.lit(micros)).alias("_b")).distinct()
    buckets = summary.withColumn("_wanted", F.lit(False)).unionByName(
        wanted.withColumn("_last", F.lit(None).cast("bigint"))
        .withColumn("_first", F.lit(None).cast("bigint"))
        .withColumn("_wanted", F.lit(True))
    )
    earlier = Window.partitionBy("_k").orderBy(F.col("_b").asc()).rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("_k").orderBy(F.col("_b").desc()).rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        buckets.withColumn("_carry_before", F.max("_last").over(earlier))
        .withColumn("_carry_after", F.min("_first").over(later))
        .where(F.col("_wanted"))
        .select("_k", "_b", "_carry_before", "_carry_after")
    )

    joined = inner.join(carried, ["_k", "_b"], "inner")
    return joined.select(
        F.col("_k").alias(by),
        F.timestamp_micros("_us").alias(left_time),
        F.timestamp_micros(F.coalesce("_before", "_carry_before")).alias("before"),
        F.timestamp_micros(F.coalesce("_after", "_carry_after")).alias("after"),
    )


def nearest_matches(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Every right row nearest in time to each distinct (by, left_time).

    Nearest means the smallest absolute distance in whole seconds, before or
    after, at any distance, with all ties kept: right rows on both sides at the
    same distance, and every right row at a chosen instant (repeated rows each
    count). Pairs whose key has no right row give no output.

    Returns ``by``, ``left_time``, every column of ``right`` except ``by`` (its
    ``right_time`` included) and ``gap_seconds``.
    """
    near = nearest_instants(left, right, by, left_time, right_time, bucket_seconds)
    t = F.unix_seconds(F.col(left_time))
    gap_before = t - F.unix_seconds("before")
    gap_after = F.unix_seconds("after") - t
    best = F.least(gap_before, gap_after)
    chosen = F.array_distinct(
        F.filter(F.array(F.when(gap_before == best, F.col("before")), F.when(gap_after == best, F.col("after"))), lambda x: x.isNotNull())
    )
    picks = near.select(by, left_time, F.explode(chosen).alias(right_time), best.alias("gap_seconds"))
    rows = right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
    matched = picks.join(rows, [by, right_time], "inner")
    others = [c for c in right.columns if c not in (by, right_time)]
    return matched.select(by, left_time, right_time, *others, "gap_seconds")


def latest_within(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    tie_break: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """For each distinct (by, left_time): the latest right row at or before it within a tolerance.

    Candidates have left_time - tolerance <= right_time <= left_time; the one
    with the largest right_time wins, then the smallest ``tie_break``. Every
    distinct left pair is returned, with NULL right columns when there is no
    candidate. Returns ``by``, ``left_time`` and the columns of ``right``.
    """
    near = nearest_instants(left, right, by, left_time, right_time, bucket_seconds)
    within = F.col("before").isNotNull() & (
        F.unix_micros(F.col(left_time)) - F.unix_micros("before") <= F.lit(tolerance_seconds * 1_000_000)
    )
    picks = near.select(by, left_time, F.when(within, F.col("before")).alias(right_time))
    others = [c for c in right.columns if c not in (by, right_time)]
    ordered = [tie_break] + [c for c in others if c != tie_break]
    best = (
        right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
        .groupBy(by, right_time)
        .agg(F.min(F.struct(*ordered)).alias("_best"))
        .select(by, right_time, *[F.col(f"_best.{c}").alias(c) for c in others])
    )
    return picks.join(best, [by, right_time], "left").select(by, left_time, right_time, *others)


def longest_gap(
    df: DataFrame,
    by: str,
    time: str,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Per key, the longest gap in whole seconds between consecutive distinct instants.

    Returns ``by`` and ``longest_gap_seconds`` (0 for a key with one distinct
    instant). Gaps inside a (key, bucket) come from a lag window over that
    bucket's distinct instants; gaps across buckets from a window over the
    per-bucket first and last instants. Neither window grows with the data.
    """
    micros = 1_000_000 * bucket_seconds
    points = (
        df.select(F.col(by).alias("_k"), F.unix_micros(F.col(time)).alias("_us"))
        .where(F.col("_us").isNotNull())
        .distinct()
        .withColumn("_b", F.floor(F.col("_us") / F.lit(micros)))
    )
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_us")
    inner = (
        points.withColumn("_gap", F.col("_us") - F.lag("_us").over(in_bucket))
        .groupBy("_k")
        .agg(F.max("_gap").alias("_inner"))
    )
    edges = points.groupBy("_k", "_b").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    across = Window.partitionBy("_k").orderBy("_b")
    outer = (
        edges.withColumn("_gap", F.col("_first") - F.lag("_last").over(across))
        .groupBy("_k")
        .agg(F.max("_gap").alias("_outer"))
    )
    outer = outer.withColumnRenamed("_k", "_ok")
    return inner.join(outer, inner["_k"].eqNullSafe(outer["_ok"])).select(
        F.col("_k").alias(by),
        F.coalesce(F.greatest("_inner", "_outer"), F.lit(0)).cast("bigint").alias("_gap_us"),
    ).select(by, (F.col("_gap_us") / 1_000_000).cast("bigint").alias("longest_gap_seconds"))
