"""Exact order statistics that do not gather a group into one buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, keys: list[str], value: str, fraction: float, name: str) -> DataFrame:
    """Per group, the ceil(fraction * n)-th smallest non-NULL value (n >= 1).

    With fraction 0.5 this is the lower median. The values are first counted
    per (group, value) with map-side combining, and the running count is then
    read over the distinct values only, so a group's size never has to fit
    in one task's memory; only its number of distinct values passes a window.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("_total", F.sum("_n").over(w))
        .withColumn("_upto", F.sum("_n").over(running))
        .withColumn("_rank", F.ceil(F.col("_total") * F.lit(fraction)).cast("bigint"))
        .withColumn("_rank", F.greatest(F.col("_rank"), F.lit(1)))
    )
    return (
        ranked.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank")))
        .select(*keys, F.col(value).alias(name))
    )
