"""Average daily traffic of each site over the year, from counts on a few dates.

A site's days are explained by its level times a factor of their calendar month.
Levels and factors are fitted together, so that both the totals of every site and
those of every month are met. For given factors each level follows at once, so only
the twelve factors are searched for, by Newton's method; every step adds up twelve
slopes and their changes over all sites.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.plans.incremental import keyed_counts, latest_per_key
from roadstar.session import measured
from roadstar.sources import catalog
from roadstar.sources.raw import RawInputs

SITE = ["count_point_id", "direction_of_travel"]
FIRST_HOUR, LAST_HOUR = 7, 18
MONTHS = range(1, 13)
DAYS = [f"days_{m}" for m in MONTHS]
# The fit ends once every month's total is met this closely, as a share of all traffic.
PRECISION = 1e-13
MOST_STEPS = 100
FACTORS = "month_factors"


def counted_days(counts: DataFrame) -> DataFrame:
    """``count_point_id, direction_of_travel, count_day, total`` of days with all hours from 7 to 18 and any traffic."""
    # One shuffle brings all deliveries of a site's day together.
    hours = keyed_counts(counts).where(F.col("hour").between(FIRST_HOUR, LAST_HOUR)).repartition(*SITE, "count_day")
    days = latest_per_key(hours).groupBy(*SITE, "count_day").agg(F.count(F.lit(1)).alias("hours"), F.sum("all_motor_vehicles").alias("total"))
    return days.where((F.col("hours") == LAST_HOUR - FIRST_HOUR + 1) & (F.col("total") > 0)).drop("hours")


def site_totals(days: DataFrame) -> DataFrame:
    """One row per site: its days, their total, and how many lie in each calendar month."""
    month = F.month("count_day")
    per_month = [F.count(F.when(month == m, 1)).alias(name) for m, name in zip(MONTHS, DAYS, strict=True)]
    return days.groupBy(*SITE).agg(F.count(F.lit(1)).alias("days"), F.sum("total").alias("total"), *per_month)


def _expected(factors: np.ndarray) -> Column:
    """A site's days, each counted as its month's factor."""
    return sum((F.col(name) * F.lit(float(f)) for name, f in zip(DAYS, factors, strict=True)), F.lit(0.0))


def fit_month_factors(days: DataFrame, sites: DataFrame) -> dict[int, float]:
    """The factor of each calendar month with days; months linked by sites average 1.

    Sites with the same number of days in every month are added up before the search.
    """
    patterns = measured(sites.groupBy(*DAYS).agg(F.sum("total").alias("total")))
    totals = np.zeros(len(DAYS))
    for row in days.groupBy(F.month("count_day").alias("month")).agg(F.sum("total").alias("total")).collect():
        totals[row["month"] - 1] = row["total"]
    pairs = [(i, j) for i in range(len(DAYS)) for j in range(i, len(DAYS))]
    logs = np.zeros(len(DAYS))
    for _ in range(MOST_STEPS):
        shares = patterns.withColumn("whole", _expected(np.exp(logs)))
        shares = shares.select("total", *[(F.col(n) * float(np.exp(v)) / F.col("whole")).alias(n) for n, v in zip(DAYS, logs, strict=True)])
        sums = [F.sum(F.col("total") * F.col(name)) for name in DAYS]
        sums += [F.sum(F.col("total") * F.col(DAYS[i]) * F.col(DAYS[j])) for i, j in pairs]
        found = np.array([value or 0.0 for value in shares.agg(*sums).first()])
        fitted, together = found[: len(DAYS)], np.zeros((len(DAYS), len(DAYS)))
        for (i, j), value in zip(pairs, found[len(DAYS) :], strict=True):
            together[i, j] = together[j, i] = value
        missed = totals - fitted
        if np.abs(missed).max() <= PRECISION * totals.sum():
            break
        step = np.linalg.lstsq(np.diag(fitted) - together, missed, rcond=1e-12)[0]
        # A step never changes a factor by more than e, which keeps the search from overshooting.
        logs += step / max(1.0, np.abs(step).max())
    patterns.unpersist()

    factors, linked = np.exp(logs), (together > 0).astype(int)
    for _ in DAYS:
        linked = (linked @ linked > 0).astype(int)
    return {m: float(factors[m - 1] / factors[linked[m - 1] > 0].mean()) for m in MONTHS if totals[m - 1] > 0}


def daily_flow(sites: DataFrame, factors: dict[int, float]) -> DataFrame:
    """``days, mean_total`` and the level ``daily_flow`` of each site."""
    expected = _expected(np.array([factors.get(m, 0.0) for m in MONTHS]))
    mean = (F.col("total") / F.col("days")).alias("mean_total")
    return sites.select(*SITE, "days", mean, (F.col("total") / expected).alias("daily_flow"))


def season_adjusted_daily_flow(spark: SparkSession, location: str, database: str = "traffic_seasons") -> DataFrame:
    """Daily flow of every site with a fully counted day; the month factors are stored as a table."""
    days = counted_days(RawInputs.at(spark, location).counts()).persist()
    sites = site_totals(days).persist()
    factors = fit_month_factors(days, sites)
    days.unpersist()
    rows = spark.createDataFrame(sorted(factors.items()), "month int, factor double")
    catalog.create_table(spark, database, FACTORS, [("month", "int"), ("factor", "double")])
    catalog.replace_table(spark, rows, database, FACTORS)
    return daily_flow(sites, factors)
