"""The three star-join reports.

Each report joins facts to two or three dimensions and sums vehicle counts
(NULLs skipped, NULL when every count is NULL). Facts with a NULL timestamp
drop out at the time join. The vehicle dimension is a literal list of eleven
rows and is broadcast; the other dimensions are computed and measured first, so
that Spark knows whether to broadcast them, and shuffles them beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.time import axle_class, season
from roadstar.plans.sql_parts import COUNT_HOUR_SQL
from roadstar.plans.star import Star
from roadstar.sources.raw import RawInputs


def motorcycles_by_road_year(f_facts: DataFrame, d_vehicle: DataFrame, d_time: DataFrame, d_roads: DataFrame) -> DataFrame:
    """Two-wheeled motor vehicles (vehicle id 2) per year and road category text.

    A category seen with two road types contributes twice, as its facts do.
    """
    f = f_facts.where(F.col("vehicle_id") == 2).select("timestamp", "road_category", "vehicle_id", "vehicle_count")
    v = F.broadcast(d_vehicle.where(F.col("id") == 2).select(F.col("id").alias("vehicle_id")))
    t = d_time.select("timestamp", "year")
    r = d_roads.select(F.col("id").alias("_road_id"), F.col("road_category").alias("_category"))
    joined = f.join(v, "vehicle_id").join(t, "timestamp").join(r, f["road_category"] == r["_road_id"])
    return joined.groupBy("year", "_category").agg(F.sum("vehicle_count").alias("total_vehicles")).select(
        F.col("_category").alias("road_category"), "total_vehicles", "year"
    )


def hgv_by_hour_axles(f_facts: DataFrame, d_vehicle: DataFrame, d_time: DataFrame) -> DataFrame:
    """Heavy goods vehicles per hour of day, split into two axle classes.

    ``axes`` is less_than_4 for 2- and 3-axle rigid and 3-or-4-axle
    articulated vehicles and more_than_4 for the rest; four axles falls in
    both labels, which are kept as they are.
    """
    v = F.broadcast(
        d_vehicle.where(F.col("vehicle_category") == "hgvs").select(
            F.col("id").alias("vehicle_id"), axle_class("vehicle_type").alias("axes")
        )
    )
    t = d_time.select("timestamp", "hour")
    joined = f_facts.select("timestamp", "vehicle_id", "vehicle_count").join(v, "vehicle_id").join(t, "timestamp")
    return joined.groupBy("hour", "axes").agg(F.sum("vehicle_count").alias("total_vehicles")).select(
        "total_vehicles", "hour", "axes"
    )


def two_wheelers_by_season(f_facts: DataFrame, d_vehicle: DataFrame, d_time: DataFrame) -> DataFrame:
    """Pedal cycles and two-wheeled motor vehicles per meteorological season, years pooled."""
    v = F.broadcast(d_vehicle.where(F.col("id").isin(1, 2)).select(F.col("id").alias("vehicle_id"), "vehicle_type"))
    t = d_time.select("timestamp", season("month").alias("season"))
    joined = f_facts.select("timestamp", "vehicle_id", "vehicle_count").join(v, "vehicle_id").join(t, "timestamp")
    return joined.groupBy("season", "vehicle_type").agg(F.sum("vehicle_count").alias("total_vehicles")).select(
        "vehicle_type", "total_vehicles", "season"
    )


def report_motorcycles_by_road_year(spark: SparkSession, location: str) -> DataFrame:
    """Report over the no-weather star schema built from an input location."""
    s = Star(RawInputs.at(spark, location))
    return motorcycles_by_road_year(s.f_facts(), s.d_vehicle(), s.d_time(), s.d_roads())


def report_hgv_by_hour_axles(spark: SparkSession, location: str) -> DataFrame:
    s = Star(RawInputs.at(spark, location))
    return hgv_by_hour_axles(s.f_facts(), s.d_vehicle(), s.d_time())


def report_two_wheelers_by_season(spark: SparkSession, location: str) -> DataFrame:
    s = Star(RawInputs.at(spark, location))
    return two_wheelers_by_season(s.f_facts(), s.d_vehicle(), s.d_time())


# Each statement sums vehicle columns of the raw counts. A category seen with several
# road types has its counts that many times, and counts without an hour or category none.
PLACED_COUNTS_SQL = f"""
placed AS (
  SELECT {COUNT_HOUR_SQL} AS counted_at, types.copies, traffic_counts.*
  FROM traffic_counts
  JOIN (SELECT road_category, count(DISTINCT coalesce(road_type, chr(0))) AS copies FROM traffic_counts GROUP BY ALL) types
    USING (road_category)
  WHERE {COUNT_HOUR_SQL} IS NOT NULL
)
"""

MOTORCYCLES_BY_ROAD_YEAR_SQL = f"""
WITH {PLACED_COUNTS_SQL}
SELECT road_category, sum(copies * two_wheeled_motor_vehicles)::BIGINT AS total_vehicles, year(counted_at)::INTEGER AS year
FROM placed GROUP BY ALL
"""


def _hgv_total(axes: str, columns: str) -> str:
    sums = ", ".join(f"sum(copies * {c})" for c in columns.split())
    return f"SELECT list_sum([{sums}])::BIGINT AS total_vehicles, hour(counted_at)::INTEGER AS hour, '{axes}' AS axes FROM placed GROUP BY ALL"


HGV_BY_HOUR_AXLES_SQL = f"""
WITH {PLACED_COUNTS_SQL}
{_hgv_total("less_than_4", "hgvs_2_rigid_axle hgvs_3_rigid_axle hgvs_3_or_4_articulated_axle")}
UNION ALL
{_hgv_total("more_than_4", "hgvs_4_or_more_rigid_axle hgvs_5_articulated_axle hgvs_6_articulated_axle")}
"""

TWO_WHEELERS_BY_SEASON_SQL = f"""
WITH {PLACED_COUNTS_SQL},
seasonal AS (
  SELECT ['winter', 'spring', 'summer', 'autumn'][(month(counted_at) % 12) // 3 + 1] AS season,
         sum(copies * pedal_cycles)::BIGINT AS pedal_cycles,
         sum(copies * two_wheeled_motor_vehicles)::BIGINT AS two_wheeled_motor_vehicles
  FROM placed GROUP BY ALL
)
SELECT 'pedal_cycles' AS vehicle_type, pedal_cycles AS total_vehicles, season FROM seasonal
UNION ALL
SELECT 'two_wheeled_motor_vehicles', two_wheeled_motor_vehicles, season FROM seasonal
"""
