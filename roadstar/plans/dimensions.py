"""Dimension loads: vehicle, geography, roads, time, and the prototype variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.time import calendar_parts, count_hour, utc_date
from roadstar.operators.keys import dense_key
from roadstar.plans.sql_parts import GEOGRAPHY_SQL, STAR_SQL, VEHICLE_VALUES_SQL
from roadstar.schemas import VEHICLES


def dim_vehicle(spark: SparkSession, count_columns: list[str] | None = None) -> DataFrame:
    """d_vehicle: the eleven vehicle types, their category and engine flag.

    When the count table's column names are given, every vehicle type must be
    one of them, since the fact load melts the column a vehicle type names.
    """
    if count_columns is not None:
        missing = [t for _, t, _, _ in VEHICLES if t not in count_columns]
        if missing:
            raise ValueError(f"count table lacks vehicle columns {missing}")
    return spark.sql(DIM_VEHICLE_SQL)


def dim_geography(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """d_geography: each authority paired with the region of the same shard and code.

    Matching is exact; an authority whose region is NULL or only listed in
    another shard's file gets no row, a region without authorities none, and
    an authority listed in two shards can give two rows. Pairing within each
    shard and concatenating equals one join on (shard, region code).
    """
    a = authorities.select("shard", "region_ons_code", "local_authority_ons_code", "local_authority_name")
    r = regions.select("shard", "region_ons_code", "region_name")
    return a.join(r, ["shard", "region_ons_code"], "inner").select(
        "local_authority_ons_code", "local_authority_name", "region_ons_code", "region_name"
    )


def road_pairs(counts: DataFrame) -> DataFrame:
    """Distinct (road_category, road_type) pairs, NULLs as values, exact text."""
    return counts.select("road_category", "road_type").distinct()


def dim_roads(counts: DataFrame) -> DataFrame:
    """d_roads: one row per distinct category and type pair, ids 1..n in binary order, NULL first."""
    return number_roads(road_pairs(counts))


def number_roads(pairs: DataFrame) -> DataFrame:
    """d_roads from its distinct pairs."""
    return dense_key(pairs, ["road_category", "road_type"], "id")


def dim_roads_ranked(counts: DataFrame) -> DataFrame:
    """Prototype road table: d_roads with int ids."""
    return dense_key(road_pairs(counts), ["road_category", "road_type"], "id", key_type="int")


def dim_time(counts: DataFrame) -> DataFrame:
    """d_time: one row per distinct observed count hour T with its UTC calendar parts.

    Deduplication runs after T is derived, so hour 24 of one day and hour 0 of
    the next give one row. A NULL T gives one all-NULL row.
    """
    return time_members(counts.select(count_hour().alias("timestamp")))


def time_members(hours: DataFrame) -> DataFrame:
    """d_time from the count hours in ``timestamp``, repeated or not."""
    return hours.select("timestamp").distinct().select("timestamp", *calendar_parts("timestamp"))


def dim_time_keyed(counts: DataFrame) -> DataFrame:
    """Prototype time table: one row per distinct (date, raw hour), keyed 1..n.

    The hour is not rolled over, so hour 24 stays on its own date.
    """
    pairs = counts.select(utc_date("count_date").alias("_d"), F.col("hour")).distinct()
    keyed = dense_key(pairs, ["_d", "hour"], "id")
    return keyed.select(
        "id",
        F.date_format("_d", "yyyy-MM-dd").alias("date"),
        F.year("_d").alias("year"),
        F.month("_d").alias("month"),
        F.dayofmonth("_d").alias("day"),
        "hour",
    )


DIM_VEHICLE_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, vehicle_type, vehicle_category, has_engine
FROM (VALUES {VEHICLE_VALUES_SQL}) v(id, vehicle_type, vehicle_category, has_engine)
"""

DIM_GEOGRAPHY_SQL = f"WITH {GEOGRAPHY_SQL} SELECT * FROM d_geography"

DIM_ROADS_SQL = f"WITH {STAR_SQL} SELECT * FROM d_roads"

DIM_ROADS_RANKED_SQL = f"WITH {STAR_SQL} SELECT CAST(id AS INTEGER) AS id, road_category, road_type FROM d_roads"

DIM_TIME_SQL = f"WITH {STAR_SQL} SELECT * FROM d_time"

DIM_TIME_KEYED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d ASC NULLS FIRST, hour ASC NULLS FIRST) AS BIGINT) AS id,
       strftime(d, '%Y-%m-%d') AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, hour
FROM (SELECT DISTINCT CAST(date_trunc('day', count_date) AS DATE) AS d, hour FROM traffic_counts)
"""
