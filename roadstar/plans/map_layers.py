"""Layers of a traffic map: average hourly motor traffic per grid square, for several sizes of square."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.plans.incremental import LATEST_SQL, keyed_counts, latest_per_key
from roadstar.sources import catalog
from roadstar.sources.raw import RawInputs

SIDES_KM = [1, 10, 100]
LAYERS = "map_layers"
LAYER_COLUMNS = [
    ("west", "int"),
    ("south", "int"),
    ("sites", "bigint"),
    ("hours", "bigint"),
    ("motor_per_hour", "double"),
    ("square_km", "int"),
]
SITE_HOUR = ["count_point_id", "count_day", "hour"]
# One task finds the squares of about so many count rows, however many there are in all.
ROWS_PER_TASK = 200_000


def map_layers(counts: DataFrame, sides_km: list[int] = SIDES_KM, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per side length and square with counts; ``west`` and ``south`` are its edges in metres.

    Both directions of a site add up within an hour. Rows are shuffled once, by site
    and hour: the latest delivery of each row, and the hours of each square, are then
    found in place, and what moves after that is one row per site and square.
    """
    tasks = max(1, -(-counts.count() // rows_per_task))
    latest = latest_per_key(keyed_counts(counts, "easting", "northing").repartition(tasks, *SITE_HOUR))

    def edge(place: str) -> F.Column:
        side = F.col("square_km") * 1000
        return (F.col(place) - F.pmod(F.col(place), side)).cast("int")

    sided = latest.withColumn("square_km", F.explode(F.array(*[F.lit(km) for km in sides_km])))
    square = ["square_km", "west", "south"]
    squares = sided.withColumn("west", edge("easting")).withColumn("south", edge("northing"))
    hours = squares.groupBy(*SITE_HOUR, *square).agg(F.sum("all_motor_vehicles").alias("motor"))
    sites = hours.groupBy(*square, "count_point_id").agg(F.count(F.lit(1)).alias("hours"), F.sum("motor").alias("motor"))
    totals = sites.groupBy(*square).agg(F.count(F.lit(1)).alias("sites"), F.sum("hours").alias("hours"), F.sum("motor").alias("motor"))
    return totals.select(*square, "sites", "hours", (F.col("motor") / F.col("hours")).alias("motor_per_hour"))


def traffic_map_layers(spark: SparkSession, location: str, database: str = "traffic_map") -> DataFrame:
    """Store the layers, one partition per size of square, so that a map reads only the one it shows."""
    layers = map_layers(RawInputs.at(spark, location).counts())
    catalog.reload_table(spark, layers, database, LAYERS, LAYER_COLUMNS, ["square_km"])
    return spark.table(f"{database}.{LAYERS}").select(*layers.columns)


TRAFFIC_MAP_LAYERS_SQL = f"""
WITH {LATEST_SQL},
squares AS (
  SELECT km::INTEGER AS square_km, (floor(easting / (km * 1000.0)) * km * 1000)::INTEGER AS west,
         (floor(northing / (km * 1000.0)) * km * 1000)::INTEGER AS south,
         count_point_id, count_date::DATE AS day, hour, all_motor_vehicles
  FROM latest, (VALUES (1), (10), (100)) s(km)
)
SELECT square_km, west, south, count(DISTINCT count_point_id) AS sites, count(DISTINCT (count_point_id, day, hour)) AS hours,
       sum(all_motor_vehicles) / count(DISTINCT (count_point_id, day, hour)) AS motor_per_hour
FROM squares GROUP BY ALL
"""
