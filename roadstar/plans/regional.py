"""The traffic reports for single regions and years, from facts stored region by region and year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.time import axle_class, season
from roadstar.plans.facts import AUTHORITY
from roadstar.plans.sql_parts import GEOGRAPHY_SQL, STAR_SQL
from roadstar.plans.star import Star
from roadstar.schemas import WAREHOUSE_COLUMNS
from roadstar.session import measured
from roadstar.sources import catalog
from roadstar.sources.raw import RawInputs

FACTS = "f_facts_by_region"
PARTS = [("region_ons_code", "string"), ("year", "int")]
PART_NAMES = [name for name, _ in PARTS]


def placed_facts(f_facts: DataFrame, d_geography: DataFrame) -> DataFrame:
    """Facts with the region of their authority and their year; facts without a time drop out.

    A fact appears once for each distinct region of its authority, and with a NULL
    region if there is none.
    """
    regions = measured(d_geography.select(F.col("local_authority_ons_code").alias(AUTHORITY), "region_ons_code").distinct())
    timed = f_facts.where("timestamp IS NOT NULL")
    return timed.join(regions, AUTHORITY, "left").withColumn("year", F.year("timestamp"))


def store_facts_by_region(star: Star, database: str) -> DataFrame:
    """Replace the stored facts; every region and year is a partition of its own, cut into files of even size."""
    spark = star.inputs.spark
    rows = placed_facts(star.f_facts(), star.d_geography()).hint("rebalance", *PART_NAMES)
    catalog.reload_table(spark, rows, database, FACTS, [*WAREHOUSE_COLUMNS["f_facts"], *PARTS], PART_NAMES)
    return spark.table(f"{database}.{FACTS}")


def regional_reports(facts: DataFrame, d_vehicle: DataFrame, d_roads: DataFrame) -> DataFrame:
    """The three reports for every region and year of the given facts, in one pass.

    Filter the stored facts by region and year, or join them to a few regions, and
    only the partitions of these are read.
    """
    grain = [*PART_NAMES, "vehicle_id", "road_category", F.month("timestamp").alias("month"), F.hour("timestamp").alias("hour")]
    sums = facts.groupBy(*grain).agg(F.sum("vehicle_count").alias("total"))
    vehicles = F.broadcast(d_vehicle.select(F.col("id").alias("vehicle_id"), "vehicle_type", "vehicle_category"))
    roads = d_roads.select(F.col("id").alias("road_category"), F.col("road_category").alias("category"))
    named = sums.join(vehicles, "vehicle_id").join(roads, "road_category")

    def line(report: str, holds, label, period):
        found = F.struct(F.lit(report).alias("report"), label.alias("label"), period.cast("string").alias("period"))
        return F.when(holds, found)

    reports = F.array(
        line("motorcycles_by_road_year", F.col("vehicle_id") == 2, F.col("category"), F.col("year")),
        line("hgv_by_hour_axles", F.col("vehicle_category") == "hgvs", axle_class("vehicle_type"), F.col("hour")),
        line("two_wheelers_by_season", F.col("vehicle_id").isin(1, 2), F.col("vehicle_type"), season("month")),
    )
    lines = named.select(*PART_NAMES, "total", F.explode(F.array_compact(reports)).alias("line")).select(*PART_NAMES, "line.*", "total")
    return lines.groupBy(*PART_NAMES, "report", "label", "period").agg(F.sum("total").alias("total_vehicles"))


def regional_traffic_reports(spark: SparkSession, location: str, database: str = "traffic_by_region") -> DataFrame:
    """Store the facts by region and year and answer the reports for all of them."""
    star = Star(RawInputs.at(spark, location))
    return regional_reports(store_facts_by_region(star, database), star.d_vehicle(), star.d_roads())


REGIONAL_TRAFFIC_REPORTS_SQL = f"""
WITH {STAR_SQL}, {GEOGRAPHY_SQL},
placed AS (
  SELECT f.*, g.region_ons_code, year(f.timestamp)::INTEGER AS year
  FROM f_facts f
  LEFT JOIN (SELECT DISTINCT local_authority_ons_code, region_ons_code FROM d_geography) g
    ON g.local_authority_ons_code = f.local_authoirty_ons_code
  WHERE f.timestamp IS NOT NULL
)
SELECT region_ons_code, year, 'motorcycles_by_road_year' AS report, r.road_category AS label, year::VARCHAR AS period,
       sum(vehicle_count)::BIGINT AS total_vehicles
FROM placed p JOIN d_roads r ON r.id = p.road_category WHERE vehicle_id = 2 GROUP BY ALL
UNION ALL
SELECT region_ons_code, year, 'hgv_by_hour_axles', if(vehicle_id IN (6, 7, 9), 'less_than_4', 'more_than_4') AS label,
       hour(timestamp)::VARCHAR AS period, sum(vehicle_count)::BIGINT
FROM placed WHERE vehicle_id >= 6 GROUP BY ALL
UNION ALL
SELECT region_ons_code, year, 'two_wheelers_by_season', ['pedal_cycles', 'two_wheeled_motor_vehicles'][vehicle_id] AS label,
       ['winter', 'spring', 'summer', 'autumn'][(month(timestamp) % 12) // 3 + 1] AS period, sum(vehicle_count)::BIGINT
FROM placed WHERE vehicle_id <= 2 GROUP BY ALL
"""
