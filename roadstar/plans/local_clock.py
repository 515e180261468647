"""Facts with weather from stations, with both sides placed on one time line although local clocks change.

Counts are timed by the clock on the wall in Great Britain, reports by their
station's own clock. A time that a clock skips moves forward by the time skipped;
one that occurs twice means the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.time import count_hour
from roadstar.operators.asof import nearest_matches
from roadstar.operators.keys import dense_key
from roadstar.plans.facts import AUTHORITY, facts_of_matched
from roadstar.plans.sql_parts import COUNT_HOUR_SQL, STAR_SQL
from roadstar.plans.star import Star
from roadstar.schemas import COUNT_COLUMNS, STATION_REPORTS, WAREHOUSE_COLUMNS
from roadstar.session import measured
from roadstar.sources import catalog
from roadstar.sources.raw import RawInputs

COUNT_ZONE = "Europe/London"
UNUSABLE = "unusable_station_reports"


def timed_reports(reports: DataFrame) -> DataFrame:
    """Station reports with their instant as ``weather_timestamp``; NULL if clock time or zone cannot be read."""
    whole = F.when(F.col("local_time").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"), F.col("local_time"))
    instant = F.try_to_timestamp(F.concat(whole, F.lit(" "), "time_zone"), F.lit("yyyy-MM-dd'T'HH:mm VV"))
    return reports.withColumn("weather_timestamp", instant)


def station_conditions(reports: DataFrame) -> DataFrame:
    """The weather dimension: all reported conditions, numbered from 1 in binary order."""
    return dense_key(reports.select("conditions").where("conditions IS NOT NULL").distinct(), ["conditions"], "index")


def facts_by_local_clock(
    counts: DataFrame, reports: DataFrame, d_roads: DataFrame, d_vehicle: DataFrame, d_weather: DataFrame
) -> DataFrame:
    """Facts with their instant as timestamp, once for each report nearest in time in the same authority.

    ``reports`` are timed (:func:`timed_reports`). Count rows without an hour, an
    authority or any usable report vanish.
    """
    instant = F.to_utc_timestamp(count_hour(), COUNT_ZONE).alias("timestamp")
    staged = counts.select(instant, AUTHORITY, "road_category", *COUNT_COLUMNS)
    usable = reports.select(F.col("local_authority_ons_code").alias(AUTHORITY), "weather_timestamp", "conditions")
    usable = usable.join(d_weather.withColumnRenamed("index", "_weather_id"), "conditions").drop("conditions")
    nearest = nearest_matches(staged.select(AUTHORITY, "timestamp"), usable, AUTHORITY, "timestamp", "weather_timestamp")
    matched = staged.join(nearest.select(AUTHORITY, "timestamp", "_weather_id"), [AUTHORITY, "timestamp"])
    return facts_of_matched(matched, d_roads, d_vehicle)


def load_facts_by_local_clock(spark: SparkSession, location: str, database: str = "traffic_local_clock") -> DataFrame:
    """Replace the facts, their weather dimension and the reports set aside as unusable."""
    star = Star(RawInputs.at(spark, location))
    reports = timed_reports(star.inputs.station_reports())
    d_weather = measured(station_conditions(reports))
    unusable = reports.where("weather_timestamp IS NULL OR conditions IS NULL").drop("weather_timestamp")
    rows = facts_by_local_clock(star.counts(), reports, star.d_roads(), star.d_vehicle(), d_weather)
    unusable_columns = [(f.name, f.dataType.simpleString()) for f in STATION_REPORTS]
    stored = [("d_weather", d_weather, WAREHOUSE_COLUMNS["d_weather"]), (UNUSABLE, unusable, unusable_columns)]
    for table, content, columns in [*stored, ("f_facts", rows, WAREHOUSE_COLUMNS["f_facts"])]:
        catalog.create_table(spark, database, table, columns)
        catalog.replace_table(spark, content, database, table)
    return spark.table(f"{database}.f_facts")


def _instant_sql(clock: str, zone: str) -> str:
    # DuckDB takes the second of two equal clock times; an hour earlier the clock was not yet ambiguous.
    return f"least({clock} AT TIME ZONE {zone}, (({clock} - INTERVAL 1 HOUR) AT TIME ZONE {zone}) + INTERVAL 1 HOUR)"


FACTS_BY_LOCAL_CLOCK_SQL = f"""
WITH {STAR_SQL},
clocks AS (
  SELECT *, try_strptime(local_time, '%Y-%m-%dT%H:%M') AS clock FROM station_reports
  WHERE conditions IS NOT NULL AND time_zone IN (SELECT name FROM pg_timezone_names())
),
usable AS (
  SELECT report_id, local_authority_ons_code AS code, conditions, {_instant_sql("clock", "time_zone")} AS reported
  FROM clocks WHERE clock IS NOT NULL
),
d_weather AS (
  SELECT row_number() OVER (ORDER BY conditions)::BIGINT AS index, conditions
  FROM (SELECT DISTINCT conditions FROM station_reports WHERE conditions IS NOT NULL)
),
hours AS (
  SELECT DISTINCT local_authoirty_ons_code AS code, {COUNT_HOUR_SQL} AS hour FROM traffic_counts WHERE {COUNT_HOUR_SQL} IS NOT NULL
),
instants AS (SELECT code, hour, {_instant_sql("hour::TIMESTAMP", f"'{COUNT_ZONE}'")} AS instant FROM hours),
nearest AS (
  SELECT i.code, i.hour, i.instant, w.index
  FROM instants i JOIN usable u USING (code) JOIN d_weather w USING (conditions)
  QUALIFY abs(epoch(u.reported) - epoch(i.instant)) = min(abs(epoch(u.reported) - epoch(i.instant))) OVER (PARTITION BY i.code, i.hour)
)
SELECT n.instant AS timestamp, f.local_authoirty_ons_code, f.road_category, f.vehicle_id, n.index AS weather_id, f.vehicle_count
FROM f_facts f JOIN nearest n ON n.code = f.local_authoirty_ons_code AND n.hour = f.timestamp
"""
