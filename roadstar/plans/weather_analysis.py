"""Analyses of the weather log and of its match to the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.time import count_hour
from roadstar.operators.asof import latest_within, longest_gap
from roadstar.operators.stats import lower_quantile
from roadstar.plans.dimensions import dim_geography
from roadstar.plans.facts import AUTHORITY, weather_matches
from roadstar.plans.sql_parts import (
    COUNT_HOUR_SQL,
    COUNT_PAIRS_SQL,
    D_WEATHER_SQL,
    GEOGRAPHY_SQL,
    NEAREST_SQL,
    PARSED_LINES_SQL,
    STAR_SQL,
)
from roadstar.plans.star import Star
from roadstar.plans.weather import usable_reports
from roadstar.session import measured
from roadstar.sources.raw import RawInputs

TOLERANCE_SECONDS = 3 * 3600


def nearest_weather(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every nearest usable report of each distinct authority and count hour."""
    m = weather_matches(counts, lines)
    return m.select(AUTHORITY, "timestamp", "line_id", "weather_timestamp", "conditions", "gap_seconds")


def tie_report(matches: DataFrame) -> DataFrame:
    """Authority hours with two or more nearest reports, which duplicate weather facts."""
    return (
        matches.groupBy(AUTHORITY, "timestamp")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.countDistinct("conditions").alias("distinct_conditions"),
            F.max(F.col("weather_timestamp") < F.col("timestamp")).alias("_before"),
            F.max(F.col("weather_timestamp") > F.col("timestamp")).alias("_after"),
        )
        .where(F.col("matches") >= 2)
        .select(AUTHORITY, "timestamp", "matches", "distinct_conditions", (F.col("_before") & F.col("_after")).alias("both_sides"))
    )


def unmatched_counts(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Count rows the weather load drops, by shard and first applicable reason.

    Reasons in order: null_timestamp, null_authority, no_report (no usable
    report of the authority at any distance), no_road (NULL road category).
    """
    reporting = measured(usable_reports(lines).select(F.col("region").alias(AUTHORITY)).distinct())
    reporting = reporting.withColumn("_reports", F.lit(True))
    rows = counts.select("shard", AUTHORITY, "road_category", count_hour().alias("timestamp"))
    tagged = rows.join(reporting, AUTHORITY, "left").withColumn(
        "reason",
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col(AUTHORITY).isNull(), "null_authority")
        .when(F.col("_reports").isNull(), "no_report")
        .when(F.col("road_category").isNull(), "no_road"),
    )
    return tagged.where(F.col("reason").isNotNull()).groupBy("shard", "reason").agg(F.count(F.lit(1)).alias("rows"))


def weather_within_tolerance(counts: DataFrame, lines: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Each distinct authority hour with its latest report at or before it within the tolerance.

    Among reports at the same instant the smallest line_id wins; pairs with no
    candidate keep NULL report columns.
    """
    pairs = counts.select(AUTHORITY, count_hour().alias("timestamp"))
    reports = usable_reports(lines).select(F.col("region").alias(AUTHORITY), "weather_timestamp", "line_id", "conditions")
    out = latest_within(pairs, reports, AUTHORITY, "timestamp", "weather_timestamp", tolerance_seconds, "line_id")
    return out.select(AUTHORITY, "timestamp", "line_id", "weather_timestamp", "conditions")


def report_gaps(lines: DataFrame) -> DataFrame:
    """Per reported region: reports, first and last report, longest gap in hours."""
    reports = usable_reports(lines)
    summary = reports.groupBy("region").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("weather_timestamp").alias("first_report"),
        F.max("weather_timestamp").alias("last_report"),
    )
    gaps = longest_gap(reports, "region", "weather_timestamp")
    return summary.join(gaps, "region").select(
        "region", "reports", "first_report", "last_report", (F.col("longest_gap_seconds") / 3600.0).alias("longest_gap_hours")
    )


def daily_summary(lines: DataFrame) -> DataFrame:
    """Per region and UTC day: reports, distinct conditions and the most reported conditions.

    Ties for the most reported conditions go to the smallest string.
    """
    reports = usable_reports(lines).withColumn("report_date", F.to_date("weather_timestamp"))
    per_condition = reports.groupBy("region", "report_date", "conditions").agg(F.count(F.lit(1)).alias("_n"))
    return per_condition.groupBy("region", "report_date").agg(
        F.sum("_n").alias("reports"),
        F.count(F.lit(1)).alias("distinct_conditions"),
        F.min(F.struct((-F.col("_n")).alias("_rank"), F.col("conditions"))).getField("conditions").alias("main_conditions"),
    ).select("region", "report_date", F.col("reports").cast("bigint"), "distinct_conditions", "main_conditions")


def conditions_frequency(lines: DataFrame, authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Reports per geography region, calendar month and conditions, with their share of the region-month."""
    geo = dim_geography(authorities, regions).select(F.col("local_authority_ons_code").alias("region"), "region_name")
    joined = usable_reports(lines).join(geo, "region").withColumn("month", F.month("weather_timestamp"))
    counted = joined.groupBy("region_name", "month", "conditions").agg(F.count(F.lit(1)).alias("reports"))
    totals = counted.groupBy("region_name", "month").agg(F.sum("reports").alias("_total"))
    return counted.join(totals, ["region_name", "month"]).select(
        "region_name", "month", "conditions", "reports", (F.col("reports") / F.col("_total")).alias("share")
    )


def impact_on_volume(f_facts_weather: DataFrame, d_weather: DataFrame) -> DataFrame:
    """Motor traffic per authority hour, road and weather, summarised per conditions."""
    motor = f_facts_weather.where(F.col("vehicle_id").between(2, 11))
    per_hour = motor.groupBy("timestamp", AUTHORITY, "road_category", "weather_id").agg(
        F.sum("vehicle_count").alias("_motor")
    )
    named = per_hour.join(d_weather.select(F.col("index").alias("weather_id"), "conditions"), "weather_id")
    return named.groupBy("conditions").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("_motor").alias("mean_motor_vehicles"),
        F.sum("_motor").alias("total_motor_vehicles"),
    )


def matched_share(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per authority: count rows, rows with a nearest report, their share and lower-median gap."""
    gaps = weather_matches(counts, lines).select(AUTHORITY, "timestamp", "gap_seconds").distinct()
    rows = counts.where(F.col(AUTHORITY).isNotNull()).select(AUTHORITY, count_hour().alias("timestamp"))
    tagged = rows.join(gaps, [AUTHORITY, "timestamp"], "left")
    summary = tagged.groupBy(AUTHORITY).agg(
        F.count(F.lit(1)).alias("count_rows"), F.count("gap_seconds").alias("matched_rows")
    )
    median = lower_quantile(tagged, [AUTHORITY], "gap_seconds", 0.5, "median_gap_seconds")
    return summary.join(median, AUTHORITY, "left").select(
        AUTHORITY,
        "count_rows",
        "matched_rows",
        (F.col("matched_rows") / F.col("count_rows")).alias("share"),
        F.col("median_gap_seconds").cast("bigint"),
    )


def nearest_weather_match(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return nearest_weather(i.counts(), i.weather_lines())


def weather_tie_report(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return tie_report(nearest_weather(i.counts(), i.weather_lines()))


def unmatched_counts_weather(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return unmatched_counts(i.counts(), i.weather_lines())


def nearest_weather_within_tolerance(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return weather_within_tolerance(i.counts(), i.weather_lines())


def weather_report_gaps(spark: SparkSession, location: str) -> DataFrame:
    return report_gaps(RawInputs.at(spark, location).weather_lines())


def weather_daily_summary(spark: SparkSession, location: str) -> DataFrame:
    return daily_summary(RawInputs.at(spark, location).weather_lines())


def weather_conditions_frequency(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return conditions_frequency(i.weather_lines(), i.authorities(), i.regions())


def weather_impact_on_volume(spark: SparkSession, location: str) -> DataFrame:
    s = Star(RawInputs.at(spark, location))
    return impact_on_volume(s.f_facts_with_weather(), s.d_weather())


def weather_matched_share(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return matched_share(i.counts(), i.weather_lines())


NEAREST_WEATHER_MATCH_SQL = f"""
WITH {PARSED_LINES_SQL}, {NEAREST_SQL}
SELECT local_authoirty_ons_code, timestamp, line_id, weather_timestamp, conditions, gap_seconds FROM nearest
"""

WEATHER_TIE_REPORT_SQL = f"""
WITH {PARSED_LINES_SQL}, {NEAREST_SQL}
SELECT local_authoirty_ons_code, timestamp, count(*) AS matches, count(DISTINCT conditions) AS distinct_conditions,
       bool_or(weather_timestamp < timestamp) AND bool_or(weather_timestamp > timestamp) AS both_sides
FROM nearest GROUP BY local_authoirty_ons_code, timestamp HAVING count(*) >= 2
"""

UNMATCHED_COUNTS_WEATHER_SQL = f"""
WITH {PARSED_LINES_SQL},
tagged AS (
  SELECT shard, CASE
    WHEN {COUNT_HOUR_SQL} IS NULL THEN 'null_timestamp'
    WHEN local_authoirty_ons_code IS NULL THEN 'null_authority'
    WHEN local_authoirty_ons_code NOT IN (SELECT region FROM usable_reports) THEN 'no_report'
    WHEN road_category IS NULL THEN 'no_road' END AS reason
  FROM traffic_counts
)
SELECT shard, reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY shard, reason
"""

NEAREST_WEATHER_WITHIN_TOLERANCE_SQL = f"""
WITH {PARSED_LINES_SQL}, {COUNT_PAIRS_SQL},
candidates AS (
  SELECT p.local_authoirty_ons_code, p.timestamp, r.line_id, r.weather_timestamp, r.conditions
  FROM count_pairs p JOIN usable_reports r ON r.region = p.local_authoirty_ons_code
   AND r.weather_timestamp <= p.timestamp AND r.weather_timestamp >= p.timestamp - INTERVAL 3 HOUR
  QUALIFY row_number() OVER (PARTITION BY p.local_authoirty_ons_code, p.timestamp
                             ORDER BY r.weather_timestamp DESC, r.line_id) = 1
)
SELECT p.local_authoirty_ons_code, p.timestamp, c.line_id, c.weather_timestamp, c.conditions
FROM count_pairs p LEFT JOIN candidates c USING (local_authoirty_ons_code, timestamp)
"""

WEATHER_REPORT_GAPS_SQL = f"""
WITH {PARSED_LINES_SQL},
instants AS (SELECT DISTINCT region, weather_timestamp FROM usable_reports),
gaps AS (
  SELECT region, epoch(weather_timestamp) - epoch(lag(weather_timestamp) OVER (PARTITION BY region ORDER BY weather_timestamp)) AS gap
  FROM instants
)
SELECT u.region, u.reports, u.first_report, u.last_report, coalesce(g.longest, 0) / 3600.0 AS longest_gap_hours
FROM (SELECT region, count(*) AS reports, min(weather_timestamp) AS first_report, max(weather_timestamp) AS last_report
      FROM usable_reports GROUP BY region) u
JOIN (SELECT region, max(gap) AS longest FROM gaps GROUP BY region) g USING (region)
"""

WEATHER_DAILY_SUMMARY_SQL = f"""
WITH {PARSED_LINES_SQL},
per AS (
  SELECT region, CAST(weather_timestamp AS DATE) AS report_date, conditions, count(*) AS n
  FROM usable_reports GROUP BY ALL
)
SELECT region, report_date, sum(n)::BIGINT AS reports, count(*) AS distinct_conditions,
       arg_min(conditions, (-n, conditions)) AS main_conditions
FROM per GROUP BY region, report_date
"""

WEATHER_CONDITIONS_FREQUENCY_SQL = f"""
WITH {PARSED_LINES_SQL}, {GEOGRAPHY_SQL},
counted AS (
  SELECT g.region_name, CAST(month(r.weather_timestamp) AS INTEGER) AS month, r.conditions, count(*) AS reports
  FROM usable_reports r JOIN d_geography g ON r.region = g.local_authority_ons_code
  GROUP BY ALL
)
SELECT region_name, month, conditions, reports,
       reports / sum(reports) OVER (PARTITION BY region_name, month) AS share
FROM counted
"""

WEATHER_IMPACT_ON_VOLUME_SQL = f"""
WITH {PARSED_LINES_SQL}, {D_WEATHER_SQL}, {NEAREST_SQL}, {STAR_SQL},
wf AS (
  SELECT f.timestamp, f.local_authoirty_ons_code, f.road_category, f.vehicle_id, w.index AS weather_id, f.vehicle_count
  FROM f_facts f
  JOIN nearest n ON n.local_authoirty_ons_code = f.local_authoirty_ons_code AND n.timestamp = f.timestamp
  JOIN d_weather w ON w.conditions = n.conditions
),
obs AS (
  SELECT weather_id, sum(vehicle_count) AS motor FROM wf WHERE vehicle_id BETWEEN 2 AND 11
  GROUP BY timestamp, local_authoirty_ons_code, road_category, weather_id
)
SELECT w.conditions, count(*) AS observations, avg(motor) AS mean_motor_vehicles,
       CAST(sum(motor) AS BIGINT) AS total_motor_vehicles
FROM obs JOIN d_weather w ON w.index = obs.weather_id GROUP BY w.conditions
"""

WEATHER_MATCHED_SHARE_SQL = f"""
WITH {PARSED_LINES_SQL}, {NEAREST_SQL},
pair_gap AS (SELECT DISTINCT local_authoirty_ons_code, timestamp, gap_seconds FROM nearest),
tagged AS (
  SELECT c.local_authoirty_ons_code, g.gap_seconds
  FROM (SELECT local_authoirty_ons_code, {COUNT_HOUR_SQL} AS timestamp FROM traffic_counts
        WHERE local_authoirty_ons_code IS NOT NULL) c
  LEFT JOIN pair_gap g ON g.local_authoirty_ons_code = c.local_authoirty_ons_code AND g.timestamp = c.timestamp
)
SELECT local_authoirty_ons_code, count(*) AS count_rows, count(gap_seconds) AS matched_rows,
       count(gap_seconds) / count(*) AS share,
       CAST(list_sort(list(gap_seconds) FILTER (WHERE gap_seconds IS NOT NULL))[CAST(ceil(count(gap_seconds) / 2) AS BIGINT)] AS BIGINT)
         AS median_gap_seconds
FROM tagged GROUP BY local_authoirty_ons_code
"""

