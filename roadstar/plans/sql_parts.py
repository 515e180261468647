"""DuckDB SQL fragments shared by the SQL stated with the jobs.

The SQL stated with each job says, over the raw tables registered as views under their
own names, what a job returns; tests run it in DuckDB and compare. These
fragments are the shared definitions: the count hour, vehicle sums, the
weather line pattern and the star-schema tables.
"""

from __future__ import annotations

from roadstar.schemas import COUNT_COLUMNS, HGV_COLUMNS, MOTOR_COLUMNS, VEHICLES


def _sum(cols: list[str]) -> str:
    return "(" + " + ".join(f"coalesce(CAST({c} AS BIGINT), 0)" for c in cols) + ")"


# T: midnight of count_date's date plus hour hours.
COUNT_HOUR_SQL = "(date_trunc('day', count_date) + to_hours(hour))"
MOTOR_SUM_SQL = _sum(MOTOR_COLUMNS)
HGV_SUM_SQL = _sum(HGV_COLUMNS)
ALL_SUM_SQL = _sum(COUNT_COLUMNS)

WEATHER_PATTERN_SQL = (
    "In the region of ([A-Z0-9]+|null) on ([0-9]{2}/[0-9]{2}/[0-9]{4}|null) "
    "at ([0-9:]+|null) the following weather conditions were reported: ([A-Za-z ]+|null)"
)

# Well-formed log lines with their captured fields and parsed report time.
PARSED_LINES_SQL = f"""
parsed_lines AS (
  SELECT line_id,
         regexp_extract(value, '{WEATHER_PATTERN_SQL}', 1) AS region,
         regexp_extract(value, '{WEATHER_PATTERN_SQL}', 2) AS date,
         regexp_extract(value, '{WEATHER_PATTERN_SQL}', 3) AS time,
         regexp_extract(value, '{WEATHER_PATTERN_SQL}', 4) AS conditions
  FROM weather_log
  WHERE regexp_full_match(value, '{WEATHER_PATTERN_SQL}')
),
parsed_reports AS (
  SELECT line_id, region, date, time, conditions,
         CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
               AND regexp_full_match(time, '[0-9]{{2}}:[0-9]{{2}}')
              THEN CAST(try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M') AS TIMESTAMPTZ) END AS timestamp
  FROM parsed_lines
),
usable_reports AS (
  SELECT line_id, region, timestamp AS weather_timestamp, conditions
  FROM parsed_reports WHERE timestamp IS NOT NULL
)"""

VEHICLE_VALUES_SQL = ", ".join(f"({i}, '{t}', '{c}', {str(e).lower()})" for i, t, c, e in VEHICLES)

# The no-weather star schema as CTEs: d_vehicle, d_roads, d_time, f_facts.
STAR_SQL = f"""
d_vehicle AS (
  SELECT CAST(id AS INTEGER) AS id, vehicle_type, vehicle_category, has_engine
  FROM (VALUES {VEHICLE_VALUES_SQL}) v(id, vehicle_type, vehicle_category, has_engine)
),
d_roads AS (
  SELECT CAST(row_number() OVER (ORDER BY road_category ASC NULLS FIRST, road_type ASC NULLS FIRST) AS BIGINT) AS id,
         road_category, road_type
  FROM (SELECT DISTINCT road_category, road_type FROM traffic_counts)
),
d_time AS (
  SELECT DISTINCT t AS timestamp, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
         CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour
  FROM (SELECT {COUNT_HOUR_SQL} AS t FROM traffic_counts)
),
staged AS (
  SELECT {COUNT_HOUR_SQL} AS timestamp, local_authoirty_ons_code, road_category,
         {", ".join(COUNT_COLUMNS)}
  FROM traffic_counts
),
f_facts AS (
  SELECT s.timestamp, s.local_authoirty_ons_code, r.id AS road_category,
         CAST(v.id AS INTEGER) AS vehicle_id, CAST(NULL AS BIGINT) AS weather_id,
         CAST(CASE v.id {" ".join(f"WHEN {i} THEN s.{t}" for i, t, _, _ in VEHICLES)} END AS INTEGER) AS vehicle_count
  FROM staged s JOIN d_roads r ON s.road_category = r.road_category CROSS JOIN d_vehicle v
)"""

# The weather dimension.
D_WEATHER_SQL = """
d_weather AS (
  SELECT CAST(row_number() OVER (ORDER BY conditions) AS BIGINT) AS index, conditions
  FROM (SELECT DISTINCT conditions FROM parsed_lines)
)"""

# Distinct authority hours of the counts.
COUNT_PAIRS_SQL = f"""
count_pairs AS (
  SELECT DISTINCT local_authoirty_ons_code, {COUNT_HOUR_SQL} AS timestamp
  FROM traffic_counts
  WHERE local_authoirty_ons_code IS NOT NULL AND {COUNT_HOUR_SQL} IS NOT NULL
)"""

# Every nearest report of each authority hour, by brute force.
NEAREST_SQL = f"""
{COUNT_PAIRS_SQL},
candidates AS (
  SELECT p.local_authoirty_ons_code, p.timestamp, r.line_id, r.weather_timestamp, r.conditions,
         abs(epoch(r.weather_timestamp) - epoch(p.timestamp))::BIGINT AS gap_seconds
  FROM count_pairs p JOIN usable_reports r ON r.region = p.local_authoirty_ons_code
),
nearest AS (
  SELECT * FROM candidates
  QUALIFY gap_seconds = min(gap_seconds) OVER (PARTITION BY local_authoirty_ons_code, timestamp)
)"""

GEOGRAPHY_SQL = """
d_geography AS (
  SELECT a.local_authority_ons_code, a.local_authority_name, r.region_ons_code, r.region_name
  FROM authorities a JOIN regions r ON a.shard = r.shard AND a.region_ons_code = r.region_ons_code
)"""
