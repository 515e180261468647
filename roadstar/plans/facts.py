"""Fact loads: staging the counts, facts without weather and with the nearest weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.time import count_hour
from roadstar.operators.asof import nearest_matches
from roadstar.operators.reshape import unpivot_by_dimension
from roadstar.plans.sql_parts import (
    COUNT_HOUR_SQL,
    D_WEATHER_SQL,
    NEAREST_SQL,
    PARSED_LINES_SQL,
    STAR_SQL,
)
from roadstar.plans.weather import usable_reports
from roadstar.schemas import COUNT_COLUMNS
from roadstar.session import measured
from roadstar.sources.raw import RawInputs

AUTHORITY = "local_authoirty_ons_code"
# How far in time a report may be from a count to still describe its weather.
GAP_SECONDS = 6 * 3600

STAGED_COLUMNS = [
    "count_point_id",
    "direction_of_travel",
    "timestamp",
    AUTHORITY,
    "road_category",
    "road_type",
    *COUNT_COLUMNS,
    "shard",
]


def stage_counts(counts: DataFrame) -> DataFrame:
    """Count rows with their count hour T as ``timestamp``; descriptive columns dropped.

    Repeated rows are kept. Columns are bound by name.
    """
    return counts.withColumn("timestamp", count_hour()).select(*STAGED_COLUMNS)


def vehicle_members(d_vehicle: DataFrame) -> list[tuple[str, int]]:
    """(vehicle_type, id) of each vehicle dimension row.

    The dimension is tiny (one row per count column), so it is read to the
    driver to generate the column picker of the unpivot.
    """
    return [(r["vehicle_type"], int(r["id"])) for r in d_vehicle.select("vehicle_type", "id").collect()]


def _facts_from(
    staged: DataFrame, d_roads: DataFrame, members: list[tuple[str, int]], weather: F.Column, carry: list[str] = ()
) -> DataFrame:
    roads = d_roads.where(F.col("road_category").isNotNull()).select(
        F.col("road_category").alias("_category"), F.col("id").alias("_road_id")
    )
    with_road = staged.join(roads, staged["road_category"] == roads["_category"], "inner")
    keep = ["timestamp", AUTHORITY, "_road_id", "_weather_id", *carry]
    wide = with_road.withColumn("_weather_id", weather)
    long = unpivot_by_dimension(wide, members, keep, "vehicle_id", "vehicle_count")
    return long.select(
        "timestamp",
        AUTHORITY,
        F.col("_road_id").cast("bigint").alias("road_category"),
        F.col("vehicle_id").cast("int"),
        F.col("_weather_id").cast("bigint").alias("weather_id"),
        F.col("vehicle_count").cast("int"),
        *carry,
    )


def facts(counts: DataFrame, d_roads: DataFrame, d_vehicle: DataFrame, carry: list[str] = ()) -> DataFrame:
    """f_facts without weather: each count row melted into one fact per vehicle type.

    A count row pairs with every d_roads row of its category (a category seen
    with two road types doubles its facts; a NULL category gives none) and
    with each vehicle. NULL, zero and negative counts are kept; facts are
    never deduplicated; weather_id is NULL. The unpivot is a single Expand, and
    no count row is shuffled if ``d_roads`` is measured (see ``session.measured``)
    and small. Columns named in
    ``carry`` are passed through after the fact columns.
    """
    staged = counts.select(count_hour().alias("timestamp"), AUTHORITY, "road_category", *COUNT_COLUMNS, *carry)
    return _facts_from(staged, d_roads, vehicle_members(d_vehicle), F.lit(None).cast("bigint"), list(carry))


def weather_matches(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every nearest usable report of each distinct (authority, count hour).

    Columns: local_authoirty_ons_code, timestamp, weather_timestamp, line_id,
    conditions, gap_seconds.
    """
    return hour_matches(authority_hours(counts), lines)


def authority_hours(counts: DataFrame) -> DataFrame:
    """The authority and count hour of every count row."""
    return counts.select(AUTHORITY, count_hour().alias("timestamp"))


def hour_matches(hours: DataFrame, lines: DataFrame) -> DataFrame:
    """The matches of :func:`weather_matches` for given authority hours, repeated or not.

    The search reads the reports several times, so the log is parsed once and kept.
    """
    reports = usable_reports(lines).select(
        F.col("region").alias(AUTHORITY), "weather_timestamp", "line_id", "conditions"
    )
    reports = measured(reports)
    return nearest_matches(hours, reports, AUTHORITY, "timestamp", "weather_timestamp")


def facts_with_weather(
    counts: DataFrame,
    lines: DataFrame,
    d_roads: DataFrame,
    d_vehicle: DataFrame,
    d_weather: DataFrame,
    hours: DataFrame | None = None,
) -> DataFrame:
    """f_facts with the weather reported nearest in time in the same authority.

    Each count row's facts are repeated once per nearest report (ties on both
    sides, and repeated report lines, each give a copy); weather_id is the
    d_weather index of that report's conditions. Count rows with a NULL count
    hour, a NULL or unknown authority, or no usable report vanish.

    The nearest search runs on distinct authority hours and the matches are
    keyed to d_weather before they meet the count rows, so the one shuffle
    of count rows (on authority and hour) carries one row per count, and the
    eleven-fold unpivot happens after it. ``hours`` are the authority hours of the
    counts (see :func:`authority_hours`), if they are known already.
    """
    matches = hour_matches(authority_hours(counts) if hours is None else hours, lines)
    keyed = matches.join(d_weather.select(F.col("conditions"), F.col("index").alias("_weather_id")), "conditions").select(
        AUTHORITY, "timestamp", "_weather_id"
    )
    staged = counts.select(count_hour().alias("timestamp"), AUTHORITY, "road_category", *COUNT_COLUMNS)
    joined = staged.join(keyed, [AUTHORITY, "timestamp"], "inner")
    return _facts_from(joined, d_roads, vehicle_members(d_vehicle), F.col("_weather_id"))


def facts_of_matched(matched: DataFrame, d_roads: DataFrame, d_vehicle: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Facts of count rows that already have their count hour and one ``_weather_id`` each."""
    return _facts_from(matched, d_roads, vehicle_members(d_vehicle), F.col("_weather_id"), list(carry))


def report_gaps(matches: DataFrame) -> DataFrame:
    """The distance in seconds from each matched authority hour to its nearest reports."""
    return matches.select(AUTHORITY, "timestamp", "gap_seconds").distinct()


def gap_filled_facts(
    counts: DataFrame,
    matches: DataFrame,
    d_roads: DataFrame,
    d_vehicle: DataFrame,
    d_weather: DataFrame,
    distance_seconds: int | None = GAP_SECONDS,
) -> DataFrame:
    """Facts with weather where a report is near enough in time, and without weather elsewhere.

    ``matches`` are the nearest reports (:func:`weather_matches`). Within the distance,
    its end included, facts are repeated once per nearest report; beyond it, and where
    there is no report at all, they appear once with a NULL weather_id, so no fact is
    lost. ``gap_seconds`` follows the fact columns. No distance means no limit.
    """
    near = F.lit(True) if distance_seconds is None else F.col("gap_seconds") <= distance_seconds
    ids = d_weather.select("conditions", F.col("index").alias("_weather_id"))
    keys = [AUTHORITY, "timestamp", "gap_seconds"]
    close = matches.where(near).join(ids, "conditions").select(*keys, "_weather_id")
    far = report_gaps(matches.where(~near)).withColumn("_weather_id", F.lit(None).cast("bigint"))
    staged = counts.select(count_hour().alias("timestamp"), AUTHORITY, "road_category", *COUNT_COLUMNS)
    joined = staged.join(close.unionByName(far), [AUTHORITY, "timestamp"], "left")
    return _facts_from(joined, d_roads, vehicle_members(d_vehicle), F.col("_weather_id"), ["gap_seconds"])


def weather_loss(counts: DataFrame, matches: DataFrame, d_roads: DataFrame, distances: list[int]) -> DataFrame:
    """How many facts would go without weather at each distance (in seconds).

    ``facts_beyond`` have their nearest report farther away than the distance;
    ``facts_without_report`` have none at any distance. Counts are added up per
    authority hour before they meet the reports.
    """
    roads = d_roads.groupBy("road_category").agg((F.count(F.lit(1)) * len(COUNT_COLUMNS)).alias("_facts"))
    hours = (
        counts.groupBy(AUTHORITY, count_hour().alias("timestamp"), "road_category")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(roads, "road_category")
        .groupBy(AUTHORITY, "timestamp")
        .agg(F.sum(F.col("_rows") * F.col("_facts")).alias("_facts"))
    )
    gaps = hours.join(report_gaps(matches), [AUTHORITY, "timestamp"], "left")
    asked = F.explode(F.array(*[F.lit(d).cast("bigint") for d in distances])).alias("distance_seconds")
    beyond = F.when(F.col("gap_seconds") > F.col("distance_seconds"), F.col("_facts")).otherwise(0)
    without = F.when(F.col("gap_seconds").isNull(), F.col("_facts")).otherwise(0)
    return (
        gaps.select("gap_seconds", "_facts", asked)
        .groupBy("distance_seconds")
        .agg(F.sum(beyond).alias("facts_beyond"), F.sum(without).alias("facts_without_report"))
    )


def load_stage_counts(spark: SparkSession, location: str) -> DataFrame:
    """Staged count rows from an input location."""
    return stage_counts(RawInputs.at(spark, location).counts())


STAGE_COUNTS_SQL = f"""
SELECT count_point_id, direction_of_travel, {COUNT_HOUR_SQL} AS timestamp, local_authoirty_ons_code,
       road_category, road_type, {", ".join(COUNT_COLUMNS)}, shard
FROM traffic_counts
"""

FACTS_SQL = f"WITH {STAR_SQL} SELECT * FROM f_facts"

FACTS_WITH_WEATHER_SQL = f"""
WITH {PARSED_LINES_SQL}, {D_WEATHER_SQL}, {NEAREST_SQL}, {STAR_SQL}
SELECT f.timestamp, f.local_authoirty_ons_code, f.road_category, f.vehicle_id,
       w.index AS weather_id, f.vehicle_count
FROM f_facts f
JOIN nearest n ON n.local_authoirty_ons_code = f.local_authoirty_ons_code AND n.timestamp = f.timestamp
JOIN d_weather w ON w.conditions = n.conditions
"""

WEATHER_GAP_FILLED_FACTS_SQL = f"""
WITH {PARSED_LINES_SQL}, {D_WEATHER_SQL}, {NEAREST_SQL}, {STAR_SQL},
gaps AS (SELECT DISTINCT local_authoirty_ons_code, timestamp, gap_seconds FROM nearest)
SELECT f.timestamp, f.local_authoirty_ons_code, f.road_category, f.vehicle_id, w.index AS weather_id, f.vehicle_count, n.gap_seconds
FROM f_facts f JOIN nearest n USING (local_authoirty_ons_code, timestamp) JOIN d_weather w USING (conditions)
WHERE n.gap_seconds <= {GAP_SECONDS}
UNION ALL
SELECT f.timestamp, f.local_authoirty_ons_code, f.road_category, f.vehicle_id, NULL, f.vehicle_count, g.gap_seconds
FROM f_facts f LEFT JOIN gaps g USING (local_authoirty_ons_code, timestamp)
WHERE g.gap_seconds IS NULL OR g.gap_seconds > {GAP_SECONDS}
"""
