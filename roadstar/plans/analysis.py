"""Traffic analyses over the counts and the star schema.

All aggregate with map-side combining before any shuffle; windows run over
already-aggregated rows (hours, days, roads or authorities of a group), never
over raw count rows, so a hot authority does not pull its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions.counts import all_sum, hgv_sum, motor_sum
from roadstar.functions.time import calendar_parts, count_hour, day_kind, utc_date
from roadstar.plans.dimensions import dim_geography
from roadstar.plans.facts import AUTHORITY
from roadstar.plans.sql_parts import (
    ALL_SUM_SQL,
    COUNT_HOUR_SQL,
    GEOGRAPHY_SQL,
    HGV_SUM_SQL,
    MOTOR_SUM_SQL,
    STAR_SQL,
)
from roadstar.plans.star import CALENDAR, Star
from roadstar.schemas import VEHICLES
from roadstar.session import measured, scratch_path
from roadstar.sources.raw import RawInputs
from roadstar.sources.slices import open_files


def _with_hour(counts: DataFrame) -> DataFrame:
    return counts.withColumn("timestamp", count_hour()).withColumn("_m", motor_sum())


def daily_traffic(counts: DataFrame) -> DataFrame:
    """Motor vehicles, pedal cycles, rows and count points per authority and day."""
    rows = _with_hour(counts).where(F.col("timestamp").isNotNull())
    return rows.groupBy(AUTHORITY, utc_date("timestamp").alias("count_day")).agg(
        F.sum("_m").alias("motor_vehicles"),
        F.sum(F.col("pedal_cycles").cast("bigint")).alias("pedal_cycles"),
        F.count(F.lit(1)).alias("count_rows"),
        F.countDistinct("count_point_id").alias("count_points"),
    )


def peak_hours(counts: DataFrame) -> DataFrame:
    """Per road category, every hour of day attaining the highest mean motor traffic per row."""
    rows = counts.where(F.col("road_category").isNotNull() & F.col("hour").between(0, 23)).withColumn("_m", motor_sum())
    per_hour = rows.groupBy("road_category", "hour").agg(F.avg("_m").alias("_mean"), F.count(F.lit(1)).alias("rows"))
    best = per_hour.withColumn("_best", F.max("_mean").over(Window.partitionBy("road_category")))
    return best.where(F.col("_mean") == F.col("_best")).select(
        "road_category", F.col("hour").alias("peak_hour"), F.col("_mean").alias("mean_motor_vehicles"), "rows"
    )


def vehicle_mix(f_facts: DataFrame, d_geography: DataFrame, d_vehicle: DataFrame) -> DataFrame:
    """Share of each vehicle category in all counted vehicles per region and year."""
    geo = d_geography.select(F.col("local_authority_ons_code").alias(AUTHORITY), "region_name")
    veh = F.broadcast(d_vehicle.select(F.col("id").alias("vehicle_id"), "vehicle_category"))
    joined = f_facts.where(F.col("timestamp").isNotNull()).join(geo, AUTHORITY).join(veh, "vehicle_id")
    per = joined.groupBy("region_name", F.year("timestamp").alias("year"), "vehicle_category").agg(
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).alias("vehicles")
    )
    total = F.sum("vehicles").over(Window.partitionBy("region_name", "year"))
    return per.withColumn("share", F.when(total != 0, F.col("vehicles") / total))


def hgv_share(counts: DataFrame) -> DataFrame:
    """Heavy goods vehicles and motor traffic per road category, road type and year."""
    rows = counts.withColumn("timestamp", count_hour()).where(F.col("timestamp").isNotNull())
    per = rows.groupBy("road_category", "road_type", F.year("timestamp").alias("year")).agg(
        F.sum(hgv_sum()).alias("hgvs"), F.sum(motor_sum()).alias("motor_vehicles")
    )
    return per.withColumn(
        "hgv_share", F.when(F.col("motor_vehicles") != 0, F.col("hgvs") / F.col("motor_vehicles"))
    )


def top_authorities(counts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` authorities by motor vehicles counted in each year."""
    rows = _with_hour(counts).where(F.col("timestamp").isNotNull() & F.col(AUTHORITY).isNotNull())
    per = rows.groupBy(F.year("timestamp").alias("year"), AUTHORITY).agg(F.sum("_m").alias("motor_vehicles"))
    order = Window.partitionBy("year").orderBy(F.col("motor_vehicles").desc(), F.col(AUTHORITY).asc())
    ranked = per.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("year", "rank", AUTHORITY, "motor_vehicles")


def yearly_growth(counts: DataFrame) -> DataFrame:
    """Mean hourly motor traffic per authority and year against the year before."""
    rows = _with_hour(counts).where(F.col("timestamp").isNotNull() & F.col(AUTHORITY).isNotNull())
    means = rows.groupBy(AUTHORITY, F.year("timestamp").alias("year")).agg(F.avg("_m").alias("_mean"))
    prev = means.select(AUTHORITY, (F.col("year") + 1).alias("year"), F.col("_mean").alias("previous_mean"))
    cur = means.select(AUTHORITY, "year", F.col("_mean").alias("current_mean"))
    joined = cur.join(prev, [AUTHORITY, "year"])
    return joined.select(
        AUTHORITY,
        "year",
        "previous_mean",
        "current_mean",
        F.when(F.col("previous_mean") != 0, F.col("current_mean") / F.col("previous_mean") - 1).alias("growth"),
    )


def point_coverage(counts: DataFrame) -> DataFrame:
    """Distinct count points, counted point-days and rows per authority and year."""
    rows = counts.where(F.col("count_date").isNotNull()).withColumn("_day", utc_date("count_date"))
    return rows.groupBy(AUTHORITY, F.year("count_date").alias("year")).agg(
        F.countDistinct("count_point_id").alias("count_points"),
        F.countDistinct("count_point_id", "_day").alias("count_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_deliveries(counts: DataFrame) -> DataFrame:
    """One row per (point, direction, day, hour): the latest delivery, then the larger motor total.

    Exact repeats collapse, and a corrected re-delivery replaces the first.
    Returns count_point_id, direction_of_travel, count_day, hour and ``_m``.
    """
    rows = counts.where(F.col("count_date").isNotNull()).withColumn("_m", motor_sum()).withColumn("count_day", utc_date("count_date"))
    return rows.groupBy("count_point_id", "direction_of_travel", "count_day", "hour").agg(
        F.max(F.struct("received_at", "_m")).getField("_m").alias("_m")
    )


def direction_imbalance(counts: DataFrame) -> DataFrame:
    """Motor traffic of the two directions at each two-way count point and day."""
    per_dir = latest_deliveries(counts).groupBy("count_point_id", "count_day", "direction_of_travel").agg(
        F.sum("_m").alias("_motor")
    )
    pairs = per_dir.groupBy("count_point_id", "count_day").agg(
        F.count(F.lit(1)).alias("_dirs"),
        F.min(F.struct("direction_of_travel", "_motor")).alias("_a"),
        F.max(F.struct("direction_of_travel", "_motor")).alias("_b"),
    )
    a, b = F.col("_a._motor"), F.col("_b._motor")
    return pairs.where(F.col("_dirs") == 2).select(
        "count_point_id",
        "count_day",
        F.col("_a.direction_of_travel").alias("direction_a"),
        F.col("_b.direction_of_travel").alias("direction_b"),
        a.alias("motor_a"),
        b.alias("motor_b"),
        F.when(a + b != 0, F.abs(a - b) / (a + b)).alias("imbalance"),
    )


def weekday_profile(counts: DataFrame) -> DataFrame:
    """Mean motor traffic per row by road category, weekday or weekend, and hour of day."""
    rows = _with_hour(counts).where(F.col("timestamp").isNotNull() & F.col("road_category").isNotNull())
    return rows.groupBy("road_category", day_kind("timestamp").alias("day_kind"), F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_m").alias("mean_motor_vehicles")
    )


def rolling_week(counts: DataFrame) -> DataFrame:
    """Seven-day moving total of motor vehicles per authority, for each day with counts."""
    daily = (
        daily_traffic(counts)
        .where(F.col(AUTHORITY).isNotNull())
        .select(AUTHORITY, "count_day", F.col("motor_vehicles").alias("daily_total"))
    )
    week = (
        Window.partitionBy(AUTHORITY)
        .orderBy(F.unix_date("count_day"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily.select(
        AUTHORITY,
        "count_day",
        "daily_total",
        F.sum("daily_total").over(week).alias("rolling_7day"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_with_counts"),
    )


def road_ranks(counts: DataFrame) -> DataFrame:
    """Named roads of each authority ranked by motor vehicles (dense rank)."""
    rows = counts.where(F.col(AUTHORITY).isNotNull()).withColumn("_m", motor_sum())
    per = rows.groupBy(AUTHORITY, "road_name").agg(F.sum("_m").alias("motor_vehicles"))
    order = Window.partitionBy(AUTHORITY).orderBy(F.col("motor_vehicles").desc())
    return per.withColumn("road_rank", F.dense_rank().over(order))


def vehicle_km(counts: DataFrame) -> DataFrame:
    """Vehicle-kilometres per road category and year: counts times link length."""
    rows = counts.withColumn("timestamp", count_hour()).where(
        F.col("timestamp").isNotNull() & F.col("link_length_km").isNotNull()
    )
    return rows.groupBy("road_category", F.year("timestamp").alias("year")).agg(
        F.sum(all_sum() * F.col("link_length_km")).alias("vehicle_km"),
        F.sum(motor_sum() * F.col("link_length_km")).alias("motor_vehicle_km"),
        F.countDistinct("count_point_id").alias("links"),
    )


def volume_cube(counts: DataFrame, d_geography: DataFrame) -> DataFrame:
    """Motor vehicle totals over every subset of region, road category and year.

    grouping_level adds 4 when region is rolled up, 2 for road category and
    1 for year, which tells a rolled-up NULL from a real one.
    """
    geo = d_geography.select(F.col("local_authority_ons_code").alias(AUTHORITY), "region_name")
    rows = _with_hour(counts).where(F.col("timestamp").isNotNull()).join(geo, AUTHORITY)
    rows = rows.withColumn("year", F.year("timestamp"))
    return rows.cube("region_name", "road_category", "year").agg(
        F.grouping_id().cast("int").alias("grouping_level"), F.sum("_m").alias("motor_vehicles")
    )


def hourly_pivot(f_facts: DataFrame, d_time: DataFrame, d_vehicle: DataFrame) -> DataFrame:
    """One row per hour of day with one total column per vehicle type, in id order."""
    veh = F.broadcast(d_vehicle.select(F.col("id").alias("vehicle_id"), "vehicle_type"))
    joined = f_facts.join(d_time.select("timestamp", "hour"), "timestamp").join(veh, "vehicle_id")
    names = [t for _, t, _, _ in VEHICLES]
    return joined.groupBy("hour").pivot("vehicle_type", names).agg(F.sum("vehicle_count")).select("hour", *names)


def busiest_points(counts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` count points by mean motor traffic per counted hour."""
    rows = counts.where(F.col("hour").isNotNull()).withColumn("_m", motor_sum())
    per = rows.groupBy("count_point_id").agg(F.avg("_m").alias("mean_motor_vehicles"), F.count(F.lit(1)).alias("rows"))
    order = [F.col("mean_motor_vehicles").desc(), F.col("count_point_id").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "count_point_id", "mean_motor_vehicles", "rows")


def denormalize(timed_facts: DataFrame, d_roads: DataFrame, d_vehicle: DataFrame, d_geography: DataFrame) -> DataFrame:
    """Every fact with its time, road, vehicle and geography attributes in one wide row.

    The facts carry the calendar of their hour already (see ``Star.f_facts``).
    """
    roads = d_roads.select(F.col("id").alias("_road_id"), F.col("road_category").alias("_category"), "road_type")
    veh = F.broadcast(d_vehicle.select(F.col("id").alias("vehicle_id"), "vehicle_type", "vehicle_category", "has_engine"))
    geo = d_geography.select(F.col("local_authority_ons_code").alias(AUTHORITY), "local_authority_name", "region_name")
    joined = (
        timed_facts.join(roads, timed_facts["road_category"] == roads["_road_id"])
        .join(veh, "vehicle_id")
        .join(geo, AUTHORITY, "left")
    )
    return joined.select(
        "timestamp", *[F.col(n).alias(c) for n, c in CALENDAR.items()], AUTHORITY, "local_authority_name", "region_name",
        F.col("_category").alias("road_category"), "road_type", "vehicle_type", "vehicle_category", "has_engine",
        "vehicle_count",
    )


DENORMALIZED_COLUMNS = [
    "timestamp", "year", "month", "day", "hour", AUTHORITY, "local_authority_name", "region_name",
    "road_category", "road_type", "vehicle_type", "vehicle_category", "has_engine", "vehicle_count",
]


def write_denormalized(wide: DataFrame, path: str) -> None:
    """Write the wide fact table as Parquet partitioned by year, several years at once instead of sorting all rows."""
    with open_files(wide.sparkSession):
        wide.write.mode("errorifexists").partitionBy("year").parquet(path)


def hourly_calendar(counts: DataFrame) -> DataFrame:
    """Every whole UTC hour from the first to the last count hour, with how many rows count it.

    The hours are generated by ``spark.range`` across the cluster from the two
    bounds, so the calendar is never built in one task.
    """
    spark = counts.sparkSession
    per_hour = counts.select(count_hour().alias("timestamp")).where(F.col("timestamp").isNotNull()).groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("count_rows")
    )
    bounds = per_hour.agg(F.min(F.unix_seconds("timestamp")).alias("lo"), F.max(F.unix_seconds("timestamp")).alias("hi")).first()
    if bounds["lo"] is None:
        hours = spark.range(0).select(F.timestamp_seconds(F.col("id")).alias("timestamp"))
    else:
        n = (bounds["hi"] - bounds["lo"]) // 3600 + 1
        hours = spark.range(n).select(F.timestamp_seconds(F.lit(bounds["lo"]) + F.col("id") * 3600).alias("timestamp"))
    joined = hours.join(per_hour, "timestamp", "left")
    return joined.select(
        "timestamp",
        *calendar_parts("timestamp"),
        (F.weekday("timestamp") + 1).alias("weekday"),
        F.col("count_rows").isNotNull().alias("has_counts"),
        F.coalesce("count_rows", F.lit(0)).alias("count_rows"),
    )


def cycling_ranks(counts: DataFrame, d_geography: DataFrame) -> DataFrame:
    """Authorities ranked within region and year by the share of pedal cycles in all vehicles."""
    geo = d_geography.select(F.col("local_authority_ons_code").alias(AUTHORITY), "region_name")
    rows = counts.withColumn("timestamp", count_hour()).where(F.col("timestamp").isNotNull()).join(geo, AUTHORITY)
    per = rows.groupBy("region_name", F.year("timestamp").alias("year"), AUTHORITY).agg(
        F.sum(F.coalesce(F.col("pedal_cycles").cast("bigint"), F.lit(0))).alias("cycles"),
        F.sum(all_sum()).alias("vehicles"),
    )
    per = per.withColumn("cycle_share", F.when(F.col("vehicles") != 0, F.col("cycles") / F.col("vehicles")))
    order = Window.partitionBy("region_name", "year").orderBy(F.col("cycle_share").desc_nulls_last())
    return per.withColumn("share_rank", F.rank().over(order))


def one_way_points(counts: DataFrame) -> DataFrame:
    """Count points only ever counted in one direction, with their road and authority."""
    per = counts.groupBy("count_point_id").agg(
        F.countDistinct("direction_of_travel").alias("_dirs"),
        F.min("direction_of_travel").alias("direction"),
        F.count(F.lit(1)).alias("rows"),
        F.min("road_name").alias("road_name"),
        F.min(AUTHORITY).alias(AUTHORITY),
    )
    return per.where(F.col("_dirs") == 1).drop("_dirs")


def region_volumes(counts: DataFrame, authority_files: DataFrame) -> DataFrame:
    """Motor traffic per region and year, by the boundaries in force on the day and by the latest ones.

    An issue of the authority files is in force from its date until the authority's next
    issue. A count goes once to every region that the issue names, or to region NULL if
    it names none. Counts are added up per authority and day before they meet the issues.
    """
    code = F.col("local_authority_ons_code").alias("_code")
    by_issue = Window.partitionBy("_code").orderBy("issued_at")
    issues = measured(
        authority_files.groupBy(code, "issued_at")
        .agg(F.collect_set("region_ons_code").alias("_regions"))
        .withColumn("_until", F.lead("issued_at").over(by_issue))
    )
    days = (
        counts.where(F.col("count_date").isNotNull())
        .groupBy(AUTHORITY, F.date_trunc("DAY", "count_date").alias("_day"))
        .agg(F.sum(F.col("all_motor_vehicles").cast("bigint")).alias("_motor"))
    )
    same = F.col(AUTHORITY) == F.col("_code")
    current = F.col("_until").isNull()
    in_force = days.join(issues, same & (F.col("issued_at") <= F.col("_day")) & (current | (F.col("_day") < F.col("_until"))), "left")
    latest = days.join(issues.where(current), same, "left")

    def placed(rows: DataFrame, name: str, other: str) -> DataFrame:
        region = F.explode_outer("_regions").alias("region_ons_code")
        year = F.year("_day").alias("year")
        return rows.select(region, year, F.col("_motor").alias(name), F.lit(0).cast("bigint").alias(other))

    both = placed(in_force, "motor_in_force", "motor_latest").unionByName(placed(latest, "motor_latest", "motor_in_force"))
    return both.groupBy("region_ons_code", "year").agg(
        F.coalesce(F.sum("motor_in_force"), F.lit(0)).alias("motor_in_force"),
        F.coalesce(F.sum("motor_latest"), F.lit(0)).alias("motor_latest"),
    )


def daily_traffic_by_authority(spark: SparkSession, location: str) -> DataFrame:
    return daily_traffic(RawInputs.at(spark, location).counts())


def peak_hour_by_road_category(spark: SparkSession, location: str) -> DataFrame:
    return peak_hours(RawInputs.at(spark, location).counts())


def vehicle_mix_by_region(spark: SparkSession, location: str) -> DataFrame:
    s = Star(RawInputs.at(spark, location))
    return vehicle_mix(s.f_facts(), s.d_geography(), s.d_vehicle())


def hgv_share_by_road_type(spark: SparkSession, location: str) -> DataFrame:
    return hgv_share(RawInputs.at(spark, location).counts())


def top_authorities_by_year(spark: SparkSession, location: str) -> DataFrame:
    return top_authorities(RawInputs.at(spark, location).counts())


def year_over_year_growth(spark: SparkSession, location: str) -> DataFrame:
    return yearly_growth(RawInputs.at(spark, location).counts())


def count_point_coverage(spark: SparkSession, location: str) -> DataFrame:
    return point_coverage(RawInputs.at(spark, location).counts())


def direction_balance(spark: SparkSession, location: str) -> DataFrame:
    return direction_imbalance(RawInputs.at(spark, location).counts())


def weekday_weekend_profile(spark: SparkSession, location: str) -> DataFrame:
    return weekday_profile(RawInputs.at(spark, location).counts())


def rolling_7day_volume(spark: SparkSession, location: str) -> DataFrame:
    return rolling_week(RawInputs.at(spark, location).counts())


def rank_roads_within_authority(spark: SparkSession, location: str) -> DataFrame:
    return road_ranks(RawInputs.at(spark, location).counts())


def vehicle_km_by_road_category(spark: SparkSession, location: str) -> DataFrame:
    return vehicle_km(RawInputs.at(spark, location).counts())


def volume_cube_region_road_year(spark: SparkSession, location: str) -> DataFrame:
    s = Star(RawInputs.at(spark, location))
    return volume_cube(s.counts(), s.d_geography())


def hourly_vehicle_pivot(spark: SparkSession, location: str) -> DataFrame:
    s = Star(RawInputs.at(spark, location))
    return hourly_pivot(s.f_facts(), s.d_time(), s.d_vehicle())


def busiest_count_points(spark: SparkSession, location: str) -> DataFrame:
    return busiest_points(RawInputs.at(spark, location).counts())


def volume_by_region_in_force(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return region_volumes(i.counts(), i.authority_files())


def denormalized_facts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The wide fact table, written partitioned by year and read back."""
    s = Star(RawInputs.at(spark, location))
    wide = denormalize(s.f_facts(timed=True), s.d_roads(), s.d_vehicle(), measured(s.d_geography()))
    target = output or scratch_path(spark, "denormalized-facts")
    write_denormalized(wide, f"{target}/facts_wide")
    return spark.read.parquet(f"{target}/facts_wide").select(*DENORMALIZED_COLUMNS)


def full_hourly_calendar(spark: SparkSession, location: str) -> DataFrame:
    return hourly_calendar(RawInputs.at(spark, location).counts())


def cycling_share_rank(spark: SparkSession, location: str) -> DataFrame:
    s = Star(RawInputs.at(spark, location))
    return cycling_ranks(s.counts(), s.d_geography())


def one_way_count_points(spark: SparkSession, location: str) -> DataFrame:
    return one_way_points(RawInputs.at(spark, location).counts())


_T = COUNT_HOUR_SQL
_M = MOTOR_SUM_SQL

DAILY_TRAFFIC_BY_AUTHORITY_SQL = f"""
SELECT local_authoirty_ons_code, CAST({_T} AS DATE) AS count_day, sum({_M}) AS motor_vehicles,
       sum(pedal_cycles) AS pedal_cycles, count(*) AS count_rows, count(DISTINCT count_point_id) AS count_points
FROM traffic_counts WHERE {_T} IS NOT NULL GROUP BY 1, 2
"""

PEAK_HOUR_BY_ROAD_CATEGORY_SQL = f"""
WITH per AS (
  SELECT road_category, hour, avg({_M}) AS mean_m, count(*) AS rows
  FROM traffic_counts WHERE road_category IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY 1, 2
)
SELECT road_category, hour AS peak_hour, mean_m AS mean_motor_vehicles, rows
FROM per QUALIFY mean_m = max(mean_m) OVER (PARTITION BY road_category)
"""

VEHICLE_MIX_BY_REGION_SQL = f"""
WITH {STAR_SQL}, {GEOGRAPHY_SQL},
per AS (
  SELECT g.region_name, CAST(year(f.timestamp) AS INTEGER) AS year, v.vehicle_category,
         CAST(coalesce(sum(f.vehicle_count), 0) AS BIGINT) AS vehicles
  FROM f_facts f JOIN d_geography g ON f.local_authoirty_ons_code = g.local_authority_ons_code
  JOIN d_vehicle v ON f.vehicle_id = v.id
  WHERE f.timestamp IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(vehicles) OVER (PARTITION BY region_name, year) <> 0
               THEN vehicles / sum(vehicles) OVER (PARTITION BY region_name, year) END AS share
FROM per
"""

HGV_SHARE_BY_ROAD_TYPE_SQL = f"""
SELECT road_category, road_type, CAST(year({_T}) AS INTEGER) AS year, sum({HGV_SUM_SQL}) AS hgvs,
       sum({_M}) AS motor_vehicles,
       CASE WHEN sum({_M}) <> 0 THEN sum({HGV_SUM_SQL}) / sum({_M}) END AS hgv_share
FROM traffic_counts WHERE {_T} IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_AUTHORITIES_BY_YEAR_SQL = f"""
WITH per AS (
  SELECT CAST(year({_T}) AS INTEGER) AS year, local_authoirty_ons_code, sum({_M}) AS motor_vehicles
  FROM traffic_counts WHERE {_T} IS NOT NULL AND local_authoirty_ons_code IS NOT NULL GROUP BY 1, 2
)
SELECT year, CAST(rank AS INTEGER) AS rank, local_authoirty_ons_code, CAST(motor_vehicles AS BIGINT) AS motor_vehicles FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY motor_vehicles DESC, local_authoirty_ons_code) AS rank FROM per
) WHERE rank <= 10
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH m AS (
  SELECT local_authoirty_ons_code, CAST(year({_T}) AS INTEGER) AS year, avg({_M}) AS mean_m
  FROM traffic_counts WHERE {_T} IS NOT NULL AND local_authoirty_ons_code IS NOT NULL GROUP BY 1, 2
)
SELECT c.local_authoirty_ons_code, c.year, p.mean_m AS previous_mean, c.mean_m AS current_mean,
       CASE WHEN p.mean_m <> 0 THEN c.mean_m / p.mean_m - 1 END AS growth
FROM m c JOIN m p ON p.local_authoirty_ons_code = c.local_authoirty_ons_code AND p.year = c.year - 1
"""

COUNT_POINT_COVERAGE_SQL = """
SELECT local_authoirty_ons_code, CAST(year(count_date) AS INTEGER) AS year,
       count(DISTINCT count_point_id) AS count_points,
       count(DISTINCT (count_point_id, CAST(count_date AS DATE))) AS count_days, count(*) AS rows
FROM traffic_counts WHERE count_date IS NOT NULL GROUP BY 1, 2
"""

DIRECTION_BALANCE_SQL = f"""
WITH latest AS (
  SELECT count_point_id, direction_of_travel, CAST(count_date AS DATE) AS count_day, hour,
         arg_max({_M}, (received_at, {_M})) AS m
  FROM traffic_counts WHERE count_date IS NOT NULL GROUP BY 1, 2, 3, 4
),
per_dir AS (SELECT count_point_id, count_day, direction_of_travel, sum(m) AS motor FROM latest GROUP BY 1, 2, 3),
pairs AS (
  SELECT count_point_id, count_day, count(*) AS dirs,
         min(direction_of_travel) AS direction_a, max(direction_of_travel) AS direction_b,
         arg_min(motor, direction_of_travel) AS motor_a, arg_max(motor, direction_of_travel) AS motor_b
  FROM per_dir GROUP BY 1, 2
)
SELECT count_point_id, count_day, direction_a, direction_b, CAST(motor_a AS BIGINT) AS motor_a,
       CAST(motor_b AS BIGINT) AS motor_b,
       CASE WHEN motor_a + motor_b <> 0 THEN abs(motor_a - motor_b) / (motor_a + motor_b) END AS imbalance
FROM pairs WHERE dirs = 2
"""

WEEKDAY_WEEKEND_PROFILE_SQL = f"""
SELECT road_category, CASE WHEN dayofweek({_T}) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       CAST(hour({_T}) AS INTEGER) AS hour, count(*) AS rows, avg({_M}) AS mean_motor_vehicles
FROM traffic_counts WHERE {_T} IS NOT NULL AND road_category IS NOT NULL GROUP BY 1, 2, 3
"""

ROLLING_7DAY_VOLUME_SQL = f"""
WITH d AS (
  SELECT local_authoirty_ons_code, CAST({_T} AS DATE) AS count_day, sum({_M}) AS daily_total
  FROM traffic_counts WHERE {_T} IS NOT NULL AND local_authoirty_ons_code IS NOT NULL GROUP BY 1, 2
)
SELECT a.local_authoirty_ons_code, a.count_day, a.daily_total, sum(b.daily_total) AS rolling_7day,
       CAST(count(*) AS INTEGER) AS days_with_counts
FROM d a JOIN d b ON a.local_authoirty_ons_code = b.local_authoirty_ons_code
 AND b.count_day BETWEEN a.count_day - 6 AND a.count_day
GROUP BY 1, 2, 3
"""

RANK_ROADS_WITHIN_AUTHORITY_SQL = f"""
WITH per AS (
  SELECT local_authoirty_ons_code, road_name, sum({_M}) AS motor_vehicles
  FROM traffic_counts WHERE local_authoirty_ons_code IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY local_authoirty_ons_code ORDER BY motor_vehicles DESC) AS INTEGER) AS road_rank
FROM per
"""

VEHICLE_KM_BY_ROAD_CATEGORY_SQL = f"""
SELECT road_category, CAST(year({_T}) AS INTEGER) AS year, sum({ALL_SUM_SQL} * link_length_km) AS vehicle_km,
       sum({_M} * link_length_km) AS motor_vehicle_km, count(DISTINCT count_point_id) AS links
FROM traffic_counts WHERE {_T} IS NOT NULL AND link_length_km IS NOT NULL GROUP BY 1, 2
"""

VOLUME_CUBE_REGION_ROAD_YEAR_SQL = f"""
WITH {GEOGRAPHY_SQL},
r AS (
  SELECT g.region_name, c.road_category, CAST(year({_T}) AS INTEGER) AS year, {_M} AS m
  FROM traffic_counts c JOIN d_geography g ON c.local_authoirty_ons_code = g.local_authority_ons_code
  WHERE {_T} IS NOT NULL
)
SELECT region_name, road_category, year, CAST(grouping(region_name, road_category, year) AS INTEGER) AS grouping_level,
       sum(m) AS motor_vehicles
FROM r GROUP BY CUBE (region_name, road_category, year)
"""

HOURLY_VEHICLE_PIVOT_SQL = f"""
WITH {STAR_SQL}
SELECT t.hour, {", ".join(f"CAST(sum(f.vehicle_count) FILTER (WHERE v.vehicle_type = '{n}') AS BIGINT) AS {n}" for _, n, _, _ in VEHICLES)}
FROM f_facts f JOIN d_time t ON f.timestamp = t.timestamp JOIN d_vehicle v ON f.vehicle_id = v.id
GROUP BY t.hour
"""

BUSIEST_COUNT_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_motor_vehicles DESC, count_point_id) AS INTEGER) AS rank, *
FROM (SELECT count_point_id, avg({_M}) AS mean_motor_vehicles, count(*) AS rows
      FROM traffic_counts WHERE hour IS NOT NULL GROUP BY 1)
ORDER BY mean_motor_vehicles DESC, count_point_id LIMIT 20
"""

FULL_HOURLY_CALENDAR_SQL = f"""
WITH per AS (SELECT {_T} AS t, count(*) AS n FROM traffic_counts WHERE {_T} IS NOT NULL GROUP BY 1),
hours AS (SELECT unnest(generate_series((SELECT min(t) FROM per), (SELECT max(t) FROM per), INTERVAL 1 HOUR)) AS t)
SELECT h.t AS timestamp, CAST(year(h.t) AS INTEGER) AS year, CAST(month(h.t) AS INTEGER) AS month,
       CAST(day(h.t) AS INTEGER) AS day, CAST(hour(h.t) AS INTEGER) AS hour, CAST(isodow(h.t) AS INTEGER) AS weekday,
       per.n IS NOT NULL AS has_counts, coalesce(per.n, 0) AS count_rows
FROM hours h LEFT JOIN per ON per.t = h.t
"""

CYCLING_SHARE_RANK_SQL = f"""
WITH {GEOGRAPHY_SQL},
per AS (
  SELECT g.region_name, CAST(year({_T}) AS INTEGER) AS year, c.local_authoirty_ons_code,
         sum(coalesce(CAST(c.pedal_cycles AS BIGINT), 0)) AS cycles, sum({ALL_SUM_SQL}) AS vehicles
  FROM traffic_counts c JOIN d_geography g ON c.local_authoirty_ons_code = g.local_authority_ons_code
  WHERE {_T} IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN vehicles <> 0 THEN cycles / vehicles END AS cycle_share,
       CAST(rank() OVER (PARTITION BY region_name, year ORDER BY CASE WHEN vehicles <> 0 THEN cycles / vehicles END DESC NULLS LAST) AS INTEGER) AS share_rank
FROM per
"""

ONE_WAY_COUNT_POINTS_SQL = """
SELECT count_point_id, min(direction_of_travel) AS direction, count(*) AS rows, min(road_name) AS road_name,
       min(local_authoirty_ons_code) AS local_authoirty_ons_code
FROM traffic_counts GROUP BY 1 HAVING count(DISTINCT direction_of_travel) = 1
"""

DENORMALIZED_FACTS_SQL = f"""
WITH {STAR_SQL}, {GEOGRAPHY_SQL}
SELECT f.timestamp, t.year, t.month, t.day, t.hour, f.local_authoirty_ons_code, g.local_authority_name, g.region_name,
       r.road_category, r.road_type, v.vehicle_type, v.vehicle_category, v.has_engine, f.vehicle_count
FROM f_facts f JOIN d_time t ON f.timestamp = t.timestamp JOIN d_roads r ON f.road_category = r.id
JOIN d_vehicle v ON f.vehicle_id = v.id
LEFT JOIN d_geography g ON f.local_authoirty_ons_code = g.local_authority_ons_code
"""

VOLUME_BY_REGION_IN_FORCE_SQL = """
WITH days AS (
  SELECT local_authoirty_ons_code AS code, date_trunc('day', count_date) AS day, sum(all_motor_vehicles) AS motor
  FROM traffic_counts WHERE count_date IS NOT NULL GROUP BY ALL
),
dated AS (
  SELECT code, day, motor, max(issued_at) FILTER (WHERE issued_at <= day) AS in_force, max(issued_at) AS latest
  FROM days LEFT JOIN authority_files ON local_authority_ons_code = code GROUP BY ALL
),
named AS (
  SELECT DISTINCT local_authority_ons_code AS code, issued_at, region_ons_code FROM authority_files WHERE region_ons_code IS NOT NULL
)
SELECT region_ons_code, CAST(year(day) AS INTEGER) AS year, CAST(sum(a) AS BIGINT) AS motor_in_force, CAST(sum(b) AS BIGINT) AS motor_latest
FROM (
  SELECT n.region_ons_code, day, motor AS a, 0 AS b FROM dated d LEFT JOIN named n ON n.code = d.code AND n.issued_at = d.in_force
  UNION ALL
  SELECT n.region_ons_code, day, 0, motor FROM dated d LEFT JOIN named n ON n.code = d.code AND n.issued_at = d.latest
)
GROUP BY ALL
"""
