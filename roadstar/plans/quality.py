"""Data-quality checks of the raw inputs and of the fact load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.counts import hgv_sum, motor_sum
from roadstar.functions.time import count_hour
from roadstar.operators.reshape import unpivot_by_dimension
from roadstar.plans.dimensions import dim_geography, dim_roads, dim_vehicle
from roadstar.plans.facts import AUTHORITY, facts
from roadstar.plans.sql_parts import COUNT_HOUR_SQL, GEOGRAPHY_SQL, HGV_SUM_SQL, MOTOR_SUM_SQL, STAR_SQL
from roadstar.schemas import COUNT_COLUMNS, TRAFFIC_COUNTS, VEHICLES
from roadstar.session import measured, scratch_path
from roadstar.sources.raw import RawInputs, table_path

LATENESS_DAYS = 30

# The validation rules of the fact load, in report order.
PROBLEMS = [
    "null_timestamp",
    "hour_out_of_range",
    "null_authority",
    "unknown_authority",
    "null_road_category",
    "negative_count",
    "null_count",
    "total_mismatch",
]


def _any(conditions: list) -> F.Column:
    return reduce(lambda a, b: a | b, conditions)


def classify_counts(counts: DataFrame, authorities: DataFrame) -> DataFrame:
    """Count rows with a ``problems`` array naming every rule each row breaks (empty if none)."""
    known = authorities.select(F.col("local_authority_ons_code").alias(AUTHORITY)).distinct().withColumn("_known", F.lit(True))
    rows = counts.join(known, AUTHORITY, "left")
    checks = {
        "null_timestamp": F.col("count_date").isNull() | F.col("hour").isNull(),
        "hour_out_of_range": F.col("hour").isNotNull() & ~F.col("hour").between(0, 24),
        "null_authority": F.col(AUTHORITY).isNull(),
        "unknown_authority": F.col(AUTHORITY).isNotNull() & F.col("_known").isNull(),
        "null_road_category": F.col("road_category").isNull(),
        "negative_count": _any([F.coalesce(F.col(c) < 0, F.lit(False)) for c in COUNT_COLUMNS]),
        "null_count": _any([F.col(c).isNull() for c in COUNT_COLUMNS]),
        "total_mismatch": F.col("all_motor_vehicles").cast("bigint") != motor_sum(),
    }
    flags = F.array(*[F.when(checks[p], F.lit(p)) for p in PROBLEMS])
    return rows.withColumn("problems", F.filter(flags, lambda x: x.isNotNull())).select(*counts.columns, "problems")


def problem_counts(classified: DataFrame) -> DataFrame:
    """Rows per problem, for problems with at least one row."""
    return classified.select(F.explode("problems").alias("problem")).groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(counts: DataFrame) -> DataFrame:
    """Groups of count rows equal in every column (NULLs equal), with their number of copies."""
    return (
        counts.groupBy(*counts.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("count_point_id", "direction_of_travel", "count_date", "hour", "copies")
    )


def orphan_authorities(counts: DataFrame, authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Authority codes of count rows that d_geography does not know, and whether any authority file lists them."""
    used = counts.where(F.col(AUTHORITY).isNotNull()).groupBy(AUTHORITY).agg(F.count(F.lit(1)).alias("count_rows"))
    geo = dim_geography(authorities, regions).select(F.col("local_authority_ons_code").alias(AUTHORITY)).distinct()
    listed = authorities.select(F.col("local_authority_ons_code").alias(AUTHORITY)).distinct().withColumn("_listed", F.lit(True))
    orphans = used.join(geo, AUTHORITY, "left_anti")
    return orphans.join(listed, AUTHORITY, "left").select(
        AUTHORITY, "count_rows", F.coalesce("_listed", F.lit(False)).alias("in_authorities")
    )


def category_type_conflicts(counts: DataFrame) -> DataFrame:
    """Road categories seen with two or more road types (NULL counting as a type)."""
    pairs = counts.where(F.col("road_category").isNotNull()).groupBy("road_category", "road_type").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy("road_category")
        .agg(
            F.array_sort(F.collect_list("road_type")).alias("types"),
            F.count(F.lit(1)).alias("type_count"),
            F.sum("_n").alias("count_rows"),
        )
        .where(F.col("type_count") >= 2)
    )


def unplaced(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Authority rows with no region of the same code in their own shard's region file."""
    own = regions.select("shard", "region_ons_code").distinct()
    lost = authorities.join(own, ["shard", "region_ons_code"], "left_anti")
    other = regions.select(F.col("region_ons_code").alias("_code"), F.col("shard").alias("_shard")).distinct()
    found = lost.join(
        other, (lost["region_ons_code"] == other["_code"]) & (lost["shard"] != other["_shard"]), "left_semi"
    ).select("local_authority_ons_code", "shard", F.lit(True).alias("_elsewhere"))
    return lost.join(found, ["local_authority_ons_code", "shard"], "left").select(
        "local_authority_ons_code",
        "local_authority_id",
        "local_authority_name",
        "region_ons_code",
        "shard",
        F.coalesce("_elsewhere", F.lit(False)).alias("region_elsewhere"),
    )


def total_mismatches(counts: DataFrame) -> DataFrame:
    """Count rows whose source totals disagree with the sums of their vehicle columns."""
    return (
        counts.withColumn("motor_sum", motor_sum())
        .withColumn("hgv_sum", hgv_sum())
        .where(
            (F.col("all_motor_vehicles").cast("bigint") != F.col("motor_sum"))
            | (F.col("all_hgvs").cast("bigint") != F.col("hgv_sum"))
        )
        .select("count_point_id", "direction_of_travel", "count_date", "hour", "all_motor_vehicles", "motor_sum", "all_hgvs", "hgv_sum")
    )


def late_rows(counts: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows delivered more than ``lateness_days`` after their count hour, per shard and delivery year."""
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    late = (
        counts.withColumn("timestamp", count_hour())
        .where(F.col("timestamp").isNotNull())
        .withColumn("_delay", delay)
        .where(F.col("_delay") > F.lit(lateness_days * 86_400_000_000))
    )
    return late.groupBy("shard", F.year("received_at").alias("received_year")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(86_400_000_000)).cast("bigint").alias("max_delay_days"),
    )


def reconcile_facts(counts: DataFrame, d_roads: DataFrame, f_facts: DataFrame) -> DataFrame:
    """Vehicle totals of the source counts against the fact table, per authority and vehicle.

    The source side weights each count row by the number of road rows of its
    category, as the road lookup does; a NULL authority is a group of its own.
    """
    per_category = d_roads.where(F.col("road_category").isNotNull()).groupBy("road_category").agg(
        F.count(F.lit(1)).alias("_roads")
    )
    weighted = counts.where(F.col("road_category").isNotNull()).join(per_category, "road_category")
    sums = weighted.groupBy(AUTHORITY).agg(
        *[F.sum(F.col(c).cast("bigint") * F.col("_roads")).alias(c) for c in COUNT_COLUMNS]
    )
    source = unpivot_by_dimension(sums, [(t, i) for i, t, _, _ in VEHICLES], [AUTHORITY], "vehicle_id", "source_total")
    fact = f_facts.groupBy(AUTHORITY, "vehicle_id").agg(F.sum("vehicle_count").alias("fact_total"))
    s = source.select(F.col(AUTHORITY).alias("_sa"), F.col("vehicle_id").alias("_sv"), "source_total")
    f = fact.select(F.col(AUTHORITY).alias("_fa"), F.col("vehicle_id").alias("_fv"), "fact_total")
    joined = s.join(f, F.col("_sa").eqNullSafe(F.col("_fa")) & (F.col("_sv") == F.col("_fv")), "full_outer")
    return joined.select(
        F.coalesce("_sa", "_fa").alias(AUTHORITY),
        F.coalesce("_sv", "_fv").cast("int").alias("vehicle_id"),
        F.col("source_total").cast("bigint").alias("source_total"),
        F.col("fact_total").cast("bigint").alias("fact_total"),
        (F.col("fact_total") - F.col("source_total")).cast("bigint").alias("difference"),
    )


def validate_counts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Check the raw counts against the load's rules and report rows per problem.

    Rows without problems are written to ``<output>/staging`` and rows with
    problems, with their problem list, to ``<output>/quarantine`` (Parquet).
    ``output`` defaults to a fresh folder below the session's checkpoint folder.
    """
    inputs = RawInputs.at(spark, location)
    classified = classify_counts(inputs.counts(), inputs.authorities())
    target = output or scratch_path(spark, "validate-counts")
    classified.where(F.size("problems") == 0).drop("problems").write.mode("overwrite").parquet(f"{target}/staging")
    classified.where(F.size("problems") > 0).write.mode("overwrite").parquet(f"{target}/quarantine")
    written = spark.read.parquet(f"{target}/quarantine")
    return problem_counts(written)


def duplicate_count_rows(spark: SparkSession, location: str) -> DataFrame:
    return duplicate_rows(RawInputs.at(spark, location).counts())


def orphan_count_authorities(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return orphan_authorities(i.counts(), i.authorities(), i.regions())


def road_category_type_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return category_type_conflicts(RawInputs.at(spark, location).counts())


def unplaced_authorities(spark: SparkSession, location: str) -> DataFrame:
    i = RawInputs.at(spark, location)
    return unplaced(i.authorities(), i.regions())


def count_total_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return total_mismatches(RawInputs.at(spark, location).counts())


def late_count_rows(spark: SparkSession, location: str) -> DataFrame:
    return late_rows(RawInputs.at(spark, location).counts())


def facts_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    counts = RawInputs.at(spark, location).counts()
    roads = measured(dim_roads(counts))
    return reconcile_facts(counts, roads, facts(counts, roads, dim_vehicle(spark, counts.columns)))


VALIDATE_COUNTS_SQL = f"""
WITH known AS (SELECT DISTINCT local_authority_ons_code FROM authorities),
flags AS (
  SELECT
    count_date IS NULL OR hour IS NULL AS null_timestamp,
    hour IS NOT NULL AND NOT (hour BETWEEN 0 AND 24) AS hour_out_of_range,
    local_authoirty_ons_code IS NULL AS null_authority,
    local_authoirty_ons_code IS NOT NULL
      AND local_authoirty_ons_code NOT IN (SELECT local_authority_ons_code FROM known) AS unknown_authority,
    road_category IS NULL AS null_road_category,
    {" OR ".join(f"coalesce({c} < 0, false)" for c in COUNT_COLUMNS)} AS negative_count,
    {" OR ".join(f"{c} IS NULL" for c in COUNT_COLUMNS)} AS null_count,
    CAST(all_motor_vehicles AS BIGINT) <> {MOTOR_SUM_SQL} AS total_mismatch
  FROM traffic_counts
)
SELECT problem, count(*) AS rows FROM (
  {" UNION ALL ".join(f"SELECT '{p}' AS problem FROM flags WHERE {p}" for p in PROBLEMS)}
) GROUP BY problem
"""

DUPLICATE_COUNT_ROWS_SQL = f"""
SELECT count_point_id, direction_of_travel, count_date, hour, count(*) AS copies
FROM traffic_counts GROUP BY {", ".join(f.name for f in TRAFFIC_COUNTS.fields)} HAVING count(*) > 1
"""

ORPHAN_COUNT_AUTHORITIES_SQL = f"""
WITH {GEOGRAPHY_SQL}
SELECT local_authoirty_ons_code, count(*) AS count_rows,
       local_authoirty_ons_code IN (SELECT local_authority_ons_code FROM authorities) AS in_authorities
FROM traffic_counts
WHERE local_authoirty_ons_code IS NOT NULL
  AND local_authoirty_ons_code NOT IN (SELECT local_authority_ons_code FROM d_geography)
GROUP BY local_authoirty_ons_code
"""

ROAD_CATEGORY_TYPE_CONFLICTS_SQL = """
SELECT road_category, list_sort(list(DISTINCT road_type) FILTER (WHERE road_type IS NOT NULL)) AS types,
       count(DISTINCT road_type) + max(CASE WHEN road_type IS NULL THEN 1 ELSE 0 END) AS type_count,
       count(*) AS count_rows
FROM traffic_counts WHERE road_category IS NOT NULL
GROUP BY road_category
HAVING count(DISTINCT road_type) + max(CASE WHEN road_type IS NULL THEN 1 ELSE 0 END) >= 2
"""

UNPLACED_AUTHORITIES_SQL = """
SELECT a.*, EXISTS (SELECT 1 FROM regions r WHERE r.region_ons_code = a.region_ons_code AND r.shard <> a.shard)
         AS region_elsewhere
FROM authorities a
WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_ons_code = a.region_ons_code AND r.shard = a.shard)
"""

COUNT_TOTAL_RECONCILIATION_SQL = f"""
SELECT count_point_id, direction_of_travel, count_date, hour, all_motor_vehicles, {MOTOR_SUM_SQL} AS motor_sum,
       all_hgvs, {HGV_SUM_SQL} AS hgv_sum
FROM traffic_counts
WHERE all_motor_vehicles <> {MOTOR_SUM_SQL} OR all_hgvs <> {HGV_SUM_SQL}
"""

LATE_COUNT_ROWS_SQL = f"""
SELECT shard, CAST(year(received_at) AS INTEGER) AS received_year, count(*) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us({COUNT_HOUR_SQL})) / 86400000000) AS BIGINT) AS max_delay_days
FROM traffic_counts
WHERE {COUNT_HOUR_SQL} IS NOT NULL AND epoch_us(received_at) - epoch_us({COUNT_HOUR_SQL}) > {LATENESS_DAYS} * 86400000000
GROUP BY ALL
"""

FACTS_RECONCILIATION_SQL = f"""
WITH {STAR_SQL},
mult AS (SELECT road_category, count(*) AS roads FROM d_roads WHERE road_category IS NOT NULL GROUP BY ALL),
source AS (
  SELECT c.local_authoirty_ons_code, v.id AS vehicle_id,
         sum(CAST(CASE v.id {" ".join(f"WHEN {i} THEN c.{t}" for i, t, _, _ in VEHICLES)} END AS BIGINT) * m.roads) AS source_total
  FROM traffic_counts c JOIN mult m ON c.road_category = m.road_category CROSS JOIN d_vehicle v
  GROUP BY ALL
),
fact AS (SELECT local_authoirty_ons_code, vehicle_id, sum(vehicle_count) AS fact_total FROM f_facts GROUP BY ALL)
SELECT coalesce(s.local_authoirty_ons_code, f.local_authoirty_ons_code) AS local_authoirty_ons_code,
       CAST(coalesce(s.vehicle_id, f.vehicle_id) AS INTEGER) AS vehicle_id,
       CAST(s.source_total AS BIGINT) AS source_total, CAST(f.fact_total AS BIGINT) AS fact_total,
       CAST(f.fact_total - s.source_total AS BIGINT) AS difference
FROM source s FULL OUTER JOIN fact f
  ON s.local_authoirty_ons_code IS NOT DISTINCT FROM f.local_authoirty_ons_code AND s.vehicle_id = f.vehicle_id
"""


def region_changes(authorities: DataFrame, issues: DataFrame, counts: DataFrame) -> DataFrame:
    """Each region of every authority that its listings place in two regions or more.

    ``authorities`` are the present files and ``issues`` the yearly ones. Facts
    find their geography by authority alone, so each of the regions would receive
    all the counts given beside it.
    """
    pair = ["local_authority_ons_code", "region_ons_code"]
    issued = issues.select(*pair, "issued_at", F.lit(False).alias("_now"))
    listed = issued.unionByName(authorities.select(*pair, F.lit(None).cast("timestamp").alias("issued_at"), F.lit(True).alias("_now")))
    pairs = listed.where("region_ons_code IS NOT NULL").groupBy(*pair).agg(
        F.min("issued_at").alias("first_issued"), F.max("issued_at").alias("last_issued"), F.max("_now").alias("in_current")
    )
    moved = pairs.groupBy(pair[0]).count().where("count > 1").select(pair[0])
    per_code = counts.groupBy(F.col("local_authoirty_ons_code").alias(pair[0])).agg(
        F.count("*").alias("_rows"), F.sum("all_motor_vehicles").alias("_motor")
    )
    return pairs.join(moved, pair[0]).join(per_code, pair[0], "left").select(
        *[*pair, "first_issued", "last_issued", "in_current"],
        F.coalesce("_rows", F.lit(0)).alias("count_rows"),
        F.coalesce("_motor", F.lit(0)).cast("bigint").alias("motor_vehicles"),
    )


def authority_region_changes(spark: SparkSession, location: str) -> DataFrame:
    """Authorities whose region differs between files or issues, with the counts at stake."""
    inputs = RawInputs.at(spark, location)
    issues = spark.read.parquet(table_path(location, "authority_files"))
    return region_changes(inputs.authorities(), issues, inputs.counts())


AUTHORITY_REGION_CHANGES_SQL = """
WITH listed AS (
  SELECT local_authority_ons_code AS code, region_ons_code AS region, issued_at, false AS now FROM authority_files
  UNION ALL SELECT local_authority_ons_code, region_ons_code, NULL, true FROM authorities
)
SELECT code AS local_authority_ons_code, region AS region_ons_code, min(issued_at) AS first_issued,
       max(issued_at) AS last_issued, bool_or(now) AS in_current,
       (SELECT count(*) FROM traffic_counts t WHERE t.local_authoirty_ons_code = code) AS count_rows,
       (SELECT coalesce(sum(all_motor_vehicles), 0)::BIGINT FROM traffic_counts t WHERE t.local_authoirty_ons_code = code) AS motor_vehicles
FROM listed
WHERE region IS NOT NULL
  AND code IN (SELECT code FROM listed GROUP BY code HAVING count(DISTINCT region) > 1)
GROUP BY code, region
"""
