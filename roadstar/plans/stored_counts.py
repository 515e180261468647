"""Counts stored by authority and hour, so that weather can be attached again without moving them.

Both the counts and the weather matched to their hours are bucketed tables with the
same buckets. When the log is corrected or completed, only the small table of matches
is written anew; the join that follows reads both bucket by bucket, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.time import count_hour
from roadstar.plans.facts import AUTHORITY, facts_of_matched, hour_matches
from roadstar.plans.star import Star
from roadstar.schemas import COUNT_COLUMNS
from roadstar.sources import catalog
from roadstar.sources.raw import RawInputs

COUNTS, MATCHES = "counts_by_hour", "weather_by_hour"
HOUR = [AUTHORITY, "timestamp"]
# One task joins one bucket: about 200 MB of counts.
ROWS_PER_BUCKET = 2_000_000


def _store(rows: DataFrame, database: str, table: str, buckets: int) -> DataFrame:
    """Replace a bucketed table; rows are dealt as the buckets are, so each has one file."""
    spark = rows.sparkSession
    catalog.ensure_database(spark, database)
    dealt = rows.repartition(buckets, *HOUR).write.bucketBy(buckets, *HOUR).sortBy(*HOUR)
    dealt.format("orc").mode("overwrite").saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def store_counts(counts: DataFrame, database: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Store the counts that have an authority and an hour; returns the number of buckets."""
    staged = counts.select(count_hour().alias("timestamp"), AUTHORITY, "road_category", *COUNT_COLUMNS)
    buckets = max(1, -(-counts.count() // rows_per_bucket))
    _store(staged.dropna(subset=HOUR), database, COUNTS, buckets)
    return buckets


def attach_weather(lines: DataFrame, d_weather: DataFrame, database: str, buckets: int) -> DataFrame:
    """The stored counts, once for each nearest report in ``lines``, with its ``_weather_id``."""
    counts = lines.sparkSession.table(f"{database}.{COUNTS}")
    ids = d_weather.select("conditions", F.col("index").alias("_weather_id"))
    matches = hour_matches(counts.select(*HOUR), lines).join(ids, "conditions").select(*HOUR, "_weather_id")
    return counts.join(_store(matches, database, MATCHES, buckets).hint("merge"), HOUR)


def reattach_stored_weather(spark: SparkSession, location: str, database: str = "traffic_by_hour") -> DataFrame:
    """Store the counts by hour, then attach the whole weather log; the rows are those of the facts with weather."""
    star = Star(RawInputs.at(spark, location))
    buckets = store_counts(star.counts(), database)
    matched = attach_weather(star.weather_lines(), star.d_weather(), database, buckets)
    return facts_of_matched(matched, star.d_roads(), star.d_vehicle())
