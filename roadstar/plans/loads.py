"""Loads of single tables: each writes its table and returns the rows as stored.

The tables live in a database of their own, so that loading one never touches a
warehouse that was built as a whole. Every load replaces its table's content in
one step, except for the vehicle list, which is appended to an emptied table.
Loads that read the weather log store its malformed lines, with their
``line_id``, in the table ``quarantined_weather_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstar.plans.dimensions import dim_roads_ranked, dim_time_keyed
from roadstar.plans.facts import GAP_SECONDS, gap_filled_facts, weather_loss, weather_matches
from roadstar.plans.star import Star
from roadstar.plans.weather import quarantine_lines
from roadstar.schemas import PROTOTYPE_COLUMNS, WAREHOUSE_COLUMNS
from roadstar.sources import catalog
from roadstar.sources.raw import RawInputs

DATABASE = "traffic_loads"
QUARANTINE = "quarantined_weather_lines"
QUARANTINE_COLUMNS = [("line_id", "bigint"), ("value", "string"), ("received_at", "timestamp")]
GAP_FILLED = "f_facts_gap_filled"
LOSS = "weather_loss"
COLUMNS = WAREHOUSE_COLUMNS | PROTOTYPE_COLUMNS | {
    QUARANTINE: QUARANTINE_COLUMNS,
    GAP_FILLED: [*WAREHOUSE_COLUMNS["f_facts"], ("gap_seconds", "bigint")],
    LOSS: [("distance_seconds", "bigint"), ("facts_beyond", "bigint"), ("facts_without_report", "bigint")],
}
# Distances of the loss report, in hours.
LOSS_HOURS = [1, 3, 6, 12, 24, 72]


def _store(rows: DataFrame, table: str, database: str) -> DataFrame:
    spark = rows.sparkSession
    catalog.create_table(spark, database, table, COLUMNS[table])
    catalog.replace_table(spark, rows, database, table)
    return spark.table(f"{database}.{table}")


def _star(spark: SparkSession, location: str) -> Star:
    return Star(RawInputs.at(spark, location))


def store_malformed_lines(lines: DataFrame, database: str = DATABASE) -> DataFrame:
    """Set the log's malformed lines aside in a table; returns them."""
    return _store(quarantine_lines(lines), QUARANTINE, database)


def load_dim_vehicle(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    """Append the vehicle list to an emptied ``d_vehicle``, after checking the counts' columns against it."""
    rows = _star(spark, location).d_vehicle()
    catalog.reload_table(spark, rows, database, "d_vehicle", COLUMNS["d_vehicle"], by_position=True)
    return spark.table(f"{database}.d_vehicle")


def load_dim_geography(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    return _store(_star(spark, location).d_geography(), "d_geography", database)


def load_dim_roads(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    return _store(_star(spark, location).d_roads(), "d_roads", database)


def load_dim_time(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    return _store(_star(spark, location).d_time(), "d_time", database)


def load_dim_weather(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    star = _star(spark, location)
    store_malformed_lines(star.weather_lines(), database)
    return _store(star.d_weather(), "d_weather", database)


def load_facts(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    """The fact table without weather."""
    return _store(_star(spark, location).f_facts(), "f_facts", database)


def load_facts_with_weather(spark: SparkSession, location: str, database: str = f"{DATABASE}_with_weather") -> DataFrame:
    """The fact table with the nearest weather of every count."""
    return store_facts_with_weather(_star(spark, location), database)


def store_facts_with_weather(star: Star, database: str) -> DataFrame:
    """Store the facts with weather of a star schema, and the malformed lines of its log."""
    store_malformed_lines(star.weather_lines(), database)
    return _store(star.f_facts_with_weather(), "f_facts", database)


def load_gap_filled_facts(
    spark: SparkSession, location: str, distance_seconds: int | None = GAP_SECONDS, database: str = DATABASE
) -> DataFrame:
    """The fact table with weather only where a report is near enough, no fact lost.

    The table ``weather_loss`` tells how many facts go without weather at several distances.
    """
    star = _star(spark, location)
    store_malformed_lines(star.weather_lines(), database)
    matches = weather_matches(star.counts(), star.weather_lines()).persist()
    rows = gap_filled_facts(star.counts(), matches, star.d_roads(), star.d_vehicle(), star.d_weather(), distance_seconds)
    stored = _store(rows, GAP_FILLED, database)
    hours = {3600 * h for h in LOSS_HOURS} | ({distance_seconds} - {None})
    _store(weather_loss(star.counts(), matches, star.d_roads(), sorted(hours)), LOSS, database)
    matches.unpersist()
    return stored


def weather_gap_filled_facts(spark: SparkSession, location: str) -> DataFrame:
    """Facts with the weather reported within six hours of the count."""
    return load_gap_filled_facts(spark, location)


def load_dim_time_keyed(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    """The prototype time table."""
    return _store(dim_time_keyed(_star(spark, location).counts()), "p_time", database)


def load_dim_roads_ranked(spark: SparkSession, location: str, database: str = DATABASE) -> DataFrame:
    """Drop, recreate and fill the prototype road table."""
    rows = dim_roads_ranked(_star(spark, location).counts())
    catalog.reload_table(spark, rows, database, "p_roads", COLUMNS["p_roads"])
    return spark.table(f"{database}.p_roads")
