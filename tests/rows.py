"""Builders for small hand-made inputs with the raw tables' schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadstar.schemas import AUTHORITIES, COUNT_COLUMNS, REGIONS, TRAFFIC_COUNTS, WEATHER_LOG

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def count_row(**overrides) -> dict:
    """The base count: authority A1, 2019-06-15 hour 8, road PA/Major, each count equal to its vehicle id."""
    row = {f.name: None for f in TRAFFIC_COUNTS.fields}
    row.update(
        count_point_id=1,
        direction_of_travel="N",
        year=2019,
        count_date=ts("2019-06-15T00:00:00"),
        hour=8,
        local_authoirty_ons_code="A1",
        road_name="A1",
        road_category="PA",
        road_type="Major",
        easting=0,
        northing=0,
        latitude=0.0,
        longitude=0.0,
        all_hgvs=6 + 7 + 8 + 9 + 10 + 11,
        all_motor_vehicles=sum(range(2, 12)),
        shard="north_england",
        received_at=ts("2019-07-01T00:00:00"),
    )
    for i, c in enumerate(COUNT_COLUMNS, start=1):
        row[c] = i
    row.update(overrides)
    return row


def counts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in TRAFFIC_COUNTS.fields) for r in rows], TRAFFIC_COUNTS)


def report_line(place: str, date: str, time: str, conditions: str) -> str:
    return f"In the region of {place} on {date} at {time} the following weather conditions were reported: {conditions}"


def lines(spark: SparkSession, values: list[str]) -> DataFrame:
    rows = [(i + 1, v, ts("2019-07-01T00:00:00")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, WEATHER_LOG)


def authorities(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, AUTHORITIES)


def regions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REGIONS)
