"""The weather log: parsing, quarantine and the weather dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.weather import is_well_formed, report_fields, report_timestamp
from roadstar.operators.keys import dense_key
from roadstar.plans.sql_parts import PARSED_LINES_SQL
from roadstar.sources.raw import RawInputs


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per well-formed line: line_id, region, date, time, conditions, timestamp.

    The fields are the text captured from the line (the word null kept as
    text); timestamp reads date and time month first as ``MM/dd/yyyy HH:mm``
    and is NULL when either does not parse. Malformed lines are left out
    (see :func:`quarantine_lines`), so they never fail the load.
    """
    return lines.where(is_well_formed("value")).select("line_id", *report_fields("value")).withColumn(
        "timestamp", report_timestamp("date", "time")
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not wholly match the log pattern: line_id, value, received_at.

    Together with :func:`parse_lines` they partition the log.
    """
    return lines.where(~F.coalesce(is_well_formed("value"), F.lit(False))).select("line_id", "value", "received_at")


def usable_reports(lines: DataFrame) -> DataFrame:
    """Well-formed reports with a parsed instant: line_id, region, weather_timestamp, conditions."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("timestamp").isNotNull()).select(
        "line_id", "region", F.col("timestamp").alias("weather_timestamp"), "conditions"
    )


def dim_weather(lines: DataFrame) -> DataFrame:
    """d_weather: the distinct conditions of every well-formed line, numbered 1..n.

    Conditions come from all well-formed lines, usable place and time or not;
    the word null is an ordinary member. Ids follow binary string order.
    """
    conditions = lines.where(is_well_formed("value")).select(report_fields("value")[3]).distinct()
    return dense_key(conditions, ["conditions"], "index").select("index", "conditions")


def parse_weather_log(spark: SparkSession, location: str) -> DataFrame:
    """The weather log as a table of place, date, time, conditions and parsed instant."""
    return parse_lines(RawInputs.at(spark, location).weather_lines())


def quarantine_weather_lines(spark: SparkSession, location: str) -> DataFrame:
    """Weather log lines set aside because they are not well formed."""
    return quarantine_lines(RawInputs.at(spark, location).weather_lines())


PARSE_WEATHER_LOG_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT line_id, region, date, time, conditions, timestamp FROM parsed_reports
"""

QUARANTINE_WEATHER_LINES_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT line_id, value, received_at FROM weather_log
WHERE line_id NOT IN (SELECT line_id FROM parsed_lines)
"""

DIM_WEATHER_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT CAST(row_number() OVER (ORDER BY conditions) AS BIGINT) AS index, conditions
FROM (SELECT DISTINCT conditions FROM parsed_lines)
"""
