"""Making a weather log fit to load: the order of day and month, and lines with small slips."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.alignment import SENTENCE, repair
from roadstar.functions.weather import is_well_formed, report_fields, report_timestamp
from roadstar.plans import loads
from roadstar.plans.sql_parts import PARSED_LINES_SQL
from roadstar.plans.star import Star
from roadstar.plans.weather import quarantine_lines
from roadstar.session import measured
from roadstar.sources.raw import RawInputs

MONTH_FIRST, DAY_FIRST = "month_first", "day_first"
ORDERS = {MONTH_FIRST: "MM/dd/yyyy", DAY_FIRST: "dd/MM/yyyy"}
REPAIRED = "region string, date string, time string, conditions string, edits int"


class UndecidedDateOrder(ValueError):
    """The log doesn't tell whether its dates put month or day first."""


def _day(date: Column, order: str) -> Column:
    return F.try_to_timestamp(date, F.lit(ORDERS[order])).cast("date")


def date_order(lines: DataFrame) -> DataFrame:
    """The evidence in a log for each order of day and month, and the order chosen.

    ``readable`` counts the dates of well-formed lines that exist in an order,
    ``only_this`` those that exist in no other, and ``nearer`` those that exist in both
    and lie nearer to the day the line was received. The order with more of the last
    two is ``chosen``; none is if they are equal. One pass over the log adds
    everything up before anything is moved.
    """
    date = report_fields("value")[1]
    dated = lines.where(is_well_formed("value")).select(date, F.to_date("received_at").alias("received")).where("date != 'null'")
    dated = dated.select("received", *[_day(F.col("date"), order).alias(order) for order in ORDERS])
    gap = {order: F.abs(F.datediff(order, "received")) for order in ORDERS}
    counts = []
    for order, other in ((MONTH_FIRST, DAY_FIRST), (DAY_FIRST, MONTH_FIRST)):
        counts.append(
            F.struct(
                F.lit(order).alias("date_order"),
                F.count(order).alias("readable"),
                F.count_if(F.col(order).isNotNull() & F.col(other).isNull()).alias("only_this"),
                F.count_if(gap[order] < gap[other]).alias("nearer"),
            )
        )
    found = dated.agg(*[c.alias(f"_{i}") for i, c in enumerate(counts)])
    weight = [F.col(f"_{i}.only_this") + F.col(f"_{i}.nearer") for i in range(2)]
    rows = [F.struct(f"_{i}.*", (weight[i] > weight[1 - i]).alias("chosen")) for i in range(2)]
    return found.select(F.inline(F.array(*rows)))


def month_first_lines(lines: DataFrame, evidence: DataFrame | None = None) -> DataFrame:
    """The log with its dates month first, as the weather load reads them.

    Fails with :class:`UndecidedDateOrder` if the log doesn't tell its order, so that no
    weather is attached to the wrong days. Malformed lines stay as they are.
    """
    chosen = [r["date_order"] for r in (date_order(lines) if evidence is None else evidence).collect() if r["chosen"]]
    if not chosen:
        raise UndecidedDateOrder("the weather log has as much evidence for month first as for day first")
    if chosen == [MONTH_FIRST]:
        return lines
    swapped = F.regexp_replace("value", "^(In the region of [A-Z0-9nul]+ on )([0-9]{2})/([0-9]{2})/", "$1$3/$2/")
    return lines.withColumn("value", F.when(is_well_formed("value"), swapped).otherwise(F.col("value")))


def _repair_lines(values: pd.Series) -> pd.DataFrame:
    found = [repair(value) or (None,) * 5 for value in values]
    return pd.DataFrame(found, columns=[c.split()[0] for c in REPAIRED.split(", ")]).astype({"edits": "Int32"})


def with_repairs(lines: DataFrame) -> DataFrame:
    """The log's malformed lines, each with the fields it should have had as ``repaired``.

    Keep the result to use it more than once: a repair tries many readings of its line.
    """
    return quarantine_lines(lines).withColumn("repaired", F.pandas_udf(_repair_lines, REPAIRED)("value"))


def repaired_lines(lines: DataFrame, broken: DataFrame | None = None) -> DataFrame:
    """Every malformed line with the report it must have been, if two edits or fewer tell.

    Columns: ``line_id, value, region, date, time, conditions, timestamp, edits``; all
    but the first two are NULL for a line that needs more, or that can be read in
    different ways. Only malformed lines, which are few, leave the JVM.
    ``broken`` are these lines :func:`with_repairs`, if they are known already.
    """
    found = (with_repairs(lines) if broken is None else broken).select("line_id", "value", "repaired.*")
    return found.select(
        "line_id", "value", "region", "date", "time", "conditions", report_timestamp("date", "time").alias("timestamp"), "edits"
    )


def mended_lines(lines: DataFrame, broken: DataFrame | None = None) -> DataFrame:
    """The log with its repairable lines put right; all others are unchanged."""
    broken = with_repairs(lines) if broken is None else broken
    pieces = [piece for words, name in zip(SENTENCE, ["region", "date", "time", "conditions"], strict=True) for piece in (F.lit(words), F.col(f"repaired.{name}"))]
    put_right = broken.select("line_id", F.coalesce(F.concat(*pieces), "value").alias("value"), "received_at")
    return lines.where(is_well_formed("value")).select("line_id", "value", "received_at").union(put_right)


def _load_facts(inputs: RawInputs, lines: DataFrame, database: str) -> None:
    star = Star(inputs)
    star.use_weather_lines(lines)
    loads.store_facts_with_weather(star, database)


def weather_date_order(spark: SparkSession, location: str, database: str = "traffic_loads_by_date_order") -> DataFrame:
    """Decide how the log writes its dates and load the facts with weather accordingly.

    Without a decision nothing is loaded; the evidence is returned either way.
    """
    inputs = RawInputs.at(spark, location)
    lines = inputs.weather_lines()
    evidence = measured(date_order(lines))
    if evidence.where("chosen").count():
        _load_facts(inputs, month_first_lines(lines, evidence), database)
    return evidence


def repair_weather_lines(spark: SparkSession, location: str, database: str = "traffic_loads_repaired") -> DataFrame:
    """Load the facts with the reports of repaired lines as well; the others stay in quarantine."""
    inputs = RawInputs.at(spark, location)
    lines = inputs.weather_lines()
    broken = measured(with_repairs(lines))
    _load_facts(inputs, mended_lines(lines, broken), database)
    return repaired_lines(lines, broken)


WEATHER_DATE_ORDER_SQL = f"""
WITH {PARSED_LINES_SQL},
dated AS (
  SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS month_first, CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS day_first,
         CAST(received_at AS DATE) AS received
  FROM parsed_lines JOIN weather_log USING (line_id) WHERE date <> 'null'
),
evidence AS (
  SELECT 'month_first' AS date_order, count(month_first) AS readable,
         count(*) FILTER (month_first IS NOT NULL AND day_first IS NULL) AS only_this,
         count(*) FILTER (abs(month_first - received) < abs(day_first - received)) AS nearer
  FROM dated
  UNION ALL
  SELECT 'day_first', count(day_first), count(*) FILTER (day_first IS NOT NULL AND month_first IS NULL),
         count(*) FILTER (abs(day_first - received) < abs(month_first - received))
  FROM dated
)
SELECT e.*, e.only_this + e.nearer > o.only_this + o.nearer AS chosen
FROM evidence e JOIN evidence o ON e.date_order <> o.date_order
"""
