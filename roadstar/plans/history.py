"""The history of each count point: periods in which its descriptive attributes stay the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions.time import utc_date
from roadstar.plans.facts import AUTHORITY
from roadstar.plans.incremental import delivery_batches
from roadstar.schemas import TRAFFIC_COUNTS
from roadstar.session import measured
from roadstar.sources.raw import RawInputs
from roadstar.sources.slices import SlicedTable

ATTRIBUTES = [AUTHORITY, "road_name", "road_category", "road_type", "link_length_km"]
ATTRIBUTE_COLUMNS = [(c, TRAFFIC_COUNTS[c].dataType.simpleString()) for c in ATTRIBUTES]
DAY_COLUMNS = [("count_point_id", "bigint"), ("day", "date"), ("received_at", "timestamp"), *ATTRIBUTE_COLUMNS]
PERIOD_COLUMNS = [
    ("count_point_id", "bigint"),
    ("valid_from", "date"),
    ("valid_to", "date"),
    ("is_current", "boolean"),
    *ATTRIBUTE_COLUMNS,
]
# Stored rows are partitioned by this group of count points.
POINT_GROUP = "pmod(hash(count_point_id), 64)"


def latest_days(days: DataFrame) -> DataFrame:
    """One row per point and day: the latest delivery's attributes, then the smallest tuple."""
    order = F.struct((-F.unix_micros("received_at")).alias("_age"), *ATTRIBUTES, "received_at")
    best = days.groupBy("count_point_id", "day").agg(F.min(order).alias("_best"))
    return best.select("count_point_id", "day", "_best.received_at", *[f"_best.{a}" for a in ATTRIBUTES])


def attribute_periods(days: DataFrame) -> DataFrame:
    """Maximal runs of each point's counted days with equal attributes (NULLs equal)."""
    by_point = Window.partitionBy("count_point_id").orderBy("day")
    attributes = F.struct(*ATTRIBUTES)
    starts = days.withColumn("_same", F.lag(attributes).over(by_point).eqNullSafe(attributes)).where(~F.col("_same"))
    following = F.lead("day").over(by_point)
    return starts.select(
        "count_point_id",
        F.col("day").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
        *ATTRIBUTES,
    )


def merge_point_history(days: SlicedTable, history: SlicedTable, batch: DataFrame) -> None:
    """Merge one delivery batch into the stored history.

    ``days`` keeps the winning attributes of every point and day, so a batch reads
    that state and itself, never earlier deliveries. Only points in the batch are
    rewritten, and merging a batch again changes nothing.
    """
    fresh = latest_days(batch.where(F.col("count_date").isNotNull()).withColumn("day", utc_date("count_date"))).persist()
    points = measured(fresh.select("count_point_id").distinct())
    known = days.read(points)
    days.replace(points, latest_days(known.unionByName(fresh)))
    history.replace(points, attribute_periods(days.read(points)))
    points.unpersist()
    fresh.unpersist()


def count_point_history(spark: SparkSession, location: str, database: str = "traffic_point_history") -> DataFrame:
    """The count-point history, merged delivery by delivery into a stored history table."""
    counts = RawInputs.at(spark, location).counts()
    days = SlicedTable(spark, database, "count_point_days", DAY_COLUMNS, ["count_point_id"], part=POINT_GROUP).create_empty()
    history = SlicedTable(spark, database, "count_point_history", PERIOD_COLUMNS, ["count_point_id"], part=POINT_GROUP).create_empty()
    for batch in delivery_batches(counts):
        merge_point_history(days, history, batch)
    return history.view()


COUNT_POINT_HISTORY_SQL = f"""
WITH pick AS (
  SELECT count_point_id, CAST(count_date AS DATE) AS d, {", ".join(ATTRIBUTES)}
  FROM traffic_counts WHERE count_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY count_point_id, CAST(count_date AS DATE)
                             ORDER BY received_at DESC, {", ".join(f"{c} ASC NULLS FIRST" for c in ATTRIBUTES)}) = 1
),
flag AS (
  SELECT *, CASE WHEN row_number() OVER w > 1
                  AND {" AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in ATTRIBUTES)}
                 THEN 0 ELSE 1 END AS new_period
  FROM pick WINDOW w AS (PARTITION BY count_point_id ORDER BY d)
),
numbered AS (
  SELECT *, sum(new_period) OVER (PARTITION BY count_point_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS period FROM flag
),
starts AS (
  SELECT count_point_id, period, min(d) AS valid_from, {", ".join(f"arg_min({c}, d) AS {c}" for c in ATTRIBUTES)}
  FROM numbered GROUP BY 1, 2
)
SELECT count_point_id, valid_from, lead(valid_from) OVER (PARTITION BY count_point_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY count_point_id ORDER BY valid_from) IS NULL AS is_current,
       {", ".join(ATTRIBUTES)}
FROM starts
"""
