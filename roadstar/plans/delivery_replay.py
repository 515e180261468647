"""One staging table kept from delivered count files, of which some are corrected or withdrawn later.

Every loaded delivery keeps its records in ``delivered_counts``. The staging table
holds the latest of them per site, direction, date and hour; when a delivery
arrives or is withdrawn, the months that it touches are rebuilt from what the other
deliveries say. Deliveries are told apart by number, so applying one again, or in
other batches, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.reshape import union_distinct
from roadstar.plans.headers import COLUMNS_BY_NAME_SQL, KNOWN, columns_by_name
from roadstar.schemas import COUNT_COLUMNS, MOTOR_COLUMNS
from roadstar.session import measured
from roadstar.sources import catalog
from roadstar.sources.raw import RawInputs
from roadstar.sources.slices import SlicedTable, semi_join

KEY = ["count_point_id", "direction_of_travel", "count_date", "hour"]
WHOLE_NUMBERS = ["count_point_id", "hour", *COUNT_COLUMNS]
READ = [*KEY, *COUNT_COLUMNS]
STAGED = [
    ("count_point_id", "bigint"),
    ("direction_of_travel", "string"),
    ("count_date", "date"),
    ("hour", "int"),
    ("pedal_cycles", "int"),
    ("motor_vehicles", "bigint"),
    ("delivery_id", "bigint"),
]
ORDER = [("delivered_at", "timestamp"), ("record_id", "bigint")]
MONTH = [("count_month", "date")]
# In how many merges deliveries that have piled up are applied.
BACKLOG_BATCHES = 3


def read_headers(deliveries: DataFrame) -> DataFrame:
    """``delivery_id, delivered_at, width, places, missing`` of every delivered file; notes of withdrawal are none.

    ``places`` tells where each known column stands, ``missing`` which of them the headers leave open.
    """
    named = columns_by_name(deliveries).where("by_name IS NOT NULL").groupBy("delivery_id")
    places = named.agg(F.map_from_entries(F.collect_list(F.struct("by_name", "position"))).alias("places"))
    files = deliveries.where("withdraws IS NULL").select("delivery_id", "delivered_at", F.size("header").alias("width"))
    known = F.array(*[F.lit(c) for c in KNOWN])
    found = F.coalesce(F.map_keys("places"), F.array().cast("array<string>"))
    return files.join(places, "delivery_id", "left").withColumn("missing", F.array_except(known, found))


def read_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records of the given ``files`` with typed values, and the ``reason`` why one cannot be used."""

    def cell(name: str) -> Column:
        value = F.get("cells", F.element_at("places", name) - 1)
        return F.when(value != "", value).alias(name)

    texts = records.join(files, "delivery_id").select("record_id", "delivery_id", "delivered_at", "cells", "width", *[cell(c) for c in READ])
    types = dict(STAGED)
    whole = {c: F.when(F.col(c).rlike("^[+-]?[0-9]+$"), F.col(c)).try_cast(types.get(c, "int")) for c in WHOLE_NUMBERS}
    date = F.when(F.col("count_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring("count_date", 1, 10)).try_cast("date")
    typed = whole | {"count_date": date, "direction_of_travel": F.col("direction_of_travel")}
    unread = [F.when(F.col(c).isNotNull() & value.isNull(), F.lit(f"{c} cannot be read")) for c, value in typed.items()]
    absent = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in KEY]
    size = F.when(~F.coalesce(F.size("cells") == F.col("width"), F.lit(False)), F.lit("cells and headers differ in number"))
    reason = F.coalesce(size, *unread, *absent).alias("reason")
    return texts.select("record_id", "delivery_id", "delivered_at", "cells", reason, *[typed[c].alias(c) for c in READ])


def latest_records(rows: DataFrame) -> DataFrame:
    """The whole record of the latest delivery for each site, direction, date and hour."""
    order = ["delivered_at", "delivery_id", "record_id"]
    others = [c for c in rows.columns if c not in [*KEY, *order]]
    best = rows.groupBy(*KEY).agg(F.max(F.struct(*order, *others)).alias("best"))
    return best.select(*KEY, "best.*").select(*rows.columns)


class DeliveredCounts:
    """The staging table, all loaded records behind it, and what was set aside."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        part = "date_format(count_month, 'yyyy-MM')"
        self.history = SlicedTable(
            spark, database, "delivered_counts", [*STAGED, *ORDER, *MONTH], ["delivery_id", "count_month"], part=part
        )
        self.staged = SlicedTable(spark, database, "staged_deliveries", STAGED, ["count_month"], [*ORDER, *MONTH], part)
        bad = [("record_id", "bigint"), ("delivery_id", "bigint"), ("cells", "array<string>"), ("reason", "string")]
        self.bad_records = SlicedTable(spark, database, "quarantined_records", bad, ["delivery_id"])
        open_columns = [("delivery_id", "bigint"), ("missing", "array<string>")]
        self.open_files = SlicedTable(spark, database, "deliveries_set_aside", open_columns, ["delivery_id"])
        self.notes = SlicedTable(spark, database, "withdrawn_deliveries", [("delivery_id", "bigint")], ["delivery_id"])

    def create_empty(self) -> DeliveredCounts:
        for table in (self.history, self.staged, self.bad_records, self.open_files, self.notes):
            table.create_empty()
        return self

    def apply(self, deliveries: DataFrame, records: DataFrame) -> None:
        """Load files and carry out withdrawals; a file may also be withdrawn before it arrives."""
        withdrawn = measured(deliveries.where("withdraws IS NOT NULL").select(F.col("withdraws").alias("delivery_id")).distinct())
        self.notes.replace(withdrawn, withdrawn)
        files = measured(read_headers(deliveries))
        self.open_files.replace(files.select("delivery_id"), files.where(F.size("missing") > 0).select("delivery_id", "missing"))

        complete = files.where(F.size("missing") == 0)
        read = read_records(records, complete).persist()
        self.bad_records.replace(complete.select("delivery_id"), read.where("reason IS NOT NULL"))
        motor = sum((F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in MOTOR_COLUMNS), F.lit(0)).alias("motor_vehicles")
        good = read.where("reason IS NULL").select(*KEY, "pedal_cycles", motor, "delivery_id", *[c for c, _ in ORDER])
        good = good.withColumn("count_month", F.trunc("count_date", "month"))
        new = measured(good.select("delivery_id", "count_month").distinct())
        self.history.replace(new, good)

        held = self.spark.table(f"{self.database}.{self.history.name}_slices").select("delivery_id", "count_month")
        left = semi_join(held, withdrawn, ["delivery_id"])
        months = measured(union_distinct([new, left], ["count_month"]))
        current = semi_join(semi_join(held, months, ["count_month"]), self.notes.read(), ["delivery_id"], "left_anti")
        self.staged.replace(months, latest_records(self.history.read(current)))
        for kept in (withdrawn, files, read, new, months):
            kept.unpersist()


def delivery_batches(deliveries: DataFrame, batches: int = BACKLOG_BATCHES) -> list[DataFrame]:
    """Deliveries in order of arrival, split at even steps of time."""
    first, last = deliveries.agg(F.min("delivered_at"), F.max("delivered_at")).first()
    if first is None:
        return [deliveries]
    cuts = [first + (last - first) * i / batches for i in range(1, batches)]
    number = sum(((F.col("delivered_at") >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    return [deliveries.where(number == i) for i in range(batches)]


def replay_count_deliveries(spark: SparkSession, location: str, database: str = "traffic_deliveries") -> DataFrame:
    """Apply all deliveries in order of arrival and return the staging table."""
    inputs = RawInputs.at(spark, location)
    tables = DeliveredCounts(spark, database).create_empty()
    for batch in delivery_batches(inputs.deliveries()):
        tables.apply(batch, inputs.delivered_records())
    return tables.staged.view()


def _cell_sql(name: str) -> str:
    return f"nullif(cells[places['{name}']], '') AS {name}"


def _whole_sql(name: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN try_cast({name} AS {kind}) END"


REPLAY_COUNT_DELIVERIES_SQL = f"""
WITH by_name AS ({COLUMNS_BY_NAME_SQL}),
files AS (
  SELECT delivery_id, delivered_at, len(d.header) AS width, map(list(b.by_name), list(b.position)) AS places
  FROM by_name b JOIN count_deliveries d USING (delivery_id)
  WHERE b.by_name IS NOT NULL AND delivery_id NOT IN (SELECT withdraws FROM count_deliveries WHERE withdraws IS NOT NULL)
  GROUP BY ALL HAVING count(*) = {len(KNOWN)}
),
texts AS (
  SELECT record_id, delivery_id, delivered_at, {", ".join(_cell_sql(c) for c in READ)}
  FROM delivered_records JOIN files USING (delivery_id) WHERE len(cells) = width
),
good AS (
  SELECT {_whole_sql("count_point_id", "BIGINT")} AS count_point_id, direction_of_travel,
         try_cast(regexp_extract(count_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS count_date, {_whole_sql("hour")} AS hour,
         {_whole_sql("pedal_cycles")} AS pedal_cycles,
         ({" + ".join(f"coalesce({_whole_sql(c)}, 0)::BIGINT" for c in MOTOR_COLUMNS)}) AS motor_vehicles,
         delivery_id, delivered_at, record_id
  FROM texts WHERE {" AND ".join(f"({c} IS NULL OR {_whole_sql(c)} IS NOT NULL)" for c in COUNT_COLUMNS)}
)
SELECT * EXCLUDE (delivered_at, record_id) FROM good
WHERE count_point_id IS NOT NULL AND direction_of_travel IS NOT NULL AND count_date IS NOT NULL AND hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {", ".join(KEY)} ORDER BY delivered_at DESC, delivery_id DESC, record_id DESC) = 1
"""
