"""Published report totals kept right as deliveries arrive, with a record of what each one changed.

A delivery merges into staged counts, month by month. Each touched month is summed
again into a small summary, and the reports are answered from the summary alone.
Every step replaces what it computes, so a batch that stopped half-way can be applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions.time import axle_class, count_hour, season, utc_date
from roadstar.plans.incremental import MONTH_PIECES, STAGING_KEY, delivery_years, received_in
from roadstar.plans.sql_parts import VEHICLE_VALUES_SQL
from roadstar.schemas import HGV_COLUMNS, TRAFFIC_COUNTS, VEHICLES
from roadstar.session import measured
from roadstar.sources.raw import RawInputs
from roadstar.sources.slices import SlicedTable

TWO_WHEELERS = [name for _, name, _, _ in VEHICLES[:2]]
REPORTED = [*TWO_WHEELERS, *HGV_COLUMNS]
ROADS = ["road_category", "road_type"]
REPORT_KEY = ["report", "label", "period"]
# What decides between two deliveries of one count, in this order.
RECENT = ["received_at", "all_motor_vehicles"]


def merge_deliveries(rows: DataFrame) -> DataFrame:
    """One row per count: the last one delivered, and of these the one with the most motor vehicles.

    Rows that are equal in both become one with the greatest value of each column. One move
    brings together both the rows of a count and, for few files, those of a month.
    """
    others = [c for c in rows.columns if c not in [*STAGING_KEY, *RECENT, "count_month"]]
    piece = F.pmod(F.xxhash64(*STAGING_KEY), F.lit(MONTH_PIECES)).alias("_piece")
    dealt = rows.select("*", piece).repartition("count_month", "_piece")
    count = ["count_month", "_piece", *STAGING_KEY]
    tied = dealt.groupBy(*count, *RECENT).agg(*[F.max(c).alias(c) for c in others])
    last = tied.groupBy(*count).agg(F.max_by(F.struct(*RECENT, *others), F.struct(*RECENT)).alias("last"))
    return last.select("count_month", *STAGING_KEY, "last.*").select(*rows.columns)


def summarize(staged: DataFrame) -> DataFrame:
    """Vehicles per road category and type, year, month and hour of the count."""
    counted_at = staged.withColumn("count_date", F.col("count_day").cast("timestamp")).withColumn("counted_at", count_hour())
    parts = [F.year("counted_at").alias("year"), F.month("counted_at").alias("month"), F.hour("counted_at").alias("counted_hour")]
    return counted_at.groupBy("count_month", *ROADS, *parts).agg(*[F.sum(c).alias(c) for c in REPORTED])


def report_totals(summary: DataFrame) -> DataFrame:
    """The three traffic reports as ``report, label, period, total``.

    A category seen with several road types counts once for each, as its facts do.
    """
    types = summary.groupBy("road_category").agg(F.count_distinct(F.struct("road_type")).alias("types"))

    def one(report: str, label, period, column: str):
        return F.struct(F.lit(report).alias("report"), label.alias("label"), period.cast("string").alias("period"), F.col(column).cast("long").alias("total"))

    rows = [one("motorcycles_by_road_year", F.col("road_category"), F.col("year"), "two_wheeled_motor_vehicles")]
    rows += [one("hgv_by_hour_axles", axle_class(F.lit(c)), F.col("counted_hour"), c) for c in HGV_COLUMNS]
    rows += [one("two_wheelers_by_season", F.lit(c), season("month"), c) for c in TWO_WHEELERS]
    found = summary.join(F.broadcast(types), "road_category").select("types", F.inline(F.array(*rows)))
    return found.groupBy(*REPORT_KEY).agg(F.sum(F.col("total") * F.col("types")).alias("total"))


class ReportTotals:
    """The staged counts, their summary, and every change of a published total."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        types = {f.name: f.dataType.simpleString() for f in TRAFFIC_COUNTS} | {"count_day": "date", "count_month": "date"}
        self.columns = [*STAGING_KEY, *RECENT, *ROADS, *REPORTED, "count_month"]
        month = "date_format(count_month, 'yyyy-MM')"
        staged = [(c, types[c]) for c in self.columns]
        self.staged = SlicedTable(spark, database, "staged_counts", staged, ["count_month"], part=month)
        parts = [(c, "int") for c in ("year", "month", "counted_hour")]
        summary = [("count_month", "date"), *[(c, "string") for c in ROADS], *parts, *[(c, "bigint") for c in REPORTED]]
        self.summary = SlicedTable(spark, database, "count_summary", summary, ["count_month"])
        changes = [("batch_year", "int"), *[(c, "string") for c in (*REPORT_KEY, "change")], ("old_total", "bigint"), ("new_total", "bigint")]
        self.changes = SlicedTable(spark, database, "report_total_changes", changes, ["batch_year"])

    def create_empty(self) -> ReportTotals:
        for table in (self.staged, self.summary, self.changes):
            table.create_empty()
        return self

    def published(self, before: int | None = None) -> DataFrame:
        """The totals as published after all batches, or after those before a year."""
        known = self.changes.read()
        if before is not None:
            known = known.where(F.col("batch_year") < before)
        last = known.groupBy(*REPORT_KEY).agg(F.max_by(F.struct("change", "new_total"), "batch_year").alias("last"))
        return last.where("last.change != 'removed'").select(*REPORT_KEY, F.col("last.new_total").alias("total"))

    def apply(self, batch: DataFrame, year: int) -> None:
        """Apply the counts received in ``year``; batches come in order, and one that is in already changes nothing."""
        if not self.changes.read().where(F.col("batch_year") > year).isEmpty():
            return
        keyed = batch.where("count_date IS NOT NULL AND hour IS NOT NULL").withColumn("count_day", utc_date("count_date"))
        fresh = keyed.withColumn("count_month", F.trunc("count_day", "month").cast("date")).select(*self.columns)
        months = measured(fresh.select("count_month").distinct().coalesce(1))
        self.staged.replace(months, merge_deliveries(self.staged.read(months).unionByName(fresh)), gathered=True)
        self.summary.replace(months, summarize(self.staged.read(months)))
        months.unpersist()

        old = self.published(before=year).withColumnRenamed("total", "old_total").withColumn("was", F.lit(True))
        new = report_totals(self.summary.read()).withColumnRenamed("total", "new_total").withColumn("is", F.lit(True))
        both = old.join(new, REPORT_KEY, "full")
        change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed")
        change = change.when(~F.col("old_total").eqNullSafe(F.col("new_total")), "changed")
        found = both.select(F.lit(year).alias("batch_year"), *REPORT_KEY, change.alias("change"), "old_total", "new_total")
        this_year = self.spark.range(1).select(F.lit(year).alias("batch_year"))
        self.changes.replace(this_year, found.where("change IS NOT NULL"))


def refresh_report_totals(spark: SparkSession, location: str, database: str = "traffic_report_totals") -> DataFrame:
    """Apply every delivery year in order and list the published totals that each one adds, changes or removes."""
    counts = RawInputs.at(spark, location).counts()
    totals = ReportTotals(spark, database).create_empty()
    for year in delivery_years(counts):
        totals.apply(received_in(counts, year), year)
    return totals.changes.view()


_PLACE = "count_point_id, direction_of_travel, CAST(count_date AS DATE), hour"
_GREATEST = ", ".join(f"max({c}) AS {c}" for c in [*ROADS, *REPORTED])

# The reports over all rows received up to the end of each year, and what differs from the year before.
REFRESH_REPORT_TOTALS_SQL = f"""
WITH batches AS (SELECT DISTINCT year(received_at) AS batch_year FROM traffic_counts),
received AS (
  SELECT * FROM batches JOIN traffic_counts ON year(received_at) <= batch_year
  WHERE count_date IS NOT NULL AND hour IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY batch_year, {_PLACE} ORDER BY received_at DESC, all_motor_vehicles DESC) = 1
),
staged AS (
  SELECT batch_year, CAST(count_date AS DATE) + to_hours(hour) AS counted_at, {_GREATEST}
  FROM received GROUP BY batch_year, {_PLACE}, counted_at
),
facts AS (
  SELECT s.*, types, v.id AS vehicle_id, v.vehicle_type,
         CASE v.id {" ".join(f"WHEN {i} THEN s.{c}" for i, c, _, _ in VEHICLES if c in REPORTED)} END AS vehicle_count
  FROM staged s
  JOIN (SELECT batch_year, road_category, count(DISTINCT coalesce(road_type, chr(0))) AS types FROM staged GROUP BY ALL)
    USING (batch_year, road_category)
  JOIN (VALUES {VEHICLE_VALUES_SQL}) v(id, vehicle_type, vehicle_category, has_engine) ON v.id <= 2 OR v.id >= 6
),
totals AS (
  SELECT batch_year, 'motorcycles_by_road_year' AS report, road_category AS label, year(counted_at)::VARCHAR AS period,
         sum(types * vehicle_count)::BIGINT AS total
  FROM facts WHERE vehicle_id = 2 GROUP BY ALL
  UNION ALL
  SELECT batch_year, 'hgv_by_hour_axles', if(vehicle_id IN (6, 7, 9), 'less_than_4', 'more_than_4') AS label,
         hour(counted_at)::VARCHAR AS period, sum(types * vehicle_count)::BIGINT
  FROM facts WHERE vehicle_id >= 6 GROUP BY ALL
  UNION ALL
  SELECT batch_year, 'two_wheelers_by_season', vehicle_type AS label,
         ['winter', 'spring', 'summer', 'autumn'][(month(counted_at) % 12) // 3 + 1] AS period, sum(types * vehicle_count)::BIGINT
  FROM facts WHERE vehicle_id <= 2 GROUP BY ALL
),
steps AS (SELECT batch_year, lag(batch_year) OVER (ORDER BY batch_year) AS before FROM batches),
earlier AS (SELECT s.batch_year, t.* EXCLUDE (batch_year) FROM steps s JOIN totals t ON t.batch_year = s.before)
SELECT CAST(batch_year AS INTEGER) AS batch_year, report, label, period,
       CASE WHEN e.report IS NULL THEN 'added' WHEN t.report IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.total AS old_total, t.total AS new_total
FROM totals t FULL JOIN earlier e USING (batch_year, report, label, period)
WHERE e.report IS NULL OR t.report IS NULL OR e.total IS DISTINCT FROM t.total
"""
