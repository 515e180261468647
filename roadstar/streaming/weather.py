"""Structured Streaming jobs over the weather log, alone and joined with the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadstar.functions.time import count_hour
from roadstar.plans.facts import AUTHORITY
from roadstar.plans.weather import parse_lines, quarantine_lines, usable_reports
from roadstar.schemas import WEATHER_LOG
from roadstar.streaming.counts import _batch_path, _start, count_stream

TOLERANCE_HOURS = 3

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = WEATHER_LOG


def line_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Weather log lines landing in ``source``, oldest file first."""
    return spark.readStream.schema(WEATHER_LOG).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def start_weather_parse(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Parse arriving lines into ``<output>/reports``; malformed lines go to ``<output>/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parse_lines(batch).write.mode("overwrite").parquet(_batch_path(f"{output}/reports", batch_id))
        quarantine_lines(batch).write.mode("overwrite").parquet(_batch_path(f"{output}/quarantine", batch_id))
        batch.unpersist()

    return _start(line_stream(spark, source, files_per_trigger), write, checkpoint, "weather_parse")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


PAIR_STATE = T.StructType(
    [
        T.StructField(AUTHORITY, T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("month", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)
REPORT_STATE = T.StructType(
    [
        T.StructField(AUTHORITY, T.StringType()),
        T.StructField("weather_timestamp", T.TimestampType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)
CANDIDATE_STATE = T.StructType(
    [
        T.StructField(AUTHORITY, T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("weather_timestamp", T.TimestampType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _hour_buckets(df: DataFrame, ts: str, offsets: range) -> DataFrame:
    """Copies of each row for the hour buckets ts + offset hours (bounded fan-out)."""
    hours = F.floor(F.unix_seconds(ts) / 3600)
    return df.withColumn("_bucket", F.explode(F.array(*[hours + F.lit(o) for o in offsets])))


def candidates_between(pairs: DataFrame, reports: DataFrame, tolerance_hours: int) -> DataFrame:
    """Reports of the pair's authority with T - tolerance <= W <= T, by an equi-join on hour buckets."""
    p = _hour_buckets(pairs, "timestamp", range(-tolerance_hours, 1))
    r = reports.withColumn("_bucket", F.floor(F.unix_seconds("weather_timestamp") / 3600))
    joined = p.join(r.drop("month", "batch"), [AUTHORITY, "_bucket"])
    lo = F.col("timestamp") - F.make_interval(hours=F.lit(tolerance_hours))
    return joined.where((F.col("weather_timestamp") >= lo) & (F.col("weather_timestamp") <= F.col("timestamp"))).select(
        AUTHORITY, "timestamp", "weather_timestamp", "line_id", "conditions", "month"
    )


def _months_near(df: DataFrame, ts: str, hours: int) -> list:
    """First days of the months of ``ts`` and of ``ts`` shifted by ``hours``."""
    shifted = F.col(ts) + F.make_interval(hours=F.lit(hours))
    months = df.select(F.explode(F.array(F.trunc(ts, "month"), F.trunc(shifted, "month"))).alias("m")).distinct()
    return [r[0] for r in months.collect()]


def start_weather_enrichment(
    spark: SparkSession,
    count_source: str,
    line_source: str,
    output: str,
    checkpoint: str,
    tolerance_hours: int = TOLERANCE_HOURS,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Join arriving count hours with arriving reports as two streams.

    The two streams are unioned into one; each micro-batch stores its new
    authority hours and usable reports as state, partitioned by month, and
    records the candidate matches they make with each other and with the state
    of the same or the neighbouring month. A report arriving late is therefore matched to hours seen
    long before it. :func:`read_enrichment` picks, per hour, the latest report
    within the tolerance (smallest line_id on ties), whatever the arrival order.
    """
    counts = count_stream(spark, count_source, files_per_trigger).select(
        F.lit("count").alias("_kind"),
        F.col(AUTHORITY),
        count_hour().alias("timestamp"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )
    lines = line_stream(spark, line_source, files_per_trigger).select(
        F.lit("line").alias("_kind"),
        F.lit(None).cast("string").alias(AUTHORITY),
        F.lit(None).cast("timestamp").alias("timestamp"),
        "line_id",
        "value",
        "received_at",
    )
    stream = counts.unionByName(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        pairs = (
            batch.where((F.col("_kind") == "count") & F.col(AUTHORITY).isNotNull() & F.col("timestamp").isNotNull())
            .select(AUTHORITY, "timestamp")
            .distinct()
            .withColumn("month", F.trunc("timestamp", "month"))
        )
        reports = (
            usable_reports(batch.where(F.col("_kind") == "line").select("line_id", "value", "received_at"))
            .select(F.col("region").alias(AUTHORITY), "weather_timestamp", "line_id", "conditions")
            .withColumn("month", F.trunc("weather_timestamp", "month"))
        )
        pairs = pairs.persist()
        reports = reports.persist()
        # A pair at T matches reports in [T - tolerance, T]; a report at W matches pairs in
        # [W, W + tolerance]. The tolerance is hours, so the neighbouring month is enough.
        pair_months = _months_near(pairs, "timestamp", -tolerance_hours)
        report_months = _months_near(reports, "weather_timestamp", tolerance_hours)
        earlier = F.col("batch") < batch_id
        old_reports = _read_or_empty(session, f"{output}/reports", REPORT_STATE).where(F.col("month").isin(pair_months) & earlier)
        old_pairs = _read_or_empty(session, f"{output}/pairs", PAIR_STATE).where(F.col("month").isin(report_months) & earlier)
        found = candidates_between(pairs, old_reports.drop("batch").unionByName(reports), tolerance_hours).unionByName(
            candidates_between(old_pairs.drop("batch"), reports, tolerance_hours)
        )
        found = found.withColumn("batch", F.lit(batch_id))
        for frame, name in ((found, "candidates"), (pairs.withColumn("batch", F.lit(batch_id)), "pairs"),
                            (reports.withColumn("batch", F.lit(batch_id)), "reports")):
            (
                frame.repartition("month")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month", "batch")
                .parquet(f"{output}/{name}")
            )
        pairs.unpersist()
        reports.unpersist()
        batch.unpersist()

    return _start(stream, write, checkpoint, "weather_enrichment")


def read_enrichment(spark: SparkSession, output: str) -> DataFrame:
    """Every authority hour seen, with its best report within the tolerance (NULLs if none)."""
    pairs = _read_or_empty(spark, f"{output}/pairs", PAIR_STATE).select(AUTHORITY, "timestamp").distinct()
    cands = _read_or_empty(spark, f"{output}/candidates", CANDIDATE_STATE)
    best = cands.groupBy(AUTHORITY, "timestamp").agg(
        F.min(F.struct((-F.unix_micros("weather_timestamp")).alias("_late"), "line_id", "weather_timestamp", "conditions")).alias("_b")
    )
    return pairs.join(best, [AUTHORITY, "timestamp"], "left").select(
        AUTHORITY,
        "timestamp",
        F.col("_b.line_id").alias("line_id"),
        F.col("_b.weather_timestamp").alias("weather_timestamp"),
        F.col("_b.conditions").alias("conditions"),
    )


def read_parsed(spark: SparkSession, output: str) -> DataFrame:
    return _read_or_empty(spark, f"{output}/reports", REPORT_SCHEMA).select(*REPORT_SCHEMA.fieldNames())


def read_quarantined(spark: SparkSession, output: str) -> DataFrame:
    return _read_or_empty(spark, f"{output}/quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())

