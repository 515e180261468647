"""Structured Streaming jobs over count deliveries.

Count rows arrive as Parquet files in a landing folder; the file source reads
them oldest first, so the stream follows the delivery order. Every sink is a
``foreachBatch`` writer keyed by the micro-batch id: a batch replayed after a
failure overwrites its own output instead of adding to it, and the checkpoint
records which batches are complete, so stops and restarts neither lose nor
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from roadstar.functions.counts import motor_sum
from roadstar.functions.time import count_hour
from roadstar.plans.facts import AUTHORITY, facts
from roadstar.schemas import FACT_SCHEMA, TRAFFIC_COUNTS
from roadstar.session import measured
from roadstar.sources.slices import semi_join

LATENESS_DAYS = 30


def count_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Count rows landing in ``source``, read with the declared schema, oldest file first."""
    return spark.readStream.schema(TRAFFIC_COUNTS).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _start(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def start_counts_to_facts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    d_roads: DataFrame,
    d_vehicle: DataFrame,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Turn each arriving batch of count rows into facts, exactly as the batch fact load does."""

    def write(batch: DataFrame, batch_id: int) -> None:
        facts(batch, d_roads, d_vehicle).write.mode("overwrite").parquet(_batch_path(output, batch_id))

    return _start(count_stream(spark, source, files_per_trigger), write, checkpoint, "counts_to_facts")


def read_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """Everything a foreachBatch sink has written, without the batch column."""
    try:
        df = spark.read.schema(schema).parquet(output)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def read_stream_facts(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, FACT_SCHEMA)


def start_dedupe_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Drop rows identical in every column to an earlier-arrived row, however late they come.

    A repeat carries the same ``received_at``, so each batch is compared with the
    stored rows of earlier batches from the same span of delivery instants; file
    statistics skip the rest. Nothing is kept in memory between batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        stored = _read_or_empty(batch.sparkSession, output, StructType([*TRAFFIC_COUNTS.fields, StructField("batch", LongType())]))
        stored = stored.where(F.col("batch") < batch_id)
        # Rows without a delivery instant can only repeat each other.
        stored = stored.where(F.col("received_at").isNull() | F.col("received_at").between(F.lit(first), F.lit(last)))
        # These are few, and measured they are sent to the batch, which need not move again.
        stored = measured(stored.select(*batch.columns))
        semi_join(batch, stored, batch.columns, "left_anti").write.mode("overwrite").parquet(_batch_path(output, batch_id))
        stored.unpersist()
        batch.unpersist()

    return _start(count_stream(spark, source, files_per_trigger), write, checkpoint, "dedupe_counts")


def start_hourly_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness_days: int = LATENESS_DAYS,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Hourly motor totals per authority, each hour emitted once final; late rows set aside.

    A row is late when the largest count hour among rows delivered strictly
    before it exceeds its own count hour by more than ``lateness_days``. What
    that needs is carried from batch to batch in ``<output>/high_water``: the last
    delivery instant, the largest hour before it and the largest hour at it, so a
    delivery that spans two batches is judged as one. Late
    rows go to ``<output>/late``. Non-late rows are summed per (authority,
    hour) into ``<output>/partials``. An hour h is final once the largest hour
    before the last instant exceeds h by more than the lateness, since every later row for h
    would be late; each batch emits the hours that became final during it to
    ``<output>/final``, reading only the months those hours fall in.
    """
    limit = lateness_days * 86_400_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last, before, at = _carried_high_water(session, output, batch_id)
        rows = batch.withColumn("window_start", count_hour()).where(F.col("window_start").isNotNull())
        rows = rows.withColumn("_us", F.unix_micros("window_start")).persist()
        carried = F.when(F.unix_micros("received_at") > F.lit(last), F.greatest(F.lit(before), F.lit(at))).otherwise(F.lit(before))
        tagged = tag_late(rows, carried.cast("long"), limit)
        late_path = _batch_path(f"{output}/late", batch_id)
        tagged.where(F.col("_late")).drop("_us", "_late").write.mode("overwrite").parquet(late_path)
        # The stored late rows are taken off the sums of all rows, so that no row is judged twice.
        late = session.read.schema(rows.drop("_us").schema).parquet(late_path).withColumn("_sign", F.lit(-1))
        dated = rows.drop("_us").where(F.col("received_at").isNotNull()).withColumn("_sign", F.lit(1))
        partials = (
            dated.unionByName(late)
            .groupBy(AUTHORITY, "window_start")
            .agg(F.sum(F.col("_sign") * motor_sum()).alias("motor_vehicles"), F.sum("_sign").alias("rows"))
            .where(F.col("rows") > 0)
            .withColumn("month", F.trunc("window_start", "month"))
            .withColumn("batch", F.lit(batch_id))
        )
        (
            partials.repartition("month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch")
            .parquet(f"{output}/partials")
        )
        carried_before = before
        instant = F.unix_micros("received_at")
        now = max((x for x in (last, rows.agg(F.max(instant)).first()[0]) if x is not None), default=None)
        if now != last:
            last, before, at = now, _largest(before, at), None
        own_before, own_at = rows.agg(F.max(F.when(instant < now, F.col("_us"))), F.max(F.when(instant == now, F.col("_us")))).first()
        before, at = _largest(before, own_before), _largest(at, own_at)
        session.createDataFrame([(last, before, at)], HIGH_WATER).write.mode("overwrite").parquet(
            _batch_path(f"{output}/high_water", batch_id)
        )
        rows.unpersist()
        if before is None:
            return
        lo = None if carried_before is None else carried_before - limit
        hi = before - limit
        if lo is not None and lo >= hi:
            return
        final = _partial_sums(session, output, lo, hi, batch_id)
        final.write.mode("overwrite").parquet(_batch_path(f"{output}/final", batch_id))

    return _start(count_stream(spark, source, files_per_trigger), write, checkpoint, "hourly_totals")


def tag_late(rows: DataFrame, carried: Column, limit: int) -> DataFrame:
    """Count rows with ``_late``: is the largest hour ``_us`` before their delivery more than ``limit`` after their own?

    ``carried`` is the largest hour of earlier batches. The largest hours before and up
    to the end of the day of delivery settle nearly all rows where they are; only rows
    for which these two disagree are moved, to meet the largest hour before their instant.
    """
    day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(day.alias("_day")).agg(F.max("_us").alias("_own")).withColumn("_least", F.max("_own").over(earlier))
    days = days.select("_day", "_least", F.greatest("_least", "_own").alias("_most"))

    def late(before: str) -> Column:
        return F.coalesce(F.greatest(F.col(before), carried) - F.col("_us") > F.lit(limit), F.lit(False))

    dated = rows.withColumn("_day", day).join(F.broadcast(days), "_day")
    dated = dated.withColumn("_late", late("_least")).withColumn("_open", late("_most") & ~F.col("_late")).drop("_day", "_least", "_most")
    settled = dated.where(~F.col("_open")).drop("_open")
    near = dated.where("_open").join(max_before(rows, "received_at", "_us", "_before"), "received_at")
    return settled.unionByName(near.withColumn("_late", late("_before")).drop("_open", "_before"))


PARTIALS = "local_authoirty_ons_code string, window_start timestamp, motor_vehicles bigint, rows bigint, month date, batch long"
HIGH_WATER = "last long, before long, at long"
TOTALS = "local_authoirty_ons_code string, window_start timestamp, motor_vehicles bigint, rows bigint"


def _partial_sums(spark: SparkSession, output: str, lo: int | None, hi: int | None, upto_batch: int | None) -> DataFrame:
    """Partial sums added up per (authority, hour) for hours in [lo, hi) (micros; None is open)."""
    import datetime as dt

    parts = _read_or_empty(spark, f"{output}/partials", PARTIALS)
    if upto_batch is not None:
        parts = parts.where(F.col("batch") <= upto_batch)
    us = F.unix_micros("window_start")
    if lo is not None:
        first = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=lo)
        parts = parts.where((F.col("month") >= F.lit(first.date().replace(day=1))) & (us >= F.lit(lo)))
    if hi is not None:
        last = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=hi)
        parts = parts.where((F.col("month") <= F.lit(last.date().replace(day=1))) & (us < F.lit(hi)))
    return parts.groupBy(AUTHORITY, "window_start").agg(
        F.sum("motor_vehicles").cast("bigint").alias("motor_vehicles"), F.sum("rows").cast("bigint").alias("rows")
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _largest(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


def _carried_high_water(spark: SparkSession, output: str, batch_id: int) -> tuple[int | None, int | None, int | None]:
    """The last delivery instant before this batch, the largest count hour before it and at it (micros)."""
    marks = _read_or_empty(spark, f"{output}/high_water", HIGH_WATER + ", batch long") if batch_id else None
    row = marks.where(F.col("batch") < batch_id).orderBy(F.desc("batch")).first() if marks else None
    return (row["last"], row["before"], row["at"]) if row else (None, None, None)


def read_hourly_totals(spark: SparkSession, output: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Every hour's total: those emitted as final, plus hours still open at the end of the stream."""
    final = _read_or_empty(spark, f"{output}/final", TOTALS + ", batch long").select(*[c.split()[0] for c in TOTALS.split(", ")])
    high = _read_or_empty(spark, f"{output}/high_water", HIGH_WATER + ", batch long").agg(F.max("before")).first()[0]
    from_hour = None if high is None else high - lateness_days * 86_400_000_000
    still_open = _partial_sums(spark, output, from_hour, None, None)
    return final.unionByName(still_open)


def max_before(rows: DataFrame, order: str, value: str, name: str, bucket_seconds: int = 86_400) -> DataFrame:
    """For each distinct ``order`` instant: the largest ``value`` among rows strictly before it.

    A prefix maximum in two levels, so no window sees the whole input: per
    (bucket, instant) maxima are scanned inside each time bucket, and each
    bucket takes the maximum of all earlier buckets from a window over the
    per-bucket maxima (one row per bucket).
    """
    micros = bucket_seconds * 1_000_000
    per_instant = rows.groupBy(order).agg(F.max(value).alias("_max")).withColumn(
        "_bucket", F.floor(F.unix_micros(order) / F.lit(micros))
    )
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = per_instant.withColumn("_in", F.max("_max").over(inside))
    per_bucket = per_instant.groupBy("_bucket").agg(F.max("_max").alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    return within.join(carry, "_bucket").select(order, F.greatest("_in", "_carry").alias(name))
