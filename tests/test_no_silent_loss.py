"""Rows are never lost or kept wrongly without notice; small lookups do not shuffle the counts."""

from __future__ import annotations

import os

import pytest

from roadstar.plans import loads, weather_analysis
from roadstar.plans.star import Star
from roadstar.sources.raw import RawInputs, read_count_shards, read_table
from roadstar.streaming import counts as stream
from tests.rows import count_row, counts, ts


def test_a_missing_count_column_fails_the_read(spark, tmp_path):
    lacking = counts(spark, [count_row()]).drop("lgvs")
    lacking.write.parquet(str(tmp_path / "traffic_counts.parquet"))
    lacking.drop("shard").write.option("header", True).csv(str(tmp_path / "csv"))
    with pytest.raises(ValueError, match="lgvs"):
        read_table(spark, str(tmp_path), "traffic_counts")
    with pytest.raises(ValueError, match="lgvs"):
        read_count_shards(spark, {"scotland": str(tmp_path / "csv")})


def deliver(spark, folder, number: int, rows: list[dict]) -> None:
    """One delivery file, later than those before it."""
    part = f"{folder}-{number}"
    counts(spark, rows).coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
    target = os.path.join(folder, f"{number}.parquet")
    os.rename(os.path.join(part, name), target)
    os.utime(target, (1_600_000_000 + number, 1_600_000_000 + number))


def test_late_rows_that_differ_pass_the_deduplicating_stream(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    days = [20, 21, 22, 11, 21]
    for n, day in enumerate(days):
        deliver(spark, source, n, [count_row(received_at=ts(f"2019-07-{day}T00:00:00"), hour=8)])
    stream.start_dedupe_counts(spark, source, out, str(tmp_path / "state")).awaitTermination()
    assert sorted(r["received_at"].day for r in spark.read.parquet(out).collect()) == [11, 20, 21, 22]


def test_a_delivery_in_two_batches_is_judged_as_one(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    same = ts("2019-09-01T00:00:00")
    deliver(spark, source, 0, [count_row(received_at=same, count_date=ts("2019-08-30T00:00:00"))])
    deliver(spark, source, 1, [count_row(received_at=same, count_date=ts("2019-06-01T00:00:00"))])
    deliver(spark, source, 2, [count_row(received_at=ts("2019-09-02T00:00:00"), count_date=ts("2019-06-02T00:00:00"))])
    stream.start_hourly_totals(spark, source, out, str(tmp_path / "state")).awaitTermination()
    hours = sorted(r["window_start"].strftime("%m-%d") for r in stream.read_hourly_totals(spark, out).collect())
    assert hours == ["06-01", "08-30"]


def test_loads_store_their_tables_and_malformed_lines(spark, sf001):
    loaded = loads.load_dim_weather(spark, sf001, "wh_single")
    assert spark.table("wh_single.d_weather").count() == loaded.count() > 0
    assert {"line_id", "value"} <= set(spark.table("wh_single.quarantined_weather_lines").columns)
    assert spark.table("wh_single.quarantined_weather_lines").count() > 0


def test_small_lookups_do_not_shuffle_the_counts(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        star = Star(RawInputs.at(spark, sf01))
        unmatched = weather_analysis.unmatched_counts(star.counts(), star.weather_lines())
        for frame in (star.f_facts(), unmatched):
            plan = frame._jdf.queryExecution().executedPlan().toString()
            top = plan.split("InMemoryRelation")[0]
            assert "hashpartitioning(road_category" not in top and "SortMergeJoin" not in top
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
