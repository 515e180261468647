"""Steps that grow with the input read it once and move or sort no more rows than they must."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadstar.plans import analysis, log_repair, map_layers
from roadstar.plans.dimensions import dim_geography
from roadstar.plans.facts import weather_matches
from roadstar.plans.star import Star
from roadstar.sources.raw import RawInputs
from roadstar.streaming import counts as stream
from tests.compare import rows_of_spark
from tests.rows import authorities, count_row, counts, lines, regions, report_line, ts


def test_weather_log_is_parsed_once(spark):
    passed = spark.sparkContext.accumulator(0)

    def note(value):
        passed.add(1)
        return value

    log = lines(spark, [report_line("A1", "06/15/2019", f"{h:02}:10", "Fine") for h in range(24)])
    seen = log.withColumn("value", F.udf(note, "string").asNondeterministic()("value"))
    assert weather_matches(counts(spark, [count_row()]), seen).count() == 1
    assert passed.value == log.count()


def noting(spark, frame, column, kind):
    """The frame, and a count of how often a row of it has been computed."""
    passed = spark.sparkContext.accumulator(0)

    def note(value):
        passed.add(1)
        return value

    return frame.withColumn(column, F.udf(note, kind).asNondeterministic()(column)), passed


def test_malformed_lines_are_repaired_once(spark, tmp_path, monkeypatch):
    # Made-up reports; the second lacks its first letter.
    good = report_line("A1", "06/15/2019", "08:10", "Fine")
    lines(spark, [good, good[1:], "no report"]).write.parquet(str(tmp_path / "weather_log.parquet"))
    counts(spark, [count_row()]).write.parquet(str(tmp_path / "traffic_counts.parquet"))
    passes, quarantined = [], log_repair.quarantine_lines

    def noted(log):
        seen, passed = noting(spark, quarantined(log), "value", "string")
        passes.append(passed)
        return seen

    monkeypatch.setattr(log_repair, "quarantine_lines", noted)
    found = {r["line_id"]: r["edits"] for r in log_repair.repair_weather_lines(spark, str(tmp_path)).collect()}
    assert found == {2: 1, 3: None}
    assert sum(p.value for p in passes) == 2


def test_tasks_of_map_layers_stay_small_however_many_counts(spark):
    rows = counts(spark, [count_row(hour=h, easting=900 * h) for h in range(24)])
    plan = map_layers.map_layers(rows, rows_per_task=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [count_point_id" in plan and "], 12" in plan
    assert rows_of_spark(map_layers.map_layers(rows, rows_per_task=2)) == rows_of_spark(map_layers.map_layers(rows))


def test_wide_facts_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    writers, store = [], DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        writers.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return store(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    analysis.write_denormalized(spark.range(6).withColumn("year", F.col("id") % 3), str(tmp_path / "wide"))
    assert writers[0] >= 3
    assert spark.read.parquet(str(tmp_path / "wide")).count() == 6


def _hours_delivered(spark):
    # Made-up deliveries: many a day, with hours up to 50 days before them.
    dice, day = random.Random(7), 86_400_000_000
    rows = []
    for _ in range(400):
        at = dice.randrange(60 * day)
        rows.append((at, at - dice.randrange(50 * day)))
    return spark.createDataFrame(rows, "at long, _us long").select(F.timestamp_micros("at").alias("received_at"), "_us"), rows


@pytest.mark.parametrize("carried", [None, 20 * 86_400_000_000])
def test_late_rows_are_those_of_a_plain_search(spark, carried):
    limit = 30 * 86_400_000_000
    frame, rows = _hours_delivered(spark)
    expected = []
    for at, hour in rows:
        before = max([h for a, h in rows if a < at] + ([carried] if carried is not None else []), default=None)
        expected.append((at, hour, before is not None and before - hour > limit))
    tagged = stream.tag_late(frame, F.lit(carried).cast("long"), limit)
    found = [tuple(r) for r in tagged.select(F.unix_micros("received_at"), "_us", "_late").collect()]
    assert sorted(found) == sorted(expected)
    assert 0 < sum(late for *_, late in expected) < len(rows)


def test_a_batch_moves_once_to_lose_its_repeats(spark, tmp_path, monkeypatch):
    plans, store = [], DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString().partition("InMemoryRelation")[0])
        return store(self, path, *args, **options)

    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = count_row(received_at=ts("2019-07-01T00:00:00"))
    counts(spark, [first, first, count_row(hour=None)]).coalesce(1).write.parquet(source)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    for _ in range(2):
        stream.start_dedupe_counts(spark, source, out, str(tmp_path / "state")).awaitTermination()
        monkeypatch.undo()
        counts(spark, [first, count_row(hour=9)]).coalesce(1).write.mode("append").parquet(source)
        monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    assert stream.read_batches(spark, out, stream.TRAFFIC_COUNTS).count() == 3
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)


def test_facts_of_the_wide_table_take_their_calendar_from_their_count(spark):
    star = Star(RawInputs.at(spark, "unused"))
    rows = [count_row(), count_row(), count_row(hour=None), count_row(hour=24, local_authoirty_ons_code=None)]
    star._cache |= {"counts": counts(spark, rows), "d_geography": dim_geography(authorities(spark, []), regions(spark, []))}
    wide = analysis.denormalize(star.f_facts(timed=True), star.d_roads(), star.d_vehicle(), star.d_geography())
    found = {tuple(r) for r in wide.groupBy(analysis.AUTHORITY, "year", "month", "day", "hour").count().collect()}
    assert found == {("A1", 2019, 6, 15, 8, 22), (None, 2019, 6, 16, 0, 11)}
    after_unpivot, unpivot, before = wide._jdf.queryExecution().optimizedPlan().toString().partition("Expand")
    assert unpivot and "_timestamp" in before
    assert not any("Join" in step and "timestamp" in step for step in after_unpivot.splitlines())


def test_late_rows_are_found_once_for_each_batch(spark, tmp_path, monkeypatch):
    plans, store = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        plans[path.split("/out/")[1].split("/")[0]] = self._df._jdf.queryExecution().executedPlan().toString().partition("InMemoryRelation")[0]
        return store(self, path, *args, **options)

    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    after = ts("2019-07-02T00:00:00")
    late = count_row(count_date=ts("2019-03-01T00:00:00"), received_at=after)
    rows = [count_row(), count_row(), late, count_row(local_authoirty_ons_code=None, received_at=after), count_row(hour=None)]
    counts(spark, [*rows, count_row(hour=9, received_at=None)]).coalesce(1).write.parquet(source)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    stream.start_hourly_totals(spark, source, out, str(tmp_path / "state")).awaitTermination()
    totals = stream.read_hourly_totals(spark, out).select(stream.AUTHORITY, F.hour("window_start"), "motor_vehicles", "rows")
    assert {tuple(r) for r in totals.collect()} == {("A1", 8, 130, 2), (None, 8, 65, 1)}
    assert spark.read.parquet(f"{out}/late").count() == 1
    assert "Join" in plans["late"] and "Join" not in plans["partials"]
