"""Hand-sized inputs pinning the behaviours that change row counts.

All counts, places and weather lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadstar.plans.dimensions import dim_geography, dim_roads, dim_time, dim_time_keyed, dim_vehicle
from roadstar.plans.facts import facts, facts_with_weather
from roadstar.plans.reports import hgv_by_hour_axles, motorcycles_by_road_year, two_wheelers_by_season
from roadstar.plans.weather import dim_weather, parse_lines, quarantine_lines
from tests import rows as R


def _facts(spark, count_rows):
    c = R.counts(spark, count_rows)
    return facts(c, dim_roads(c), dim_vehicle(spark))


def _weather_facts(spark, count_rows, log):
    c, w = R.counts(spark, count_rows), R.lines(spark, log)
    return facts_with_weather(c, w, dim_roads(c), dim_vehicle(spark), dim_weather(w)), dim_weather(w)


def _total(df):
    return df.agg(F.sum("vehicle_count")).first()[0]


def test_base_count_gives_eleven_facts(spark):
    f = _facts(spark, [R.count_row()])
    assert f.count() == 11 and _total(f) == 66
    assert f.where(F.col("weather_id").isNotNull()).count() == 0


def test_reports_on_the_base_count(spark):
    c = R.counts(spark, [R.count_row()])
    d_roads, d_vehicle, d_time = dim_roads(c), dim_vehicle(spark), dim_time(c)
    f = facts(c, d_roads, d_vehicle)
    assert [tuple(r) for r in motorcycles_by_road_year(f, d_vehicle, d_time, d_roads).collect()] == [("PA", 2, 2019)]
    assert sorted(tuple(r) for r in hgv_by_hour_axles(f, d_vehicle, d_time).collect()) == [
        (22, 8, "less_than_4"),
        (29, 8, "more_than_4"),
    ]
    assert sorted(tuple(r) for r in two_wheelers_by_season(f, d_vehicle, d_time).collect()) == [
        ("pedal_cycles", 1, "summer"),
        ("two_wheeled_motor_vehicles", 2, "summer"),
    ]


def _conditions_of(facts_df, d_weather):
    named = facts_df.join(d_weather.withColumnRenamed("index", "weather_id"), "weather_id")
    return sorted(r[0] for r in named.select("conditions").collect())


@pytest.mark.parametrize(
    "log,expected_facts,expected_total,conditions",
    [
        # The nearer report wins.
        ([("07:00", "Fog"), ("08:10", "Rain")], 11, 66, {"Rain"}),
        # A report at the same instant matches once.
        ([("08:00", "Fog")], 11, 66, {"Fog"}),
        # Equally far on both sides: both kept, facts doubled.
        ([("07:30", "Fog"), ("08:30", "Rain")], 22, 132, {"Fog", "Rain"}),
        # The same line twice: two reports, facts doubled.
        ([("08:10", "Rain"), ("08:10", "Rain")], 22, 132, {"Rain"}),
    ],
)
def test_nearest_weather_ties(spark, log, expected_facts, expected_total, conditions):
    values = [R.report_line("A1", "06/15/2019", t, c) for t, c in log]
    f, d_weather = _weather_facts(spark, [R.count_row()], values)
    assert f.count() == expected_facts and _total(f) == expected_total
    assert set(_conditions_of(f, d_weather)) == conditions


def test_report_a_year_away_still_matches(spark):
    f, _ = _weather_facts(spark, [R.count_row()], [R.report_line("A1", "06/15/2018", "08:00", "Snow")])
    assert f.count() == 11


def test_reports_of_another_authority_give_no_facts(spark):
    f, _ = _weather_facts(spark, [R.count_row()], [R.report_line("B2", "06/15/2019", "08:00", "Snow")])
    assert f.count() == 0


def test_null_conditions_are_a_member(spark):
    f, d_weather = _weather_facts(spark, [R.count_row()], [R.report_line("A1", "06/15/2019", "08:05", "null")])
    assert f.count() == 11 and set(_conditions_of(f, d_weather)) == {"null"}


def test_conditions_of_unusable_lines_still_enter_the_dimension(spark):
    w = R.lines(spark, [R.report_line("A1", "null", "08:00", "Snow"), R.report_line("A1", "06/15/2019", "08:00", "Fog")])
    assert sorted(r[0] for r in dim_weather(w).select("conditions").collect()) == ["Fog", "Snow"]
    f, _ = _weather_facts(spark, [R.count_row()], [R.report_line("A1", "null", "08:00", "Snow")])
    assert f.count() == 0


def test_malformed_lines_are_set_aside(spark):
    good = R.report_line("A1", "06/15/2019", "08:00", "Fog")
    bad = ["", good + ".", R.report_line("A1", "06/15/2019", "08:00", "Rain, heavy"), " " + good, good.replace(" on ", " on  ")]
    w = R.lines(spark, [good, *bad])
    assert parse_lines(w).count() == 1
    assert quarantine_lines(w).count() == len(bad)


def test_month_first_dates_and_strict_times(spark):
    w = R.lines(
        spark,
        [
            R.report_line("A1", "01/02/2019", "08:00", "Fog"),
            R.report_line("A1", "13/01/2019", "08:00", "Fog"),
            R.report_line("A1", "01/02/2019", "7:05", "Fog"),
            R.report_line("A1", "01/02/2019", "24:00", "Fog"),
            R.report_line("A1", "01/02/2019", "10:00:30", "Fog"),
        ],
    )
    got = [r[0] for r in parse_lines(w).orderBy("line_id").select("timestamp").collect()]
    assert got[0] == dt.datetime(2019, 1, 2, 8, 0)
    assert got[1:] == [None, None, None, None]


def test_category_with_two_types_doubles_facts(spark):
    f = _facts(spark, [R.count_row(), R.count_row(road_type="Minor")])
    c = R.counts(spark, [R.count_row(), R.count_row(road_type="Minor")])
    assert dim_roads(c).count() == 2 and f.count() == 44


def test_null_category_has_a_road_but_no_facts(spark):
    rows = [R.count_row(road_category=None)]
    assert dim_roads(R.counts(spark, rows)).count() == 1 and _facts(spark, rows).count() == 0


def test_null_and_zero_counts_are_kept(spark):
    f = _facts(spark, [R.count_row(pedal_cycles=None, lgvs=0)])
    assert f.count() == 11 and _total(f) == 60


def test_both_directions_give_separate_facts(spark):
    assert _facts(spark, [R.count_row(), R.count_row(direction_of_travel="S")]).count() == 22


def test_clock_change_day_keeps_the_hour(spark):
    c = R.counts(spark, [R.count_row(count_date=R.ts("2020-03-29T00:00:00"), hour=7)])
    assert dim_time(c).first()["hour"] == 7


def test_hour_24_rolls_over_only_in_the_time_dimension(spark):
    c = R.counts(
        spark,
        [R.count_row(hour=24), R.count_row(count_date=R.ts("2019-06-16T00:00:00"), hour=0)],
    )
    assert dim_time(c).count() == 1
    assert dim_time_keyed(c).count() == 2


def test_null_hour_keeps_facts_but_not_weather_facts(spark):
    row = R.count_row(hour=None)
    assert _facts(spark, [row]).count() == 11
    f, _ = _weather_facts(spark, [row], [R.report_line("A1", "06/15/2019", "08:00", "Fog")])
    assert f.count() == 0


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [R.count_row(road_category=c, road_type=t) for c in ["PA", "TA", "pa", " PA", None, "MB"] for t in ["Major", "Minor"]]
    one = sorted(tuple(r) for r in dim_roads(R.counts(spark, rows).coalesce(1)).collect())
    seven = sorted(tuple(r) for r in dim_roads(R.counts(spark, rows).repartition(7)).collect())
    assert one == seven


def test_region_only_in_another_shard_places_nothing(spark):
    a = R.authorities(spark, [("A1", 1, "One", "R1", "north_england"), ("A2", 2, "Two", "R2", "north_england")])
    r = R.regions(spark, [(1, "North", "R1", "north_england"), (2, "South", "R2", "south_england")])
    assert [x[0] for x in dim_geography(a, r).collect()] == ["A1"]
