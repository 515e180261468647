"""The order of day and month, and malformed lines. All log lines are made up for the test."""

from __future__ import annotations

import pytest

from roadstar.plans import log_repair
from roadstar.plans.facts import facts_with_weather
from roadstar.plans.star import Star
from roadstar.sources.raw import RawInputs
from tests.compare import assert_same_rows, duck, rows_of_spark
from tests.rows import count_row, counts, lines, report_line


def dated(spark, dates):
    return lines(spark, [report_line("A1", d, "08:00", "Fog") for d in dates])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_evidence_matches_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(log_repair.weather_date_order(spark, location), duck(location), log_repair.WEATHER_DATE_ORDER_SQL)


def test_orders_are_told_apart(spark):
    # Lines are received on 1 July 2019. The last date reads the same both ways, and one doesn't exist.
    dates = ["06/25/2019", "07/05/2019", "06/07/2019", "02/30/2019", "null", "05/05/2019"]
    month_first = {r[0]: tuple(r[1:]) for r in log_repair.date_order(dated(spark, dates)).collect()}
    assert month_first == {"month_first": (4, 1, 1, True), "day_first": (3, 0, 1, False)}
    swapped = [d if d == "null" else f"{d[3:5]}/{d[:2]}/{d[6:]}" for d in dates]
    day_first = {r[0]: tuple(r[1:]) for r in log_repair.date_order(dated(spark, swapped)).collect()}
    assert day_first == {"month_first": (3, 0, 1, False), "day_first": (4, 1, 1, True)}
    assert rows_of_spark(log_repair.month_first_lines(dated(spark, swapped))) == rows_of_spark(dated(spark, dates))


@pytest.mark.parametrize("dates", [[], ["05/05/2019"], ["06/25/2019", "25/06/2019"]])
def test_an_undecidable_log_stops_the_load(spark, dates):
    log = dated(spark, dates)
    assert [r["chosen"] for r in log_repair.date_order(log).collect()] == [False, False]
    with pytest.raises(log_repair.UndecidedDateOrder):
        log_repair.month_first_lines(log)


GOOD = report_line("E1", "06/15/2019", "08:00", "Light rain")
SLIPS = {
    " " + GOOD: 1,
    GOOD + ".": 1,
    GOOD.replace("E1", "e1"): 1,
    GOOD.replace("06/15/2019", "06-15-2019"): 2,
    GOOD.replace("08:00", "08.00"): 1,
    GOOD.replace("region", "regoin"): 2,
    GOOD.replace(" at ", "  at "): 1,
    GOOD.replace("Light rain", "Light, raín"): 2,
}
LOST = ["", " ", "null", GOOD[:60], GOOD + "...", GOOD.replace("06/15", "6/15"), GOOD.replace("E1 on", "on"), GOOD.upper(), "x" * 100_000]


def test_slips_are_repaired_and_others_left(spark):
    log = lines(spark, [*SLIPS, *LOST, GOOD, None])
    found = {r["value"]: r for r in log_repair.repaired_lines(log).collect()}
    assert found.keys() == {*SLIPS, *LOST, None}
    for value, edits in SLIPS.items():
        row = found[value]
        assert (row.region, row.date, row.time, row.conditions, row.edits) == ("E1", "06/15/2019", "08:00", "Light rain", edits)
        assert row.timestamp is not None
    assert all(found[value][2:] == (None,) * 6 for value in [*LOST, None])


def test_fields_that_could_differ_are_not_guessed(spark):
    # The words between the fields occur twice, so the line could report two places.
    value = "In the region of E1 on E1 on 06/15/2019 at 08:00 the following weather conditions were reported: Fog"
    assert log_repair.repaired_lines(lines(spark, [value])).first()["edits"] is None


def test_repaired_reports_reach_the_facts(spark, sf001):
    broken = GOOD.replace("E1", "e1")
    rows = counts(spark, [count_row(local_authoirty_ons_code="E1")])
    for log, facts in ((lines(spark, [broken]), 0), (log_repair.mended_lines(lines(spark, [broken])), 11)):
        star = Star(RawInputs.at(spark, sf001))
        star.use_weather_lines(log)
        roads = spark.createDataFrame([(1, "PA", "Major")], "id long, road_category string, road_type string")
        assert facts_with_weather(rows, log, roads, star.d_vehicle(), star.d_weather()).count() == facts


def test_all_malformed_lines_have_a_row(spark, sf001):
    found = log_repair.repair_weather_lines(spark, sf001)
    left = spark.table("traffic_loads_repaired.quarantined_weather_lines")
    assert left.count() == found.where("edits IS NULL").count() < found.count()
