"""Map layers and local clocks against SQL; seasonal levels against a plain fit; small planted cases."""

from __future__ import annotations

from collections import defaultdict

import pytest

from roadstar.plans import local_clock, map_layers, seasons
from roadstar.schemas import STATION_REPORTS
from tests.compare import assert_same_rows, duck
from tests.rows import count_row, counts, ts

JOBS = [
    (map_layers.traffic_map_layers, map_layers.TRAFFIC_MAP_LAYERS_SQL),
    (local_clock.load_facts_by_local_clock, local_clock.FACTS_BY_LOCAL_CLOCK_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=["map_layers", "local_clock"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    location = request.getfixturevalue(folder)
    assert_same_rows(job(spark, location), duck(location), sql)


def test_rows_on_an_edge_lie_north_east_of_it(spark):
    rows = [
        count_row(easting=1000, northing=-1, all_motor_vehicles=5),
        count_row(easting=999, northing=-1000, direction_of_travel="S", all_motor_vehicles=7),
    ]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in map_layers.map_layers(counts(spark, rows * 2)).collect()}
    assert found == {
        (1, 1000, -1000): (1, 1, 5.0),
        (1, 0, -1000): (1, 1, 7.0),
        (10, 0, -10000): (1, 1, 12.0),
        (100, 0, -100000): (1, 1, 12.0),
    }


def test_clock_changes(spark):
    def report(number, time, zone):
        return (number, 1, "A1", zone, time, "Fog", ts("2019-12-01T00:00:00"))

    reports = [
        report(1, "2019-03-31T01:30", "Europe/London"),  # skipped
        report(2, "2019-10-27T01:30", "Europe/London"),  # occurs twice
        report(3, "2019-07-01T12:00", "Europe/Paris"),
        report(4, "2019-07-01T12:00", "Mars/Base"),
        report(5, "2019-07-01", "UTC"),
        report(6, "2019-02-30T12:00", "UTC"),
        report(7, None, "UTC"),
        report(8, "2019-07-01T12:00", None),
    ]
    timed = local_clock.timed_reports(spark.createDataFrame(reports, STATION_REPORTS))
    found = timed.selectExpr("report_id", "date_format(weather_timestamp, 'MM-dd HH:mm')").collect()
    assert dict(map(tuple, found)) == {1: "03-31 01:30", 2: "10-27 00:30", 3: "07-01 10:00", **dict.fromkeys(range(4, 9))}


def fitted_by_turns(days, turns=20_000):
    """Levels and factors, corrected in turn until both totals are met."""
    level, factor = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
    for _ in range(turns):
        for part, at, other, key in ((level, 0, factor, 1), (factor, 1, level, 0)):
            met, whole = defaultdict(float), defaultdict(float)
            for day in days:
                met[day[at]] += other[day[key]]
                whole[day[at]] += day[2]
            change = max(abs(whole[k] / met[k] / part[k] - 1) for k in whole)
            part.update({k: whole[k] / met[k] for k in whole})
        if change < 1e-13:
            break
    return level, factor


def test_levels_match_a_plain_fit(spark):
    # Sites 1 to 3 link March, June and October; site 4 stands alone in July.
    visits = {1: ["03-04", "06-03", "06-04"], 2: ["06-05", "10-01"], 3: ["03-05", "10-02", "10-03"], 4: ["07-01", "07-02"]}
    rows, days = [], []
    for site, dates in visits.items():
        for i, date in enumerate(dates):
            flow = 50 * site + 17 * i + int(date[:2]) ** 2
            for hour in range(7, 19):
                rows.append(count_row(count_point_id=site, count_date=ts(f"2019-{date}T00:00:00"), hour=hour, all_motor_vehicles=flow))
            days.append((site, int(date[:2]), 12 * flow))
    # A day that lacks an hour and one without traffic do not count.
    rows += [count_row(count_point_id=5, hour=h) for h in range(7, 18)]
    rows += [count_row(count_point_id=6, hour=h, all_motor_vehicles=0) for h in range(7, 19)]

    counted = seasons.counted_days(counts(spark, rows + rows[:20]))
    sites = seasons.site_totals(counted)
    factors = seasons.fit_month_factors(counted, sites)
    level, factor = fitted_by_turns(days)
    mean = sum(factor[m] for m in (3, 6, 10)) / 3
    assert factors == pytest.approx({m: factor[m] / mean for m in (3, 6, 10)} | {7: 1.0}, rel=1e-9)
    found = {r["count_point_id"]: r["daily_flow"] for r in seasons.daily_flow(sites, factors).collect()}
    assert found == pytest.approx({s: level[s] * (mean if s < 4 else factor[7]) for s in visits}, rel=1e-9)


def test_whole_table_meets_all_totals(spark, sf001):
    flows = seasons.season_adjusted_daily_flow(spark, sf001)
    factors = dict(map(tuple, spark.table("traffic_seasons.month_factors").collect()))
    level = {(r[0], r[1]): r["daily_flow"] for r in flows.collect()}
    days = seasons.counted_days(seasons.RawInputs.at(spark, sf001).counts()).collect()
    met, whole = defaultdict(float), defaultdict(float)
    for site, direction, day, total in days:
        for key in ((site, direction), day.month):
            met[key] += level[site, direction] * factors[day.month]
            whole[key] += total
    assert met == pytest.approx(whole, rel=1e-9)


def test_no_counts(spark):
    none = seasons.counted_days(counts(spark, []))
    assert seasons.fit_month_factors(none, seasons.site_totals(none)) == {}
    assert map_layers.map_layers(counts(spark, [])).count() == 0
