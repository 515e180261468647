"""Traffic analyses against their own SQL in DuckDB."""

from __future__ import annotations

import pytest

from roadstar.plans import analysis as an
from tests.compare import assert_same_rows, duck

CASES = [
    (an.daily_traffic_by_authority, an.DAILY_TRAFFIC_BY_AUTHORITY_SQL),
    (an.peak_hour_by_road_category, an.PEAK_HOUR_BY_ROAD_CATEGORY_SQL),
    (an.vehicle_mix_by_region, an.VEHICLE_MIX_BY_REGION_SQL),
    (an.hgv_share_by_road_type, an.HGV_SHARE_BY_ROAD_TYPE_SQL),
    (an.top_authorities_by_year, an.TOP_AUTHORITIES_BY_YEAR_SQL),
    (an.year_over_year_growth, an.YEAR_OVER_YEAR_GROWTH_SQL),
    (an.count_point_coverage, an.COUNT_POINT_COVERAGE_SQL),
    (an.direction_balance, an.DIRECTION_BALANCE_SQL),
    (an.weekday_weekend_profile, an.WEEKDAY_WEEKEND_PROFILE_SQL),
    (an.rolling_7day_volume, an.ROLLING_7DAY_VOLUME_SQL),
    (an.rank_roads_within_authority, an.RANK_ROADS_WITHIN_AUTHORITY_SQL),
    (an.vehicle_km_by_road_category, an.VEHICLE_KM_BY_ROAD_CATEGORY_SQL),
    (an.volume_cube_region_road_year, an.VOLUME_CUBE_REGION_ROAD_YEAR_SQL),
    (an.hourly_vehicle_pivot, an.HOURLY_VEHICLE_PIVOT_SQL),
    (an.volume_by_region_in_force, an.VOLUME_BY_REGION_IN_FORCE_SQL),
    (an.busiest_count_points, an.BUSIEST_COUNT_POINTS_SQL),
    (an.denormalized_facts, an.DENORMALIZED_FACTS_SQL),
    (an.full_hourly_calendar, an.FULL_HOURLY_CALENDAR_SQL),
    (an.cycling_share_rank, an.CYCLING_SHARE_RANK_SQL),
    (an.one_way_count_points, an.ONE_WAY_COUNT_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    location = request.getfixturevalue(folder)
    assert_same_rows(job(spark, location), duck(location), sql)
