"""Weather analyses and the nearest-report search against their own SQL in DuckDB."""

from __future__ import annotations

import pytest

from roadstar.plans import weather_analysis as wa
from tests.compare import assert_same_rows, duck

CASES = [
    (wa.nearest_weather_match, wa.NEAREST_WEATHER_MATCH_SQL),
    (wa.weather_tie_report, wa.WEATHER_TIE_REPORT_SQL),
    (wa.unmatched_counts_weather, wa.UNMATCHED_COUNTS_WEATHER_SQL),
    (wa.nearest_weather_within_tolerance, wa.NEAREST_WEATHER_WITHIN_TOLERANCE_SQL),
    (wa.weather_report_gaps, wa.WEATHER_REPORT_GAPS_SQL),
    (wa.weather_daily_summary, wa.WEATHER_DAILY_SUMMARY_SQL),
    (wa.weather_conditions_frequency, wa.WEATHER_CONDITIONS_FREQUENCY_SQL),
    (wa.weather_impact_on_volume, wa.WEATHER_IMPACT_ON_VOLUME_SQL),
    (wa.weather_matched_share, wa.WEATHER_MATCHED_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    location = request.getfixturevalue(folder)
    assert_same_rows(job(spark, location), duck(location), sql)
