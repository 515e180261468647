"""Dimension loads, fact loads and reports against their own SQL in DuckDB."""

from __future__ import annotations

import pytest

from roadstar.plans import facts, loads, reports
from tests.compare import assert_same_rows, duck


def test_gap_filled_facts_lose_nothing_and_report_the_loss(spark, odd):
    plain = loads.load_facts(spark, odd, "gap_plain").count()
    near = loads.load_gap_filled_facts(spark, odd, database="gap_near")
    loss = {r["distance_seconds"]: r for r in spark.table("gap_near.weather_loss").collect()}
    without = near.where("weather_id IS NULL")
    report = loss[facts.GAP_SECONDS]
    assert without.count() == report["facts_beyond"] + report["facts_without_report"]
    assert without.count() <= plain <= near.count()
    assert spark.table("gap_near.quarantined_weather_lines").count() > 0
    unlimited = loads.load_gap_filled_facts(spark, odd, None, database="gap_unlimited").where("weather_id IS NOT NULL")
    assert_same_rows(unlimited.drop("gap_seconds"), duck(odd), facts.FACTS_WITH_WEATHER_SQL)
