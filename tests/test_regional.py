"""Reports by region and year, and what they read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadstar.plans import regional
from roadstar.plans.star import Star
from roadstar.sources.raw import RawInputs
from tests.compare import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(regional.regional_traffic_reports(spark, location), duck(location), regional.REGIONAL_TRAFFIC_REPORTS_SQL)


def test_one_region_and_year_reads_its_own_partition(spark, sf001):
    star = Star(RawInputs.at(spark, sf001))
    facts = regional.store_facts_by_region(star, "one_region")
    everything = regional.regional_reports(facts, star.d_vehicle(), star.d_roads())
    region, year = facts.where("region_ons_code IS NOT NULL").groupBy("region_ons_code", "year").count().orderBy(F.desc("count")).first()[:2]
    mine = (F.col("region_ons_code") == region) & (F.col("year") == year)
    part = facts.where(mine)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(region_ons_code" in plan
    assert rows_of_spark(regional.regional_reports(part, star.d_vehicle(), star.d_roads())) == rows_of_spark(everything.where(mine))


def test_a_join_to_some_regions_prunes_partitions_at_run_time(spark, sf001):
    star = Star(RawInputs.at(spark, sf001))
    facts = regional.store_facts_by_region(star, "some_regions")
    regions = RawInputs.at(spark, sf001).regions().where("region_name LIKE 'S%'").select("region_ons_code").distinct()
    plan = facts.join(regions, "region_ons_code")._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
