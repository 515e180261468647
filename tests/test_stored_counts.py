"""Weather attached to stored counts: the same facts, and no shuffle where the two tables meet."""

from __future__ import annotations

import contextlib
import io

import pytest

from roadstar.plans import stored_counts
from roadstar.plans.facts import FACTS_WITH_WEATHER_SQL
from roadstar.plans.star import Star
from roadstar.sources.raw import RawInputs
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_facts_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(stored_counts.reattach_stored_weather(spark, location), duck(location), FACTS_WITH_WEATHER_SQL)


def test_stored_counts_are_not_moved(spark, sf001):
    star = Star(RawInputs.at(spark, sf001))
    buckets = stored_counts.store_counts(star.counts(), "bucket_test", rows_per_bucket=200)
    assert buckets > 1
    matched = stored_counts.attach_weather(star.weather_lines(), star.d_weather(), "bucket_test", buckets)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        matched.explain()
    assert "SortMergeJoin" in plan.getvalue() and "Exchange" not in plan.getvalue()
    # A shorter log replaces the matches, not the counts.
    fewer = stored_counts.attach_weather(star.weather_lines().limit(0), star.d_weather(), "bucket_test", buckets)
    assert fewer.count() == 0 and spark.table(f"bucket_test.{stored_counts.COUNTS}").count() > 0
