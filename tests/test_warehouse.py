"""Warehouse build, catalog jobs and restart after a stopped build."""

from __future__ import annotations

import pytest

from roadstar.plans import loads
from roadstar.schemas import WAREHOUSE_COLUMNS
from roadstar.sources import catalog
from tests.compare import assert_same_rows, duck, rows_of_spark


def _contents(spark, database):
    return {t: rows_of_spark(spark.table(f"{database}.{t}")) for t in WAREHOUSE_COLUMNS}


def test_prototype_tables_reload(spark, sf001):
    from roadstar.plans.dimensions import DIM_ROADS_RANKED_SQL, DIM_TIME_KEYED_SQL

    for _ in range(2):
        roads = loads.load_dim_roads_ranked(spark, sf001, "wh_proto")
        times = loads.load_dim_time_keyed(spark, sf001, "wh_proto")
    assert_same_rows(roads, duck(sf001), DIM_ROADS_RANKED_SQL)
    assert_same_rows(times, duck(sf001), DIM_TIME_KEYED_SQL)
