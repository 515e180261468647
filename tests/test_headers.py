"""Headers matched by name against SQL, and by value with made-up deliveries."""

from __future__ import annotations

import pytest

from roadstar.plans import headers
from roadstar.schemas import COUNT_DELIVERIES, DELIVERED_RECORDS
from tests.compare import assert_same_rows, duck
from tests.rows import count_row, counts, ts


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_names_match_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    found = headers.columns_by_name(headers.RawInputs.at(spark, location).deliveries())
    assert_same_rows(found, duck(location), headers.COLUMNS_BY_NAME_SQL)


def by_name(spark, *names):
    delivery = spark.createDataFrame([(1, "scotland", ts("2023-05-01T00:00:00"), list(names), None)], COUNT_DELIVERIES)
    return {r["position"]: r["by_name"] for r in headers.columns_by_name(delivery).collect()}


def test_doubtful_names_stay_open(spark):
    assert by_name(spark, "HOUR", "Road Name", "lgv", None, "-") == {1: "hour", 2: "road_name", 3: "lgvs", 4: None, 5: None}
    assert by_name(spark, "hgvs_rigid_axle") == {1: None}
    assert by_name(spark, "hour", "Hour") == {1: None, 2: None}
    assert by_name(spark, "eastings", "eastin") == {1: None, 2: None}
    # The known name is there, so the near one is something else.
    assert by_name(spark, "northing", "northings") == {1: "northing", 2: None}


def test_values_tell_what_names_do_not(spark):
    before = counts(spark, [count_row(road_name=f"A{i}", easting=400_000 + i, northing=100 + i, hour=7 + i % 12) for i in range(200)])
    names = ["street", "x1", "x2", "remark", "hour"]
    rows = [(i, 1, [f"A{i * 3}", str(400_000 + i * 3), str(100 + i * 3), f"see page {i}!", str(7 + i % 12)]) for i in range(60)]
    rows += [(90, 1, ["broken"]), (91, 1, []), (92, 2, ["?"])]
    deliveries = [(1, "scotland", ts("2023-05-01T00:00:00"), names, None), (3, "scotland", ts("2023-05-02T00:00:00"), [], 1)]
    found = headers.propose_columns(
        spark.createDataFrame(deliveries, COUNT_DELIVERIES), spark.createDataFrame(rows, DELIVERED_RECORDS), before
    ).collect()
    assert {r["header"]: r["proposed"] for r in found} == {
        "street": "road_name",
        "x1": "easting",
        "x2": "northing",
        "remark": None,
        "hour": "hour",
    }
    assert all((r["proposed"] is None) == (r["score"] is None) and 0 <= (r["score"] or 0) <= 1 for r in found)
