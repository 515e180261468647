"""Replayed deliveries against SQL, and corrections, withdrawals and bad records in made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from roadstar.plans import delivery_replay as replay
from roadstar.schemas import COUNT_DELIVERIES, DELIVERED_RECORDS
from tests.compare import assert_same_rows, duck
from tests.rows import ts


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replay_matches_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(replay.replay_count_deliveries(spark, location), duck(location), replay.REPLAY_COUNT_DELIVERIES_SQL)


def test_withdrawn_values_return(spark):
    header = list(reversed(replay.KNOWN))

    def record(number, delivery, **cells):
        base = {"count_point_id": "7", "direction_of_travel": "N", "count_date": "2023-05-09 00:00:00", "hour": "8", "lgvs": "3"}
        return number, delivery, [(base | cells).get(c, "") for c in header]

    files = [(i, "scotland", ts(f"2023-06-0{i}T00:00:00"), header, None) for i in (1, 2)]
    files += [(3, "scotland", ts("2023-06-03T00:00:00"), header[1:], None), (4, "scotland", ts("2023-06-04T00:00:00"), [], 2)]
    rows = [
        record(1, 1, pedal_cycles="5"),
        record(2, 2, lgvs="9"),
        record(3, 2, hour="9"),
        record(4, 1, hour="10", lgvs="n/a"),
        record(5, 1, direction_of_travel=""),
        record(6, 1, count_date="9 May"),
        (7, 1, ["7"]),
        record(8, 3, hour="11"),
    ]
    deliveries = spark.createDataFrame(files, COUNT_DELIVERIES)
    records = spark.createDataFrame(rows, DELIVERED_RECORDS)
    tables = replay.DeliveredCounts(spark, "replay_test").create_empty()

    def staged():
        return {tuple(r) for r in tables.staged.view().collect()}

    day = dt.date(2023, 5, 9)
    first = (7, "N", day, 8, 5, 3, 1)
    tables.apply(deliveries.where("delivery_id = 1"), records)
    assert staged() == {first}
    for _ in range(2):
        tables.apply(deliveries.where("delivery_id IN (2, 3)"), records)
        assert staged() == {(7, "N", day, 8, None, 9, 2), (7, "N", day, 9, None, 3, 2)}
    tables.apply(deliveries.where("delivery_id = 4"), records)
    assert staged() == {first}
    # A withdrawn file stays out if it is sent again.
    tables.apply(deliveries.where("delivery_id = 2"), records)
    assert staged() == {first}
    assert {r["record_id"]: r["reason"] for r in tables.bad_records.view().collect()} == {
        4: "lgvs cannot be read",
        5: "direction_of_travel is missing",
        6: "count_date cannot be read",
        7: "cells and headers differ in number",
    }
    assert [tuple(r) for r in tables.open_files.view().collect()] == [(3, [header[0]])]
