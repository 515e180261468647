"""Rows numbered by range keep the order of a single sorted list."""

from __future__ import annotations

from collections import defaultdict

from roadstar.operators import keys
from roadstar.operators.keys import dense_key, number_rows


def test_places_follow_the_order_within_each_group(spark):
    rows = [(None if i % 11 == 0 else "hot" if i % 3 else f"g{i % 5}", None if i % 7 == 0 else i * 37 % 101) for i in range(2_000)]
    df = spark.createDataFrame(rows, "name string, value int").repartition(13)
    groups = defaultdict(dict)
    numbered = number_rows(df, ["name"], ["value"], "place").collect()
    for row in numbered:
        groups[row.name][row.place] = (row.value is not None, row.value or 0)
    assert sorted(map(str, [(r.name, r.value) for r in numbered])) == sorted(map(str, rows))
    for places in groups.values():
        assert sorted(places) == list(range(len(places)))
        assert [places[i] for i in range(len(places))] == sorted(places.values())


def test_large_dimensions_get_the_same_keys_without_a_single_task(spark, monkeypatch):
    rows = [(None if i == 5 else f"m{i * 37 % 1_000}", i % 3) for i in range(1_000)]
    df = spark.createDataFrame(rows, "member string, part int").repartition(9)
    small = dense_key(df, ["member", "part"], "id")
    monkeypatch.setattr(keys, "ONE_TASK_ROWS", 10)
    large = dense_key(df, ["member", "part"], "id")
    assert "Window" not in large._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, large.collect())) == sorted(map(tuple, small.collect()))
