"""The nearest-in-time operators against brute force on random keyed series.

Keys include NULL and times include NULL, repeats and far-apart instants, so
both the in-bucket windows and the carry across buckets are exercised.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from roadstar.operators.asof import latest_within, longest_gap, nearest_matches

BASE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
LEFT = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.TimestampType())])
RIGHT = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("w", T.TimestampType()), T.StructField("id", T.LongType())]
)

keys = st.sampled_from(["a", "b", None])
# Minutes within ten days, on a coarse grid so that ties happen often.
instants = st.one_of(st.none(), st.integers(0, 10 * 24 * 4).map(lambda q: BASE + dt.timedelta(minutes=15 * q)))
left_rows = st.lists(st.tuples(keys, instants), max_size=12)
right_rows = st.lists(st.tuples(keys, instants), max_size=12)


def _brute_nearest(left, right):
    out = Counter()
    for k, t in set(left):
        if k is None or t is None:
            continue
        cands = [(i, w) for i, (rk, w) in enumerate(right) if rk == k and w is not None]
        if not cands:
            continue
        best = min(abs((w - t).total_seconds()) for _, w in cands)
        for i, w in cands:
            if abs((w - t).total_seconds()) == best:
                out[(k, t, w, i, int(best))] += 1
    return out


def _brute_latest(left, right, tol):
    out = Counter()
    for k, t in set(left):
        if k is None or t is None:
            continue
        cands = [(w, i) for i, (rk, w) in enumerate(right) if rk == k and w is not None and t - tol <= w <= t]
        w, i = max(cands, key=lambda c: (c[0], -c[1])) if cands else (None, None)
        out[(k, t, w, i)] += 1
    return out


def _utc(x):
    return None if x is None else x.replace(tzinfo=None)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=left_rows, right=right_rows)
def test_nearest_and_latest_match_brute_force(spark, left, right):
    lhs = spark.createDataFrame(left, LEFT)
    rhs = spark.createDataFrame([(k, w, i) for i, (k, w) in enumerate(right)], RIGHT)

    got = Counter(
        (r["k"], r["t"], r["w"], r["id"], r["gap_seconds"])
        for r in nearest_matches(lhs, rhs, "k", "t", "w", bucket_seconds=86_400).collect()
    )
    want = Counter({(k, _utc(t), _utc(w), i, g): n for (k, t, w, i, g), n in _brute_nearest(left, right).items()})
    assert got == want

    tol = dt.timedelta(hours=3)
    got = Counter((r["k"], r["t"], r["w"], r["id"]) for r in latest_within(lhs, rhs, "k", "t", "w", 3 * 3600, "id").collect())
    want = Counter({(k, _utc(t), _utc(w), i): n for (k, t, w, i), n in _brute_latest(left, right, tol).items()})
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(right=right_rows)
def test_longest_gap_matches_brute_force(spark, right):
    rhs = spark.createDataFrame([(k, w, i) for i, (k, w) in enumerate(right)], RIGHT)
    got = {r["k"]: r["longest_gap_seconds"] for r in longest_gap(rhs, "k", "w").collect()}
    want = {}
    for k in {k for k, w in right if w is not None}:
        times = sorted({w for kk, w in right if kk == k and w is not None})
        want[k] = int(max([(b - a).total_seconds() for a, b in zip(times, times[1:])], default=0))
    assert got == want
