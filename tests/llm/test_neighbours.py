"""Neighbours against brute force, with odd vectors and copies among them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from roadstar.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, list int, vector string, rank int"
ODD = [None, [], [0.0] * 24, [1.0, None], [math.nan, 1.0], [math.inf], [1.0], [0.5, -0.5]]


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in enumerate(vectors)] + [(None, [1.0], 1, "x", 2)], SCHEMA)


def plain(rows, queries) -> dict[int, list[tuple[int, float]]]:
    kept = {r.vec_id: r.embedding for r in rows if r.vec_id is not None and r.embedding and None not in r.embedding}
    kept = {i: v for i, v in kept.items() if all(map(math.isfinite, v)) and any(v)}
    found = {}
    for q in filter(queries, kept):
        scores = []
        for i, v in kept.items():
            dot = sum(a * b for a, b in zip(v, kept[q], strict=False))
            scores.append((-round(dot / math.hypot(*v) / math.hypot(*kept[q]), 10), i))
        found[q] = [(i, -s) for s, i in sorted(x for x in scores if x[1] != q)[:5]]
    return found


@pytest.mark.parametrize("count", [0, 3, 1_500])
def test_neighbours_are_those_of_brute_force(spark, monkeypatch, count):
    rng = random.Random(count)
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(12)]
    vectors = [[c + rng.gauss(0, 0.3) for c in centres[i % 12]] for i in range(count)]
    # A third of all vectors are copies of one.
    vectors = [vectors[0] if i % 3 == 1 else v for i, v in enumerate(vectors)]
    monkeypatch.setattr(neighbours, "FIRST_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    docs = frame(spark, vectors + ODD)
    got: dict = {}
    for row in neighbours.nearest(docs, F.col("vec_id") % 10 < 3).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(got[row.query_id])
    want = plain(docs.collect(), lambda i: i % 10 < 3)
    assert got.keys() == {q for q, near in want.items() if near}
    assert all(len(got[q]) == len(want[q]) for q in got)
    same = sum(i == j and s == pytest.approx(t) for q in got for (i, s), (j, t) in zip(got[q], want[q], strict=True))
    assert same >= 0.97 * sum(map(len, got.values()))


def test_a_table_without_usable_vectors_has_no_neighbours(spark):
    assert neighbours.nearest(frame(spark, ODD[:6]).where("vec_id IS NOT NULL"), F.lit(True)).collect() == []
