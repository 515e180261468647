"""Nearest neighbours by cosine, with vectors in lists and an adaptive scan of their dimensions.

Vectors are rotated at random, so that any block of columns tells about the whole
distance. A query scans the lists whose centres are nearest. In a list, distances
grow by one block of columns at a time, and after each block a test abandons the
candidates that are too far already to be among the nearest in all likelihood.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import shuffle_place, table

NEAREST = 5
# Lists and rotation are fitted on about this many vectors; twice as many at most reach Spark's driver.
SAMPLE_VECTORS = 16_384
# Vectors of the sample that give each query its first neighbours, which later ones must beat.
FIRST_VECTORS = 1_024
MOST_LISTS = 1_024
# Share of true neighbours that lie in the scanned lists, measured on the sample.
TARGET_RECALL = 0.98
TEST_QUERIES = 512
COLUMNS = 16
# Higher keeps more candidates: they go when the estimate exceeds the limit by this many deviations.
CAUTION = 2.1
# Rows and queries that meet in one step of a task.
BLOCK_ROWS, PACK_QUERIES = 4_096, 256
MOST_PARTITIONS = 20_000
ROUNDING = 1e-9


@dataclass
class Index:
    """What all tasks share: of bounded size, as it is fitted on the sample."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    blocks: list[int]
    first_ids: np.ndarray
    first: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list array; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    padded = np.zeros((len(sizes), width))
    padded[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(s) for s in sizes] or [[]]).astype(int)] = values
    return padded


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact cosines, summed row by row so that equal vectors have equal ones."""
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / norms


def _centres(units: np.ndarray, lists: int) -> np.ndarray:
    """Means of groups of unit vectors, by ten rounds of k-means."""
    rng = np.random.default_rng(5)
    centres = units[rng.choice(len(units), lists, replace=False)]
    for _ in range(10):
        home = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = _unit(sums[filled])
    return centres


def _probes(units: np.ndarray, centres: np.ndarray) -> int:
    """How many lists a query must scan so that they hold enough of its true neighbours."""
    tried = min(TEST_QUERIES, len(units))
    near = units[:tried] @ units.T
    near[np.arange(tried), np.arange(tried)] = -np.inf
    nearest = np.argsort(-near, axis=1)[:, :NEAREST]
    rank = np.argsort(np.argsort(-(units[:tried] @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(rank, (units @ centres.T).argmax(axis=1)[nearest], axis=1)
    return int(np.quantile(needed, TARGET_RECALL, method="higher")) + 1


def fit(vectors: DataFrame) -> Index | None:
    """Fit lists to a sample of usable vectors ``vec_id, vector``; None without vectors."""
    total, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return None
    place = shuffle_place("vec_id", F.lit("sample"))
    drawn = vectors.where(place / F.lit(2.0**63) <= min(1.0, SAMPLE_VECTORS / total)).limit(2 * SAMPLE_VECTORS)
    drawn = drawn.toArrow().sort_by("vec_id")
    ids = drawn["vec_id"].to_numpy()
    sample = _matrix(drawn["vector"].combine_chunks(), width)
    rng = np.random.default_rng(3)
    mixed = rng.permutation(len(ids))
    ids, sample = ids[mixed], sample[mixed]
    rotation, _ = np.linalg.qr(rng.standard_normal((width, width)))
    units = _unit(sample) @ rotation
    centres = _centres(units, int(min(max(total**0.5 / 8, 1), MOST_LISTS, len(units))))
    # List sizes are judged by the sample, with some room for lists that it has hardly met.
    met = np.bincount((units @ centres.T).argmax(axis=1), minlength=len(centres))
    blocks = np.ceil((met + 5) / len(units) * total / BLOCK_ROWS).astype(int).tolist()
    return Index(rotation, centres, _probes(units, centres), blocks, ids[:FIRST_VECTORS], sample[:FIRST_VECTORS])


def scan(rows: np.ndarray, queries: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
    """For each query, the places of rows that may be among its nearest.

    Rows and queries are rotated unit vectors; ``limits`` are squared distances that
    a neighbour must not exceed. A distance over the first ``d`` of ``D`` columns
    stands for one ``D / d`` times as large, with a margin that shrinks as ``d`` grows.
    """
    width = rows.shape[1]
    margin = {d: (1 + CAUTION / d**0.5) ** 2 * d / width if d < width else 1 for d in [*range(COLUMNS, width, COLUMNS), width]}
    start = min(COLUMNS, width)
    head = (rows[:, :start] ** 2).sum(axis=1)[:, None] + (queries[:, :start] ** 2).sum(axis=1) - 2 * rows[:, :start] @ queries[:, :start].T
    found = []
    for query, limit, partial in zip(queries, limits, head.T, strict=True):
        if len(rows) > 8 * NEAREST:
            likely = np.argpartition(partial, 2 * NEAREST)[: 2 * NEAREST]
            limit = min(limit, np.partition(((rows[likely] - query) ** 2).sum(axis=1), NEAREST)[NEAREST] + ROUNDING)
        alive = np.flatnonzero(partial <= limit * margin[start] + ROUNDING)
        partial = partial[alive]
        for d in range(start, width, COLUMNS):
            end = min(d + COLUMNS, width)
            partial = partial + ((rows[alive, d:end] - query[d:end]) ** 2).sum(axis=1)
            kept = partial <= limit * margin[end] + ROUNDING
            alive, partial = alive[kept], partial[kept]
        found.append(alive)
    return found


def _best(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray) -> list[tuple[int, float]]:
    """The nearest of some candidates but the query's own row; equal ones by id."""
    exact = cosines(vectors, query)
    order = np.lexsort((ids, -exact))[: NEAREST + 1]
    return [(int(ids[i]), float(exact[i])) for i in order if ids[i] != query_id][:NEAREST]


def _in_lists(index: Index) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each vector's list."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(_matrix(batch["vector"], len(index.rotation))) @ index.rotation
            home = (units @ index.centres.T).argmax(axis=1)
            yield batch.append_column("list", pa.array(home, pa.int32()))

    return assign


def _with_probes(index: Index) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the lists that each query scans and its first neighbours."""
    first_units = _unit(index.first)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _matrix(batch["vector"], len(index.rotation))
            units = _unit(queries)
            lists = np.argsort(-(units @ index.rotation @ index.centres.T), axis=1)[:, : index.probes]
            near = units @ first_units.T
            cut = np.partition(near, -min(NEAREST + 1, near.shape[1]), axis=1)[:, -min(NEAREST + 1, near.shape[1])]
            first = []
            for row, query_id in enumerate(batch["vec_id"].to_numpy()):
                top = np.flatnonzero(near[row] >= cut[row] - ROUNDING)
                first.append([{"vec_id": i, "score": s} for i, s in _best(index.first_ids[top], index.first[top], query_id, queries[row])])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(lists.tolist(), pa.list_(pa.int32())), pa.array(first, FOUND)],
                ["query_id", "vector", "lists", "first"],
            )

    return ask


FOUND = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))


def _scanned(index: Index) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scan each block of a list for each pack of queries."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(index.rotation)
        for batch in batches:
            query_ids, near = [], []
            for row in range(batch.num_rows):
                rows, pack = (batch[name][row].values for name in ("rows", "pack"))
                ids, vectors = rows.field("vec_id").to_numpy(), _matrix(rows.field("vector"), width)
                queries = _matrix(pack.field("vector"), width)
                # Neighbours below the worst of the first ones are no use; cosine c lies at squared distance 2 - 2c.
                limits = 2 - 2 * pack.field("least").to_numpy()
                found = scan(_unit(vectors) @ index.rotation, _unit(queries) @ index.rotation, limits)
                for query_id, query, places in zip(pack.field("query_id").to_pylist(), queries, found, strict=True):
                    query_ids.append(query_id)
                    near.append([{"vec_id": i, "score": s} for i, s in _best(ids[places], vectors[places], query_id, query)])
            yield pa.RecordBatch.from_arrays([pa.array(query_ids, pa.int64()), pa.array(near, FOUND)], ["query_id", "near"])

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the vectors that have a direction: finite, without NULLs, of a length above zero."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & whole & (length > 0) & (length < float("inf"))
    )


def nearest(vectors: DataFrame, is_query: Column) -> DataFrame:
    """The nearest neighbours by cosine of the rows that ``is_query`` names by ``vec_id``.

    Needs ``vec_id, embedding``; further columns are ignored. Returns ``query_id, rank,
    vec_id, score``: five rows a query, nearest first, equal ones by ``vec_id``; all
    others if there are fewer. ``score`` is the exact cosine of the vectors as given.
    Vectors that are NULL, zero, or hold NULLs or values that are not finite take no
    part, nor do rows without an id. Rows with the query's id are never its
    neighbours. Shorter vectors count as if they ended in zeros.

    Every vector is in the index; the lists to scan are set by recall measured on
    a sample. Large lists are cut into blocks, so no task holds a whole list.
    """
    rows = usable(vectors)
    index = fit(rows)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = F.array(*[F.lit(b) for b in index.blocks])
    in_list = F.element_at(blocks, F.col("list") + 1)
    partitions = min(sum(index.blocks), MOST_PARTITIONS)
    listed = rows.mapInArrow(_in_lists(index), "vec_id long, vector array<double>, list int")
    listed = listed.withColumn("block", F.pmod(F.xxhash64("vec_id"), in_list)).repartition(partitions, "list", "block")
    listed = listed.groupBy("list", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))

    near = "array<struct<vec_id: long, score: double>>"
    queries = rows.where(is_query)
    packs = max(1, queries.count() // PACK_QUERIES)
    asked = queries.mapInArrow(_with_probes(index), f"query_id long, vector array<double>, lists array<int>, first {near}")
    fewest = F.when(F.size("first") == NEAREST, F.element_at("first", -1)["score"]).otherwise(-1.0)
    sent = asked.select("query_id", "vector", fewest.alias("least"), F.explode("lists").alias("list"))
    sent = sent.select("*", F.explode(F.sequence(F.lit(0), in_list - 1).cast("array<long>")).alias("block"))
    sent = sent.repartition(partitions, "list", "block").groupBy("list", "block", F.pmod(F.xxhash64("query_id"), F.lit(packs)).alias("part"))
    sent = sent.agg(F.collect_list(F.struct("query_id", "vector", "least")).alias("pack"))
    found = sent.join(listed, ["list", "block"]).select("rows", "pack").mapInArrow(_scanned(index), f"query_id long, near {near}")

    pairs = found.union(asked.select("query_id", "first")).select("query_id", F.explode("near").alias("one"))
    # A neighbour may be met among the first ones and in its list.
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("one.score")).alias("minus"), F.col("one.vec_id").alias("vec_id")))), 1, NEAREST)
    ranked = pairs.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "one"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id", (-F.col("one.minus")).alias("score"))


def search_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Search all of ``embeddings`` for the neighbours of every fiftieth vector."""
    return nearest(table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)
