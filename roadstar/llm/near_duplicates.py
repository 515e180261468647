"""Near-duplicate documents: SimHash fingerprints compared through pivot distances.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form groups. Fingerprints that may be close meet under keys made of
two blocks of bits: with two blocks more than the allowed distance, two of them
must be equal. Where many meet, the Hamming distances of each fingerprint to a
fixed set of pivots are tabulated once; two fingerprints within the distance
have pivot distances that differ by no more than it, so pairs whose largest
coordinate difference is above it are discarded, and only the rest is compared
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import small, table
from roadstar.llm.components import connected_components
from roadstar.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
# Fingerprints compared in one piece of work; fuller keys are cut into pairs of tiles.
TILE = 2048


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned 64-bit number; 0 if it has no words.

    A bit is set if it is set in more than half of the XXH64 hashes of the
    text's shingles, repeats included. A text with fewer words than a shingle
    is one shingle. Only A-Z are lower-cased.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate((len(w) + 1 for w in found), initial=0))
    last = max(1, len(found) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    cuts = zip(ends[:last], ends[min(shingle, len(found)) :], strict=True)
    hashes = np.fromiter((digest(joined[a : b - 1], HASH_SEED) for a, b in cuts), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        piece = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` for every row, ``bits`` being the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def _block_pairs(max_bits: int) -> list[int]:
    """Masks of all pairs of ``max_bits + 2`` blocks of the 64 bits, as signed longs."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [sum(1 << int(b) for b in range(a, z)) for a, z in zip(cuts[:-1], cuts[1:], strict=True)]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]


def _close_pairs(values: np.ndarray, room: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within ``max_bits``; ``room[i]``: how many of i's list follow it, itself included."""
    pivots = np.bitwise_count(values[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    first, step = np.arange(len(values)), 1
    while len(first := first[room[first] > step]):
        a, b = first, first + step
        for distances in pivots:
            near = np.abs(distances[a] - distances[b]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        yield a[near], b[near]
        step += 1


def _stars(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each list of (id, bits): links that connect what is close, at most one per member."""
    for batch in batches:
        lists = batch.column(0)
        sizes = np.diff(lists.offsets.to_numpy())
        members = lists.flatten()
        ids, values = members.field(0).to_numpy(), members.field(1).to_numpy().view(np.uint64)
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(values))
        parent = np.arange(len(values))
        for a, b in _close_pairs(values, room, max_bits):
            apart = parent[a] != parent[b]
            if not apart.any():
                continue
            for x, y in zip(parent[a[apart]].tolist(), parent[b[apart]].tolist(), strict=True):
                while parent[x] != x:
                    x = parent[x]
                while parent[y] != y:
                    y = parent[y]
                parent[max(x, y)] = min(x, y)
            while not np.array_equal(up := parent[parent], parent):
                parent = up
        moved = np.flatnonzero(parent != np.arange(len(values)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[parent[moved]])], ["a", "b"])


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that connect exactly the ids whose fingerprints are within ``max_bits``.

    ``prints`` has distinct ``bits`` with one ``id`` each. Ids that are joined by
    a chain of close fingerprints are joined by a chain of links; pairs within a
    crowd of close fingerprints are not all listed.
    """
    masks = F.array(*[F.lit(m) for m in _block_pairs(max_bits)])
    keyed = prints.select("id", "bits", F.posexplode(masks).alias("pair", "mask"))
    keyed = keyed.select("id", "bits", "pair", F.col("bits").bitwiseAND(F.col("mask")).alias("part"))
    shared = keyed.groupBy("pair", "part").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    own = F.pmod(F.xxhash64("bits"), tiles).cast("int")
    # Each tile meets every tile, itself included, in a piece of work of its own.
    met = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(own, t).alias("x"), F.greatest(own, t).alias("y")))
    work = keyed.join(shared, ["pair", "part"]).select("id", "bits", "pair", "part", F.explode(met).alias("met"))
    lists = work.groupBy("pair", "part", "met").agg(F.collect_list(F.struct("id", "bits")).alias("members"))
    lists = lists.where(F.size("members") > 1).select("members")
    return lists.mapInArrow(lambda batches: _stars(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Needs ``doc_id, text``; further columns are ignored. ``fingerprint`` is 16
    lower-case hexadecimal digits. ``component_id`` is the smallest ``doc_id``
    that a chain of fingerprints within ``max_bits`` reaches, the row's own
    included. NULL texts and texts without words have fingerprint 0 and are
    linked like any other. Repeated rows are each returned.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    groups = connected_components(close_links(distinct, max_bits))
    # Only fingerprints that were linked to a smaller id get another one.
    moved = distinct.join(groups.where("node <> component"), distinct["id"] == groups["node"]).select("bits", "component")
    named = distinct.join(moved, "bits", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(named, "bits").select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """All columns of ``docs``, with one row of each group: the one with the smallest ``doc_id``.

    Of rows that repeat an id one stays. Rows without an id are all kept, as no
    group can name them.
    """
    groups = materialize(near_duplicates(docs, shingle, max_bits))
    others = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(small(others), "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    repeated = small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def group_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at ``location``."""
    return near_duplicates(table(spark, location, "documents"))
