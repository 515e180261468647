"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts form a group that stays together. Groups are placed
by size, largest first, each on the shard with the least so far, through a heap.
Only groups that matter on their own are placed one by one: those below a small
share of a shard are first bundled by the hash of their text, in bundles that
halve in size, so the list for the heap has a fixed bound while the last and
smallest bundles still even out the loads.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import ROWS_PER_SLICE, running_total, shuffle_place, slice_of, table
from roadstar.session import materialize

SHARDS = 8
# A group of at least this share of one shard is placed on its own.
LARGE_SHARE = 1 / 1000
BUNDLES_PER_LEVEL = 256
LEVELS = 16


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each ``(key, size)``: largest first, always to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def _bundle(group: Column) -> Column:
    """Bundle of a small group: half of all hashes are in level 0, a quarter in level 1, and so on."""
    place = shuffle_place(group, F.lit("bundle"))
    level = F.least(F.floor(-F.log2((place + 1) / F.lit(2.0**63))), F.lit(LEVELS - 1))
    return (level * BUNDLES_PER_LEVEL + F.pmod(place, F.lit(BUNDLES_PER_LEVEL))).cast("long")


def _data(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _group(text: Column) -> Column:
    """Names a group; texts that collide are only kept together as well, which is harmless."""
    return F.xxhash64(_data(text))


def _size(text: Column) -> Column:
    return (F.length(_data(text)) + 1).cast("long")


def _place_groups(sizes: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Shards of the large groups and of the bundles, from rows of ``group, size``."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    least = max(1, int(total * LARGE_SHARE / shards))
    groups = materialize(sizes.groupBy("group").agg(F.sum("size").alias("size")))
    # At most shards / LARGE_SHARE large groups and LEVELS * BUNDLES_PER_LEVEL bundles reach the driver.
    large = groups.where(F.col("size") >= least).orderBy("group").collect()
    bundles = groups.where(F.col("size") < least).groupBy(_bundle(F.col("group")).alias("bundle")).agg(F.sum("size").alias("size"))
    small = bundles.collect()
    placed = longest_first([(-1 - i, r["size"]) for i, r in enumerate(large)] + [(r["bundle"], r["size"]) for r in small], shards)
    session = sizes.sparkSession
    alone = session.createDataFrame([(r["group"], placed[-1 - i]) for i, r in enumerate(large)], "_group long, _alone int")
    bundled = session.createDataFrame([(r["bundle"], placed[r["bundle"]]) for r in small], "_bundle long, _bundled int")
    return F.broadcast(alone), F.broadcast(bundled)


def _with_shard(rows: DataFrame, group: Column, placed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add ``shard`` to rows, by two lookups of bounded size. Rows travel as one value, so their columns may have any names."""
    alone, bundled = placed
    named = rows.select(F.struct("*").alias("row"), group.alias("_group")).withColumn("_bundle", _bundle(F.col("_group")))
    named = named.join(alone, "_group", "left").join(bundled, "_bundle", "left")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c != "shard"]
    return named.select(*kept, F.coalesce("_alone", "_bundled").alias("shard"))


def add_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns and rows of ``docs`` with their ``shard``, placed as by :func:`shard`, without a shuffle of texts.

    An earlier column ``shard`` is replaced.
    """
    text = F.col("text")
    placed = _place_groups(materialize(docs.select(_group(text).alias("group"), _size(text).alias("size"))), shards)
    return _with_shard(docs, _group(text), placed)


def shard(docs: DataFrame, shards: int = SHARDS, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Place every row of ``docs`` in a shard, with shards of nearly equal bytes.

    Needs ``doc_id, text``; further columns are ignored. Returns ``doc_id, size``
    (UTF-8 bytes plus 1), ``text_crc32, law, shard, slot, grown_shard``, one row
    per row. ``law`` is always ``bytes``: sizes are near equal, so a further shard
    would move most rows, and ``grown_shard`` is NULL. ``slot`` numbers the rows
    of a shard from 0 without gaps, in shuffled order. A NULL text counts as
    empty. A group larger than a shard's even part has a shard mostly to itself.
    """
    text = F.col("text")
    rows = docs.select("doc_id", _size(text).alias("size"), F.crc32(_data(text)).alias("text_crc32"), _group(text).alias("group"))
    rows = materialize(rows)
    n = rows.count()
    rows = _with_shard(rows, F.col("group"), _place_groups(rows.select("group", "size"), shards))

    place = shuffle_place("doc_id", "text_crc32")
    slices = max(1, -(-n // (shards * rows_per_slice)))
    rows = rows.withColumn("place", place).withColumn("part", slice_of(F.col("place"), slices)).withColumn("one", F.lit(1))
    rows = running_total(rows, "one", "slot", ["shard"], "part", ["place", "doc_id"])
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("slot") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Place the whole ``documents`` table at ``location`` in eight shards."""
    return shard(table(spark, location, "documents"))
