"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each of them.

Rows are the leaves of a tree. Its nodes are kept as content-addressed records:
a digest and the digests of its children. To prove that a row belongs to the
dataset, a request descends from the root by the digits of the row's rank, notes
the children that it passes by, and reverses these notes. From a row and its
proof anyone can compute the root again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.operators.keys import number_rows
from roadstar.session import materialize

# Children of a node; ranks are written in digits of this base.
FAN_OUT = 8
PATH = "array<struct<before: string, after: string>>"


@dataclass
class Manifest:
    """The written tree; ``root`` is None for a dataset without rows.

    ``runs`` has the leaves, up to eight of one parent in a row; ``nodes`` has, for
    each depth, the records ``digest, children`` of all nodes above them.
    ``partition_depth`` is the depth at which the partitions' subtrees begin.
    """

    root: str | None
    runs: DataFrame
    nodes: list[DataFrame]
    partition_depth: int


def leaf_digest(*fields: Column) -> Column:
    """Hex SHA-256 of the fields, each as its number of UTF-8 bytes, a colon and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digits(rank: Column, length: Column) -> Column:
    return F.lpad(F.conv(rank, 10, FAN_OUT), length, "0")


def _digits_below(count: Column) -> Column:
    """How many digits tell ``count`` ranks apart."""
    return F.when(count > 1, F.length(F.conv(count - 1, 10, FAN_OUT))).otherwise(0)


def _addressed(leaves: DataFrame, partition: str, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``address``, the digits that lead from the root to a leaf, and ``lone`` for a partition's only leaf."""
    ranked = number_rows(leaves, [partition], order_by, "_rank")
    parts = materialize(ranked.groupBy(partition).agg(F.count(F.lit(1)).alias("_count")))
    depth = parts.agg(_digits_below(F.count(F.lit(1)))).first()[0]
    parts = number_rows(parts, [], [partition], "_part").select(
        F.col(partition).alias("_of"),
        _digits(F.col("_part"), F.lit(depth)).alias("_to_part"),
        _digits_below(F.col("_count")).alias("_length"),
    )
    found = ranked.join(parts, F.col(partition).eqNullSafe(F.col("_of")))
    address = F.concat("_to_part", _digits(F.col("_rank"), F.col("_length")))
    return found.select(F.struct(*leaves.columns).alias("leaf"), address.alias("address"), (F.col("_length") == 0).alias("lone")), depth


def _parent(address: Column) -> Column:
    return F.substr(address, F.lit(1), F.length(address) - 1)


def _above(nodes: DataFrame) -> DataFrame:
    """The parents of nodes ``address, digest``, with their children in order."""
    parents = nodes.groupBy(_parent(F.col("address")).alias("address"))
    parents = parents.agg(F.array_sort(F.collect_list(F.struct("address", "digest")))["digest"].alias("children"))
    return parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256))


def build(leaves: DataFrame, partition: str, order_by: Sequence[str]) -> Manifest:
    """Build the tree over ``leaves``, which have a column ``digest`` besides the columns named.

    Every partition is a subtree with its leaves ordered by ``order_by``, and the
    subtrees are ordered by partition; NULLs come first. Eight consecutive nodes
    at a time become one, until one remains. Rows that are equal in the order are
    placed by digest, and repeated rows are leaves of their own. Each level is an
    eighth of the one below, and is written before the next one begins.
    """
    addressed, partition_depth = _addressed(leaves, partition, [*order_by, "digest"])
    run = F.when(F.col("lone"), F.col("address")).otherwise(_parent(F.col("address")))
    runs = addressed.groupBy(run.alias("run"), "lone").agg(F.array_sort(F.collect_list(F.struct("address", "leaf")))["leaf"].alias("leaves"))
    digests = F.col("leaves")["digest"]
    runs = materialize(runs.withColumn("digest", F.when(F.col("lone"), digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))))
    by_depth = {r["depth"] for r in runs.select(F.length("run").alias("depth")).distinct().collect()}
    if not by_depth:
        return Manifest(None, runs, [], 0)
    nodes: list[DataFrame] = []
    for depth in range(max(by_depth), 0, -1):
        level = [n.select("address", "digest") for n in nodes[:1]]
        if depth in by_depth:
            level.append(runs.where(F.length("run") == depth).select(F.col("run").alias("address"), "digest"))
        nodes.insert(0, materialize(_above(level[0] if len(level) == 1 else level[0].union(level[1]))))
    root = (nodes or [runs])[0].first()["digest"]
    return Manifest(root, runs, nodes, partition_depth)


def _siblings(digests: Column, place: Column) -> Column:
    """The digests before and after a place, as one text each."""
    before, after = F.slice(digests, F.lit(1), place), F.slice(digests, place + 2, F.size(digests))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def prove(manifest: Manifest) -> DataFrame:
    """Every leaf's columns with ``subroot``, ``root`` and its proof ``path``.

    ``path`` has, from the leaf up to the root, the digests ``before`` and
    ``after`` it under each parent. Requests for leaves of one parent descend
    together, so the upper part of a path is looked up and moved once for eight leaves.
    """
    spark = manifest.runs.sparkSession
    asked = spark.createDataFrame([("", manifest.root)], "to string, at string")
    asked = asked.select("to", "at", F.lit(manifest.root).alias("subroot"), F.array().cast(PATH).alias("passed"))
    for depth, nodes in enumerate(manifest.nodes):
        # Equal subtrees have one record. Requests that have reached their leaves' parent wait there.
        records = nodes.select(F.col("digest").alias("at"), "children", F.lit(depth).alias("depth")).dropDuplicates(["at"])
        met = asked.withColumn("depth", F.length("to")).join(records, ["at", "depth"], "left")
        met = met.select("*", F.posexplode_outer("children").alias("digit", "child"))
        down = F.col("child").isNotNull()
        step = _siblings(F.col("children"), F.col("digit"))
        to = F.when(down, F.concat("to", F.col("digit").cast("string"))).otherwise(F.col("to"))
        at = F.coalesce("child", "at")
        asked = met.select(
            to.alias("to"),
            at.alias("at"),
            F.when(F.length(to) <= manifest.partition_depth, at).otherwise(F.col("subroot")).alias("subroot"),
            F.when(down, F.array_append("passed", step)).otherwise(F.col("passed")).alias("passed"),
        )
    found = manifest.runs.join(asked, F.col("run") == F.col("to"))
    found = found.select("*", F.posexplode("leaves").alias("digit", "leaf"))
    own = F.when(F.col("lone"), F.array().cast(PATH)).otherwise(F.array(_siblings(F.col("leaves")["digest"], F.col("digit"))))
    path = F.concat(own, F.reverse("passed"))
    return found.select("leaf.*", "subroot", F.lit(manifest.root).alias("root"), path.alias("path"))


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: that of all siblings in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def verify_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Prove every row of ``docs`` and check what was received against the root.

    Needs ``doc_id, source, lang, n_chars, text``; further columns are ignored.
    ``received`` is the text as it arrived, by default the text itself. Returns
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``, one row per
    row: ``folded_root`` is computed from the received row and the stored siblings,
    and ``verified`` tells whether it is the root. Any column may be NULL, which
    differs from empty text. Rows with one ``doc_id`` are placed by digest.
    Without rows the result is empty.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_digest(*fields, text).alias("digest"),
        leaf_digest(*fields, text if received is None else received).alias("received"),
    )
    rows = prove(build(leaves, "lang", ["doc_id"]))
    rows = rows.withColumn("folded_root", fold(F.col("received"), F.col("path")))
    return rows.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
