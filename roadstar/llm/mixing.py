"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order. Its virtual clock
advances by words served over the source's target, so a document's virtual
finish time is the source's words up to its end divided by that target. All
queues are merged by finish time and cut where the words taken reach the total
budget. Documents that are being served at the cut are taken in part, so that
every source stops within a word of its target, however few documents it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.common import ROWS_PER_SLICE, WORD, running_total, shuffle_place, slice_of, table
from roadstar.session import materialize

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_COPIES = 2


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = BUDGET_SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """Words to take from each source: ``source, queue, source_size, target``.

    Sources in code-point order, NULL last, take ``weights`` in turn and divide
    ``share`` of all words by them. No target exceeds ``most`` times its source;
    the excess goes to the others by weight. Sorted by how soon a source reaches
    its limit, the sources before the first unlimited one are exactly those that
    stop at it, which one ordered pass over the (few) sources finds.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = per_source.withColumn("queue", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), F.col("queue") % len(weights) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    soonest = Window.orderBy(F.col("most") / F.col("weight"), "queue")
    everything = Window.partitionBy()
    earlier, onwards = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onwards))
    limited = F.col("most") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~limited, F.col("level"))).over(everything)
    target = F.when(limited, F.col("most").cast("double")).otherwise(shared * F.col("weight"))
    return level.select("source", "queue", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = BUDGET_SHARE,
    most: int = MOST_COPIES,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """How many words of each document the mix takes, one row per row of ``docs``.

    Needs ``doc_id, text, source``; further columns are ignored. Returns
    ``doc_id, size, source_size, target, taken``; ``taken / size`` is the number
    of copies, 0 to ``most``, and a fraction for a document that is cut, one per
    source. NULL and empty texts have size 0 and nothing taken.
    A NULL source is a source of its own. Repeated rows each stand for
    themselves. The shuffle hashes ids, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", size.alias("size")))
    targets = materialize(source_targets(sized, weights, share, most))
    queued = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "queue", "source_size", "target", shuffle_place("doc_id").alias("place")
    )
    slices = max(1, -(-sized.count() // rows_per_slice))
    queued = queued.withColumn("part", slice_of(F.col("place"), slices))
    served = running_total(queued, "size", "served", ["queue"], "part", ["place", "doc_id", "size"])
    served = materialize(served.drop("part", "place", "queue"))

    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    cut = _cut_time(served, budget, most, slices)
    taken = sum(F.when(_finish(k) <= min(cut, 1.0), F.col("size")).otherwise(_part(k)) for k in range(most)).cast("long")
    return served.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def _finish(copy: int):
    """Virtual finish time of a document on the ``copy``-th pass (from 0) through its source."""
    return (F.col("served") + copy * F.col("source_size")) / F.col("target")


def _part(copy: int):
    """The words of a document that its source still needs when the document's turn comes."""
    before = F.col("served") - F.col("size") + copy * F.col("source_size")
    return F.least("size", F.greatest(F.lit(0), F.floor("target") - before))


def _cut_time(served: DataFrame, budget: float, most: int, slices: int) -> float:
    """The last finish time at which the merged queues have served no more than the budget."""
    finish = F.explode(F.array(*[_finish(k) for k in range(most)]))
    merged = served.where("size > 0").select("size", finish.alias("finish"))
    merged = merged.groupBy("finish").agg(F.sum("size").alias("size"))
    merged = merged.withColumn("part", F.floor(F.col("finish") * slices)).withColumn("all", F.lit(0))
    merged = running_total(merged, "size", "total", ["all"], "part", ["finish"])
    # The targets are rounded sums; half a word makes up for that.
    return merged.where(F.col("total") <= budget + 0.5).agg(F.max("finish")).first()[0] or 0.0


def take_mix(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, each row as often as the mix takes it; rows that it leaves out are gone.

    Documents stay whole: one that is cut is taken if at least half of it is. Rows
    that repeat an id, or have none, are taken equally often.
    """
    copies = F.max(F.round(F.col("taken") / F.col("size"))).cast("int")
    taken = mix(docs).where("taken > 0").groupBy("doc_id").agg(copies.alias("copies")).where("copies > 0")
    # The row travels as one value, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(taken, rows["row"]["doc_id"].eqNullSafe(taken["doc_id"]))
    return found.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, location: str) -> DataFrame:
    """Mix the whole ``documents`` table at ``location`` with the standard weights."""
    return mix(table(spark, location, "documents"))
