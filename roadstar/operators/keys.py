"""Surrogate keys for dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.session import materialize, measured

# Members of a dimension that one task may put in order.
ONE_TASK_ROWS = 1_000_000
# Row ids of Spark hold the partition above this bit and the row's place in it below.
PARTITION_BIT = 33


def dense_key(df: DataFrame, order_by: Sequence[str], name: str, key_type: str = "bigint") -> DataFrame:
    """Number the rows 1..n in the given order, NULLs first, and put the key first.

    The numbering depends only on the set of rows and the order, never on
    file order or partitioning. The rows are computed once and counted: up to
    ``ONE_TASK_ROWS`` are numbered by one task, more of them range by range.
    """
    members = measured(df)
    if members.count() <= ONE_TASK_ROWS:
        place = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]))
        numbered = members.withColumn(name, place)
    else:
        numbered = number_rows(members, [], order_by, name).withColumn(name, F.col(name) + 1)
    return numbered.select(F.col(name).cast(key_type).alias(name), *df.columns)


def next_keys(new_members: DataFrame, order_by: list[str], name: str, offset: Column | int) -> DataFrame:
    """Number new dimension members after the ids already issued.

    ``offset`` is the largest id in use; the new members get offset+1,
    offset+2 ... in the given order, and existing ids never move.
    """
    keyed = dense_key(new_members, order_by, name)
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return keyed.withColumn(name, (F.col(name) + off).cast("bigint"))


def number_rows(df: DataFrame, within: Sequence[str], order_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 among the rows that are equal in ``within``.

    Rows are sorted by range over all tasks, NULLs first, and written once; then
    only one row per range and group is ordered across ranges. A group with a
    third of all rows is spread over as many tasks as its share of them.
    Rows equal in all named columns are numbered in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*within, *order_by]]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    rows = materialize(rows).withColumn("_range", F.shiftright("_row", PARTITION_BIT))
    runs = rows.groupBy("_range", *within).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    if not within:
        # One number per range: the driver adds them up.
        sizes = [(r["_range"], r["_first"], r["_rows"]) for r in runs.orderBy("_range").collect()]
        before = [0, *accumulate(size for _, _, size in sizes)]
        shifts = [(part, start - first) for (part, first, _), start in zip(sizes, before, strict=False)]
        known = F.broadcast(df.sparkSession.createDataFrame(shifts, "_range long, _shift long"))
        return rows.join(known, "_range").select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_range").alias("_in"),
        *[F.col(c).alias(f"_in_{i}") for i, c in enumerate(within)],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_range") == F.col("_in")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_in_{i}"))
    return rows.join(runs, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
