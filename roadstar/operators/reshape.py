"""Reshaping operators: unpivot by a dimension, unions, schema conformance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unpivot_by_dimension(
    wide: DataFrame,
    members: list[tuple[str, int]],
    keep: list[str],
    id_name: str,
    value_name: str,
) -> DataFrame:
    """Wide to long: one output row per input row and dimension member.

    ``members`` pairs each column to melt with the dimension id it stands for
    (the dimension's rows name the columns). Values are kept as they are,
    NULL and zero included. Plans as a single ``Expand`` with literal ids, so
    no join and no shuffle is needed.
    """
    absent = [name for name, _ in members if name not in wide.columns]
    if absent:
        raise ValueError(f"dimension names columns the input lacks: {absent}")
    values = [
        F.struct(F.lit(member_id).cast("int").alias(id_name), F.col(name).alias(value_name)).alias(name)
        for name, member_id in members
    ]
    packed = wide.select(*keep, *values)
    long = packed.unpivot(keep, [name for name, _ in members], "_member", "_cell")
    return long.select(*keep, F.col(f"_cell.{id_name}").alias(id_name), F.col(f"_cell.{value_name}").alias(value_name))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_distinct(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Project each frame on ``columns``, concatenate and remove duplicate rows."""
    return union_all(*[f.select(*columns) for f in frames]).distinct()


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's fields by name, in its order, cast to its types.

    Unlike ``DataFrame.to`` it accepts string-to-int casts (which fail on bad
    text under ANSI rules) and refuses a missing column instead of filling it.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
