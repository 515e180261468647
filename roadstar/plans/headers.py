"""Which known count column each header of a delivered file stands for, by its name and by its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.schemas import TRAFFIC_COUNTS
from roadstar.session import measured
from roadstar.sources.raw import RawInputs

KNOWN = [f.name for f in TRAFFIC_COUNTS if f.name not in ("shard", "received_at")]
MOST_EDITS = 2
# A column judged by its values must be this likely, and more likely than any other by this much.
LEAST_SCORE, LEAST_LEAD = 0.6, 0.03
PLACE = ["delivery_id", "position"]


def plain_name(name: Column) -> Column:
    """A name's letters and digits, in lower case."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def columns_by_name(deliveries: DataFrame) -> DataFrame:
    """``delivery_id, position, header, by_name``: one row per header, counted from 1.

    A header has the known column of its own name, or else the one fewest edits
    away, two at most, among those that no header of its delivery names. Columns that
    are equally near, or that two headers of a delivery would get, are left open.
    """
    known = F.array(*[F.struct(F.lit(c).alias("column"), F.lit("".join(filter(str.isalnum, c))).alias("plain")) for c in KNOWN])
    names = F.transform("header", plain_name)
    free = F.filter(known, lambda k: ~F.array_contains(F.array_compact(names), k["plain"]))
    headers = deliveries.select("delivery_id", free.alias("free"), F.posexplode("header").alias("position", "header"))
    plain = plain_name(F.col("header"))
    same = F.filter(known, lambda k: k["plain"] == plain)
    tried = F.transform("free", lambda k: F.struct(F.levenshtein(k["plain"], plain, MOST_EDITS).alias("edits"), k["column"].alias("column")))
    near = F.filter(tried, lambda k: k["edits"] >= 0)
    nearest = F.filter(near, lambda k: k["edits"] == F.array_min(near)["edits"])
    found = F.when(F.size(same) > 0, same[0]["column"]).when(F.size(nearest) == 1, F.get(nearest, F.lit(0))["column"])
    named = headers.select("delivery_id", (F.col("position") + 1).alias("position"), "header", found.alias("found"))
    alone = F.count("found").over(Window.partitionBy("delivery_id", "found")) == 1
    return named.select(*PLACE, "header", F.when(alone, F.col("found")).alias("by_name"))


def _traits(value: Column) -> Column:
    """What a value says about its column: itself, and its shape (size for numbers, kinds of characters for text)."""
    shape = F.when(value.rlike("^-?[0-9]{1,18}$"), F.concat(F.length(value), F.lit("#"), F.substring(value, 1, 1)))
    kinds = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    return F.array(F.concat(F.lit("="), value), F.concat(F.lit("~"), F.coalesce(shape, F.substring(kinds, 1, 40))))


def _profile(values: DataFrame, of: list[str]) -> DataFrame:
    """How often each trait occurs per column, as a share; rows are added up before they are moved."""
    traits = values.where("value != ''").select(*of, F.explode(_traits(F.col("value"))).alias("trait"))
    counted = traits.groupBy(*of, "trait").agg(F.count(F.lit(1)).alias("rows"))
    totals = counted.where("trait LIKE '~%'").groupBy(*of).agg(F.sum("rows").alias("total"))
    return counted.join(totals, of).select(*of, "trait", (F.col("rows") / F.col("total")).alias("share"))


def columns_by_value(named: DataFrame, records: DataFrame, counts: DataFrame) -> DataFrame:
    """``delivery_id, position, proposed, score`` for headers whose name tells nothing.

    Half of the score is the share of a column's values that the known column has
    held before, half the overlap of their shapes. A proposal must be the best for
    both the header and the known column, clearly ahead of any other.
    """
    open_headers = measured(named.where("by_name IS NULL").select(*PLACE))
    taken = named.where("by_name IS NOT NULL").groupBy("delivery_id").agg(F.collect_set("by_name").alias("taken"))
    free = open_headers.join(taken, "delivery_id", "left").select(
        *PLACE, F.explode(F.array_except(F.array(*[F.lit(c) for c in KNOWN]), F.coalesce("taken", F.array().cast("array<string>")))).alias("column")
    )
    free = measured(free)
    cells = records.join(open_headers, "delivery_id").select(*PLACE, F.get("cells", F.col("position") - 1).alias("value"))
    # At most all known columns are listed; only these are read from the counts.
    wanted = sorted(r[0] for r in free.select("column").distinct().collect())
    values = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in wanted]
    known = counts.select(F.inline(F.array(*values))) if wanted else counts.select(F.lit("").alias("column"), F.lit("").alias("value"))

    delivered = _profile(cells, PLACE)
    history = _profile(known, ["column"]).withColumnRenamed("share", "known")
    both = delivered.join(free, PLACE).join(history, ["column", "trait"])
    agreed = F.when(F.col("trait").startswith("="), F.col("share")).otherwise(F.least("share", "known"))
    scores = both.groupBy(*PLACE, "column").agg((F.sum(agreed) / 2).alias("score"))

    def lead(*of: str) -> Column:
        """How far a score is ahead of the next one of the same header or column."""
        ordered = Window.partitionBy(*of).orderBy(F.desc("score"))
        first = F.row_number().over(ordered) == 1
        return F.when(first, F.col("score") - F.coalesce(F.lead("score").over(ordered), F.lit(0.0)))

    leads = scores.withColumn("of_header", lead(*PLACE)).withColumn("of_column", lead("delivery_id", "column"))
    clear = (F.col("score") >= LEAST_SCORE) & (F.col("of_header") >= LEAST_LEAD) & (F.col("of_column") >= LEAST_LEAD)
    return leads.where(clear).select(*PLACE, F.col("column").alias("proposed"), F.least("score", F.lit(1.0)).alias("score"))


def propose_columns(deliveries: DataFrame, records: DataFrame, counts: DataFrame) -> DataFrame:
    """A known column for every header, with a score; NULL where neither name nor values tell.

    The score of a name is 1 for the same name and less by a tenth for each edit.
    """
    named = measured(columns_by_name(deliveries))
    judged = columns_by_value(named, records, counts).withColumnRenamed("score", "likely")
    edits = F.levenshtein(plain_name(F.col("header")), plain_name(F.col("by_name")))
    return named.join(judged, PLACE, "left").select(
        *PLACE, "header", "by_name", F.coalesce("by_name", "proposed").alias("proposed"), F.coalesce(1 - edits / 10, "likely").alias("score")
    )


def match_delivery_headers(spark: SparkSession, location: str) -> DataFrame:
    """Propose a known column for every header of every delivered count file."""
    inputs = RawInputs.at(spark, location)
    return propose_columns(inputs.deliveries(), inputs.delivered_records(), inputs.counts())


_KNOWN_VALUES = ", ".join(f"('{c}', '{''.join(filter(str.isalnum, c))}')" for c in KNOWN)

COLUMNS_BY_NAME_SQL = f"""
WITH known AS (SELECT * FROM (VALUES {_KNOWN_VALUES}) v(name, plain)),
headers AS (
  SELECT delivery_id, position, header[position] AS header, lower(regexp_replace(header[position], '[^a-zA-Z0-9]', '', 'g')) AS plain
  FROM (SELECT delivery_id, header, CAST(unnest(range(1, len(header) + 1)) AS INTEGER) AS position FROM count_deliveries)
),
near AS (
  SELECT delivery_id, position, name, levenshtein(h.plain, k.plain) AS edits
  FROM headers h JOIN known k ON levenshtein(h.plain, k.plain) <= {MOST_EDITS}
  WHERE h.plain = k.plain OR (
    NOT EXISTS (FROM known o WHERE o.plain = h.plain)
    AND NOT EXISTS (FROM headers o WHERE o.delivery_id = h.delivery_id AND o.plain = k.plain))
),
nearest AS (
  SELECT delivery_id, position, min(name) AS name
  FROM (SELECT * FROM near QUALIFY edits = min(edits) OVER (PARTITION BY delivery_id, position))
  GROUP BY ALL HAVING count(*) = 1
),
alone AS (SELECT * FROM nearest QUALIFY count(*) OVER (PARTITION BY delivery_id, name) = 1)
SELECT delivery_id, position, header, name AS by_name FROM headers LEFT JOIN alone USING (delivery_id, position)
"""
