"""Find passages of evaluation benchmarks in documents.

A document holds an item if one of its windows, as long as the item, has enough
of the item's five-word shingles by weight. Each item has a few telling shingles,
its rarest, chosen so that what is left without them is too light to count as a
passage. Every passage therefore shares a telling shingle with its item, and only
the surroundings of those are compared with the item, at every place where the
window could begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.common import let, small, table
from roadstar.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Sums of weights that differ by less are equal but for rounding.
ROUNDING = 1e-9
# Telling shingles are broadcast up to this number (about 50 MB) and shuffled beyond it.
BROADCAST_ROWS = 1_000_000


def _word_hashes(text: Column) -> Column:
    """Hashes of the words in order: letters and digits only, in lower case."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(found, lambda w: F.xxhash64(w))


def _shingles(hashes: Column) -> Column:
    """Hashes of each five words in a row, by position; none if there are fewer words."""

    def at(i: Column) -> Column:
        return F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE_WORDS)])

    starts = F.sequence(F.lit(0), F.size(hashes) - SHINGLE_WORDS)
    return F.when(F.size(hashes) >= SHINGLE_WORDS, F.transform(starts, at)).otherwise(F.array().cast("array<long>"))


def _keep_array(hashed: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the shingles of ``hashes``, whose array is computed once per row."""
    shingles = F.transform(F.array("hashes"), _shingles)[0]
    return hashed.select(*columns, shingles.alias("shingles"))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0.0), lambda total, s: total + s["weight"])


def _held(shingles: Column, window: Column) -> Column:
    """The item's shingles that a window has."""
    return let(window, lambda w: F.filter(shingles, lambda s: F.array_contains(w, s["shingle"])))


def benchmark_items(items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``item_id, n_words, shingles``, each shingle with its position, its weight and whether it is telling.

    A shingle weighs one over the number of items that have it, so that phrases
    common to many items count for little. The telling ones are the heaviest that
    together weigh more than a passage of this ``similarity`` may lack.
    """
    hashed = items.select("item_id", _word_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") >= SHINGLE_WORDS)
    hashed = materialize(hashed.dropDuplicates(["item_id"]))
    placed = _keep_array(hashed, "item_id").select("item_id", F.posexplode("shingles").alias("at", "shingle"))
    weights = placed.groupBy("shingle").agg((1 / F.count_distinct("item_id")).alias("weight"))
    item = Window.partitionBy("item_id")
    heavier = item.orderBy(F.desc("weight"), "shingle", "at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.coalesce(F.sum("weight").over(heavier), F.lit(0.0))
    telling = so_far <= (1 - similarity) * F.sum("weight").over(item) + ROUNDING
    placed = placed.join(weights, "shingle").withColumn("telling", telling)
    shingles = placed.groupBy("item_id").agg(F.collect_list(F.struct("shingle", "at", "weight", "telling")).alias("shingles"))
    return materialize(hashed.select("item_id", F.size("hashes").alias("n_words")).join(shingles, "item_id"))


def _meetings(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, start``: where an item would begin for a telling shingle to be in its place."""
    telling = items.select("item_id", F.explode("shingles").alias("s")).where("s.telling")
    telling = materialize(telling.select("s.shingle", "s.at", "item_id"))
    if telling.count() <= BROADCAST_ROWS:
        telling = F.broadcast(telling)
    hashed = docs.select("doc_id", _word_hashes(F.col("text")).alias("hashes"))
    placed = _keep_array(hashed, "doc_id").select("doc_id", F.posexplode("shingles").alias("place", "shingle"))
    return placed.join(telling, "shingle").select("doc_id", "item_id", (F.col("place") - F.col("at")).alias("start")).distinct()


def _best_window(start: Column) -> Column:
    """Weight held and start, negated, of the best window around ``start``; the earliest of equal ones.

    Needs ``near``, the shingles around, which begin at word ``first``, and
    ``common``, the item's shingles among them. A window can always be moved on
    to the next common shingle without losing one, so only those are tried, and
    none if the window at ``start`` has all there is.
    """

    def window(at: Column) -> Column:
        part = F.slice("near", at - F.col("first") + 1, F.col("n_words") - SHINGLE_WORDS + 1)
        return F.struct(_weight(_held(F.col("common"), part)).alias("weight"), (-at).alias("early"))

    def among(known: Column) -> Column:
        places = F.transform("near", lambda s, i: F.when(F.array_contains(known, s), i + F.col("first")))
        return F.array_max(F.transform(F.array_compact(places), window))

    def or_better(here: Column) -> Column:
        whole = here["weight"] >= _weight(F.col("common"))
        return F.when(whole, here).otherwise(F.greatest(here, let(F.transform("common", lambda s: s["shingle"]), among)))

    return let(window(start), or_better)


def find_passages(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that documents contain, with the place of the best match.

    ``docs`` needs ``doc_id, text`` and ``items`` needs ``item_id, text``; further
    columns are ignored. Returns one row per document and item found: ``doc_id,
    item_id, similarity, start_word, n_words``. ``similarity`` is the weight of
    the item's shingles that the window holds, as a share of all its shingles.
    Words are runs of letters and digits in any case, so changed punctuation,
    spacing and case do not hide a passage. Documents without a passage have no
    row, nor have NULL or empty texts. Items of fewer than five words are too
    short to tell and match nothing. Repeated rows count once; rows without an
    id cannot be named and are left out.
    """
    items = benchmark_items(items, similarity)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    met = materialize(_meetings(docs, items)).join(items, "item_id")
    hashed = docs.join(met.select("doc_id").distinct(), "doc_id").select("doc_id", _word_hashes(F.col("text")).alias("all"))

    # A window with the telling shingle begins less than an item's length before or after ``start``.
    reach = F.col("n_words") - SHINGLE_WORDS
    met = met.withColumn("first", F.greatest(F.col("start") - reach, F.lit(0)))
    around = F.slice("all", F.col("first") + 1, F.col("start") + reach + F.col("n_words") - F.col("first"))
    near = hashed.join(met, "doc_id").select("doc_id", "item_id", "start", "first", "n_words", "shingles", around.alias("hashes"))
    near = near.withColumn("near", F.transform(F.array("hashes"), _shingles)[0])
    near = near.withColumn("common", _held(F.col("shingles"), F.col("near"))).withColumn("whole", _weight(F.col("shingles")))
    near = near.where(_weight(F.col("common")) >= similarity * F.col("whole") - ROUNDING)
    found = near.withColumn("best", _best_window(F.greatest("start", F.lit(0))))
    found = found.withColumn("similarity", F.col("best.weight") / F.col("whole")).where(F.col("similarity") >= similarity - ROUNDING)
    best = F.max(F.struct("similarity", "best.early", "n_words"))
    found = found.groupBy("doc_id", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "item_id", "best.similarity", (-F.col("best.early")).alias("start_word"), "best.n_words")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All columns of the rows of ``docs`` that hold no benchmark passage; rows without an id stay."""
    found = materialize(find_passages(docs, items).select("doc_id").distinct())
    return docs.join(small(found), "doc_id", "left_anti").select(docs.columns)


def find_benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table at ``location``."""
    return find_passages(table(spark, location, "documents"), table(spark, location, "benchmark"))
