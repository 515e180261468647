"""Rule-based document filtering: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so filtering is a
single pass without user functions or shuffles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import let, table, words

SYMBOLS = "[^#*$%&|<>]+"  # everything but the symbols that count

# Frequent function words of English, German, French and Spanish: running text is full of them.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux dans du elle en est et il la le les par pas pour que qui sur un une "
    "al como con de del el es las los más no para por se su y"
).split()


class Rule(NamedTuple):
    """A measure must lie from ``least`` to ``most``; None leaves that side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.03, None),
    Rule("dup_line_ratio", None, 0.5),
)


def _repeat_words(found: Column) -> Column:
    """How many words lie in a three-word window whose words occur in a row twice or more.

    Windows are compared by a 64-bit hash. Only where some hash repeats are the
    windows sorted, so that equal ones are neighbours; each of them covers its
    position and the next two.
    """

    def covered(hashes: Column) -> Column:
        def of_sorted(rows: Column) -> Column:
            at = F.sequence(F.lit(1), F.size(rows) - 1)
            twins = F.filter(at, lambda i: F.get(rows, i)["h"] == F.get(rows, i - 1)["h"])
            windows = F.flatten(F.transform(twins, lambda i: F.array(F.get(rows, i)["at"], F.get(rows, i - 1)["at"])))
            places = F.flatten(F.transform(F.array_distinct(windows), lambda p: F.array(p, p + 1, p + 2)))
            return F.size(F.array_distinct(places))

        return let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), of_sorted)

    starts = F.sequence(F.lit(0), F.size(found) - 3)
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))
    repeated = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(found) < 4, 0).otherwise(repeated)


def measures(text: Column) -> Column:
    """A struct of what the rules look at, counted over the whole text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(found).cast("long").alias("n_repeat_words"),
            F.size(F.filter(found, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return let(words(text), of_words)


def _ratios() -> dict[str, Column]:
    per_word = F.greatest("n_words", F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "stop_word_ratio": F.col("n_stop_words") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean column that is true where every rule of the table holds."""
    ratios, verdict = _ratios(), F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict = verdict & (ratios[rule.measure] >= rule.least)
        if rule.most is not None:
            verdict = verdict & (ratios[rule.measure] <= rule.most)
    return verdict


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Needs ``doc_id, text``; further columns are ignored. Returns ``doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, n_stop_words, n_lines``. ``base_failed`` marks texts of fewer than 50
    words and texts of which more than half the words repeat; such texts are
    never kept. NULL and empty texts have zero counts and fail. Rows are judged
    one by one, so repeated rows get equal verdicts.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        (~failed & compile_rules(rules)).alias("kept"),
        *["n_stop_words", "n_lines"],
    )


def judge_documents(spark: SparkSession, location: str) -> DataFrame:
    """Apply the standard rules to the whole ``documents`` table at ``location``."""
    return apply_rules(table(spark, location, "documents"))
