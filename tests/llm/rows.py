"""Small made-up documents, odd ones among them, and plain ways to compute what the operators return."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, size string, place int"
ODD = [None, "", " \t\n", "one", "Ünï çödé 日本語 𝒳 ok", "a\n" * 40, "z" * 50_000, "word " * 3_000]


def text_of(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "to"] + [f"w{rng.randrange(400)}"] * 4) for _ in range(words))


def texts() -> list[str | None]:
    plain = [text_of(i, 30 + 11 * i) for i in range(24)]
    near = [plain[20] + " end", plain[20].replace("the", "The"), plain[21]]
    return ODD + plain + near + ["", None]


def documents(spark: SparkSession, found: list[str | None] | None = None) -> DataFrame:
    """Documents with two further columns whose names the operators use themselves, and one repeated row."""
    found = texts() if found is None else found
    rows = [(i, text, [None, "b", "a", "c"][i % 4], "x", 1) for i, text in enumerate(found)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)
