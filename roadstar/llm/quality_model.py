"""A learned quality score: random-indexing word vectors and a small neural network.

Every term has a fixed sparse random index vector; a term's word vector is the
sum of the index vectors of the terms around it in a sample of labelled
documents. A document is the mean of its terms' vectors. A network with one
hidden layer, trained in numpy, turns that into a score, and a temperature
fitted on documents kept aside makes the score a probability.

Only fitting uses a sample, of at most ``SAMPLE_DOCS`` labelled documents on
average; every document is scored, over its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import table
from roadstar.session import materialize

SAMPLE_DOCS = 20_000
TERMS = 2_000
DIMENSIONS = 64
WINDOW = 2
HIDDEN = 16
GOOD_SCORE = 0.3
HELD_OUT_PART = 5

CACHED_WORDS = 500_000
_CLASSES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"), (re.compile(r"\d+"), "9"))


def word_shape(word: str) -> str:
    """A word's outline, such as ``a.`` or ``A!!``, which stands for the many rare words."""
    for pattern, letter in _CLASSES:
        word = pattern.sub(letter, word)
    return "\t" + word[:6]  # a tab cannot begin a word, so shapes and words never mix


class Terms(dict):
    """Number of each word: its own if it is frequent, else its shape's, else 0."""

    def __init__(self, names: list[str]) -> None:
        super().__init__((name, i) for i, name in enumerate(names, 1))
        self.shapes = {name: i for name, i in self.items() if name[0] == "\t"}

    def __missing__(self, word: str) -> int:
        number = self.shapes.get(word_shape(word), 0)
        if len(self) < CACHED_WORDS:
            self[word] = number
        return number

    def of(self, found: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


class Model(NamedTuple):
    """What scoring needs; ``terms`` in order of their numbers from 1."""

    terms: list[str]
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def index_vectors(terms: int, seed: int = 1) -> np.ndarray:
    """Sparse ternary random vectors: a twelfth of the entries 1, a twelfth -1."""
    return np.random.default_rng(seed).choice([1.0, -1.0] + [0.0] * 10, size=(terms + 1, DIMENSIONS))


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"]:
            counts.update((text or "").split())
        for word, n in list(counts.items()):
            counts[word_shape(word)] += n
        yield pd.DataFrame({"term": list(counts), "n": list(counts.values())}, columns=["term", "n"])


def _neighbour_sums(batches: Iterator[pd.DataFrame], names: list[str]) -> Iterator[pd.DataFrame]:
    """The sum of neighbours' index vectors for each term, over one task's documents."""
    terms, width = Terms(names), len(names) + 1
    near = np.zeros(width * width)
    for batch in batches:
        rows = [terms.of((text or "").split()) for text in batch["text"]]
        for step in range(1, WINDOW + 1):
            pairs, times = np.unique(np.concatenate([row[:-step] * width + row[step:] for row in rows]), return_counts=True)
            near[pairs] += times
    near = near.reshape(width, width)
    sums = (near + near.T) @ index_vectors(len(names))
    yield pd.DataFrame({"term": range(width), "vector": list(sums)})


def pool(texts: pd.Series, terms: Terms, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean word vector, the log of its length and its share of different words."""
    rows = np.zeros((len(texts), vectors.shape[1] + 2))
    for row, text in zip(rows, texts, strict=True):
        if found := (text or "").split():
            weights = np.bincount(terms.of(found), minlength=len(vectors)) / len(found)
            used = np.flatnonzero(weights)
            row[:-2] = weights[used] @ vectors[used]
            row[-2:] = np.log1p(len(found)), len(set(found)) / len(found)
    return rows


def forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and log-odds of the network."""
    mean, scale, w1, b1, w2, b2 = layers
    hidden = np.tanh((x - mean) / scale @ w1 + b1)
    return hidden, hidden @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 3) -> tuple[np.ndarray, ...]:
    """Fit the two layers by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    share = np.clip(y.mean(), 0.01, 0.99)
    net = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(share / (1 - share))]
    net = [np.asarray(p, float) for p in net]
    first, second, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            hidden, odds = forward(x[some], (mean, scale, *net))
            off = (1 / (1 + np.exp(-odds)) - y[some]) / len(some)
            back = np.outer(off, net[2]) * (1 - hidden**2)
            slopes = [((x[some] - mean) / scale).T @ back + 1e-4 * net[0], back.sum(axis=0), hidden.T @ off, off.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                net[i] = net[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return (mean, scale, *net)


def fit_temperature(odds: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the log-odds that makes the labels most likely."""
    choices = np.exp(np.linspace(np.log(0.25), np.log(10), 80))
    losses = [np.logaddexp(0, np.where(y == 1, -odds, odds) / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))]) if len(y) else 1.0


def _part(doc_id: Column, parts: int) -> Column:
    return F.crc32(doc_id.cast("string")) % parts


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """Learn from documents whose ``quality`` is 0 or 1 and that are not held out; None if there are none."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.where(_part(F.col("doc_id"), HELD_OUT_PART) != 0)
    share = min(1.0, sample_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = materialize(sample.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(5)) == 0))

    counts = sample.select("text").mapInPandas(_term_counts, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    names = [r["term"] for r in counts.orderBy(F.desc("n"), "term").limit(TERMS).collect()]
    if not names:
        return None
    sums = sample.select("text").mapInPandas(lambda b: _neighbour_sums(b, names), "term int, vector array<double>")
    sums = sums.select("term", F.posexplode("vector").alias("at", "x")).groupBy("term", "at").agg(F.sum("x").alias("x")).toPandas()
    vectors = np.zeros((len(names) + 1, DIMENSIONS))
    vectors[sums["term"], sums["at"]] = sums["x"]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms(names)
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "x": list(pool(batch["text"], terms, vectors)), "y": batch["quality"], "aside": batch["aside"]}
            )

    # A bounded number of short rows; sorted, so that reruns train alike.
    rows = sample.mapInPandas(features, "doc_id long, x array<double>, y double, aside boolean").toPandas()
    rows = rows.sort_values("doc_id")
    x, y, aside = np.stack(rows["x"]), rows["y"].to_numpy(), rows["aside"].to_numpy()
    if aside.all():
        aside[:] = False
    layers = train_network(x[~aside], y[~aside])
    return Model(names, vectors, layers, fit_temperature(forward(x[aside], layers)[1], y[aside]))


def quality_score(model: Model | None) -> Column:
    """A column with the probability that the row's ``text`` is good; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms(model.terms)
        for texts in batches:
            odds = forward(pool(texts, terms, model.vectors), model.layers)[1] / model.temperature
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return score("text")


def score_quality(docs: DataFrame, labels: DataFrame, good: float = GOOD_SCORE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``docs`` needs ``doc_id, text`` and ``labels`` needs ``doc_id, quality``;
    further columns are ignored. Nothing but the text enters a score.
    ``held_out`` rows were never learnt from, whatever their label. ``predicted``
    is 1 from a score of ``good`` on. NULL and empty texts get the score that the
    network gives to a document without words. Without any labels every score is
    0.5. Repeated rows get equal scores.
    """
    scored = docs.select("doc_id", quality_score(fit(docs, labels)).alias("score"))
    held_out = F.coalesce(_part(F.col("doc_id"), HELD_OUT_PART) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= good).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, good: float = GOOD_SCORE) -> DataFrame:
    """All columns of the rows of ``docs`` that score ``good`` or more."""
    return docs.where(quality_score(fit(docs, labels)) >= good)


def score_documents(spark: SparkSession, location: str) -> DataFrame:
    """Score the whole ``documents`` table at ``location``, learning from ``labels``."""
    return score_quality(table(spark, location, "documents"), table(spark, location, "labels"))
