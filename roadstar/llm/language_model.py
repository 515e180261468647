"""Log-probabilities of texts under a log-bilinear neural language model.

A token belongs to a class: the most frequent tokens have one each, all others
share one by their last character. One network predicts the class of a token
from the two before it, another the word within its class. Every word that is
frequent enough to learn about has a vector of its own; all rarer words of a
class are predicted as one, and share its probability by their counts. Both scores
are bilinear in learned vectors of context and target. They are trained in numpy with
noise-contrastive estimation on counts from all training texts, and batched matrix
products then give normalised log-probabilities for every context.

Counts cover every training document. Documents are dealt into blocks, each small
enough for one task; a block lists each of its words once, and gets back how
often the corpus has it, instead of sending every occurrence through a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import table
from roadstar.session import materialize

FREQUENT = 64
SHARED = 32
CLASSES = FREQUENT + SHARED
DIMENSIONS = 24
SMOOTHING = 0.1
HELD_OUT_PART = 10
# Words with a vector of their own: as frequent as this in number and in share. The vocabulary
# grows with the corpus until it holds every word above the share, 1 / LEAST_SHARE at most.
LEAST_COUNT, LEAST_SHARE = 50, 3e-6
# A word's vector moves as if this many more tokens had followed no context in particular.
PRIOR = 20
DOCS_PER_BLOCK = 4_000
BYTES_PER_BLOCK = 32_000_000
DOCS_AT_ONCE = 1_000
END = b"\n"  # the end of a text, as no word holds a line break


def _shared_classes() -> np.ndarray:
    """Shared class by a token's last byte: a letter each, then '.', ',', digits, other ASCII and the rest."""
    by_byte = np.full(256, 30)
    by_byte[:128] = 29
    by_byte[ord("a") : ord("z") + 1] = np.arange(26)
    by_byte[ord("0") : ord("9") + 1] = 28
    by_byte[ord(".")], by_byte[ord(",")], by_byte[ord("\n")] = 26, 27, 31
    return by_byte


SHARED_CLASS = _shared_classes()


class Vocabulary(dict):
    """Numbers words from 0 in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def tokens(self, text: str | None) -> np.ndarray:
        """The words of a text and its end; only A-Z are lower-cased."""
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        found.append(END)
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self), np.uint64, len(self)).view(np.int64)

    def shared(self) -> np.ndarray:
        return SHARED_CLASS[np.fromiter((word[-1] for word in self), np.int64, len(self))]


def _places(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each word is in the sorted ``known``; -1 if it isn't."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


class Words:
    """The words that the networks know: those with a class of their own, and the members of shared classes."""

    def __init__(self, frequent: list[int], members: list[int]):
        self.frequent, self.members = np.sort(np.array(frequent, np.int64)), np.sort(np.array(members, np.int64))

    def classes(self, vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
        """Class of each word: its own, or else the one that it shares."""
        own = _places(hashes, self.frequent)
        return np.where(own >= 0, own, FREQUENT + vocabulary.shared())

    def within(self, classes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Number of each word within the shared classes: a member's own, or one for all others of its class; else -1."""
        member = _places(hashes, self.members)
        return np.where(classes < FREQUENT, -1, np.where(member >= 0, member, len(self.members) + classes - FREQUENT))


def _contexts(classes: np.ndarray, end: int) -> np.ndarray:
    """Number of each token's context, the classes of the two tokens before it; ends stand before a text."""
    before = np.concatenate([[end, end], classes[:-1]])
    return before[:-1] * CLASSES + before[1:]


def _block_words(docs: pd.DataFrame) -> pd.DataFrame:
    """Each word of a block once, with its count in the block's training documents."""
    vocabulary, trained = Vocabulary(), [np.zeros(0, np.int64)]
    for text, held_out in zip(docs["text"], docs["held_out"], strict=True):
        tokens = vocabulary.tokens(text)
        if not held_out:
            trained.append(tokens)
    n = np.bincount(np.concatenate(trained), minlength=len(vocabulary))
    return pd.DataFrame({"word": vocabulary.hashes(), "block": docs["block"].iloc[0], "shared": vocabulary.shared(), "n": n})


def _triples(batches: Iterator[pd.DataFrame], words: Words, end: int) -> Iterator[pd.DataFrame]:
    """How often each class follows each context in one task's training documents, and each word its last class.

    Rows of words have their class in ``shared``, which is -1 for triples of classes.
    """
    seen = np.zeros(CLASSES**3, np.int64)
    pairs = np.zeros((len(words.members) + SHARED) * CLASSES, np.int32)
    home = np.append(np.full(len(words.members), -1), np.arange(SHARED))
    for batch in batches:
        texts = batch["text"][~batch["held_out"]]
        for start in range(0, len(texts), DOCS_AT_ONCE):
            vocabulary = Vocabulary()
            rows = [vocabulary.tokens(text) for text in texts[start : start + DOCS_AT_ONCE]]
            hashes = vocabulary.hashes()
            classes = words.classes(vocabulary, hashes)
            within = words.within(classes, hashes)
            home[within[within >= 0]] = classes[within >= 0] - FREQUENT
            for row in rows:
                contexts, own = _contexts(classes[row], end), within[row]
                np.add.at(seen, contexts * CLASSES + classes[row], 1)
                np.add.at(pairs, (own * CLASSES + contexts % CLASSES)[own >= 0], 1)
    found = np.flatnonzero(seen)
    yield pd.DataFrame({"triple": found, "shared": -1, "n": seen[found]})
    found = np.flatnonzero(pairs)
    yield pd.DataFrame({"triple": found, "shared": home[found // CLASSES], "n": pairs[found]})


def train_words(counts: np.ndarray, steps: int = 80, noise: int = 32, seed: int = 7) -> np.ndarray:
    """Log10-probability of each word of a class (columns) after each class (rows), by noise-contrastive estimation.

    ``counts`` says how often each word followed each class. The network learns to tell
    the words that followed from ``noise`` times as many drawn by frequency; as counts
    are small, each step takes all of them with the expected noise.
    """
    rng = np.random.default_rng(seed)
    share = (counts.sum(axis=0) + SMOOTHING) / (counts + SMOOTHING / len(counts)).sum()
    drawn = (noise * counts.sum(axis=1, keepdims=True) * share).astype(np.float32)
    counts = counts.astype(np.float32)
    net = [rng.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for n in counts.shape]
    squares = [np.full_like(p, 1e-6) for p in net]
    for step in range(steps):
        context, word = net
        chance = 1 / (1 + noise * np.exp(-(context @ word.T)))
        off = (drawn + counts) * chance - counts
        slopes = [off @ word + PRIOR * context, off.T @ context + PRIOR * word]
        for values, slope, square in zip(net, slopes, squares, strict=True):
            square += 0.1 * (slope**2 - square)
            values -= 0.1 * (1 - step / steps) * slope / (np.sqrt(square) + 1e-6)
    scores = net[0] @ net[1].T + np.log(share)
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def _train_class(pairs: pd.DataFrame) -> pd.DataFrame:
    """Train the network of one shared class on its counts."""
    words, at = np.unique(pairs["triple"] // CLASSES, return_inverse=True)
    counts = np.zeros((CLASSES, len(words)))
    counts[pairs["triple"] % CLASSES, at] = pairs["n"]
    return pd.DataFrame({"word": words, "log_p": list(train_words(counts).T.astype(np.float32))})


def train(triples: np.ndarray, n: np.ndarray, steps: int = 1500, batch: int = 1024, noise: int = 32, seed: int = 5) -> np.ndarray:
    """Log10-probability of each class (columns) in each context (rows), by noise-contrastive estimation.

    The network learns to tell the class that follows a context from ``noise``
    classes drawn by overall frequency, which a batch has in common. Batches are
    drawn in proportion to ``n``.
    """
    rng = np.random.default_rng(seed)
    share = np.full(CLASSES, 0.5) + np.bincount(triples % CLASSES, n, CLASSES)
    share /= share.sum()
    net = [rng.normal(0, 0.1, (CLASSES, DIMENSIONS)) for _ in range(3)] + [np.log(share)]
    before, target, bias = net[:2], net[2], net[3]
    squares = [np.full_like(p, 1e-6) for p in net]
    total, rows = np.cumsum(n), np.eye(CLASSES)
    for step in range(steps if len(n) else 0):
        drawn = triples[np.searchsorted(total, rng.integers(0, total[-1], batch), side="right")]
        context, true = [rows[drawn // CLASSES**2], rows[drawn // CLASSES % CLASSES]], rows[drawn % CLASSES]
        false = rows[rng.choice(CLASSES, noise, p=share)]
        query = context[0] @ before[0] + context[1] @ before[1]
        odds = query @ target.T + bias - np.log(noise * share)
        chance = 1 / (1 + np.exp(-odds))
        off = (true * (chance - 1) + chance * false.sum(axis=0)) / batch
        back = off @ target
        slopes = [context[0].T @ back, context[1].T @ back, off.T @ query, off.sum(axis=0)]
        for values, slope, square in zip(net, slopes, squares, strict=True):
            square += 0.01 * (slope**2 - square)
            values -= 0.01 * (1 - step / steps) * slope / (np.sqrt(square) + 1e-6)
    scores = (before[0][:, None] + before[1][None]).reshape(-1, DIMENSIONS) @ target.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def score_texts(docs: DataFrame, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Log10-probabilities of every row of ``docs``, with a plain word-frequency score beside them.

    Needs ``doc_id, text``; further columns are ignored. A tenth of the documents,
    chosen by a checksum of the id, is held out and never learnt from. Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one
    row per row. Tokens are the words and one end; ``n_known`` of them occur in
    the training texts, which have ``train_tokens``. ``base_score`` uses smoothed
    token frequencies alone. NULL and empty texts are a single end. Rows without an
    id count as training texts. Repeated rows each count, and get equal scores.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PART == 0, F.lit(False))
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // docs_per_block), -(-size // BYTES_PER_BLOCK))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    # The blocks are read three times; kept partitions that are lost with an executor are made again.
    dealt = docs.select("doc_id", "text", held_out.alias("held_out"), block.alias("block")).repartition(blocks, "block")
    dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)
    seen = dealt.groupBy("block").applyInPandas(_block_words, "word long, block int, shared int, n long")
    seen = seen.persist(StorageLevel.MEMORY_AND_DISK)
    counts = seen.groupBy("word").agg(F.sum("n").alias("total"), F.first("shared").alias("shared"), F.count("*").alias("blocks"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)

    known = counts.where("total > 0")
    frequent = [r["word"] for r in known.orderBy(F.desc("total"), "word").limit(FREQUENT).collect()]
    tokens, types = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    learnt = known.where(F.col("total") >= max(LEAST_COUNT, LEAST_SHARE * tokens)).where(~F.col("word").isin(frequent))
    words = Words(frequent, learnt.select("word").toPandas()["word"].tolist())
    # One more token in each shared class stands for all that the training texts lack.
    mass = np.full(SHARED, SMOOTHING)
    rare = known.join(learnt.select("word"), "word", "left_anti").where(~F.col("word").isin(frequent))
    for r in rare.groupBy("shared").agg(F.sum("total").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        mass[r["shared"]] += r["n"] + SMOOTHING * r["v"]

    ending = np.array([xxhash.xxh64_intdigest(END)], np.uint64).view(np.int64)
    own = int(_places(ending, words.frequent)[0])
    end = own if own >= 0 else FREQUENT + int(SHARED_CLASS[END[0]])
    gathered = dealt.mapInPandas(lambda b: _triples(b, words, end), "triple long, shared int, n long")
    gathered = materialize(gathered.groupBy("triple", "shared").agg(F.sum("n").alias("n")))
    triples = gathered.where("shared < 0").toPandas().sort_values("triple")  # at most CLASSES**3 rows
    log_p = train(triples["triple"].to_numpy(), triples["n"].to_numpy()).astype(np.float32).ravel()
    trained = gathered.where("shared >= 0").groupBy("shared").applyInPandas(_train_class, "word long, log_p array<float>").toPandas()
    # Words that no text has shown are not asked for, but for the rest of a class, which then is all of it.
    log_word = np.zeros((len(words.members) + SHARED, CLASSES), np.float32)
    if len(trained):
        log_word[trained["word"]] = np.stack(trained["log_p"])
    log_word = log_word.ravel()

    def score_block(docs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame({"doc_id": [], "held_out": [], "n_tokens": [], "n_known": [], "base": [], "score": []})
        vocabulary = Vocabulary()
        rows = [vocabulary.tokens(text) for text in docs["text"]]
        trained = [row for row, aside in zip(rows, docs["held_out"], strict=True) if not aside]
        count = np.bincount(np.concatenate([np.zeros(0, np.int64), *trained]), minlength=len(vocabulary))
        hashes = vocabulary.hashes()
        # Words that other blocks have as well come with the total of all.
        place = np.argsort(hashes)
        count[place[np.searchsorted(hashes, totals["word"], sorter=place)]] = totals["total"]
        classes = words.classes(vocabulary, hashes)
        within = words.within(classes, hashes)
        base = np.log10((count + SMOOTHING) / (tokens + SMOOTHING * (types + 1)))
        rest = np.where(within < len(words.members), 0, np.log10((count + SMOOTHING) / mass[(classes - FREQUENT).clip(min=0)]))

        def log_probability(row: np.ndarray) -> float:
            contexts, own = _contexts(classes[row], end), within[row]
            of_class = log_p[contexts * CLASSES + classes[row]].sum(dtype=float)
            of_word = log_word[(own * CLASSES + contexts % CLASSES)[own >= 0]].sum(dtype=float)
            return of_class + of_word + rest[row].sum()

        out = np.array([(len(row), (count[row] > 0).sum(), base[row].sum(), log_probability(row)) for row in rows])
        named = {"n_tokens": out[:, 0].astype(int), "n_known": out[:, 1].astype(int), "base": out[:, 2], "score": out[:, 3]}
        return pd.DataFrame({"doc_id": docs["doc_id"], "held_out": docs["held_out"], **named})

    elsewhere = seen.select("word", "block").join(counts.where("blocks > 1").select("word", "total"), "word")
    scored = dealt.groupBy("block").cogroup(elsewhere.groupBy("block"))
    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
    scored = materialize(scored.applyInPandas(score_block, columns))
    for kept in (dealt, seen, counts):
        kept.unpersist()
    return scored.select(
        *["doc_id", "held_out", "n_tokens", "n_known"],
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, location: str) -> DataFrame:
    """Score the whole ``documents`` table at ``location``."""
    return score_texts(table(spark, location, "documents"))
