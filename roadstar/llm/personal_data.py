"""Find personal data: exact patterns, and further spans by weak supervision.

Addresses, numbers and cards with a fixed form are found by patterns alone. For
other private values (tokens, keys, account numbers) no pattern is reliable, so
several labelers vote on every candidate: patterns of the value, word lists for
what stands before it, and its immediate context. Expectation-maximisation over
all votes estimates how reliable each labeler is, and a span classifier is then
trained on features of the span with the resulting probabilities as labels.
Everything runs as column expressions; the driver only sees one count for each
combination of votes and features, of which there is a fixed number.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import let, table

SPANS = "array<struct<start:int,end:int,found:string>>"

# The patterns match what [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and the like match. A match
# can only begin where the last one ended or where its first run of characters begins; saying so, and
# giving nothing back, keeps the search linear and off the stack for very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

CONTEXT_CHARS = 40

# Names of private values, and of numbers that are harmless, as they stand before a value.
PRIVATE_NAMES = "token secret password passwd passphrase key apikey credential login pin ssn iban passport account"
HARMLESS_NAMES = "version page chapter section figure table isbn issn doi article volume license"
NAMED = rf"\b(?i:{'|'.join(PRIVATE_NAMES.split())})(?i:s?)\b"

# A value that might be private: eight characters or more of a kind used in keys, with a digit. Right after
# the name of a private value any value with a digit might be, such as a PIN, and any word that is assigned
# to the name. A word that merely follows it is prose, as in "key point".
BEGIN = "(?<![A-Za-z0-9_+/-])"
KEY_LIKE = "(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{8,}+"
CANDIDATE = BEGIN + KEY_LIKE
NUMBERED = rf"(?=[A-Za-z_+/-]*+[0-9])(?<={NAMED}[^A-Za-z0-9]{{1,8}})"
ASSIGNED = rf"(?=[_+/-]*+[A-Za-z])(?<={NAMED}[^A-Za-z0-9]{{0,4}}[=:]\s{{0,4}}[\"'`]?)"
NAMED_CANDIDATE = f"{BEGIN}(?:{KEY_LIKE}|(?:{NUMBERED}|{ASSIGNED})[A-Za-z0-9_+/-]++)"


def _place(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and text of each match, in code points, leftmost first."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        def add(gaps: Column) -> Column:
            def step(seen: Column, match: Column) -> Column:
                start = seen["end"] + F.length(F.get(gaps, F.size(seen["spans"])))
                end = start + F.length(match)
                span = F.array(F.struct(start.alias("start"), end.alias("end"), match.alias("found"))).cast(SPANS)
                return F.struct(end.alias("end"), F.concat(seen["spans"], span).alias("spans"))

            none = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
            return F.aggregate(matches, none.cast(f"struct<end:int,spans:{SPANS}>"), step, lambda seen: seen["spans"])

        return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), add)).otherwise(F.array().cast(SPANS))

    return let(found, placed)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    """From the right, every second digit is doubled and its digits added; the sum ends in 0."""

    def check(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, i, F.lit(1)).cast("int")
            doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
            return total + F.when(i % 2 == 0, doubled).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0

    return F.length(_digits(found)).between(13, 19) & let(F.reverse(_digits(found)), check)


def _small_parts(found: Column) -> Column:
    """Each of the four numbers is at most 255, leading zeros aside."""
    return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


KINDS: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    # kind: pattern, quick test of the text, test of the match
    "email": (EMAIL, lambda text: text.contains("@"), lambda found: F.lit(True)),
    "ip": (IP, lambda text: text.rlike(r"[0-9]\.[0-9]"), _small_parts),
    "card": (CARD, lambda text: text.rlike(r"[0-9][ -]?[0-9]"), _passes_luhn),
    "phone": (PHONE, lambda text: text.rlike(r"\+[0-9]"), lambda found: F.length(_digits(found)).between(9, 15)),
}


def _base_spans(text: Column) -> dict[str, Column]:
    """Spans of each fixed kind; matches that fail their test are dropped, not tried again."""
    def of(pattern: str, may_have: Callable[[Column], Column], passes: Callable[[Column], Column]) -> Column:
        found = F.filter(_place(text, pattern), lambda span: passes(span["found"]))
        return F.when(may_have(text), found).otherwise(F.array().cast(SPANS))

    return {kind: of(*how) for kind, how in KINDS.items()}


def _candidates(text: Column, taken: Column) -> Column:
    """Possible private values outside the spans in ``taken``, with votes and features as short codes."""
    private = rf"{NAMED}[^A-Za-z0-9]*$"
    harmless = rf"(?i)\b(?:{'|'.join(HARMLESS_NAMES.split())})s?\b[^A-Za-z0-9]*$"

    def describe(span: Column) -> Column:
        value = span["found"]
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, first + 1, span["start"] - first)
        mixed, plain = value.rlike("[A-Za-z]"), value.rlike("^[A-Za-z]+$")
        name = F.when(before.rlike(private), "+").when(before.rlike(harmless), "-").otherwise("0")
        assigned = F.when(before.rlike("[=:]\\s*[\"']?$"), "+").otherwise("-")
        votes = [
            F.when(plain | (~mixed & (F.length(value) >= 8)), "-").when(mixed & (F.length(value) >= 20), "+").otherwise("0"),
            F.when(value.rlike("^(?:[0-9a-fA-F]{32,}|(?:sk|pk|gh[a-z]|xox[a-z])[-_].*|AKIA.*)$"), "+").otherwise("0"),
            name,
            assigned,
        ]
        features = [
            F.when(F.length(value) < 8, "t").when(F.length(value) < 16, "s").when(F.length(value) < 24, "m").when(F.length(value) < 40, "l").otherwise("x"),
            F.when(~mixed, "d").when(plain, "w").when(value.rlike("^[0-9a-f]+$"), "h").when(value.rlike("[_+/-]"), "p").otherwise("a"),
            F.when(before.rlike("[\"'`]$"), "q").when(before.rlike("\\s$"), "w").otherwise("n"),
            name,
            assigned,
        ]
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.concat(*votes).alias("votes"), F.concat(*features).alias("features")
        )

    def apart(span: Column) -> Column:
        return ~F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"]))

    located = F.when(text.rlike(NAMED), _place(text, NAMED_CANDIDATE)).otherwise(_place(text, CANDIDATE))
    return F.transform(F.filter(located, apart), describe)


def label_probabilities(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a value with these votes is private, by expectation-maximisation.

    ``counts`` has how often each string of votes (``+``, ``-`` or ``0`` per
    labeler) occurs. Each labeler is taken to vote with fixed odds for private
    and for other values; the odds and the shares are estimated in turns,
    beginning from the plain majority.
    """
    found = {v: 0.5 + (v.count("+") - v.count("-")) / (2 * len(v) + 1) for v in counts}
    for _ in range(rounds):
        total = {True: 1.0, False: 1.0}
        seen: dict[tuple[bool, int, str], float] = defaultdict(lambda: 0.1)
        for votes, n in counts.items():
            for private, share in ((True, found[votes]), (False, 1 - found[votes])):
                total[private] += n * share
                for i, vote in enumerate(votes):
                    seen[private, i, vote] += n * share
        odds = {
            v: math.log(total[True] / total[False])
            + sum(math.log(seen[True, i, x] / total[True]) - math.log(seen[False, i, x] / total[False]) for i, x in enumerate(v))
            for v in counts
        }
        now = {v: 1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for v, x in odds.items()}
        moved, found = max((abs(now[v] - found[v]) for v in counts), default=0), now
        if moved < 1e-9:
            break
    return found


def train_classifier(counts: dict[tuple[str, str], int]) -> tuple[float, dict[tuple[int, str], float]]:
    """Log-odds of a private value: a constant, and what each feature value adds.

    ``counts`` has how often votes and features occur together. The features are
    weighed as independent given the label (naive Bayes), with the probabilities
    of the votes as labels, so the classifier also judges values whose votes are
    rare or mistaken.
    """
    by_votes: dict[str, int] = defaultdict(int)
    for (votes, _), n in counts.items():
        by_votes[votes] += n
    label = label_probabilities(by_votes)
    total, seen = {True: 1.0, False: 1.0}, defaultdict(lambda: 0.1)
    for (votes, features), n in counts.items():
        for private, share in ((True, label[votes]), (False, 1 - label[votes])):
            total[private] += n * share
            for i, feature in enumerate(features):
                seen[private, i, feature] += n * share
    known = {(i, feature) for _, features in counts for i, feature in enumerate(features)}
    adds = {k: math.log(seen[(True, *k)] / total[True]) - math.log(seen[(False, *k)] / total[False]) for k in sorted(known)}
    return math.log(total[True] / total[False]), adds


def _is_private(span: Column, constant: float, adds: dict[tuple[int, str], float]) -> Column:
    def added(i: int) -> Column:
        here = [(feature, weight) for (at, feature), weight in adds.items() if at == i]
        code = F.substring(span["features"], i + 1, 1)
        return reduce(lambda case, x: F.when(code == x[0], x[1]).otherwise(case), here, F.lit(0.0))

    return sum((added(i) for i in sorted({at for at, _ in adds})), F.lit(constant)) > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Needs ``doc_id, text``; further columns are ignored. Returns ``doc_id,
    n_email, n_ip, n_card, n_phone, base_sha256, spans``, one row per row.
    ``spans`` lists all spans as ``kind:start:end``, comma-joined, by kind and
    then start, in code points with an exclusive end. Beside the four fixed kinds
    it has ``secret``, the spans that the trained classifier adds; these never
    overlap a fixed one. ``base_sha256`` is the SHA-256 of the list of fixed spans
    alone. NULL and empty texts have no spans. Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    # The arrays are named once and then read several times; Spark keeps such steps apart.
    based = docs.select("doc_id", text.alias("text")).withColumn("base", F.struct(*[s.alias(k) for k, s in _base_spans(F.col("text")).items()]))
    taken = F.concat(*[F.col(f"base.{kind}") for kind in KINDS])
    possible = F.when(F.col("text").rlike(f"[0-9]|{NAMED}"), let(taken, lambda t: _candidates(F.col("text"), t)))
    located = based.select("doc_id", "base", possible.alias("possible"))

    tally = located.select(F.explode("possible").alias("p")).groupBy("p.votes", "p.features").count()
    constant, adds = train_classifier({(r["votes"], r["features"]): r["count"] for r in tally.collect()})

    def listed(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    base = F.concat(*[listed(kind, F.col(f"base.{kind}")) for kind in KINDS])
    secrets = F.filter("possible", lambda s: _is_private(s, constant, adds))
    every = F.when(F.col("possible").isNull(), base).otherwise(F.concat(base, listed("secret", secrets)))
    return located.select(
        "doc_id",
        *[F.size(f"base.{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(every, ",").alias("spans"),
    )


def scan_documents(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in the whole ``documents`` table at ``location``."""
    return find_personal_data(table(spark, location, "documents"))
