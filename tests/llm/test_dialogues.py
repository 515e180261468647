"""Repairs against a search over all edits, in whole conversations and in parts. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from roadstar.llm import dialogues

WHITE = " \t\n\x0b\x0c\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
TEXTS = ["Fine.", "Fine.", "No end", "Why?", "", " \n", "A stop. \t", None, "Other!"]


def cheapest(rows: list[tuple], faults: list[str]) -> tuple:
    """Follow the cheapest edits first, then those that sort first."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (at, state) in seen:
            continue
        seen.add((at, state))
        new = [(r, NAMES[r]) for r in NEXT[state] if r in NAMES]
        for initial, role in new:
            heapq.heappush(queue, (cost + 5, audit + "I", at, initial, (*out, f"{role}:")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, state, out))
        if faults[at] in "bd":
            continue
        extra = 5 * (faults[at] == "t")
        if role[:1] and role[:1] in NEXT[state]:
            heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
        for initial, name in new:
            heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, initial, (*out, f"{name}:{text}")))


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(
        [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows],
        key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]),
    )
    faults, seen = [], set()
    for _, role, text in rows:
        kept = text.rstrip(WHITE)
        faults.append("b" if not kept else "d" if (role, text) in seen else "-" if kept[-1] in ".!?" else "t")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, *cheapest(rows, faults)


def conversations() -> dict[int | None, list[tuple]]:
    rng, made = random.Random(7), {}
    for conversation in [None, *range(60)]:
        size = 400 if conversation == 1 else rng.randrange(1, 12)
        turns = [None if rng.random() < 0.1 else i - rng.randrange(3) for i in range(size)]
        roles = ["user", "assistant", "system", "tool", "", None]
        made[conversation] = [(t, rng.choices(roles, [5, 5, 1, 1, 1, 1])[0], rng.choice(TEXTS) and f"{rng.choice(TEXTS)}") for t in turns]
    return made


def frame(spark, made):
    rows = [(c, *turn, 0, "x") for c, turns in made.items() for turn in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int, audit string").repartition(7)


def test_repairs_are_the_cheapest(spark, monkeypatch):
    made = conversations()
    want = {c: plain_report(turns) for c, turns in made.items()} | {99: (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())}
    more = spark.createDataFrame([(3,), (99,), (99,)], "conv_id long")
    for bits in (16, 3):
        monkeypatch.setattr(dialogues, "SPAN_BITS", bits)
        rows = dialogues.report_repairs(frame(spark, made), more).collect()
        assert len(rows) == len(want)
        assert {r[0]: tuple(r[1:]) for r in rows} == want


def test_repaired_turns_follow_the_pattern(spark):
    found = defaultdict(list)
    for row in dialogues.repair(frame(spark, conversations())).collect():
        found[row.conv_id].append(row)
    for turns in found.values():
        turns.sort(key=lambda r: r.place)
        assert [t.place for t in turns] == list(range(len(turns)))
        roles = [t.role[0] for t in turns]
        assert "".join(roles[roles[0] == "s" :]) == "ua" * ((len(roles) - (roles[0] == "s")) // 2) != ""


def test_no_turns_give_no_repairs(spark):
    empty = frame(spark, {})
    assert dialogues.report_repairs(empty).collect() == dialogues.repair(empty).collect() == []
