"""Conversations made regular at least cost: an optional system turn, then user and assistant in turns.

A weighted grammar in Chomsky normal form describes the repair. Its symbols are
pairs of states, ``(p, q)``: a span of turns that takes a dialogue from ``p`` to
``q``. Each cell keeps the cheapest edits of its span for each symbol, and spans
are joined bottom-up, from single turns to the whole conversation. As symbols
exist for all pairs of states, every split of a span gives the same cell, so one
split a span is enough and long conversations are parsed in parts by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.session import materialize

WHITE = " \t\n\x0b\x0c\r"
ENDS = ".!?"

# A state is the initial of the last role, or empty at the start.
START = ""
FOLLOWS = {(START, "s"): "s", (START, "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = [START, "s", "u", "a"]
COMPLETE = [START, "a"]
NEW_ROLE = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# Turns parsed by one task at a time; spans of longer conversations meet afterwards. A power of two.
SPAN_BITS = 16

Cell = dict[tuple[str, str], tuple[int, str]]
CELLS = "array<struct<start: string, end: string, cost: long, audit: string>>"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "place long, edit string, role string, text string"


def _offer(cell: Cell, symbol: tuple[str, str], cost: int, audit: str) -> None:
    """Keep the cheapest edits; of equally cheap ones those that sort first."""
    if symbol not in cell or (cost, audit) < cell[symbol]:
        cell[symbol] = (cost, audit)


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two spans in a row, by the rules ``(p, q) -> (p, r) (r, q)``."""
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                _offer(cell, (p, q), cost + more, audit + rest)
    return cell


def _insertions() -> Cell:
    """The closure of inserting turns: the cheapest inserted run between any two states."""
    single: Cell = {(p, q): (INSERT, "I") for (p, role), q in FOLLOWS.items() if role in NEW_ROLE}
    closed: Cell = {(p, p): (0, "") for p in STATES}
    for _ in STATES:
        for symbol, (cost, audit) in join(closed, single).items():
            _offer(closed, symbol, cost, audit)
    return closed


INSERTED = _insertions()


@lru_cache(maxsize=None)
def _turn(initial: str, fault: str) -> Cell:
    """The cell of one turn, with turns inserted before and after it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for (p, role), q in FOLLOWS.items():
            if role == initial:
                _offer(cell, (p, q), KEEP + extra, "K")
            if role in NEW_ROLE:
                _offer(cell, (p, q), REROLE + extra, "R")
    return join(join(INSERTED, cell), INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """Join neighbouring spans, level by level, until one remains."""
    while len(cells) > 1:
        cells = [join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=10_000)
def _parse_turns(initials: str, faults: str) -> list[tuple[str, str, int, str]]:
    cell = parse([_turn(*turn) for turn in zip(initials, faults, strict=True)])
    return [(*symbol, *best) for symbol, best in cell.items()]


def _span_cells(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([_parse_turns(i, f) for i, f in zip(initials, faults, strict=True)])


def judge(spans: list[dict]) -> tuple:
    """Count the faults of a conversation and find its cheapest repair from the cells of its spans in order."""
    initials, faults = ("".join(s[name] for s in spans) for name in ("initials", "faults"))
    cell = parse([{(c["start"], c["end"]): (c["cost"], c["audit"]) for c in s["cells"]} for s in spans])
    cost, audit = min(cell[START, q] for q in COMPLETE if (START, q) in cell)
    illegal = len(initials) - 1 - sum(initials[i : i + 2] in ("su", "ua", "au") for i in range(len(initials) - 1))
    dated = [s for s in spans if s["turns"]]
    gaps = 0
    if dated:
        shared = sum(a["last"] == b["first"] for a, b in zip(dated, dated[1:], strict=False))
        gaps = dated[-1]["last"] - dated[0]["first"] + 1 - sum(s["turns"] for s in dated) + shared
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit


def _judge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [judge(spans) for spans in batch["spans"].to_pylist()]
        columns = [list(c) for c in zip(*found, strict=True)] or [[]] * 7
        types = [pa.int64()] * 6 + [pa.string()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *arrays], ["conv_id", *[c.split()[0] for c in REPORT.split(", ")]])


def _in_order(turns: DataFrame) -> DataFrame:
    """Written turns with ``id``, which rises with turn, role and text in each conversation."""
    filled = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    placed = filled.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order)
    return materialize(placed.withColumn("id", F.monotonically_increasing_id()))


def _reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of the ordered turns: its faults and its cheapest repair."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    same = F.sha2(F.concat(F.octet_length("role"), F.lit(":"), "role", "text"), 256)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    light = turns.select("conv_id", "turn", "id", initial.alias("initial"), last.alias("last"), same.alias("same"))
    # The first of equal turns is found by a minimum, which is taken before rows move.
    first = light.groupBy("conv_id", "same").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("is_first"))
    fault = (
        F.when(F.col("last") == "", "b")
        .when(F.col("is_first").isNull(), "d")
        .when(F.instr(F.lit(ENDS), F.col("last")) == 0, "t")
        .otherwise("-")
    )
    marked = light.join(first, "id", "left").withColumn("fault", fault).withColumn("span", F.shiftright("id", SPAN_BITS))
    spans = marked.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(F.struct("id", "initial", "fault"))).alias("of"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.size(F.collect_set("turn")).alias("turns"),
    )
    spans = spans.withColumn("initials", F.array_join("of.initial", "")).withColumn("faults", F.array_join("of.fault", ""))
    spans = spans.withColumn("cells", F.pandas_udf(_span_cells, CELLS)("initials", "faults"))
    span = F.struct("span", "first", "last", "turns", "initials", "faults", "cells")
    whole = spans.groupBy("conv_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return materialize(whole.mapInArrow(_judge_batches, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"))


def _edit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted rows: each conversation's ``audit`` comes first, then its turns."""
    conversation, audit, at, state, place = None, "", 0, START, 0
    names = ["conv_id", "place", "edit", "role", "text"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string()]
    conv_type = None

    def turns_until_edit(out: list) -> None:
        """Insert turns as long as the next edit asks for one."""
        nonlocal at, state, place
        while at < len(audit) and audit[at] == "I":
            state = "a" if state == "u" else "u"
            out.append((conversation, place, "I", NEW_ROLE[state], ""))
            at, place = at + 1, place + 1

    def written(out: list) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*out, strict=True)] or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [conv_type, *kinds], strict=True)], names)

    for batch in batches:
        out: list = []
        conv_type = batch["conv_id"].type
        for conv_id, edits, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")], strict=True):
            if edits is not None:
                conversation, audit, at, state, place = conv_id, edits, 0, START, 0
                turns_until_edit(out)
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                state = role[0] if edit == "K" else "a" if state == "u" else "u"
                out.append((conversation, place, edit, role if edit == "K" else NEW_ROLE[state], text))
                place += 1
            turns_until_edit(out)
        yield written(out)


def _edited(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired turns, those of one conversation in order in one partition."""
    none = F.lit(None).cast("string")
    edits = reports.select("conv_id", F.lit(-1).cast("long").alias("id"), "audit", none.alias("role"), none.alias("text"))
    rows = edits.union(turns.select("conv_id", "id", none.alias("audit"), "role", "text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "id")
    return rows.mapInArrow(_edit_batches, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {TURNS}")


def repair(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``conv_id, place, edit, role, text``.

    Needs ``conv_id, turn, role, text``; further columns are ignored. Turns are
    taken by ``turn``, NULL first, then by role and text; a NULL role or text
    counts as one space. ``place`` counts from 0; ``edit`` is K for a kept turn, R
    for one with a new role, I for an inserted one. Conversations that lose all
    turns have no rows.
    """
    ordered = _in_order(turns)
    return _edited(ordered, _reports(ordered))


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's turns as they pass."""
    conversation, digest, conv_type = None, None, None
    for batch in batches:
        done, conv_type = [], batch["conv_id"].type
        for conv_id, place, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")], strict=True):
            if place == 0:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digests(done, conv_type)
    if digest:
        yield _digests([(conversation, digest.hexdigest())], conv_type)


def _digests(done: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    ids, digests = [d[0] for d in done], [d[1] for d in done]
    return pa.RecordBatch.from_arrays([pa.array(ids, conv_type), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def report_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    Takes turns as :func:`repair` does. ``conversations`` may name further
    conversations in ``conv_id``; without turns they have no faults and nothing to
    repair. Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated`` (each turn's first fault), ``illegal`` (neighbours
    whose roles can't follow each other), ``cost``, ``audit`` (initials of keep,
    rerole, delete and insert in order) and ``repaired_sha256``.
    """
    ordered = _in_order(turns)
    reports = _reports(ordered)
    schema = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    digests = _edited(ordered, reports).mapInArrow(_digest_batches, schema)
    known = reports.select("conv_id") if conversations is None else reports.select("conv_id").union(conversations.select("conv_id"))
    found = known.distinct().alias("known")
    for name, part in (("report", reports), ("digest", digests)):
        found = found.join(part.alias(name), F.col("known.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "known.conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
