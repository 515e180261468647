"""Mixing, sharding, near duplicates, rules and passages against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
import xxhash

from roadstar.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from roadstar.llm.components import connected_components
from tests.llm.rows import documents, text_of, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_reaches_targets(spark):
    docs = documents(spark, texts() + [text_of(i, 40) for i in range(400)])
    rows = mixing.mix(docs, rows_per_slice=50).collect()
    assert len(rows) == docs.count()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(5), rows_per_slice=50).collect()))
    size = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs.collect()}
    assert all(r["size"] == size[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"] for r in rows)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        name = source[r["doc_id"]]
        total[name] += r["size"]
        taken[name] += r["taken"]
        target[name] = r["target"]
    left, free, want = 1.5 * sum(total.values()), dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True)), {}
    while free:
        level = left / sum(free.values())
        full = [s for s, w in free.items() if level * w >= 2 * total[s]]
        want |= {s: 2 * total[s] if full else level * free[s] for s in full or free}
        left -= sum(2 * total[s] for s in full)
        free = {s: w for s, w in free.items() if s not in want}
    assert target == pytest.approx(want)
    assert all(0 <= target[s] - taken[s] < 1.001 for s in total)
    # All but one document a source are taken whole.
    cut = Counter(source[r["doc_id"]] for r in rows if r["size"] and r["taken"] % r["size"])
    assert set(cut.values()) <= {1}


def test_rows_keep_columns_of_any_name_and_missing_ids(spark):
    schema = "doc_id long, text string, source string, row int, copies int, _copies int, _group int, _bundle int, _alone int, shard int"
    rows = [(None if i % 10 == 0 else i, text_of(i, 30), "ab"[i % 2], *range(7)) for i in range(60)]
    docs = spark.createDataFrame(rows, schema)
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
    assert any(r["doc_id"] is None for r in mixed.collect())
    dealt = sharding.add_shards(docs, shards=3)
    assert dealt.columns == docs.columns
    assert sorted(map(str, (tuple(r)[:-1] for r in dealt.collect()))) == sorted(str(r[:-1]) for r in rows)


def test_shards_are_even_whole_groups_with_gapless_slots(spark):
    docs = documents(spark, texts() + [text_of(i % 300, 50) for i in range(900)])
    rows = sharding.shard(docs, shards=4, rows_per_slice=100).collect()
    assert len(rows) == docs.count()
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in rows:
        assert r["size"] == len(text[r["doc_id"]].encode()) + 1
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text[r["doc_id"]]].add(r["shard"])
    assert max(loads.values()) - min(loads.values()) <= 1_000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    placed = {r["doc_id"]: r["shard"] for r in sharding.add_shards(docs, shards=4).collect()}
    assert placed == {r["doc_id"]: r["shard"] for r in rows}


def test_longest_first_gives_the_largest_to_the_emptiest():
    assert sharding.longest_first([(1, 5), (2, 4), (3, 3), (4, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def plain_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], most: int) -> dict[int, int]:
    label, moved = {i: i for i in prints}, True
    while moved:
        moved = False
        for i, a in prints.items():
            best = min(label[j] for j, b in prints.items() if (a ^ b).bit_count() <= most)
            moved |= best != label[i]
            label[i] = best
    return label


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {r["doc_id"]: plain_simhash(r["text"]) for r in docs.collect()}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    groups = plain_groups(prints, 4)
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_crowded_fingerprints_are_linked_across_tiles(spark):
    # A walk that flips one or two bits a step: all are linked, though the ends are far apart.
    prints, bits = {}, 0x0F0F_3C3C_5A5A_0001
    for i in range(300):
        bits ^= 1 << (i * 7 % 63) | 1 << (i * 3 % 63)
        prints[i] = bits
    first = {}
    for i, b in prints.items():
        first.setdefault(b, i)
    table = spark.createDataFrame([(i, b) for b, i in first.items()], "id long, bits long")
    links = near_duplicates.close_links(table, tile=16)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in first.values()} == plain_groups({i: b for b, i in first.items()}, 4)


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_rule_measures_match_a_plain_count(spark):
    docs = documents(spark)
    rows = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    for doc in docs.collect():
        text, got = doc["text"] or "", rows[doc["doc_id"]]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        want = (len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got)[1:6] == want
        assert got["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got["kept"] and got["base_failed"])


def test_passages_are_found_whole_and_slightly_changed(spark):
    item, other = text_of(900, 50), text_of(901, 45)
    words = item.split()
    changed = " ".join([*words[:48], "else", words[49]]).upper().replace(" ", "\n")
    held = [f"{text_of(1, 300)} {item} {text_of(2, 80)}", item, changed, " ".join(words[:20]), text_of(3, 400)]
    docs = documents(spark, texts() + held)
    items = spark.createDataFrame([(7, item), (8, other), (9, "too short"), (10, None)], "item_id long, text string")
    rows = decontamination.find_passages(docs, items).collect()
    start = len(texts())
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == [(start, 7), (start + 1, 7), (start + 2, 7)]
    assert {r["doc_id"]: r["start_word"] for r in rows}[start] == 300
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 3


def plain_passages(docs: dict[int, str], items: dict[int, str]) -> dict[tuple[int, int], float]:
    """Best similarity of every window of every document with every item, where it is 0.8 or more."""

    def shingles(text: str) -> list[tuple[str, ...]]:
        words = text.split()
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    wanted = {i: shingles(text) for i, text in items.items()}
    having = Counter(s for own in wanted.values() for s in set(own))
    found = {}
    for d, text in docs.items():
        places = shingles(text)
        for i, own in wanted.items():
            if not set(own).isdisjoint(places):
                windows = [set(places[at : at + len(own)]) for at in range(len(places))]
                best = max(sum(1 / having[s] for s in own if s in w) for w in windows) / sum(1 / having[s] for s in own)
                if best > 0.8 - 1e-9:
                    found[d, i] = best
    return found


def test_passages_that_lack_an_end_or_a_common_part_are_found(spark):
    frame = text_of(990, 40)
    items = {i: text_of(1000 + i, 30 + 3 * i) for i in range(50)}
    items |= {i: f"{frame} {text_of(1000 + i, 45)}" for i in range(50, 80)}
    docs = {}
    for i, item in items.items():
        words = item.split()
        lacking = (len(words) - 5) // 5
        parts = [words[lacking:], words[:-lacking], words[: -lacking - 2], words[:12] + ["more"] * 3 + words[12:]]
        for k, part in enumerate([*parts, words[40:]] if i >= 50 else parts):
            docs[10 * i + k] = f"{text_of(i, 60)} {' '.join(part)} {text_of(i + 500, 60)}"
    rows = decontamination.find_passages(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    want = plain_passages(docs, items)
    assert {(10 * i + k, i) for i in range(50) for k in (0, 1)} | {(10 * i + 4, i) for i in range(50, 80)} <= set(want)
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in rows.collect()} == pytest.approx(want)


@pytest.mark.parametrize(
    "job",
    [mixing.mix, mixing.take_mix, sharding.shard, sharding.add_shards, near_duplicates.near_duplicates, quality_rules.apply_rules],
)
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark).limit(0)).count() == 0
