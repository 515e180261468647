"""Proofs against a tree built in plain Python, and rows changed on the way."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadstar.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest int, address string, depth int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text: str | None) -> str:
    fields = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def subtree(nodes: list[tuple[str, list]]) -> tuple[str, list]:
    """Join eight nodes at a time; each leaf ``(row, path)`` notes its siblings."""
    while len(nodes) > 1:
        joined = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            digests = [d for d, _ in run]
            for place, (_, leaves) in enumerate(run):
                for _, path in leaves:
                    path.append((digests[:place], digests[place + 1 :]))
            joined.append((digest(*digests), [x for _, leaves in run for x in leaves]))
        nodes = joined
    return nodes[0]


def plain_proofs(rows, received: dict) -> list[tuple]:
    parts = defaultdict(list)
    for row in rows:
        parts[row.lang].append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), row))
    trees, subroots = [], {}
    for lang in sorted(parts, key=lambda x: (x is not None, (x or "").encode())):
        leaves = sorted(parts[lang], key=lambda x: x[:3])
        trees.append(subtree([(d, [((row, d), [])]) for _, _, d, row in leaves]))
        subroots[lang] = trees[-1][0]
    root, leaves = subtree(trees)
    found = []
    for (row, own), path in leaves:
        folded = leaf(row, received.get(row.text, row.text))
        for before, after in path:
            folded = digest(*before, folded, *after)
        proof = digest(*[d for before, after in path for d in before + after])
        found.append((row.doc_id, own, subroots[row.lang], root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize(
    ("count", "langs"),
    [(0, ["en"]), (9, [None, "en", "de", "Ünï"]), (300, [f"l{i}" for i in range(11)] + ["en"] * 90)],
)
def test_proofs_match_a_plain_tree(spark, count, langs):
    texts = [None, "", "Plain", "plain", "日本語 𝒳", "long " * 40_000]
    rows = [(i % 7 and i, "s", langs[i * i % len(langs)], None if i % 5 == 0 else i, texts[i % 6], 1, "x", 2) for i in range(count)]
    docs = spark.createDataFrame([*rows, *rows[:2], (None, "s", langs[0], 1, "Plain", 1, "x", 2)], SCHEMA).repartition(5)
    received = F.when(F.col("text") == "Plain", "plain").otherwise(F.col("text"))
    got = manifest.verify_documents(docs, received).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_proofs(docs.collect(), {"Plain": "plain"})))


def test_an_empty_dataset_has_no_proofs(spark):
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_untouched_document_is_verified(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert manifest.verify_documents(docs).where("not verified").count() == 0
