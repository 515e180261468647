"""Count tokens per section of a document without tokenising sections apart.

A tokenizer may join characters across a border between sections, so counts of
sections on their own do not add up to the document's. Here every document is
encoded once and as a whole; each token keeps the span of characters it covers,
and the spans are joined to the sections by interval. A token that crosses a
border counts for the section that holds its first character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.llm.common import table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern sees it. The tokenizer can't look ahead from runs of about a million.
LONG_RUN = 10_000
WHITE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)

COUNTS = T.StructType(
    [
        T.StructField("section", T.ArrayType(T.IntegerType())),
        T.StructField("start", T.ArrayType(T.LongType())),
        T.StructField("end", T.ArrayType(T.LongType())),
        T.StructField("n_tokens", T.ArrayType(T.LongType())),
        T.StructField("n_crossing", T.ArrayType(T.LongType())),
    ]
)


@cache
def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-pair encoding from a file of ranks, and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


@cache
def load_whole_encoding(path: str) -> tiktoken.Encoding:
    """The same tokens for text that is one piece already."""
    encoding, _ = load_encoding(path)
    return tiktoken.Encoding(f"{encoding.name}-whole", pat_str="(?s).+", mergeable_ranks=encoding._mergeable_ranks, special_tokens={})


def encode(text: str, path: str) -> np.ndarray:
    """The tokens of a text, however long its runs of white space are.

    The pattern never joins white space to what precedes it, and takes a run up to its
    last character as one piece. So such pieces are encoded on their own, and the last
    character with the text that follows it.
    """
    encoding, _ = load_encoding(path)
    found, done = [], 0
    for run in WHITE_RUN.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        found += [encoding.encode_to_numpy(text[done : run.start()]), load_whole_encoding(path).encode_to_numpy(text[run.start() : end])]
        done = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[done:])])


def token_starts(text: str, path: str) -> np.ndarray:
    """For each token of the whole text, the character in which it begins; at the end, the text's length."""
    _, sizes = load_encoding(path)
    ends = np.cumsum(sizes[encode(text, path)])
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    # Bytes of the form 10xxxxxx continue a character; a token that begins with one begins within it.
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return np.append(character[np.append(0, ends[:-1])[: len(ends)]], len(text))


def line_borders(text: str) -> np.ndarray:
    """Where each line begins; its line break belongs to it."""
    data = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    borders = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    return borders[borders < max(1, len(text))]


def count_sections(text: str | None, path: str) -> tuple[np.ndarray, ...]:
    """Section numbers, starts, ends, tokens, and tokens among these that reach into the next section."""
    text = text or ""
    borders = line_borders(text)
    ends = np.append(borders[1:], len(text))
    starts = token_starts(text, path) if text else np.zeros(1, np.int64)
    section = np.searchsorted(borders, starts[:-1], side="right") - 1
    # A token's last character is the one before the next token, or the one that both share.
    crossing = section[starts[1:] > ends[section]]
    counts = [np.bincount(x, minlength=len(borders)) for x in (section, crossing)]
    return np.arange(len(borders)), borders, ends, *counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of each line of each row of ``docs``, from one encoding of the whole text.

    Needs ``doc_id, text``; further columns are ignored. ``vocabulary`` is the
    path of a rank file that every executor can read. Returns ``doc_id, section,
    start, end, n_tokens, n_crossing, doc_tokens``: lines numbered from 0 with
    their characters, the tokens that begin in them, how many of these end in a
    later line, and the document's total, which the lines add up to. NULL and
    empty texts have one empty line without tokens. Repeated rows are each counted.
    """

    @F.pandas_udf(COUNTS)
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([count_sections(text, vocabulary) for text in batch], columns=COUNTS.names)

    counted = docs.select("doc_id", count("text").alias("c"))
    total = F.aggregate("c.n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    rows = F.explode(F.arrays_zip(*[F.col(f"c.{name}").alias(name) for name in COUNTS.names]))
    return counted.select("doc_id", total.alias("doc_tokens"), rows.alias("s")).select("doc_id", "s.*", "doc_tokens")


def count_document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Count the whole ``documents`` table at ``location``; TOKENIZER_DIR names the folder of vocabularies."""
    return count_tokens(table(spark, location, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
