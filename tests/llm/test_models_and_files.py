"""Learned scores on held-out rows, personal data, token counts and archives."""

from __future__ import annotations

import hashlib
import io
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyarrow import fs

from roadstar.llm import archives, language_model, personal_data, quality_model, token_counts
from tests.llm.rows import documents, text_of, texts


def test_quality_is_learnt_and_held_out_rows_are_not(spark):
    # Every third document is shouted, which stands for low quality here.
    made = [text_of(i, 60).upper().replace(" ", "!! ") if i % 3 == 0 else text_of(i, 60) for i in range(600)]
    docs = documents(spark, made + texts())
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(601, None)], "doc_id long, quality int")
    rows = quality_model.score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    aside = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert sum(r["predicted"] == int(r["doc_id"] % 3 != 0) for r in aside) >= 0.95 * len(aside)
    assert {r["score"] for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_language_model_scores_match_counts_and_beat_frequencies(spark):
    # Word pairs follow each other, so a model of contexts must do better than frequencies.
    made = [" ".join(f"p{(i + j) % 9} q{(i + j) % 9}" for j in range(60)) for i in range(300)]
    docs = documents(spark, made + texts())
    rows = language_model.score_texts(docs, docs_per_block=60).collect()
    split = [(r["doc_id"], re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "").encode().split() + [b"\n"]) for r in docs.collect()]
    counts = Counter(w for i, words in split if zlib.crc32(str(i).encode()) % 10 for w in words)
    n, v = sum(counts.values()), len(counts)
    want = {i: (len(w), sum(x in counts for x in w), sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w)) for i, w in split}
    assert len(rows) == len(split)
    for r in rows:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (*want[r["doc_id"]][:2], n)
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][2])
    aside = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert aside and all(r["score"] > r["base_score"] for r in aside)


def test_class_probabilities_add_up_to_one():
    import numpy as np

    log_p = language_model.train(np.array([5, 96 * 7 + 3, 96**2 + 1]), np.array([10, 5, 1]), steps=20)
    assert (10**log_p).sum(axis=1) == pytest.approx(np.ones(96**2))


def test_word_probabilities_add_up_to_one():
    import numpy as np

    counts = np.zeros((language_model.CLASSES, 5))
    counts[3] = [80, 0, 0, 1, 0]
    counts[4] = [0, 80, 0, 1, 0]
    log_p = language_model.train_words(counts)
    assert (10**log_p).sum(axis=1) == pytest.approx(np.ones(len(counts)), abs=1e-4)
    assert log_p[3, 0] > log_p[4, 0] + 0.3 and log_p[4, 1] > log_p[3, 1] + 0.3


def test_words_of_one_frequency_and_ending_are_told_apart(spark, monkeypatch):
    # Seventy common words fill the classes of their own; of the two others, each follows one of them.
    monkeypatch.setattr(language_model, "LEAST_COUNT", 20)
    common = " ".join(f"c{i} c{i}" for i in range(70))
    docs = documents(spark, [f"{common} c1 lionx c2 bearx"] * 60 + [f"{common} c1 bearx c2 lionx"] + [text_of(i, 50) for i in range(20)])
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs).collect()}
    assert score[0] > score[60] + 0.3


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses, numbers and a token; the second card number fails its check digit.
    held = [
        "Mail a.b@mail.example.org.c_d@x.example, then 192.0.2.17 or 300.1.1.1 and 1.2.3.4.5.6.7.8",
        "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +44 (0)20 7946-0000 or +12",
        'Ünï 𝒳 token = "0123456789abcdef0123456789abcdef01234567" in version 20240101',
        "7" * 30_000 + " " + "a.-" * 20_000 + "@ x@y",
    ]
    docs = documents(spark, texts() + held * 4)
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    at = len(texts())

    def spans(i: int) -> list[str]:
        return [s for s in rows[at + i]["spans"].split(",") if s]

    def found(i: int) -> list[tuple[str, str]]:
        return [(k, held[i][int(a) : int(z)]) for k, a, z in (s.split(":") for s in spans(i))]

    assert found(0) == [
        *[("email", "a.b@mail.example.org.c"), ("email", "_d@x.example")],
        *[("ip", "192.0.2.17"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
    ]
    assert found(1) == [("card", "4111 1111 1111 1111"), ("phone", "+44 (0)20 7946-0000")]
    assert found(2) == [("secret", "0123456789abcdef0123456789abcdef01234567")]
    assert found(3) == []
    for r in rows.values():
        base = [s for s in r["spans"].split(",") if s and not s.startswith("secret")]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()


def test_named_secrets_are_found_among_harmless_values_of_their_shape(spark):
    # Made-up passwords and a PIN, among made-up part numbers of the same shape and prose with the same names.
    codes = [f"{text_of(i, 12)} part{i % 90 + 10}{i % 7}ab{i % 10} {text_of(i + 1, 9)} {i % 9000 + 1000}" for i in range(3000)]
    prose = ["The key point is the account of a passport office"] * 20
    secrets = {"Login password: summer2024 for you": "summer2024", "the pin: 4821 opens": "4821", "Password=hunter, he said": "hunter"}
    docs = documents(spark, codes + prose + list(secrets))
    rows = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    want = {}
    for i, (text, value) in enumerate(secrets.items(), len(codes) + len(prose)):
        want[i] = f"secret:{text.index(value)}:{text.index(value) + len(value)}"
    assert {i: spans for i, spans in rows.items() if spans} == want


def test_tokens_of_lines_add_up_to_one_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    docs = documents(spark, texts() + ["a\n\n\n  b\r\n\n", "日本\n語𝒳\n"])
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoding, _ = token_counts.load_encoding(path)
    rows = token_counts.count_tokens(docs.distinct(), path).collect()
    for i, whole in text.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["section"])
        assert "".join(whole[r["start"] : r["end"]] for r in own) == whole
        assert sum(r["n_tokens"] for r in own) == own[0]["doc_tokens"] == len(encoding.encode_ordinary(whole))


def test_tokens_belong_to_the_line_they_begin_in(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    encoding, _ = token_counts.load_encoding(path)
    for text in [*texts()[3:7], "a\n\n\n  b\r\n\n", "日本\n語𝒳\n\n\n x", "\n", " \n \n.", "x\n" * 30]:
        lines = text.split("\n")
        line_of = [i for i, line in enumerate(lines) for _ in line + "\n"]
        begun, crossing, done = Counter(), Counter(), b""
        for token in encoding.encode_ordinary(text):
            first = len((done + b"?").decode(errors="ignore")) - 1
            data = encoding.decode_single_token_bytes(token)
            if data[0] & 0xC0 == 0x80:
                # It continues a character that has begun already.
                first = len(done.decode(errors="ignore"))
            done += data
            last = len(done.decode(errors="ignore")) - (len(done.decode(errors="ignore").encode()) == len(done))
            begun[line_of[first]] += 1
            crossing[line_of[first]] += line_of[max(first, last)] > line_of[first]
        section, _, _, n_tokens, n_crossing = token_counts.count_sections(text, path)
        assert {i: (n, c) for i, n, c in zip(section, n_tokens, n_crossing, strict=True) if n} == {i: (begun[i], crossing[i]) for i in begun}


def test_white_space_of_any_length_is_counted(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    encoding, _ = token_counts.load_encoding(path)
    for white in (" ", "\t", "\n", " \n", "\u3000"):
        for around in ("a{}b", "{}", "{}!", "x {} 1", "a{}b{}c", "é{}\n"):
            text = around.replace("{}", white * 20_000)
            assert token_counts.encode(text, path).tolist() == encoding.encode_ordinary(text)
        section, *_, n_tokens, _ = token_counts.count_sections(white * 3_000_000 + "end", path)
        assert n_tokens.sum() > 0


def test_pages_come_back_from_archives(spark, tmp_path):
    html = [None, "", "<p>Ünï</p>\r\n\r\nWARC/1.1", "same", "same", "x" * 3_000_000, "same"]
    rows = [(i, None if i % 2 else f"http://example.org/{i}\nx", h, "n") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    got = {r["page_id"]: r for r in archives.archive_pages(pages, f"file://{tmp_path}").collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        want = (i, len(payload), archives.payload_digest(payload), "response" if i == last else "revisit", None if i == last else last)
        assert tuple(got[i]) == want
    assert archives.archive_pages(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_archives_are_cut_by_bytes(spark, tmp_path):
    pages = spark.range(7).selectExpr("id AS page_id", "'' AS url", "repeat(CAST(id AS STRING), IF(id = 3, 9000000, 400000)) AS html")
    paths = archives.write_archives(pages.coalesce(1), f"file://{tmp_path}", bytes_per_file=1_000_000).collect()
    sizes = [len(zlib.decompress((tmp_path / "whole" / r["path"]).read_bytes(), 31)) // 100_000 for r in paths]
    assert sizes == [12, 90, 12]


def test_each_record_of_a_normalised_archive_reads_alone(tmp_path):
    import gzip

    records = [archives.page_record(i, f"http://example.org/{i}", bytes([i]) * i * 1000, "D", None) for i in range(1, 40)]
    (tmp_path / "whole").write_bytes(gzip.compress(b"".join(map(archives.format_record, records))))
    index = archives.normalise(fs.LocalFileSystem(), str(tmp_path / "whole"), str(tmp_path / "members"))
    data = (tmp_path / "members").read_bytes()
    assert [archives.read_at(io.BytesIO(data), x["offset"], x["length"]) for x in index] == records
    with pytest.raises(ValueError):
        list(archives.read_records(iter([archives.format_record(records[0])[:-900]])))
