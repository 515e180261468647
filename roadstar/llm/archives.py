"""WARC archives: write pages, normalise whole-file gzip, read records by offset.

Crawlers often compress an archive as one gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, rewrites every record
as a gzip member of its own and writes an index of their offsets beside it, so
that any record can then be read alone.

Archives are files in a folder that all executors share, reached through
pyarrow's file systems. Every file is written under a name of its own and moved
into place when complete; a task that is run again replaces its file by an equal one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.common import small, table
from roadstar.session import checkpoint_root, materialize

WRITTEN_AT = "2024-01-01T00:00:00Z"
# An archive ends with the record that takes it to this size before compression.
BYTES_PER_FILE = 64_000_000
PIECE = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A record's named fields and its block."""

    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record: Record) -> bytes:
    """A record as it stands in an archive; line breaks in fields become spaces."""
    fields = {**record.fields, "Content-Length": str(len(record.block))}
    head = "".join(f"{name}: {re.sub(r'[\r\n]+', ' ', value)}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + record.block + b"\r\n\r\n"


def read_records(pieces: Iterator[bytes]) -> Iterator[Record]:
    """The records in a stream of inflated bytes, holding no more than one at a time."""
    held = bytearray()

    def filled(size: int) -> bool:
        while len(held) < size:
            if (piece := next(pieces, None)) is None:
                return False
            held.extend(piece)
        return True

    while True:
        looked = 0
        while (end := held.find(b"\r\n\r\n", looked)) < 0:
            looked = max(0, len(held) - 3)
            if not filled(len(held) + 1):
                if held.strip():
                    raise ValueError("the archive ends within a record's fields")
                return
        lines = held[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields.pop("Content-Length"))
        if not filled(end + 4 + size + 4):
            raise ValueError("the archive ends within a record")
        yield Record(fields, bytes(held[end + 4 : end + 4 + size]))
        del held[: end + 4 + size + 4]


def inflate(source) -> Iterator[bytes]:
    """The bytes of an open gzip file of one or more members, piece by piece."""
    stream = zlib.decompressobj(31)
    while data := source.read(PIECE):
        while data:
            if piece := stream.decompress(data, PIECE):
                yield piece
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream = stream.unused_data, zlib.decompressobj(31)


def _replace(files: fs.FileSystem, path: str, write) -> None:
    """Write a file under another name, then move it into place."""
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished, compression=None) as out:
        write(out)
    files.move(unfinished, path)


def normalise(files: fs.FileSystem, source: str, target: str) -> list[dict]:
    """Rewrite an archive with one gzip member per record, and write its index beside it.

    The index, ``<target>.index``, has one JSON line per record: its id, type,
    offset and length. It is also returned.
    """
    index, at = [], 0

    def rewrite(out) -> None:
        nonlocal at
        with files.open_input_stream(source, compression=None) as archive:
            for record in read_records(inflate(archive)):
                member = gzip.compress(format_record(record), 6, mtime=0)
                out.write(member)
                names = {"record": record.fields["WARC-Record-ID"], "type": record.fields["WARC-Type"]}
                index.append({**names, "offset": at, "length": len(member)})
                at += len(member)

    _replace(files, target, rewrite)
    _replace(files, f"{target}.index", lambda out: out.write("".join(json.dumps(x) + "\n" for x in index).encode()))
    return index


def read_at(archive, offset: int, length: int) -> Record:
    """The record that begins at an offset of an open, normalised archive."""
    archive.seek(offset)
    return next(read_records(iter([gzip.decompress(archive.read(length))])))


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def page_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Record:
    """A response, or a revisit without its payload if ``refers_to`` names a page that has it."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": WRITTEN_AT,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return Record(fields, HTTP + payload)
    return Record({**fields, "WARC-Refers-To": _record_id(refers_to), "WARC-Profile": SAME_PAYLOAD}, HTTP)


def _page_of(record_id: str | None) -> int | None:
    return int(record_id[len("<urn:page:") : -1]) if record_id else None


def _write_stream(out, pages: Iterator[tuple], bytes_per_file: int) -> None:
    """Write pages as one gzip stream, until it is full or they end."""
    size = 0
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0) as stream:
        for page_id, url, html, response in pages:
            payload = (html or "").encode("utf-8", "surrogatepass")
            refers_to = int(response) if response else None
            size += stream.write(format_record(page_record(page_id, url, payload, payload_digest(payload), refers_to)))
            if size >= bytes_per_file:
                return


def write_archives(pages: DataFrame, folder: str, bytes_per_file: int = BYTES_PER_FILE) -> DataFrame:
    """Write a record for each page, in archives that are one gzip stream each; returns their ``path``.

    ``pages`` needs ``page_id, url, html``. Of pages with equal payloads the one
    with the largest id is a response and the others are revisits of it. Pages are
    written as they are read, so a task holds few of them at a time, of any size.
    """

    @F.pandas_udf("string")
    def digest(html: pd.Series) -> pd.Series:
        return html.map(lambda text: payload_digest((text or "").encode("utf-8", "surrogatepass")))

    named = materialize(pages.select("page_id", digest("html").alias("digest")))
    # Pre-aggregated, so a payload shared by very many pages is one row per task here.
    first = named.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    revisits = named.join(first, "digest").where("page_id < response").select("page_id", F.col("response").cast("string")).distinct()
    # Pages stay where they are unless very many of them are revisits.
    known = pages.select("page_id", "url", "html").where("page_id IS NOT NULL").join(small(materialize(revisits)), "page_id", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{base}/whole", recursive=True)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        while (row := next(rows, None)) is not None:
            # A task that is run again writes files of its own; only those of the run that counts are named.
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            _replace(store, f"{base}/whole/{name}", partial(_write_stream, pages=chain([row], rows), bytes_per_file=bytes_per_file))
            yield pd.DataFrame({"path": [name]})

    return known.mapInPandas(write, "path string")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive named in ``path``; returns ``path, offset, length`` of every record."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{base}/records", recursive=True)
        for batch in batches:
            for name in batch["path"]:
                index = normalise(store, f"{base}/whole/{name}", f"{base}/records/{name}")
                yield pd.DataFrame({"path": name, "offset": [x["offset"] for x in index], "length": [x["length"] for x in index]})

    return archives.mapInPandas(rewrite, "path string, offset long, length long")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records named by an index back: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    A revisit has no payload of its own; its ``payload_bytes`` are NULL here.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = []
            for name, places in batch.groupby("path"):
                with store.open_input_file(f"{base}/records/{name}") as archive:
                    for offset, length in zip(places["offset"], places["length"], strict=True):
                        fields, block = read_at(archive, offset, length)
                        payload = block.split(b"\r\n\r\n", 1)[1]
                        stated, own = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
                        if own and stated != payload_digest(payload):
                            raise ValueError(f"{name} at {offset}: the payload does not have the digest stated")
                        refers_to = _page_of(fields.get("WARC-Refers-To"))
                        rows.append((_page_of(fields["WARC-Record-ID"]), len(payload) if own else None, stated, fields["WARC-Type"], refers_to))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"payload_bytes": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to archives below ``folder``, normalise these and read every record back.

    Needs ``page_id, url, html``; further columns are ignored. Returns one row
    per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    A revisit's ``payload_bytes`` are those of the response that it refers to. A
    NULL page is written with an empty payload, a NULL address as ``about:blank``.
    Repeated rows are each written. Rows without an id cannot be named in an
    archive and are left out. No pages give no archives.
    """
    index = materialize(normalise_archives(materialize(write_archives(pages, folder)), folder))
    # Spread the reading: records of one archive may be read by several tasks.
    records = materialize(read_archives(index.repartitionByRange("path", "offset"), folder))
    held = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("payload_bytes").alias("held"))
    visits = records.where("record_type = 'revisit'").join(held, "refers_to", "left")
    visits = visits.withColumn("payload_bytes", F.col("held")).select(records.columns)
    return records.where("record_type = 'response'").unionByName(visits)


def archive_web_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive the whole ``pages`` table at ``location`` below the session's checkpoint folder."""
    root = checkpoint_root(spark)
    folder = f"{root if ':' in root else 'file://' + root}/archives-{uuid.uuid4().hex}"
    return archive_pages(table(spark, location, "pages"), re.sub("^file:/+", "file:///", folder))
