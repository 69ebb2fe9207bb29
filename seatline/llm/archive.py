"""WARC archives: written and read by the tasks of a job, one gzip member for each record.

A page whose payload an earlier page already has is written as a revisit, which
names that page and carries the HTTP header but no payload. The reader goes
through an archive once, from start to end, in small blocks: it inflates one
member after the other, frames records by their Content-Length and checks their
digests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.llm.common import staged
from seatline.session import new_run_dir

MIN_REVISIT_BYTES = 100
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}", "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "WARC-Refers-To": _record_id(refers_to) if revisit else None, "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


@dataclass
class Record:
    """A record that was read: its headers and, unless it is a revisit, its payload."""

    header: dict[str, str]
    http: dict[str, str]
    payload: bytes

    def row(self) -> dict[str, object]:
        kind = self.header["WARC-Type"]
        return {
            "page_id": _page_id(self.header["WARC-Record-ID"]), "url": self.header.get("WARC-Target-URI"),
            "payload_bytes": int(self.http["Content-Length"]),
            "payload_digest": self.header["WARC-Payload-Digest"].removeprefix("sha256:"), "record_type": kind,
            "refers_to": _page_id(self.header["WARC-Refers-To"]) if kind == "revisit" else None,
            "payload": self.payload if kind == "response" else None,
        }


def _members(file: BinaryIO) -> Iterator[bytes]:
    """Inflated gzip members of a file, one at a time, from blocks of ``READ_BYTES``."""
    rest = file.read(READ_BYTES)
    while rest:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data if unpack.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        rest = rest or file.read(READ_BYTES)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order; a wrong length or digest raises ValueError."""
    for member in _members(file):
        head, _, rest = member.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        header = _headers(head)
        length = int(header["Content-Length"])
        block = rest[:length]
        if len(block) < length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{header['WARC-Record-ID']}: wrong Content-Length")
        http, _, payload = block.partition(b"\r\n\r\n")
        for name, data in (("Block", block), ("Payload", payload)):
            whole = name == "Block" or header["WARC-Type"] != "revisit"
            if whole and header[f"WARC-{name}-Digest"] != f"sha256:{sha256(data).hexdigest()}":
                raise ValueError(f"{header['WARC-Record-ID']}: wrong {name.lower()} digest")
        yield Record(header, _headers(http), payload)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One archive for each task. A retried task writes another file; only the one reported here is read."""
        store, path = fs.FileSystem.from_uri(folder)
        name, records = f"pages-{uuid4().hex}.warc.gz", 0
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
                    out.write(encode_record(row["page_id"], row["url"], payload, row["first"], row["revisit"], date))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Write all pages (page_id, url, html) as archives and return (path, records) of each.

    Of pages with an equal payload of at least 100 bytes, the smallest page_id is the
    response and the others revisit it; a row that repeats this id is a response too.
    A null html is an empty payload, and null ids come last. ``folder`` must be
    shared by all executors; the default lies in the session's output root.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    size = F.octet_length(F.coalesce("html", F.lit("")))
    pages = pages.select("page_id", "url", "html", F.when(size >= MIN_REVISIT_BYTES, F.sha2(F.col("html").cast("binary"), 256)).alias("digest"))
    first = pages.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.col("page_id").eqNullSafe(F.col("first"))
    marked = pages.join(first, "digest", "left").select(
        "page_id", "url", "html", "first", (F.col("n").isNotNull() & ~same).alias("revisit")
    )
    return staged(marked.mapInArrow(_write(folder, date), "path string, records bigint"), "warc-files")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the archives in the column ``path``; each archive is read once, by one task."""
    fields = ["page_id bigint", "url string", "payload_bytes bigint", "payload_digest string", "record_type string", "refers_to bigint"]
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    if with_payload:
        fields, kinds = [*fields, "payload binary"], kinds | {"payload": pa.binary()}
    schema = pa.schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path, compression=None) as file:
                    rows = []
                    for record in read_records(file):
                        rows.append({k: v for k, v in record.row().items() if k in kinds})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(run, ", ".join(fields))
