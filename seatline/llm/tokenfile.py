"""Token files: ids of whole documents, compressed by a range asymmetric numeral system.

One frequency table, counted over the whole corpus, serves all files. A file is
a row of blocks, each coded by itself in many interleaved lanes that numpy
advances together. The index at the end is the list of checkpoints: place, first
token and checksum of every block, so blocks can be decoded in any order and by
different tasks. It also lists the documents with their numbers of tokens.

Layout: blocks, then the index (zlib), then its length (8 bytes) and ``MAGIC``.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatline.llm.common import staged
from seatline.llm.tokens import encode
from seatline.session import new_run_dir

MAGIC = b"TOKRANS1"
SCALE_BITS = 20
LANES = 2048
BLOCK_TOKENS = 1 << 19
_LOW = np.uint64(1 << 31)
_WORD, _WORD_MASK = np.uint64(32), np.uint64(0xFFFFFFFF)


class Coder:
    """Codes ids by a static table of frequencies that sum to ``2 ** SCALE_BITS``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.r_[np.uint64(0), np.cumsum(self.frequencies)[:-1]]
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Final states of the lanes, then the words that the decoder will read, in its order."""
        state, words = np.full(min(LANES, len(ids)), _LOW), []
        scale = np.uint64(SCALE_BITS)
        for at in reversed(range(0, len(ids), LANES)):
            own = ids[at : at + LANES]
            x, f = state[: len(own)], self.frequencies[own]
            full = x >= f << np.uint64(63 - SCALE_BITS)
            words.append((x[full] & _WORD_MASK).astype("<u4"))
            x[full] >>= _WORD
            whole = x // f
            x[:] = (whole << scale) + (x - whole * f) + self.starts[own]
        return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, data: bytes, n: int) -> np.ndarray:
        lanes = min(LANES, n)
        state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
        words, read = np.frombuffer(data, "<u4", offset=8 * lanes), 0
        out, scale, mask = np.empty(n, np.uint32), np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        for at in range(0, n, LANES):
            x = state[: min(LANES, n - at)]
            slot = x & mask
            own = out[at : at + LANES] = self.symbols[slot]
            x[:] = self.frequencies[own] * (x >> scale) + slot - self.starts[own]
            empty = np.flatnonzero(x < _LOW)
            x[empty] = x[empty] << _WORD | words[read : read + len(empty)]
            read += len(empty)
        return out


def scaled_frequencies(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Frequencies of all ids up to the largest, in proportion to their counts, at least 1 for each that occurs."""
    out = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
    total = 1 << SCALE_BITS
    if not len(ids):
        return np.array([total])
    if len(ids) > total:
        raise ValueError("more ids than the table has room for")
    out[ids] = 1 + (counts / counts.sum() * (total - len(ids))).astype(np.int64)
    out[ids[np.argmax(counts)]] += total - out.sum()
    return out


@dataclass
class Index:
    """Checkpoints (offset, bytes, first token, tokens, CRC-32 of the ids) and documents (has id, id, tokens)."""

    blocks: np.ndarray
    docs: np.ndarray


class Writer:
    def __init__(self, out: BinaryIO, coder: Coder):
        self.out, self.coder = out, coder
        self.blocks: list[tuple[int, ...]] = []
        self.docs: list[tuple[int, ...]] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.tokens = self.offset = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id is not None, doc_id or 0, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_TOKENS:
            self._flush(BLOCK_TOKENS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        while len(ids) >= least and len(ids):
            own, ids = ids[:BLOCK_TOKENS], ids[BLOCK_TOKENS:]
            data = self.coder.encode(own)
            self.out.write(data)
            self.blocks.append((self.offset, len(data), self.tokens, len(own), zlib.crc32(own.astype("<u4").tobytes())))
            self.offset, self.tokens = self.offset + len(data), self.tokens + len(own)
        self.waiting, self.n_waiting = [ids], len(ids)

    def close(self) -> None:
        self._flush(1)
        table = io.BytesIO()
        for rows, width in ((self.blocks, 5), (self.docs, 3)):
            np.save(table, np.array(rows, "<i8").reshape(-1, width))
        packed = zlib.compress(table.getvalue())
        self.out.write(packed + len(packed).to_bytes(8, "little") + MAGIC)


def read_index(file: BinaryIO) -> Index:
    end = file.seek(0, 2)
    file.seek(end - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a whole token file")
    length = int.from_bytes(tail[:8], "little")
    file.seek(end - 16 - length)
    table = io.BytesIO(zlib.decompress(file.read(length)))
    return Index(np.load(table), np.load(table))


def read_block(file: BinaryIO, coder: Coder, block: np.ndarray) -> np.ndarray:
    """Ids of one block of the index; a wrong checksum raises ValueError."""
    offset, length, first, n, checksum = map(int, block)
    file.seek(offset)
    ids = coder.decode(file.read(length), n)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError(f"the block at token {first} is damaged")
    return ids


def read_documents(file: BinaryIO, coder: Coder) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, first token, ids) of each document of a file in order, holding one block and one document at a time."""
    index = read_index(file)
    blocks, rest, start = iter(index.blocks), np.zeros(0, np.uint32), 0
    for has_id, doc_id, n in index.docs.tolist():
        parts, missing = [rest[:n]], n - len(rest)
        rest = rest[n:]
        while missing > 0:
            ids = read_block(file, coder, next(blocks))
            parts.append(ids[:missing])
            rest, missing = ids[missing:], missing - len(ids)
        yield doc_id if has_id else None, start, np.concatenate(parts)
        start += n


def _tokenize(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids below 2**16 take two bytes each, so the staged table stays small."""
        for batch in batches:
            ids = [np.frombuffer(encode(t.as_py(), path), "<u4") for t in batch.column(1)]
            wide = [bool(len(i)) and int(i.max()) >= 1 << 16 for i in ids]
            data = [(i if w else i.astype("<u2")).tobytes() for i, w in zip(ids, wide, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(wide), pa.array(data, pa.binary())], ["doc_id", "wide", "ids"])

    return run


def _ids(wide: bool, data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4" if wide else "<u2").astype(np.uint32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            ids = [_ids(w, d) for w, d in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)]
            own = np.bincount(np.concatenate(ids), minlength=len(total))
            own[: len(total)] += total
            total = own
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One file for each task; only the file reported here is read, should a task run twice."""
        store, path = fs.FileSystem.from_uri(folder)
        name = f"tokens-{uuid4().hex}.rans"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = Writer(out, read_coder(folder))
            for batch in batches:
                for doc_id, wide, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                    writer.add(doc_id, _ids(wide, data))
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "tokens": [writer.tokens]})

    return run


def read_coder(folder: str) -> Coder:
    """The coder of the frequency table that all files of a folder share."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/frequencies.npy") as file:
        return Coder(np.load(io.BytesIO(file.read())))


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order; return (path, start) of each file.

    ``start`` is the number of ids in all files before it. Each document ends with the
    end id, so null and empty texts have one id. Null doc_ids come first; rows that
    share a doc_id follow each other in the order of their ids. ``folder`` must be
    shared by all executors; the default lies in the session's output root.
    """
    folder = folder or new_run_dir(docs.sparkSession, "tokens")
    ids = staged(docs.select("doc_id", "text").mapInArrow(_tokenize(tokenizer_path), "doc_id bigint, wide boolean, ids binary"), "token-ids")
    counts = (
        ids.select("wide", "ids").mapInArrow(_count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    )  # at most the vocabulary
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/frequencies.npy", compression=None) as out:
        table = io.BytesIO()
        np.save(table, scaled_frequencies(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(float)))
        out.write(table.getvalue())
    order = ["doc_id", "wide", "ids"]
    written = staged(
        ids.repartitionByRange("doc_id").sortWithinPartitions(*order).mapInArrow(_write(folder), "part bigint, path string, tokens bigint"),
        "token-files",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return written.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Per document of the given files: doc_id, start among all ids, n_tokens, ids_crc32 and, if wanted, ids.

    ``ids`` and the checksum are those of little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, path = fs.FileSystem.from_uri(uri)
                coder = read_coder(uri.rpartition("/")[0])
                with store.open_input_file(path) as file:
                    rows: list[dict[str, object]] = []
                    for doc_id, start, ids in read_documents(file, coder):
                        data = ids.astype("<u4").tobytes()
                        rows.append({"doc_id": doc_id, "start": first + start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(data), "ids": data if with_ids else None})
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary()})
    out = files.select("path", "start").repartition(max(1, files.count())).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"
    )
    return out if with_ids else out.drop("ids")
