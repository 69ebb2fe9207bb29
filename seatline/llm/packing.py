"""Best-fit packing of documents into sequences of a fixed number of tokens.

Packing is planned on the number of pieces of each length, so the plan's size
and time depend on the sequence length alone, whatever the number of documents.
Pieces of a length then take its planned slots in the order of their rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatline.llm.common import staged
from seatline.llm.tokens import encode

SEQUENCE_TOKENS = 1024


def plan_slots(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Best-fit decreasing over a length histogram.

    Returns rows (length, first rank, number, first sequence, offset): the pieces of
    that length with the ranks from the first on lie at the same offset of
    consecutive sequences. Each length fills the open sequences with the least
    room first, and opens new ones when no room is left that it fits.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # tokens left: runs (first sequence, number)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        spaces = [s for s in sorted(room) if s >= length]
        while left:
            if spaces:
                space = spaces[0]
                first, number = room[space].pop()
                if not room[space]:
                    del room[spaces.pop(0)]
            else:
                space, first, number = size, sequences, -(-left // (size // length))
                sequences += number
            fit = space // length
            full = min(number, left // fit)
            groups = [(first, full, fit)]
            if full < number and left - full * fit:
                groups.append((first + full, 1, left - full * fit))
            used = 0
            for start, run, each in groups:
                if not run:
                    continue
                for i in range(each):
                    slots.append((length, rank, run, start, size - space + i * length))
                    rank += run
                if space - each * length:
                    room.setdefault(space - each * length, []).append((start, run))
                left -= run * each
                used += run
            if used < number:
                room.setdefault(space, []).append((first + used, number - used))
    return np.array(slots, np.int64).reshape(-1, 5)


def _cut(path: str, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of each document; ``rank`` counts the pieces of a length within this task."""
        seen, task = np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"]
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py(), path)
                total = len(ids) // 4
                ends = range(total % size or size, total + 1, size)  # the first piece takes the remainder
                for piece, end in enumerate(ends):
                    start = end - size if piece else 0
                    own = ids[4 * start : 4 * end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(own), task, int(seen[end - start]), own if with_ids else None))
                    seen[end - start] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names
            )

    return run


def _place(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the run of slots that holds each piece's rank; slots are sorted by length and rank."""
        reach = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            own = slots[np.searchsorted(reach, length << 48 | rank, "right") - 1] if len(rank) else slots[:0]
            keep = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in keep), pa.array(own[:, 3] + rank - own[:, 1]), pa.array(own[:, 4])],
                [*keep, "sequence_id", "offset"],
            )

    return run


def pack(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Every document ends with the end id, so a null or empty text is one piece of one
    token. Only documents over ``size`` tokens are cut, and all their pieces but the
    first are full. With ``with_ids`` the column ids holds the piece's token ids as
    little-endian unsigned 32-bit integers. Repeated and null ids keep their rows.
    """
    fields = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint, ids binary"
    pieces = staged(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, size, with_ids), fields), "token-pieces")
    by_task = staged(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most size rows
    slots = plan_slots(counts, size)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ids = ["ids"] if with_ids else []
    ranked = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *ids, (F.col("rank") + F.col("before")).alias("rank")
    )
    out = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return ranked.mapInArrow(_place(slots), out + ", ids binary" * with_ids + ", sequence_id bigint, offset bigint")


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed token ids of each sequence, from ``pack`` with ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])  # at most size tokens
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
