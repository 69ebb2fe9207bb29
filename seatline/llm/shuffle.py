"""Reproducible sharding: a keyed permutation of the global row numbers.

A Feistel network permutes the numbers of an even number of bits; a number that
lands outside the table is sent through again until it lands inside (cycle
walking), which leaves a permutation of exactly the row numbers. Shard and slot
of a row follow from its number alone, and back, without any table of places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from seatline.operators.ordering import ordered_position

ROUNDS = 6
SHARDS = 8
KEY = 2026


def _round(half: np.ndarray, key: int, number: int, mask: np.uint64) -> np.ndarray:
    x = (half + np.uint64((key * 0x9E3779B97F4A7C15 + number * 0xD1342543DE82EF95) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(29))) & mask


def permute(rows: np.ndarray, total: int, key: int = KEY, backwards: bool = False) -> np.ndarray:
    """Places 0 to total - 1 of the row numbers 0 to total - 1; with ``backwards``, the row numbers of places."""
    bits = max(1, ((max(total, 2) - 1).bit_length() + 1) // 2)
    width, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    out = rows.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> width, out[todo] & mask
        for number in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
            if backwards:
                left, right = right ^ _round(left, key, number, mask), left
            else:
                left, right = right, left ^ _round(right, key, number, mask)
        out[todo] = left << width | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: int = KEY, with_rows: bool = False) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard and slot; shards differ by one row at most.

    Rows are numbered by doc_id, then size and checksum, so the same table gives the
    same shards however it is stored; rows equal in all three are interchangeable.
    ``size`` is the UTF-8 length of the text plus one; a null text counts as empty,
    and null ids come first. Texts are not moved unless ``with_rows`` asks for the
    whole document in a struct column ``row``.
    """
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    rows = docs.select(
        docs["doc_id"], (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *[F.struct("*").alias("row")] * with_rows,
    )
    numbered = ordered_position(rows, [], ["doc_id", "size", "text_crc32"], "number")
    total = numbered.count()

    @F.pandas_udf(LongType())
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy() - 1, total, key))

    return numbered.withColumn("place", place("number")).select(
        "doc_id", "size", "text_crc32", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"), *["row"] * with_rows,
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: int = KEY) -> None:
    """Write whole documents to ``path``: a folder for each shard, whose files in name order hold its slots in order."""
    assigned = assign_shards(docs, shards, key, with_rows=True)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("shard", "slot", "row").write.partitionBy("shard").parquet(path)
