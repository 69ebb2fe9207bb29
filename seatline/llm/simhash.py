"""Near-duplicate documents by SimHash, found through the anchor points of a covering code.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in at most three. Comparing all pairs is out of reach, so
fingerprints meet at anchors:

* Of three differing bits at most one falls into one of the two 32-bit halves.
* In each half, the anchors are the code words of the [31, 26] Hamming code,
  once for either value of the 32nd bit. The code is perfect: every half lies
  within one bit (the covering radius) of exactly one anchor, its home.
* A half that differs in one bit lies within two bits (radius plus threshold)
  of that anchor. Each fingerprint is therefore copied to all anchors within
  that distance: 17 a half. Any two linked fingerprints meet at the home of one.

There are 2**27 anchors a half, so unrelated fingerprints rarely share one even
among hundreds of millions. Only distinct fingerprints take part, so exact
copies cost nothing. An anchor passes on a set of links that keeps its
fingerprints as connected as all its links would, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from seatline.llm.common import staged
from seatline.operators.components import min_label_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SMALL_GROUP = 8


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if more than half of the shingles' XXH64 values set it.

    A-Z count as a-z, words are separated by ASCII white space, shingles join
    their words by one space and count as often as they occur. A shorter text is
    one shingle; a text without words, or null, gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:-shingle_words].tolist(), (starts[shingle_words:] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    totals = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        totals += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (2 * totals > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def simhash_column(texts: pa.Array) -> pa.Array:
    """``simhash`` of a text column, its 64 bits held by a signed long."""
    out = np.fromiter((simhash(t.as_py()) for t in texts), np.uint64, len(texts))
    return pa.array(out.view(np.int64))


def _anchor_masks() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome 0 to 31: bits to flip to reach the home code word, and the other code words two bits away."""
    flip = lambda position: (1 << position) >> 1  # position 0 flips nothing
    home = np.array([flip(s) for s in range(32)], np.int64)
    near = np.zeros((32, 15), np.int64)
    for s in range(1, 32):
        near[s] = [flip(i) | flip(i ^ s) for i in range(1, 32) if i < i ^ s]
    return home, near


HOME, NEAR = _anchor_masks()
_SYNDROME_MASKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> bit & 1) for bit in range(5)]


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, index of the fingerprint) for every copy that a fingerprint sends out."""
    keys, owners = [], []
    index = np.arange(len(fingerprints))
    for half in (0, 1):
        word = (fingerprints >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        code, extra = word & 0x7FFFFFFF, word >> 31
        syndrome = np.zeros(len(word), np.int64)
        for bit, mask in enumerate(_SYNDROME_MASKS):
            syndrome |= (np.bitwise_count(code & mask).astype(np.int64) & 1) << bit
        home = code ^ HOME[syndrome]
        tag = np.int64(half) << 32
        keys += [tag | extra << 31 | home, tag | (extra ^ 1) << 31 | home]
        owners += [index, index]
        others = code[:, None] ^ NEAR[syndrome]
        there = NEAR[syndrome] != 0
        keys.append((tag | (extra << 31)[:, None] | others)[there])
        owners.append(np.broadcast_to(index[:, None], there.shape)[there])
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(values: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links that join the distinct ``values`` into the same components as all links within ``max_distance``.

    Each step compares the values reached last with all those not reached yet, so
    every value is compared once with each other and gives at most one link.
    """
    links: list[tuple[int, int]] = []
    rest = np.unique(values)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count(rest ^ value) <= max_distance
            if near.any():
                found = rest[near]
                links += [(int(value), int(x)) for x in found]
                queue += list(found)
                rest = rest[~near]
    return links


def _send_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        keys, owners = anchors(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners].view(np.int64))], ["anchor", "fp"])


def _compare(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; the last anchor of a batch may go on in the next one."""
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
            sizes = np.diff(np.r_[starts, len(keys)])
            small = np.repeat(sizes <= SMALL_GROUP, sizes)
            found = [np.zeros((0, 2), np.uint64)]
            for step in range(1, SMALL_GROUP):  # small groups: each row with the next, the next but one, ...
                a = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step])) if len(keys) > step else starts[:0]
                if not len(a):
                    break
                pair = np.stack([prints[a], prints[a + step]], 1)
                found.append(pair[np.bitwise_count(pair[:, 0] ^ pair[:, 1]) <= max_distance])
            large = sizes > SMALL_GROUP
            for start, size in zip(starts[large], sizes[large], strict=True):
                if group := spanning_links(prints[start : start + size], max_distance):
                    found.append(np.array(group, np.uint64))
            pairs = np.concatenate(found)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)], ["src", "dst"]
            )

        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
            prints = np.r_[prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            if len(keys):
                whole = np.searchsorted(keys, keys[-1])
                if whole:
                    yield links(keys[:whole], prints[:whole])
                    keys, prints = keys[whole:], prints[whole:]
        yield links(keys, prints)

    return run


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) links between the distinct values of the long column ``fp`` of ``prints``.

    Following the links connects exactly those fingerprints that a chain of steps of
    at most ``max_distance`` (up to 3) bits connects.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("anchors cover distances of 0 to 3 bits")
    return (
        prints.select("fp").distinct()
        .mapInArrow(_send_out, "anchor bigint, fp bigint")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(max_distance), "src bigint, dst bigint")
        .distinct()
    )


def near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id linked to it.

    One row per input row: repeated ids and repeated texts stay, each linked to its
    copies. A null or empty text has fingerprint zero and is linked like any other.
    A null doc_id never names a component unless the component has no other id.
    """
    prints = staged(docs.select("doc_id", simhash_column("text").alias("fp")), "fingerprints")
    components = min_label_components(staged(fingerprint_links(prints, max_distance), "fingerprint-links"))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    labelled = first.join(components, first["fp"] == components["node"], "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "label").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with one of each near-duplicate component left: the smallest doc_id, all columns as they were.

    Documents without a word share fingerprint zero and so leave one. If the smallest
    id occurs on several rows, the smallest text among them stays.
    """
    rows = staged(
        docs.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("rid"), docs["doc_id"].alias("id"),
            simhash_column(docs["text"]).alias("fp"), F.xxhash64(docs["text"]).alias("text_hash"),
        ).select("rid", "id", "fp", "text_hash", "row"),
        "fingerprinted-documents",
    )
    first = rows.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash", "rid")).alias("first"))
    components = min_label_components(staged(fingerprint_links(first, max_distance), "fingerprint-links"))
    kept = (
        first.join(components, first["fp"] == components["node"], "left")
        .groupBy(F.coalesce("label", "fp").alias("label"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.rid").alias("rid"))
    )
    return rows.join(kept, "rid", "left_semi").select("row.*")
