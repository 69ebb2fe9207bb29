"""Hard negatives: for each anchor and its nearest rows of the same label, the rows of other
labels that come close to them without reaching them.

Scores are exact inner products of integer vectors, worked out several at a time.
Components are biased so that none is negative, and the components of several
candidates are put into separate fields of one wide integer, each wide enough for
a whole score. One multiplication by a component of the anchor then serves all of
them, and the fields of the sum hold their scores. Integers of up to 53 bits are
multiplied as doubles, which hold them exactly; larger ones as Python integers.

Anchors are compared in blocks with parts of the table. Each pair of a block and a
part is a group of bounded size, and passes on only the best rows of each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatline.llm.common import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
PERCENT = (30, 90)  # a hard negative's score, in per cent of the positive's

ANCHOR_BLOCK = 1024
PART_ROWS = 1 << 16
SLICE_ROWS = 2048
EXACT_BITS = 53  # integers below 2**53 are exact as doubles
WIDE_FIELDS = 8
LARGEST_NORM = 2.0**54  # of a squared vector, so that 90 times a score fits a long

_FOUND = "anchor_id bigint, slot int, score bigint, other_id bigint"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows, two tables of whole numbers of equal width."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_anchor, low_row = int(anchors.min()), int(rows.min())
    a, x = anchors.astype(np.int64) - low_anchor, rows.astype(np.int64) - low_row
    bits = max(1, (a.shape[1] * int(a.max()) * int(x.max())).bit_length())
    fields, kind = EXACT_BITS // bits, np.float64
    if not fields:
        fields, kind = WIDE_FIELDS, object
    padded = np.zeros((-(-len(x) // fields) * fields, x.shape[1]), np.int64)
    padded[: len(x)] = x
    packed = sum(padded[f::fields].astype(kind) * (1 << bits * f) for f in range(fields))
    sums = a.astype(kind) @ packed.T
    if kind is np.float64:
        sums = sums.astype(np.int64)
    out = np.empty((len(a), len(padded)), sums.dtype)
    for f in range(fields):
        out[:, f::fields] = sums >> bits * f & (1 << bits) - 1
    bias = low_anchor * x.sum(1).astype(sums.dtype) + a.shape[1] * low_anchor * low_row
    return (out[:, : len(x)] + bias + low_row * a.sum(1)[:, None]).astype(np.int64)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(found: np.ndarray, count: int) -> np.ndarray:
    """Of rows (query, score, other_id), the first ``count`` of each query, higher scores and then smaller ids first."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.flatnonzero(np.r_[True, found[1:, 0] != found[:-1, 0]]) if len(found) else np.zeros(0, int)
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
    return found[rank < count]


def _search(same_label: bool, count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """Best rows of this part for every range of scores that an anchor asks for."""
        out = [np.zeros((0, 4), np.int64)]
        if anchors.num_rows and rows.num_rows:
            a_ids, a_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            a, x = _matrix(anchors["v"]), _matrix(rows["v"])
            width = min(a.shape[1], x.shape[1])
            lows, highs = _matrix(anchors["low"]), _matrix(anchors["high"])
            slots = anchors["low"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
            for slot in range(lows.shape[1]):
                highs[slots <= slot, slot], lows[slots <= slot, slot] = 0, 1  # an empty range
            best = [np.zeros((0, 3), np.int64)] * lows.shape[1]
            for at in range(0, len(x), SLICE_ROWS):
                part = slice(at, at + SLICE_ROWS)
                scores = packed_scores(a[:, :width], x[part, :width])
                fits = (a_labels[:, None] == labels[part]) == same_label
                fits &= a_ids[:, None] != ids[part]
                for slot in range(lows.shape[1]):
                    who, which = np.nonzero(fits & (scores >= lows[:, slot, None]) & (scores <= highs[:, slot, None]))
                    found = np.stack([who, scores[who, which], ids[part][which]], 1)
                    best[slot] = _best(np.concatenate([best[slot], found]), count)
                    full = np.flatnonzero(np.bincount(best[slot][:, 0], minlength=len(a)) == count)
                    last = np.searchsorted(best[slot][:, 0], full, "right") - 1
                    lows[full, slot] = best[slot][last, 1]  # from now on only rows as good as the last one kept
            out += [np.stack([a_ids[b[:, 0]], np.full(len(b), slot), b[:, 1], b[:, 2]], 1) for slot, b in enumerate(best)]
        table = np.concatenate(out)
        columns = [pa.array(table[:, i]) for i in range(4)]
        columns[1] = columns[1].cast(pa.int32())
        return pa.table(columns, names=["anchor_id", "slot", "score", "other_id"])

    return run


def _find(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], same_label: bool, count: int) -> DataFrame:
    """(anchor_id, slot, rank, score, other_id): the best ``count`` rows for each range of each anchor."""
    n_anchors, n_rows = sizes
    blocks = max(1, -(-n_anchors // ANCHOR_BLOCK))
    tasks = 2 * anchors.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-n_rows // PART_ROWS), -(-tasks // blocks))
    spread = lambda of: F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    left = anchors.withColumn("block", spread(blocks)).withColumn("part", every(parts))
    right = rows.withColumn("part", spread(parts)).withColumn("block", every(blocks))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(_search(same_label, count), _FOUND)
    best_first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: tuple[int, int] = PERCENT
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from columns vec_id, embedding, label.

    ``is_anchor`` is a condition on vec_id. An anchor's positives are its best other
    rows of the same label; their negatives are the best rows of other labels whose
    score lies within ``percent`` of the positive's, bounds included. Equal scores go
    by the smaller vec_id.

    A component x counts as floor(256 x). Rows with a null id, label, vector or
    component take no part, nor do those with an infinite one or one so large that
    scores would not fit a long. Shorter vectors count as ending in zeros. Of rows
    that share a vec_id the one with the smallest label and vector counts. An anchor
    with no positive, or a positive with no row in its range, gives no rows.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)) & (
        F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x) < LARGEST_NORM
    )
    rows = staged(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
        .where(F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("v"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*"),
        "whole-number-vectors",
    )
    anchors = staged(rows.where(is_anchor), "anchors")
    sizes = anchors.count(), rows.count()

    whole = anchors.withColumns({"low": F.array(F.lit(-(2**62))), "high": F.array(F.lit(2**62))})
    near = staged(
        _find(whole, rows, sizes, True, positives).select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives",
    )
    low, high = percent
    bounds = F.struct(
        "slot",
        F.expr(f"({low} * positive_score + 99) div 100").alias("low"),
        F.when(F.col("positive_score") >= 0, F.expr(f"{high} * positive_score div 100")).otherwise(-(2**62)).alias("high"),
    )
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(bounds)).alias("ranges"))
    asked = anchors.join(ranges, "vec_id").select("vec_id", "label", "v", F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high"))
    return _find(asked, rows, sizes, False, negatives).join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
