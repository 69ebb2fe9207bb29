"""Long passages that earlier documents already hold, found on a compacted de Bruijn graph of words.

The edges of the graph are the runs of 50 words (windows) in the documents; two
edges follow each other where they overlap by 49. One row per edge would be as many
rows as words, so edges travel in pieces. The anchor of a window is the
10-word run in it that hashes lowest. Equal windows have equal anchors, wherever they stand,
and neighbouring windows mostly share one; a piece is a run of windows with one
anchor, so about one row in twenty words.

1. Only pieces whose anchor occurs in several documents go on.
2. Equal pieces become one, with the coordinates (document, word) of its first
   occurrence. Where a piece always leads to the same next one, which always follows
   it, the path does not branch; a join finds these links and whole paths become one
   row. A document with the head of a path repeats all of it.
3. Where paths branch, pieces share an anchor but differ. Their windows are read
   from the documents at the source coordinates and compared one by one.
4. The words of each long span are hashed at its source as well, and a copy is
   removed only if its own words hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatline.llm.common import staged, text_chunks

WINDOW = 50
ANCHOR = 10

_INDEX = np.uint64((1 << 24) - 1)  # low bits that break ties between equal anchors
_ODD = [np.uint64(xxhash.xxh3_64_intdigest(b"odd", seed) | 1) for seed in range(16)]

_PIECES = "doc_id bigint, version bigint, anchor bigint, digest bigint, start int, windows int"
_READ = "doc_id bigint, version bigint, anchor bigint, start int, windows int, whole boolean, digest bigint"
_KEPT = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, put together from runs of 1, 2, 4, ... words."""
    if len(hashes) < length:
        return hashes[:0]
    out, done, part, size = None, 0, hashes, 1
    for step in range(length.bit_length()):
        if length & size:
            ends = part[done:]
            out = ends if out is None else out[: len(ends)] * _ODD[step] + ends
            done += size
        part = part[:-size] * _ODD[8 + step] + part[size:] if len(part) > size else part[:0]
        size *= 2
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :])


def pieces(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, digest, first window, number of windows) of each piece of a text, given its words' hashes."""
    windows = run_hashes(hashes, WINDOW)
    if not len(windows):
        return windows, windows, windows, windows
    anchors = run_hashes(hashes, ANCHOR)
    ranked = anchors & ~_INDEX | np.arange(len(anchors), dtype=np.uint64) & _INDEX
    here = np.arange(len(windows), dtype=np.uint64)
    at = here + ((_lowest(ranked, WINDOW - ANCHOR + 1) - here) & _INDEX)
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    counts = np.diff(np.r_[starts, len(windows)])
    digests = windows[starts] * _ODD[6] + windows[starts + counts - 1] * _ODD[7] + counts.astype(np.uint64)
    return anchors[at[starts].astype(np.int64)], digests, starts, counts


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _PIECES.split(", ")]
    for batch in batches:
        ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        done = 0
        for texts in text_chunks(batch.column(2)):
            found = [pieces(_word_hashes(t.as_py().encode().split())) for t in texts]
            sizes = [len(f[0]) for f in found]
            anchors, digests, starts, counts = (np.concatenate([f[i] for f in found]) for i in range(4))
            own = slice(done, done := done + len(texts))
            columns = [np.repeat(ids[own], sizes), np.repeat(versions[own], sizes), anchors.view(np.int64), digests.view(np.int64)]
            columns += [starts.astype(np.int32), counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _span_digest(words: list[bytes], start: int, windows: int) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words[start : start + windows + WINDOW - 1])) - (1 << 63)


def _read_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of what is asked for in each text: of each single window, or of a span as a whole."""
    names = [c.split()[0] for c in _READ.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]
    for batch in batches:
        for doc_id, version, text, asked in zip(*batch.columns, strict=True):
            doc_id, version, words = doc_id.as_py(), version.as_py(), text.as_py().encode().split()
            windows = run_hashes(_word_hashes(words), WINDOW).view(np.int64).tolist()
            rows = []
            for ask in asked.as_py():
                anchor, start, count = ask["anchor"], ask["start"], ask["windows"]
                if ask["whole"]:
                    rows.append((doc_id, version, anchor, start, count, True, _span_digest(words, start, count)))
                else:
                    rows += [(doc_id, version, anchor, at, 1, False, windows[at]) for at in range(start, start + count)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, marks, done = batch.column(0), batch.column(2), 0
        for texts in text_chunks(batch.column(1)):
            totals, removed, kept = [], [], []
            for text, spans in zip(texts, marks.slice(done, len(texts)), strict=True):
                words = text.as_py().encode().split()
                stays = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    start, windows, digest = span["start"], span["windows"], span["digest"]
                    if digest is None or digest == _span_digest(words, start, windows):
                        stays[start : start + windows + WINDOW - 1] = False
                totals.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]))
            columns = [ids.slice(done, len(texts)), pa.array(totals), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
            done += len(texts)
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def _compact(common: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(contents, paths): distinct pieces with their first occurrence, and repeated paths by their first piece."""
    in_text = Window.partitionBy("doc_id", "version").orderBy("start")
    after = F.when(F.lead("start").over(in_text) == F.col("start") + F.col("windows"), F.lead("digest").over(in_text))
    before = F.when(F.lag(F.col("start") + F.col("windows")).over(in_text) == F.col("start"), F.lag("digest").over(in_text))
    ends = {"after": F.coalesce(after, F.lit(0)), "before": F.coalesce(before, F.lit(0))}  # 0 where the run of common pieces ends
    only = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(c)
    contents = staged(
        common.withColumns(ends).groupBy("anchor", "digest").agg(
            F.min(F.struct("doc_id", "version", "start")).alias("source"), F.max("doc_id").alias("last"),
            F.min("windows").alias("windows"), only("after"), only("before"),
        ),
        "repeated-pieces",
    )
    repeated = contents.where(F.col("last") > F.col("source.doc_id"))
    links = repeated.select(F.col("digest").alias("before"), F.col("after").alias("digest")).where("digest != 0")
    inner = repeated.join(links, ["digest", "before"], "left_semi").select("anchor", "digest", F.lit(True).alias("inner"))
    # Both ends of a link are first met side by side, so a path is a run of pieces at its source.
    along = Window.partitionBy("source.doc_id", "source.version").orderBy("source.start")
    paths = (
        repeated.join(inner, ["anchor", "digest"], "left")
        .withColumn("path", F.count(F.when(F.col("inner").isNull(), 1)).over(along))
        .groupBy(F.col("source.doc_id").alias("source_doc"), F.col("source.version").alias("source_version"), "path")
        .agg(F.min(F.struct("source.start", "anchor", "digest")).alias("head"), F.sum("windows").cast("int").alias("windows"))
        .select("source_doc", "source_version", F.col("head.start").alias("source_start"), "head.anchor", "head.digest", "windows")
    )
    return contents, staged(paths, "repeated-paths")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document without the words that earlier ones hold.

    A word goes if it lies in 50 consecutive words that also stand in a document with a
    smaller doc_id; that is judged on the texts as given. The words left are joined by
    single spaces.

    One row per input row. A null text has no words. A row without doc_id stays whole
    and removes nothing elsewhere. Rows that share a doc_id do not remove from each
    other. Repeats within one document stay.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where(F.col("doc_id").isNotNull())
    cut = staged(known.mapInArrow(_cut, _PIECES), "pieces")
    # What joins against many rows of one anchor is written first: Spark can split such an anchor only between two plain shuffles.
    shared = staged(cut.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor"), "shared-anchors")
    common = staged(cut.join(shared, "anchor"), "common-pieces")
    contents, paths = _compact(common)

    branching = staged(
        contents.groupBy("anchor").agg(F.min("source.doc_id").alias("a"), F.max("source.doc_id").alias("b")).where("a < b").select("anchor"),
        "branching-anchors",
    )
    first_seen = staged(contents.join(branching, "anchor").select("anchor", "digest", F.col("source.doc_id").alias("source_doc")), "branching-pieces")
    single = common.join(first_seen, ["anchor", "digest"]).where("doc_id = source_doc")
    whole = paths.select(F.col("source_doc").alias("doc_id"), F.col("source_version").alias("version"), "anchor", F.col("source_start").alias("start"), "windows")
    columns = ["doc_id", "version", "anchor", "start", "windows"]
    asked = (
        single.select(*columns, F.lit(False).alias("whole")).unionByName(whole.withColumn("whole", F.lit(True)))
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("anchor", "start", "windows", "whole")).alias("asked"))
    )
    read = staged(known.join(asked, ["doc_id", "version"]).mapInArrow(_read_sources, _READ), "source-words")

    windows = read.where("not whole")
    earliest = staged(
        windows.groupBy("anchor", "digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"),
        "repeated-windows",
    )
    repeats = windows.join(earliest, ["anchor", "digest"]).where("doc_id > first").select("doc_id", "version", "start", "windows", F.lit(None).cast("bigint").alias("digest"))
    proofs = read.where("whole").select(
        F.col("doc_id").alias("source_doc"), F.col("version").alias("source_version"), F.col("start").alias("source_start"), F.col("digest").alias("proof")
    )
    heads = paths.join(proofs, ["source_doc", "source_version", "source_start"]).select("anchor", "digest", "source_doc", "proof", F.col("windows").alias("length"))
    spans = common.join(heads, ["anchor", "digest"]).where("doc_id > source_doc").select(
        "doc_id", "version", "start", F.col("length").alias("windows"), F.col("proof").alias("digest")
    )
    marks = repeats.unionByName(spans).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows", "digest")).alias("marks"))
    return texts.join(marks, ["doc_id", "version"], "left").select("doc_id", "text", "marks").mapInArrow(_remove, _KEPT)
