"""How a source's wording departs from its language and from the other sources of that language.

Every source of a language gets a smoothed share of each term, counted per
thousand million. Two shares p and q differ by (p - q)^2 / (p + q), rounded down.
Summed over all terms this compares two sources; term by term, against the whole
language, it names the terms that a source uses most beyond the usual.

The leading terms of a group are found without ranking all of them. The measure
grows with the count in the group and falls with the count in the language, so a
term is never ahead of one that has at least its group count, at most its language
count and an earlier spelling. A term with k such terms ahead cannot be among the
first k. Partitions keep the others (the k-skyband), the bands of a group are
merged by the same rule, and only what is left is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatline.llm.common import staged

MIN_DOCUMENTS = 10
TOP_TERMS = 10
HELD_TERMS = 1 << 20  # terms that a task counts in memory before it passes them on
BLOCK = 512

#: A-Z as a-z; letters and all bytes of other scripts stay, anything else separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_COUNTS = "lang string, source string, term string, uses bigint, documents bigint"
_BAND = "lang string, source string, term string, uses bigint, lang_uses bigint"
_SUMS = "lang string, source string, item string, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents per group and term; each group also gives a row with an empty term."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, holders) in groups.items():
            terms = [b"", *uses]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *uses.values()], [0, *map(holders.__getitem__, uses)]]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            arrays[2] = arrays[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "uses", "documents"])
        groups.clear()

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang, source, text in zip(langs, sources, batch.column(2), strict=True):
            uses, holders = groups.setdefault((lang, source), (Counter(), Counter()))
            before = len(uses)
            terms = text.as_py().translate(_TERM_BYTES).split()
            uses.update(terms)
            holders.update(set(terms))
            held += len(uses) - before
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def skyband(uses: np.ndarray, lang_uses: np.ndarray, terms: np.ndarray, k: int = TOP_TERMS) -> np.ndarray:
    """Indexes of the terms that fewer than ``k`` others dominate.

    A term dominates another with at most its group count, at least its language
    count and a later spelling. ``terms`` are distinct.
    """
    spelling = np.argsort(np.argsort(terms))
    order = np.lexsort((spelling, lang_uses, -uses))
    kept = order[:0]
    for at in range(0, len(order), BLOCK):  # dominating terms come earlier in this order
        block = order[at : at + BLOCK]
        ahead = (lang_uses[kept] <= lang_uses[block, None]) & (spelling[kept] < spelling[block, None])
        block_ahead = ahead.sum(1)
        block, block_ahead = block[block_ahead < k], block_ahead[block_ahead < k]
        within = (lang_uses[block] <= lang_uses[block, None]) & (spelling[block] < spelling[block, None])
        kept = np.r_[kept, block[block_ahead + np.tril(within, -1).sum(1) < k]]
    return kept


def _keep_bands(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple, pa.Table] = {}
        held = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = table.select(["lang", "source"]).to_pandas()
            for key, rows in keys.groupby(["lang", "source"], sort=False).indices.items():
                part = table.take(pa.array(rows))
                old = bands.get(key)
                merged = part if old is None else pa.concat_tables([old, part])
                uses, lang_uses = merged["uses"].to_numpy(), merged["lang_uses"].to_numpy()
                terms = np.array(merged["term"].to_pylist(), object)
                bands[key] = merged.take(pa.array(skyband(uses, lang_uses, terms, k)))
                held += bands[key].num_rows - (0 if old is None else old.num_rows)
            if held > HELD_TERMS:
                for band in bands.values():
                    yield from band.to_batches()
                bands, held = {}, 0
        for band in bands.values():
            yield from band.to_batches()

    return run


def _sum_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of differences between all sources of a language; rows hold one term's share in every source."""
    sums: dict[str, tuple[list[str], np.ndarray]] = {}
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for lang in set(langs):
            rows = np.flatnonzero(langs == lang)
            sources = batch.column(1)[int(rows[0])].as_py()
            total = sums.setdefault(lang, (sources, np.zeros((len(sources),) * 2, np.int64)))[1]
            step = max(1, (1 << 20) // len(sources))
            for at in range(0, len(rows), step):
                shares = batch.column(2).take(pa.array(rows[at : at + step])).flatten().to_numpy().reshape(-1, len(sources))
                for i in range(len(sources)):
                    own = shares[:, i, None]
                    total[i] += ((shares - own) ** 2 // (shares + own)).sum(0)
    for lang, (sources, total) in sums.items():
        n = len(sources)
        for i, source in enumerate(sources):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([source] * n), pa.array(sources), pa.array(total[i])],
                ["lang", "source", "item", "value"],
            )


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (uses + 2) / (total + 2 terms)), exact for any counts; of no meaning without terms."""
    scaled = (uses + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(df: DataFrame) -> DataFrame:
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return df.withColumn("rank", F.row_number().over(best_first))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the rest.

    Part ``pair`` compares it with every other source of the language, part ``term``
    lists up to ``top_terms`` terms that it uses more than the language does. Only
    terms in at least ``min_documents`` documents of the language count.

    Null text, language and source count as empty strings; repeated rows count each
    time. A source without terms still takes part in the pairs. An empty table gives
    no rows. Equal values rank by the item's UTF-8 bytes.
    """
    columns = [F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")]
    texts = docs.select(*columns, F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    counts = staged(
        texts.mapInArrow(_count_terms, _COUNTS)
        .groupBy("lang", "source", "term")
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")),
        "term-counts",
    )
    known = (
        counts.where("term != ''").groupBy("lang", "term")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("n"))
        .where(F.col("n") >= min_documents).drop("n")
    )
    uses = staged(counts.drop("documents").join(known, ["lang", "term"]), "known-terms")

    per_source = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    all_sources = counts.where("term = ''").select("lang", "source").join(per_source, ["lang", "source"], "left")
    per_lang = uses.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("uses").alias("lang_total"))
    sources = staged(all_sources.join(per_lang, "lang", "left").na.fill(0), "sources")

    absent = F.struct("source", _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    in_lang = sources.groupBy("lang").agg(F.sort_array(F.collect_list(absent)).alias("all"))
    shares = (
        uses.join(sources, ["lang", "source"])
        .groupBy("lang", "term")
        .agg(F.map_from_entries(F.collect_list(F.struct("source", _share(F.col("uses"), F.col("total"), F.col("terms"))))).alias("own"))
        .join(in_lang, "lang")
        .select("lang", F.col("all.source").alias("sources"), F.transform("all", lambda s: F.coalesce(F.col("own")[s["source"]], s["share"])).alias("shares"))
    )
    sums = shares.mapInArrow(_sum_differences, _SUMS).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = in_lang.select("lang", F.col("all.source").alias("sources"))
    pairs = (
        names.select("lang", "sources", F.explode("sources").alias("source"))
        .select("lang", "source", F.explode("sources").alias("item")).where("source != item")
        .join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    )

    band = uses.select("lang", "source", "term", "uses", "lang_uses").mapInArrow(_keep_bands(top_terms), _BAND)
    band = band.repartition("lang", "source").mapInArrow(_keep_bands(top_terms), _BAND)
    p = _share(F.col("uses"), F.col("total"), F.col("terms"))
    q = _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    terms = (
        band.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q").select("lang", "source", "item", _difference(F.col("p"), F.col("q")).alias("value"))
    )
    parts = [(_ranked(pairs), "pair"), (_ranked(terms).where(F.col("rank") <= top_terms), "term")]
    first, second = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for df, part in parts]
    return first.unionByName(second)
