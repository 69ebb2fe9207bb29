"""Benchmark items that leaked into documents, by MinHash containment search.

An item is short and a document may be long, so their sets of shingles are far
from similar even where the document holds the whole item. The search therefore
splits the items by size and compares the items of each size with windows of the
documents that are half as long again as the largest of them: a window around a
leaked item is similar enough to share one of a few dozen minima with it.
What shares a minimum is then checked exactly, shingle by shingle. Items too
short for a shingle are found by a hash of all their words in a row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from seatline.llm.common import staged, text_chunks

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-5
BLOCK_ITEMS = 10_000
_FILTER_SPARSITY = 64  # entries of a bit table for each item
_TOP = np.uint64(2**64 - 1)
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Scripts written without spaces, whose characters count as words, and the punctuation used with them.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[\x{3000}-\x{303F}\x{FF00}-\x{FF0F}\x{FF1A}-\x{FF20}]"

_random = np.random.default_rng(7)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_SHINGLE_FACTOR = _random.integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_WORD = np.array([bool(_WORDS.fullmatch(bytes([b]))) for b in range(256)])
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, kept for the largest text so far."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def folded(texts: pa.Array) -> pa.Array:
    """Texts as they are compared: in lower case, with spaces around characters that are words."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNSPACED, r" \1 ")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each word of folded texts. Words are runs of letters and digits."""
    lines = pc.binary_join_element_wise(pc.fill_null(texts, ""), pa.scalar("\n", texts.type), pa.scalar("", texts.type))
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    inside = np.r_[False, _IS_WORD[data]]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUE[data] * powers[: len(data)])]
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    return words, np.searchsorted(offsets - offsets[0], starts, "right") - 1


def run_hashes(words: np.ndarray, owner: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of the ``length`` words that start at each word.

    Where fewer are left in the text, it is the largest number there is, which no minimum picks.
    """
    out = np.full(len(words), _TOP)
    n = len(words) - length + 1
    if n > 0:
        total = sum(words[i : i + n] * factor for i, factor in enumerate(_SHINGLE_FACTOR[:length]))
        whole = owner[:n] == owner[length - 1 :]
        out[:n][whole] = _mixed(total)[whole]
    return out


def shingle_set(text: str) -> set[tuple[bytes, ...]]:
    """The exact shingles of one folded text."""
    words = _WORDS.findall(text.encode())
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS))))


class ItemIndex:
    """Minima of a block of benchmark items, by size, for searching any number of documents.

    Sizes are powers of two: the items of a partition have over ``size / 2`` and up
    to ``size`` shingles. Documents are cut into pieces of ``size / 2`` shingles, and
    three pieces in a row make a window, so every run of ``size`` shingles lies in one.
    An item with at least the wanted containment then has a similarity of
    ``c / (4 - c)`` or more with its window, with c the containment; enough hash
    functions are used for a chance under ``MISS_RATE`` that no minimum agrees.
    """

    def __init__(self, items: list[tuple[int | None, str]], min_containment: float = MIN_CONTAINMENT):
        self.min_containment = min_containment
        texts = folded(pa.array([text for _, text in items], pa.large_string()))
        sets = [(item, shingle_set(text.as_py())) for (item, _), text in zip(items, texts, strict=True)]
        #: items of fewer words than a shingle: by number of words, then by hash
        self.short: dict[int, dict[int, list[tuple[int | None, bytes]]]] = {}
        for (item, shingles), text in zip(sets, texts, strict=True):
            if not shingles and (words := _WORDS.findall(text.as_py().encode())):
                [own, *_] = run_hashes(*word_hashes(pa.array([text.as_py()], pa.large_string())), len(words)).tolist()
                self.short.setdefault(len(words), {}).setdefault(own, []).append((item, b" ".join(words)))
        kept = [i for i, (_, shingles) in enumerate(sets) if shingles]
        self.items = [sets[i] for i in kept]
        similarity = min_containment / (4 - min_containment)
        self.n_hashes = math.ceil(math.log(MISS_RATE) / math.log(1 - similarity))
        self.factors = np.random.default_rng(11).integers(1, 2**62, self.n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        words, owner = word_hashes(texts.take(pa.array(kept, pa.int64())))
        hashes = run_hashes(words, owner)
        sizes = np.array([len(s) for _, s in self.items], np.int64)
        level = np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64) if len(sizes) else sizes
        self.levels = sorted(set(level.tolist()))
        #: per (level, hash function): sorted minima, their items, and a bit table that most other values fail
        self.tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        first = np.searchsorted(owner, np.arange(len(kept)))
        for k, factor in enumerate(self.factors):
            if not len(kept):
                break
            minima = np.minimum.reduceat(self.permuted(hashes, factor), first)
            for at in self.levels:
                own = np.flatnonzero(level == at)
                own = own[np.argsort(minima[own], kind="stable")]
                bits = np.zeros(1 << (_FILTER_SPARSITY * len(own)).bit_length(), bool)
                bits[(minima[own] >> np.uint64(10)) & np.uint64(len(bits) - 1)] = True
                self.tables[at, k] = minima[own], own, bits

    @staticmethod
    def permuted(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
        x = hashes * factor
        x ^= x >> np.uint64(32)
        x[hashes == _TOP] = _TOP
        return x

    def candidates(self, hashes: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """(text number, item number) that share a minimum."""
        found: set[tuple[int, int]] = set()
        if not self.levels or not len(hashes):
            return found
        widest = 1 << max(self.levels)
        hashes = np.r_[hashes, np.full(-len(hashes) % widest + 2 * widest, _TOP)]
        for k, factor in enumerate(self.factors):
            pieces = self.permuted(hashes, factor)
            for level in range(1, max(self.levels) + 1):
                if level > 1:
                    pieces = np.minimum(pieces[::2], pieces[1::2])  # of 2 ** (level - 1) shingles
                if level not in self.levels:
                    continue
                windows = np.minimum(np.minimum(pieces[:-2], pieces[1:-1]), pieces[2:])
                minima, items, bits = self.tables[level, k]
                at = np.flatnonzero(bits[(windows >> np.uint64(10)) & np.uint64(len(bits) - 1)])
                low, high = np.searchsorted(minima, windows[at], "left"), np.searchsorted(minima, windows[at], "right")
                for w, a, b in zip(at[high > low], low[high > low], high[high > low], strict=True):
                    span = slice(w << (level - 1), (w + 3) << (level - 1))
                    texts = np.unique(owner[span])
                    found.update((int(t), int(i)) for t in texts for i in items[a:b])
        return found

    def short_items(self, words: np.ndarray, owner: np.ndarray, texts: pa.Array) -> set[tuple[int, int | None]]:
        """(text number, item id) where a text has all words of a short item in a row."""
        found = set()
        for length, items in self.short.items():
            runs = run_hashes(words, owner, length)
            at = np.flatnonzero(np.isin(runs, np.fromiter(items, np.uint64, len(items))))
            for text, run in set(zip(owner[at].tolist(), runs[at].tolist(), strict=True)):
                line = b" ".join([b"", *_WORDS.findall(texts[text].as_py().encode()), b""])
                found.update((text, item) for item, own in items[run] if b" " + own + b" " in line)
        return found

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float]]:
        """(text number, item id, containment) for each item that a text contains."""
        done = 0
        for chunk in text_chunks(texts):
            lower = folded(chunk)
            words, owner = word_hashes(lower)
            last, shingles = -1, set()
            for text, item in sorted(self.candidates(run_hashes(words, owner), owner)):
                if text != last:
                    last, shingles = text, shingle_set(lower[text].as_py() or "")
                item_id, own = self.items[item]
                if (share := len(own & shingles) / len(own)) >= self.min_containment:
                    yield done + text, item_id, share
            for text, item_id in self.short_items(words, owner, lower):
                yield done + text, item_id, 1.0
            done += len(chunk)


def item_blocks(items: DataFrame, block_items: int = BLOCK_ITEMS) -> Iterator[list[tuple[int | None, str]]]:
    """Distinct benchmark items in blocks of about ``block_items``; no block depends on how many there are."""
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    blocks = max(1, math.ceil(items.count() / block_items))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield sorted(((r["item_id"], r["text"]) for r in rows), key=lambda r: (r[0] is None, r))


def find_leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment): documents that hold at least that share of an item's five-word shingles.

    Documents are read once for each block of items and never shuffled; a block's
    result is written before the next index is built. Texts are compared in lower
    case, by letters and digits only; in scripts without spaces each character is a
    word. An item of fewer than five words is found where they all stand in a row.
    Null items, items without a word, and null texts match nothing; repeated items
    count once, and repeated documents each give their own rows.
    """
    out = None
    for block in item_blocks(items):
        index = ItemIndex(block, min_containment)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.search(batch.column(1)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                    pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64()),
                ], ["doc_id", "item_id", "containment"])

        part = staged(docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, item_id bigint, containment double"), "leaks")
        out = part if out is None else out.unionByName(part)
    return out


def _without_items(index: ItemIndex):
    @F.arrow_udf(BooleanType())
    def clean(texts: pa.Array) -> pa.Array:
        out = np.ones(len(texts), bool)
        out[[text for text, _, _ in index.search(texts)]] = False
        return pa.array(out)

    return clean


def drop_leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents that contain no benchmark item, all columns as they were."""
    for n, block in enumerate(item_blocks(items)):
        docs = staged(docs, "documents-without-leaks") if n else docs
        docs = docs.where(_without_items(ItemIndex(block, min_containment))(docs["text"]))
    return docs
