"""Quality rules: fixed limits, then gradient-boosted trees over statistics of each document.

The trees are trained here on a bounded sample of labelled documents and kept
as flat numpy arrays: every tree is a complete binary tree, so a whole batch
moves one level down with two array operations. The statistics named in
``MONOTONE`` can only lower the score as they rise, whatever the sample says.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAIN_ROWS = 20_000

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [
    "log_words", "word_length", "symbols_per_word", "dup_line_share", "repeat_word_share",
    "distinct_word_share", "upper_share", "digit_share", "stop_mark_share", "words_per_line",
]
#: Features that may only lower the score: symbols, repeated lines, repeated words.
MONOTONE = np.array([0, 0, -1, -1, -1, 0, 0, 0, 0, 0])
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_DIGITS = re.compile(r"[0-9]+")


def counts(text: str | None) -> tuple[list[int], list[bytes]]:
    """The figures of ``COUNTS`` over a whole text, and its words (runs without ASCII white space)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        marked = bytearray(len(words))
        for at, window in enumerate(windows):
            if times[window] > 1:
                marked[at : at + 3] = b"\1\1\1"
        repeated = sum(marked)
    return [
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    ], words


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the features of one text; null counts as empty."""
    figures, words = counts(text)
    text = text or ""
    n, chars, symbols, dup_lines, repeated = figures
    some, length = max(n, 1), max(chars, 1)
    lines = text.count("\n") + 1
    return figures, [
        np.log1p(n), chars / some, symbols / some, dup_lines / lines, repeated / some, len(set(words)) / some,
        sum(map(len, _UPPER.findall(text))) / length, sum(map(len, _DIGITS.findall(text))) / length,
        sum(w.endswith((b".", b"!", b"?")) for w in words) / some, n / lines,
    ]


@dataclass
class Trees:
    """Complete trees of one depth; node k has the children 2k + 1 (value <= threshold) and 2k + 2."""

    base: float
    depth: int
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good document for each row of features."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> Trees:
    """Boost logistic loss over binned features.

    ``monotone`` holds -1, 0 or 1 per feature. A split that would break the
    direction is not taken, and both sides stay on their side of the split's
    middle further down, so the constraint holds for the whole tree.
    """
    inner, leaves, width = 2**depth - 1, 2**depth, x.shape[1]
    rate_of = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = Trees(
        float(np.log(rate_of / (1 - rate_of))), depth, np.zeros((trees, inner), np.int64),
        np.full((trees, inner), np.inf), np.zeros((trees, leaves)),
    )
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)  # bins - 1 per feature
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(width)], 1)
    margin = np.full(len(x), model.base)
    value = lambda g, h: -g / (h + 1.0)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            best = np.zeros(n)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, n * bins).reshape(n, bins).cumsum(1) for w in (grad, hess))
                left_g, left_h, all_g, all_h = g[:, :-1], h[:, :-1], g[:, -1:], h[:, -1:]
                limit = lambda v: np.clip(v, low[first : first + n, None], high[first : first + n, None])
                left, right = limit(value(left_g, left_h)), limit(value(all_g - left_g, all_h - left_h))
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                gain[(left_h < 1) | (all_h - left_h < 1) | ((right - left) * monotone[f] < 0)] = 0
                at = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(n), at] > best + 1e-9):
                    best[k] = gain[k, at[k]]
                    model.feature[t, first + k], model.threshold[t, first + k] = f, edges[at[k], f]
                    middle = (left[k, at[k]] + right[k, at[k]]) / 2
                    a, b = 2 * (first + k) + 1, 2 * (first + k) + 2
                    low[[a, b]], high[[a, b]] = low[first + k], high[first + k]
                    if monotone[f] < 0:
                        low[a] = high[b] = middle
                    elif monotone[f] > 0:
                        high[a] = low[b] = middle
            for k in np.flatnonzero(best == 0):  # no split: everything goes left
                low[2 * (first + k) + 1], high[2 * (first + k) + 1] = low[first + k], high[first + k]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[t, node]] > model.threshold[t, node])
        cell = node - inner
        leaf = value(np.bincount(cell, grad, leaves), np.bincount(cell, hess, leaves))
        model.leaf[t] = rate * np.clip(leaf, low[inner:], high[inner:])
        margin += model.leaf[t][cell]
    return model


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t.as_py())[1] for t in texts], pa.list_(pa.float64()))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> Trees:
    """Trees from labelled documents (``quality`` 1: good).

    At most ``max_rows`` labels are used, those whose doc_id has the smallest hash:
    the sample, the training and the model stay equally small for any input.
    Rows without a doc_id or label are not used; without both labels every document scores alike.
    """
    chosen = (
        labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("quality").alias("quality"))
        .select("doc_id", "quality", _features("text").alias("x")).toPandas().sort_values("doc_id")
    )
    if sample.empty:
        return fit_trees(np.zeros((0, len(FEATURES))), np.zeros(0), MONOTONE)
    return fit_trees(np.stack(sample["x"].to_numpy()), sample["quality"].to_numpy(float), MONOTONE)


VERDICT = StructType(
    [StructField(c, LongType()) for c in COUNTS]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("score", DoubleType())]
)


def verdict(model: Trees, text: Column | str, min_score: float = 0.5) -> Column:
    """Struct column with the counts, ``base_failed``, ``kept`` and the model's ``score`` of each text.

    Null is an empty text, and empty texts fail the limit on words. Very long
    texts are counted whole.
    """

    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        figures = np.zeros((len(texts), len(COUNTS)), np.int64)
        x = np.zeros((len(texts), len(FEATURES)))
        for i, t in enumerate(texts):
            figures[i], x[i] = statistics(t.as_py())
        words, repeated = figures[:, 0], figures[:, 4]
        failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
        score = model.score(x)
        columns = [pa.array(figures[:, i]) for i in range(len(COUNTS))]
        return pa.StructArray.from_arrays(
            [*columns, pa.array(failed), pa.array(~failed & (score >= min_score)), pa.array(score)], VERDICT.names
        )

    return judge.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts, base_failed, kept and score; one row per input row."""
    return docs.select("doc_id", verdict(train(docs, labels), "text").alias("v")).select("doc_id", "v.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass both the fixed limits and the trees, all columns as they were."""
    model = train(docs, labels)
    judged = docs.select(F.struct("*").alias("row"), verdict(model, docs["text"]).alias("v"))
    return judged.where("v.kept").select("row.*")
