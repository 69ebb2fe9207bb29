"""Toxicity scores from a lexicon matched with tolerance for misspellings.

The lexicon is a list of word stems. A trie of the stems is intersected with
the Levenshtein automaton of one edit, once and for all, into a table of
states; all words of a batch then walk through it together, one character a
step. Each hit is read in its context: quotation marks around it and words of
reporting speak for a quotation, second-person words and further hits nearby
for abuse. A logistic model, trained here on labelled documents, weighs the hits.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from seatline.llm.common import text_chunks

TRAIN_ROWS = 20_000
MIN_STEM = 4
MIN_DENSE_STEM = 2  # in scripts whose characters are syllables or words
LEAST_TEXTS = 4  # toxic texts that a term must come from, however many labels there are
FUZZY_LENGTH = 6  # shorter stems are misspelled only as whole words that are no ordinary words
CONTEXT_CHARS = 80
DENSE_WORDS = 30

_SECOND_PERSON = re.compile(r"\b(?:you|your|you're|u|du|dich|dein|ihr|tu|toi|vous|usted|eres)\b", re.I)
_REPORTED = re.compile(r"\b(?:said|says|wrote|writes|called|calling|quote|quoted|the word|the term)\b", re.I)
_QUOTES = '"“”„«»'
_QUOTATION = re.compile(f"[{_QUOTES}][^{_QUOTES}\n]*[{_QUOTES}]?")
_WHOLE_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_DENSE = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"  # no spaces between words
_REST_OF_WORD = re.compile(r"(?<=\w)\w+")
HIT_FEATURES = ["exact", "misspelled", "exact_quoted", "misspelled_quoted", "second_person", "dense", "distinct", "share"]


@dataclass
class Automaton:
    """State table over character classes; state 0 rejects for good, state 1 starts.

    ``term`` and ``edits`` tell, per state, the stem that is matched there (-1: none)
    and how: 0 exactly, 1 with an edit, 2 with an edit in the first letter, which counts
    unless the word is among ``ordinary``. A state that has matched stays matched: stems match
    the beginning of a word. ``near`` tells the short stem that a word ending in the
    state is one edit away from, which counts unless the word is ordinary; where ``fuzzy`` is
    false, too many other words are as near, and only a word with a digit in it counts.
    """

    classes: np.ndarray
    step: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    near: np.ndarray
    fuzzy: np.ndarray
    ordinary: frozenset[str] = frozenset()


def build_automaton(terms: list[str]) -> Automaton:
    """Intersect the trie of ``terms`` with the Levenshtein automaton of one edit.

    A state is a set of (trie node, how it was reached, as in ``Automaton.edits``) that the
    read characters can have led to. An edit is one inserted, missing or wrong character;
    nothing can be inserted before the first. Stems under ``FUZZY_LENGTH`` characters allow an edit only
    in a whole word, which may be their plural in s, and those under ``MIN_STEM`` none.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    whole: dict[int, int] = {}  # ends of short stems and of their plurals
    for number, term in enumerate(terms):
        short = MIN_STEM <= len(term) < FUZZY_LENGTH
        node = 0
        for at, char in enumerate(term + "s" * short, 1):
            if char not in children[node]:
                children[node][char] = len(children)
                children.append({})
            node = children[node][char]
            if at == len(term):
                ends[node] = number
            if short and at >= len(term):
                whole.setdefault(node, number)
    alphabet = sorted({char for node in children for char in node})
    classes = np.zeros(len(WORD), np.int16)  # 0: any character that no stem has
    number_of = {char: i for i, char in enumerate(alphabet, 1)}
    for code in np.flatnonzero(WORD).tolist():
        classes[code] = number_of.get(chr(code).lower()[0], 0)
    classes = classes[: np.flatnonzero(classes).max(initial=0) + 2]  # the last one stands for all beyond

    def closed(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        least: dict[int, int] = {}
        missing = {(child, 1 if node else 2) for node, spent in items if not spent for child in children[node].values()}
        for node, spent in items | missing:
            least[node] = min(spent, least.get(node, spent))
        return frozenset(least.items())

    def matched(state: frozenset[tuple[int, int]]) -> tuple[int, int]:
        hits = [(e, ends[n]) for n, e in state if n in ends and (not e or len(terms[ends[n]]) >= FUZZY_LENGTH)]
        return min(hits, default=(0, -1))

    def follow(state: frozenset[tuple[int, int]], char: str) -> frozenset[tuple[int, int]]:
        out = set()
        for node, spent in state:
            if char in children[node]:
                out.add((children[node][char], spent))
            if not spent:
                out |= {(child, 1 if node else 2) for child in children[node].values()}  # a wrong character
                if node:
                    out.add((node, 1))  # one character too many
        return closed(out)

    start = closed({(0, 0)})
    numbers: dict[tuple[frozenset[tuple[int, int]], tuple[int, int]], int] = {(frozenset(), (0, -1)): 0, (start, (0, -1)): 1}
    queue, rows = [(start, (0, -1))], [[0] * (len(alphabet) + 1)]
    while queue:
        state, best = queue.pop(0)
        row = []
        for char in ["", *alphabet]:
            after = follow(state, char)
            hit = matched(after)
            now = best if best[1] >= 0 and (hit[1] < 0 or best[0] <= hit[0]) else hit
            if now[1] >= 0 and now[0] == 0:
                after = frozenset()  # nothing better can follow
            if (after, now) not in numbers:
                numbers[after, now] = len(numbers)
                queue.append((after, now))
            row.append(numbers[after, now])
        rows.append(row)
    near = [max(((e == 1, len(terms[whole[n]]), -whole[n]) for n, e in state if e and n in whole), default=(False, 0, 1)) for state, _ in numbers]
    return Automaton(
        classes, np.array(rows, np.int32),
        np.array([best[1] for _, best in numbers], np.int32), np.array([best[0] for _, best in numbers], np.int8),
        np.array([-t for _, _, t in near], np.int32), np.array([inner and length > MIN_STEM for inner, length, _ in near]),
    )


#: Per code point: whether it is part of a word, and whether a word may begin at it within others.
#: All letters are below the table's end.
WORD = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x40000)])
ANYWHERE = np.zeros(len(WORD), bool)
ANYWHERE[[ord(c) for c in regex.findall(_UNSPACED, "".join(map(chr, np.flatnonzero(WORD))))]] = True


def find_terms(automaton: Automaton, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text, given as code points, that match: their first character, stem and edits (0 or 1); and all word starts.

    Where a script has no spaces between words, each character may start one.
    """
    codes = np.minimum(codes, len(WORD) - 1)
    inside = np.r_[False, WORD[codes], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    inner = np.flatnonzero(ANYWHERE[codes])
    if len(inner):
        starts = np.union1d(starts, inner)
        ends = ends[np.searchsorted(ends, starts, "right")]
    classes = automaton.classes[np.minimum(codes, len(automaton.classes) - 1)]
    state = np.ones(len(starts), np.int32)
    alive, at = np.arange(len(starts)), starts.copy()
    while len(alive):
        moved = automaton.step[state[alive], classes[at[alive]]]
        state[alive] = moved
        at[alive] += 1
        alive = alive[(moved != 0) & (at[alive] < ends[alive])]
        if len(alive):  # states that only repeat themselves have said their last word
            alive = alive[~_final(automaton)[state[alive]]]
    term, edits = automaton.term[state], automaton.edits[state]
    for i in np.flatnonzero((edits == 2) | (term < 0) & (automaton.near[state] >= 0)):
        word = "".join(map(chr, codes[starts[i] : ends[i]])).lower()
        counts = word not in automaton.ordinary and (edits[i] == 2 or automaton.fuzzy[state[i]] or not word.isalpha())
        term[i], edits[i] = (term[i] if edits[i] == 2 else automaton.near[state[i]]) if counts else -1, 1
    hit = np.flatnonzero(term >= 0)
    return starts[hit], term[hit], edits[hit], starts


def _final(automaton: Automaton) -> np.ndarray:
    own = np.arange(len(automaton.step))[:, None]
    if not hasattr(automaton, "_final"):
        automaton._final = (automaton.step == own).all(1)
    return automaton._final


def quoted(text: str, starts: list[int]) -> list[bool]:
    """Whether each word, given by its start in ascending order, is in quotation marks or near a word of reporting.

    Quotation marks are counted from the start of the line, however long it is.
    """
    out, at, marks = [], 0, 0
    for start in starts:
        line = text.rfind("\n", at, start) + 1
        if line:
            at, marks = line, 0
        marks += sum(text.count(mark, at, start) for mark in _QUOTES)
        at = start
        around = text[max(0, start - CONTEXT_CHARS) : start + CONTEXT_CHARS]
        out.append(marks % 2 == 1 or bool(_REPORTED.search(around)))
    return out


def hit_features(text: str, starts: list[int], terms: list[int], edits: list[int], word_starts: np.ndarray) -> list[float]:
    """The figures of ``HIT_FEATURES`` for one text with hits."""
    figures = dict.fromkeys(HIT_FEATURES, 0.0)
    order = np.searchsorted(word_starts, starts)
    for i, (start, wrong, said) in enumerate(zip(starts, edits, quoted(text, starts), strict=True)):
        around = text[max(0, start - CONTEXT_CHARS) : start + CONTEXT_CHARS]
        figures[("misspelled" if wrong else "exact") + "_quoted" * said] += 1
        figures["second_person"] += bool(_SECOND_PERSON.search(around))
        figures["dense"] += i > 0 and order[i] - order[i - 1] <= DENSE_WORDS
    figures["distinct"] = len(set(terms))
    figures["share"] = 100 * len(starts) / max(len(word_starts), 1)
    return [np.log1p(v) for v in figures.values()]


def features(automaton: Automaton, texts: pa.Array) -> np.ndarray:
    """One row of ``HIT_FEATURES`` per text; all zero without a hit, and for null and empty texts."""
    out, done = np.zeros((len(texts), len(HIT_FEATURES))), 0
    for chunk in text_chunks(texts):
        values = [t or "" for t in chunk.to_pylist()]
        codes = np.frombuffer(("\n".join(values) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
        begin = np.r_[0, np.cumsum([len(v) + 1 for v in values])]
        hits, terms, edits, words = find_terms(automaton, codes)
        owner = np.searchsorted(begin, hits, "right") - 1
        for row in np.unique(owner):
            a, b = np.searchsorted(owner, [row, row + 1])
            c, d = np.searchsorted(words, begin[[row, row + 1]])
            out[done + row] = hit_features(
                values[row], (hits[a:b] - begin[row]).tolist(), terms[a:b].tolist(), edits[a:b].tolist(), words[c:d] - begin[row]
            )
        done += len(values)
    return out


def split_quotations(text: str) -> list[str]:
    """The words of a text outside and inside quotations, told apart as by ``quoted``."""
    spans = [m.span() for m in _QUOTATION.finditer(text)]
    spans += [(max(0, m.end() - CONTEXT_CHARS), m.start() + CONTEXT_CHARS + 1) for m in _REPORTED.finditer(text)]
    parts, at = ([], []), 0
    for start, end in sorted(spans):
        start, end = (m.end() if (m := _REST_OF_WORD.match(text, i)) else i for i in (start, end))
        if end > at:
            parts[0].append(text[at : max(at, start)])
            parts[1].append(text[max(at, start) : end])
            at = end
    parts[0].append(text[at:])
    return [" ".join(part) for part in parts]


@F.arrow_udf(ArrayType(StringType()))
def _split_quotations_column(texts: pa.Array) -> pa.Array:
    return pa.array([split_quotations(t.as_py() or "") for t in texts], pa.list_(pa.string()))


def _words(text: Column) -> Column:
    """Words of a text in lower case; in scripts without spaces, the next eight letters from each letter on."""
    spaced = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), lambda w: ~w.rlike("^" + _UNSPACED))
    return F.concat(spaced, F.regexp_extract_all(text, F.lit(rf"(?=({_UNSPACED}[\p{{L}}\p{{M}}]{{0,7}}))"), 1))


def learn_terms(sample: DataFrame) -> list[str]:
    """Stems that labelled toxic texts use and clean ones do not, or only in quotations.

    ``sample`` has doc_id, text and toxic. A word counts once for each text, and each pair of it
    and the word that follows belongs to one text, so a passage copied into many texts speaks once.
    Words are then summed by their beginnings, which finds a stem whose endings vary.
    """
    least = F.when(F.col("word").rlike("^" + _DENSE), MIN_DENSE_STEM).otherwise(MIN_STEM)
    by_text = (
        sample.select("doc_id", "toxic", F.posexplode(_split_quotations_column("text")).alias("quoted", "part"))
        .select("doc_id", "toxic", "quoted", _words(F.col("part")).alias("w"))
        .select("doc_id", "toxic", "quoted", F.explode(F.arrays_zip(F.col("w").alias("word"), F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1))).alias("next"))).alias("p"))
        .select("doc_id", "toxic", "quoted", F.col("p.word").alias("word"), F.col("p.next").alias("next"))
        .where((F.length("word") >= least) & (F.length("word") <= 40))
        .groupBy("toxic", "word", "next").agg(F.min("doc_id").alias("doc_id"), F.min("quoted").alias("quoted"))
        .groupBy("toxic", "word", "doc_id").agg(F.min("quoted").alias("quoted"))
    )
    by_word = by_text.groupBy("toxic", "word").agg(F.count(F.lit(1)).alias("n"), F.sum(1 - F.col("quoted")).alias("plain"))
    uses = lambda label, count: F.sum(F.when(F.col("toxic") == label, F.col(count)).otherwise(0))
    stems = (
        by_word.select("toxic", "n", "plain", F.explode(F.transform(F.sequence(least, F.length("word")), lambda k: F.substring("word", F.lit(1), k))).alias("stem"))
        .groupBy("stem").agg(uses(1, "n").alias("toxic"), uses(0, "n").alias("clean"), uses(1, "plain").alias("toxic_plain"), uses(0, "plain").alias("clean_plain"))
    )
    size = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = size["toxic"] or 0, size["all"] - (size["toxic"] or 0)
    typical = lambda a, b: (F.col(a) >= LEAST_TEXTS) & (F.col(a) / max(toxic, 1) >= 20 * (F.col(b) + 0.5) / max(clean, 1))
    found = stems.where(typical("toxic", "clean") | typical("toxic_plain", "clean_plain")).collect()  # of a bounded sample
    support = {r["stem"]: r["toxic"] for r in found}
    longer: dict[str, int] = defaultdict(int)
    for stem, n in support.items():
        longer[stem[:-1]] = max(n, longer[stem[:-1]])
    chosen: set[str] = set()
    for stem in sorted(support, key=len):
        # left out: covered by a shorter stem, or only the beginning of a longer one
        if not any(stem[:k] in chosen for k in range(1, len(stem))) and longer[stem] < 0.9 * support[stem]:
            chosen.add(stem)
    return sorted(chosen, key=lambda s: (-support[s], s))


def ordinary_words(automaton: Automaton, sample: DataFrame) -> frozenset[str]:
    """Words that clean texts use outside quotations, though they look like misspelled stems."""

    def misspelled(batches):
        for batch in batches:
            found = set()
            for text in filter(None, batch.column(0).to_pylist()):
                starts, _, edits, _ = find_terms(automaton, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"))
                near = starts[edits > 0].tolist()
                found |= {_WHOLE_WORD.match(text, start)[0].lower() for start, said in zip(near, quoted(text, near), strict=True) if not said}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

    words = sample.where("toxic = 0").select("text").mapInArrow(misspelled, "word string").distinct()
    return frozenset(r["word"] for r in words.collect())


@dataclass
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray  # one per hit feature, then the constant

    def score(self, texts: pa.Array) -> np.ndarray:
        x = features(self.automaton, texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights and constant of a logistic regression, by Newton's method with a ridge penalty."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += move
        if abs(move).max() < 1e-6:
            break
    return w


#: Used when there are no labels to learn from: two plain hits make a text toxic.
DEFAULT_WEIGHTS = np.array([2.0, 1.0, 0.5, 0.3, 0.7, 0.7, 1.0, 0.2, -3.5])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Lexicon and weights from labelled documents (``toxic`` 1 or 0).

    At most ``max_rows`` labels are used, those whose doc_id has the smallest hash.
    Rows without a doc_id or label are not used.
    """
    chosen = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).persist()
    )
    automaton = build_automaton(learn_terms(sample))
    automaton.ordinary = ordinary_words(automaton, sample)
    width = len(HIT_FEATURES)

    def measure(batches):
        for batch in batches:
            x = features(automaton, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "toxic", "x"]
            )

    rows = sample.mapInArrow(measure, "doc_id bigint, toxic int, x array<double>").toPandas().sort_values("doc_id")
    sample.unpersist()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(automaton, DEFAULT_WEIGHTS)
    x, y = np.stack(rows["x"].to_numpy()).reshape(-1, width), rows["toxic"].to_numpy(float)
    again = (x[:, [1, 3]] == 0).all(1)  # texts without misspelled hits are also learned as if all their hits were misspelled,
    misspelled = x[again][:, [1, 0, 3, 2, *range(4, width)]]  # which labelled texts may hardly ever show
    return ToxicityModel(automaton, fit_logistic(np.r_[x, misspelled], np.r_[y, y[again]]))


SCORE = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Struct column with the score (0 to 1) and ``predicted`` (1 from 0.5 on) of each whole text; null is empty."""

    @F.arrow_udf(SCORE)
    def run(texts: pa.Array) -> pa.Array:
        score = model.score(texts)
        return pa.StructArray.from_arrays([pa.array(score), pa.array((score >= 0.5).astype(np.int32))], SCORE.names)

    return run.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the CRC-32 of its id (null: kept out)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted; one row per input row.

    The model sees only labels of documents that are not held out.
    """
    model = train(docs, labels.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(model, "text").alias("s")).select(
        "doc_id", "held_out", "s.*"
    )
