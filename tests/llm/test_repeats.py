"""Removal of repeated passages against a search through all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from seatline.llm.repeats import remove_repeats, run_hashes
from tests.llm.rows import documents, odd_texts


def slow_removal(rows):
    first, split = {}, [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        if i is not None:
            for at in range(len(words) - 49):
                window = tuple(words[at : at + 50])
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return Counter(out)


def passages(seed):
    """Documents that share passages of many lengths, with changed words, copies, loops and repeated ids."""
    pick = random.Random(seed)
    word = lambda: pick.choice("abcdefghij") + str(pick.randint(0, 30))
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 60, 90, 300, 700)] + [["same"] * 130, ["x", "y"] * 70]
    rows = []
    for i in range(90):
        words = []
        for _ in range(pick.randint(0, 4)):
            part = list(pick.choice(shared))
            if pick.random() < 0.4:
                part[pick.randrange(len(part))] = word()
            if pick.random() < 0.3:
                part = part[pick.randrange(30) :]
            words += part + [word() for _ in range(pick.choice((0, 0, 1, 30, 80)))]
        rows.append((pick.choice((i, i, i, 40, None)), pick.choice((" ", "\n ")).join(words)))
    return rows + rows[:10] + [(500 + i, rows[7][1]) for i in range(20)]


def test_matches_search_through_all_windows(spark):
    for rows in (passages(1), passages(2) + odd_texts(), []):
        got = Counter(tuple(r) for r in remove_repeats(documents(spark, rows)).collect())
        assert got == slow_removal(rows)


def test_run_hashes_tell_runs_apart():
    hashes = np.random.default_rng(1).integers(0, 2**63, 40).astype(np.uint64)
    text = hashes[np.random.default_rng(2).integers(0, 2, 3000)]
    for length in (1, 2, 7, 10, 50):
        got = run_hashes(text, length)
        runs = [text[i : i + length].tobytes() for i in range(3001 - length)]
        assert len(got) == len(runs) and len(set(got.tolist())) == len(set(runs))
        assert len(set(zip(runs, got.tolist()))) == len(set(runs))
