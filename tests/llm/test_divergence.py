"""Source comparison against counts and ranks worked out term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from seatline.llm.divergence import skyband, source_divergence
from tests.llm.rows import documents, odd_texts


def slow_divergence(rows, least, top):
    """Plain loops over every source, term and pair."""
    uses, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        sources[lang].add(source)
        uses[lang, source].update(terms)
        uses[lang].update(terms)
        holders[lang].update(set(terms))
    out = []
    for lang, names in sources.items():
        known = [t for t, n in holders[lang].items() if n >= least]

        def share(key, term):
            total = sum(uses[key][t] for t in known)
            return 1 + 10**9 * (uses[key][term] + 2) // (total + 2 * len(known))

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        share_of = {key: {t: share(key, t) for t in known} for key in [lang, *((lang, s) for s in names)]}
        for source in names:
            own = share_of[lang, source]
            pairs = [(-sum(far(own[t], share_of[lang, o][t]) for t in known), o.encode(), o) for o in names - {source}]
            terms = [(-far(own[t], share_of[lang][t]), t.encode(), t) for t in known if uses[lang, source][t] and own[t] > share_of[lang][t]]
            out += [(lang, source, "pair", item, -v, n) for n, (v, _, item) in enumerate(sorted(pairs), 1)]
            out += [(lang, source, "term", item, -v, n) for n, (v, _, item) in enumerate(sorted(terms)[:top], 1)]
    return Counter(out)


def test_matches_plain_counts(spark):
    pick = random.Random(3)
    words = [a + b for a in "abcdÉß" for b in ("x", "Y", "zé", "", "語")]
    texts = [(i, " ".join(pick.choices(words, range(1, len(words) + 1), k=pick.randint(0, 60)))) for i in range(120)] + odd_texts()
    docs = documents(spark, texts)
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    for least, top in ((10, 10), (1, 3), (10_000, 10)):
        got = Counter(tuple(r) for r in source_divergence(docs, least, top).collect())
        assert got == slow_divergence(rows, least, top)


def test_empty_table(spark):
    assert source_divergence(documents(spark, [])).count() == 0


def test_skyband_matches_all_comparisons():
    rng = np.random.default_rng(1)
    for n, high, k in ((0, 5, 2), (700, 4, 3), (1500, 1000, 10)):
        uses, lang_uses = rng.integers(1, high, n), rng.integers(1, high, n)
        terms = np.array([f"t{x}" for x in rng.permutation(n)], object)
        ahead = [sum((uses >= uses[i]) & (lang_uses <= lang_uses[i]) & (terms < terms[i])) for i in range(n)]
        assert sorted(skyband(uses, lang_uses, terms, k)) == [i for i in range(n) if ahead[i] < k]
