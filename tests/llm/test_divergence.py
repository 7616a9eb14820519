"""The source audit against a plain count over the same rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import divergence
from encore.llm.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
# made-up rows: nulls, texts without terms, a language without kept terms, repeated rows, a very long text, other columns
ODD = [(1, None, None, None, 1), (2, "", "en", "a", 1), (3, "Éa É\x85b the THE 1the", "en", "a", 2), (4, "the cat éa", "en", "b", 1),
       (4, "the cat éa", "en", "b", 1), (5, "the dog the", "en", None, 7), (6, "rare words", "xx", "a", 1), (7, "more", "xx", "b", 1),
       (8, " ".join(f"w{'abcdefgh'[i % 8] * (1 + i % 5)}" for i in range(40_000)), "en", "c", 1), (9, "wa wbb cat the", "en", "c", 1),
       (10, "wa wbb dog", "en", "b", 1), (11, "12", "yy", "only", 1)]


def audit(rows, top):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    groups = {(lang or "", source or "") for _, lang, source in rows}
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        uses[lang or ""].update(terms)
        holders[lang or ""].update(set(terms))
    want = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= 3]

        def shares(key):
            n = sum(uses[key][t] for t in kept)
            return {t: 1 + 10**9 * (uses[key][t] + 1) // (n + len(kept)) for t in kept}

        whole, each = shares(lang), {s: shares((lang, s)) for k, s in groups if k == lang}
        for source, p in each.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in each.items() if other != source]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if uses[lang, source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                want |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return want


@pytest.mark.parametrize("kind, top, part_terms", [("landed", 200, 20_000), ("landed", 5, 7), ("odd", 200, 3), ("odd", 1, 2), ("empty", 200, 20)])
def test_audit(spark, sf001, kind, top, part_terms):
    docs = read_table(spark, sf001, "documents") if kind == "landed" else spark.createDataFrame(
        ODD if kind == "odd" else [], "doc_id long, text string, lang string, source string, n int")
    found = [tuple(r) for r in divergence.audit_sources(docs, top=top, part_terms=part_terms).collect()]
    assert len(found) == len(set(found))
    assert set(found) == audit([(r.text, r.lang, r.source) for r in docs.collect()], top)


def test_skyband_keeps_what_few_dominate():
    pick = np.random.default_rng(3)
    for size in (0, 1, 40, 900):
        more, less = pick.integers(0, 30, size), pick.integers(0, 30, size)
        ahead = [sum((more[:i] >= more[i]) & (less[:i] <= less[i])) for i in range(size)]
        for k in (1, 4):
            assert sorted(divergence.skyband(more, less, k, block=64)) == [i for i, n in enumerate(ahead) if n < k]


def test_shares_of_very_large_counts_are_exact(spark):
    n, total = 3 * 10**15 + 7, 10**17 + 3
    found = spark.range(1).selectExpr(f"{divergence._share(str(n), str(total))} AS share").first()
    assert found.share == 1 + 10**9 * (n + 1) // total
