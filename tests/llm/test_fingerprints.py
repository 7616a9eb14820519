"""Fingerprints against hashes and similarities computed one text at a time."""

import base64
import hashlib
import re
import statistics

import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import fingerprints as fp
from encore.llm.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made-up rows: nulls, empty and blank texts, repeated ids and rows, a long text, other columns with names in use
ODD = [(3, "one two", 1), (1, None, 1), (2, "", 2), (3, "a text of seven words in all", 1), (3, "a text of seven words in all", 1),
       (None, "no id", 0), (9, "é漢 " * 30, None), (7, " ".join(map(str, range(30_000))), 4), (8, " \n", 4), (6, "A text OF seven words in all", 1)]


def shingles(text):
    words, found = WORD.findall(text.lower()), set()
    for k in range(max(1, len(words) - 4) if words else 0):
        h = 42
        for word in words[k:k + 5]:
            h = xxhash.xxh64_intdigest(word.encode(), h)
        found.add(h >> 1)
    return found


def written(found):
    return base64.b64encode(b"".join(h.to_bytes(8, "big") for h in sorted(found)[:fp.KEEP])).decode()


@pytest.mark.parametrize("kind", ["landed", "odd", "one", "empty"])
def test_fingerprints(spark, sf001, kind):
    schema = "doc_id long, text string, copy int"
    rows = {"odd": ODD, "one": [(5, "only a few words here now", 1)]}.get(kind, [])
    docs = read_table(spark, sf001, "documents") if kind == "landed" else spark.createDataFrame(rows, schema)
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want, likeness = [], []
    for i, (doc, text) in enumerate(texts):
        following = texts[(i + 1) % len(texts)][1]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        own, other, after = shingles(text), shingles(edited), shingles(following)
        want.append((doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), written(own), written(other)))
        likeness.append([(1.0 if own == x else len(own & x) / len(own | x), len(x)) for x in (other, after)] + [len(own)])
    found = fp.fingerprint_documents(docs).collect()
    key = lambda r: (r[0] is not None, *map(str, r[:5]))
    ranked = sorted(zip(want, likeness), key=lambda r: key(r[0]))
    found.sort(key=key)
    assert [tuple(r[:5]) for r in found] == [w for w, _ in ranked]
    for r, (_, (*others, n)) in zip(found, ranked):
        for near, (share, size) in zip((r.near_edited, r.near_next), others):
            assert near == pytest.approx(share) if max(n, size) < fp.KEEP else abs(near - share) < 0.2
        assert 0 <= r.within_edited <= 1
        assert r.n_shingles == n if n < fp.KEEP else abs(r.n_shingles / n - 1) < 0.5
    if kind == "landed":
        assert statistics.mean(abs(r.near_edited - e) for r, (_, ((e, _), _, _)) in zip(found, ranked)) < 0.04


def test_parts_merge_to_the_whole(spark):
    words = [str(i * i % 977) for i in range(5000)]
    parts = [("long", " ".join(words[k:k + 504])) for k in range(0, 5000, 500)] + [("none", ""), ("few", "a b c d e f")]
    sketched = fp.with_sketch(spark.createDataFrame(parts, "name string, text string"), "text", "sketch")
    found = dict(fp.merge_fingerprints(sketched, "name").collect())
    assert found == {"long": sorted(shingles(" ".join(words)))[:fp.KEEP], "none": [], "few": sorted(shingles("a b c d e f"))}


def test_fingerprints_can_be_read_back(spark):
    rows = fp.with_sketch(spark.createDataFrame([("",), ("a b",), (" ".join(map(str, range(999))),)], "text string"), "text", "sketch")
    assert rows.filter(fp.read_sketch(fp.written(F.col("sketch"))) != F.col("sketch")).isEmpty()
