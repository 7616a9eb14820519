"""The corpus operators against plain versions of the same rule, on the landed documents and on rows with odd texts."""

import base64
import datetime
import gzip
import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.llm import exact_dedup, mixing, near_dedup, packing, quality, repeated_text, tokens, warc
from encore.llm.tables import read_table
from encore.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, copies int, row string"
LONG = " ".join(f"w{i % 700}" for i in range(9000))
# made-up rows: nulls, empty and blank texts, repeats, a very long text, columns with names that the operators use
ODD = [(1, None, None, None, 1, "a"), (2, "", "s", "en", 1, "b"), (3, " \n\t", "s", "en", 1, None), (4, "Same text here", "s", "en", 2, "d"),
       (5, "Same text here", "t", None, 2, "e"), (5, "Same text here", "t", None, 2, "e"), (6, LONG, "t", "en", 0, ""),
       (7, LONG + " end", None, "fr", 0, ""), (8, "aaaa" * 300, "s", "en", 1, "é"), (None, "no id", "s", "en", 1, "x"),
       (9, " ".join(map(str, range(1013)))[:3950] + "-" * 450 + " ".join(map(str, range(5000, 5100))), "s", "en", 1, "y")]


@pytest.fixture(params=["landed", "odd", "empty"])
def docs(request, spark, sf001):
    if request.param == "landed":
        return read_table(spark, sf001, "documents").select("doc_id", "text", "source", "lang")
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


def texts(docs):
    return [(r.doc_id, r.text or "", r.source) for r in docs.collect()]


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text, _ in texts(docs):
        groups[hashlib.sha256(text.encode()).hexdigest()].append(i)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == sum(map(len, groups.values())) and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        same = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in same if i is not None), default=None), len(same))
    assert exact_dedup.drop_exact_copies(docs).count() == len(groups)


def test_withdrawn_texts_leave_the_index(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    gone = docs.filter("doc_id = 1").select(exact_dedup._digest().alias("text_sha256"))
    assert {r.doc_id for r in exact_dedup.exact_duplicates(docs, gone).collect() if r.kept} == {3}


def test_cuckoo_index_grows_and_forgets():
    index, keys = exact_dedup.CuckooIndex(1), [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        assert index.find(key) is None
        index.insert([key, i])
    assert all(index.delete(k) for k in keys[::2]) and index.count == 1500
    assert [index.find(k) is not None for k in keys] == [i % 2 == 1 for i in range(3000)]


@pytest.mark.parametrize("size, percent, cell", [(3, 90, near_dedup.CELL_SHINGLES), (5, 80, 300)])
def test_near_duplicates(docs, size, percent, cell):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    rows = [(i, WORD.findall(t.translate(lower))) for i, t, _ in texts(docs) if i is not None]
    sets = [{tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for _, w in rows]
    parent, holders = list(range(len(rows))), defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in holders[s])
        for s in own:
            holders[s].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), doc), doc)
    want = Counter((doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows))
    found = near_dedup.near_duplicates(docs, size, percent, cell).filter("doc_id is not null").collect()
    assert Counter(map(tuple, found)) == want


def test_repeated_text(docs):
    width, rows = 400, [(i, t.encode()) for i, t, _ in texts(docs)]
    seen = Counter(hash(t[k:k + width]) for _, t in rows for k in range(len(t) - width + 1))
    want = Counter()
    for i, t in rows:
        gone, spans = bytearray(len(t)), 0
        for k in range(len(t) - width + 1):
            if seen[hash(t[k:k + width])] > 1:
                gone[k:k + width] = b"\1" * width
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        want[i, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()] += 1
    for most_rows in (repeated_text.MOST_ROWS, 2):
        found = repeated_text.remove_repeated_text(docs, most_rows=most_rows).drop("kept").collect()
        assert Counter(map(tuple, found)) == want


def test_text_measures(docs):
    want = Counter()
    for i, t, _ in texts(docs):
        words, seen, repeated = WORD.findall(t), set(), 0
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        for line in filter(WORD.search, t.split("\n")):
            repeated += line in seen
            seen.add(line)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), repeated, len(covered)] += 1
    found = quality.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == want


def test_verdicts_follow_rules_and_host_rates(spark):
    good, short = " ".join(f"w{i}" for i in range(60)), "too short"
    # a host whose documents mostly fail takes its good ones with it; one bad page does not condemn a small host
    rows = [(i, good if i % 4 == 0 else short, "bad") for i in range(80)] + [(100 + i, good, "fine") for i in range(200)]
    rows += [(400, short, "small"), (401, good, "small"), (402, good + " " + " ".join(["a b c"] * 40), None)]
    found = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, text, source in rows:
        assert found[i].base_failed == (text == short or i == 402)
        assert found[i].kept == (not found[i].base_failed and source != "bad")
    assert 0.5 < found[0].host_rate < 0.75 and found[401].host_rate < 0.5 and found[100].host_rate < 0.01


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, len(WORD.findall(t))) for i, t, _ in texts(docs))
    taken, largest = Counter(), Counter()
    for r in rows:
        key = (r.source_size, r.target)
        assert 0 <= r.taken <= 2 * r.size
        taken[key] += r.taken
        largest[key] = max(largest[key], r.size)
    assert all(abs(taken[k] - k[1]) <= largest[k] + 1e-6 for k in taken)
    assert Counter(rows) == Counter(mixing.mix_sources(docs).collect())


def test_packing_keeps_every_token(docs):
    rows = packing.pack_documents(docs, tokens.default_tokenizer()).collect()
    ids = tokens.coder(tokens.default_tokenizer()).library
    assert sum(r.length for r in rows) == sum(len(ids.encode(t, add_special_tokens=False).ids) + 1 for _, t, _ in texts(docs))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_archives_round_trip(spark):
    rows = [(1, "u", "x" * 1000), (2, "u", "x" * 1000), (3, None, None), (4, "a b", ""), (None, "u", "é" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_records(warc.write_archives(pages, run_folder(spark, "warc"), chunk=7), chunk=5).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert found[page].payload_bytes == len(data)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, None: None}
    assert not warc.archived_records(warc.write_archives(pages.limit(0), run_folder(spark, "warc"))).count()


def test_archives_are_read_in_several_tasks(spark):
    pages, folder = spark.range(9).selectExpr("id AS page_id", "'u' AS url", "repeat(string(id), 50) AS html"), run_folder(spark, "warc")
    parts = [warc.write_archives(pages.filter(f"page_id % 3 = {i}"), folder, date=datetime.datetime(2026, 5, 4, 3, 2, 1)) for i in range(3)]
    archives = parts[0].union(parts[1]).union(parts[2])
    names = [r.archive for r in archives.collect()]
    tasks = warc.read_archives(archives).select(F.spark_partition_id().alias("task")).distinct().count()
    assert len(names) > 2 and tasks == len(names)
    with gzip.open(names[0].removeprefix("file:")) as archive:
        assert b"WARC-Date: 2026-05-04T03:02:01Z\r\n" in archive.read()


def test_archived_pages_equal_a_plain_digest(spark, sf001):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, sf001, "pages").collect()]
    first = {}
    for page, data in sorted(pages):
        first.setdefault(data, page)
    want = {(page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if first[data] != page else "response",
             first[data] if first[data] != page else None) for page, data in pages}
    found = [tuple(r) for r in warc.archive_pages(spark, sf001).collect()]
    assert len(found) == len(want) and set(found) == want


def test_equal_stretches_do_not_make_a_group_large(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_stretches", None)
    rows = [(1, b"k", b"ab" * 200, 1, bytes([i]), 0) for i in range(9)]
    stretches = spark.createDataFrame(
        rows, "name long, stretch_key binary, stretch binary, copies long, text_key binary, at long")
    found = repeated_text._repeated_runs(stretches, 400, 200, most_rows=5).collect()
    assert [(bytes(r.stretch_key), r.runs) for r in found] == [(b"k", [0, 1])]
