"""Audit how the sources of a language differ in their vocabulary.

Every source is compared with each other one of its language, and the terms
that it uses more than the language as a whole are ranked.  Only few terms can
reach the top ranks: one that at least k others beat, by standing more often
in the source, at most as often in the language and earlier in the alphabet,
never does.  So each part of the vocabulary keeps its skyband, the terms that
fewer than k others dominate; skybands are merged in a tree, and only what is
left is ranked by its exact value.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.batches import sorted_groups, text_buffer
from encore.llm.tables import read_table, saved

#: Terms are runs of letters A to Z and of all characters beyond ASCII; A to Z are lower-cased.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
MIN_DOCS = 3
TOP = 200
SCALE = 1_000_000_000
HELD_TERMS = 300_000
#: Shares held at once (terms times sources) to compare sources.
MATRIX = 1_000_000
#: A part of the vocabulary has about this many terms, and this many skybands are merged at a time.
PART_TERMS = 20_000
MERGED = 16
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by (lang, source), from rows (text, lang, source).

    Nulls count as empty.  Each group also has a row with an empty term and no
    occurrences, so that groups without terms are known.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def result() -> pa.RecordBatch:
            rows = [(*group, term, n, holders[term]) for group, (uses, holders) in found.items() for term, n in uses.items()]
            rows += [(*group, b"", 0, 0) for group in found]
            langs, sources, terms, n, holders = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(n, pa.int64()), pa.array(holders, pa.int64())], ["lang", "source", "term", "n", "docs"])

        held = 0
        for batch in batches:
            data, ends = text_buffer(batch.column("text"))
            for i, group in enumerate(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())):
                terms = data[ends[i] : ends[i + 1]].tobytes().translate(LETTERS).split()
                uses, holders = found[group]
                held -= len(uses)
                uses.update(terms)
                holders.update(set(terms))
                held += len(uses)
                if held > HELD_TERMS:
                    yield result()
                    found.clear()
                    held = 0
        if found:
            yield result()

    rows = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    return rows.mapInArrow(run, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> str:
    """SQL for a smoothed share in billionths, plus one; decimals keep it exact for counts of any size."""
    return f"1 + (CAST({SCALE} AS DECIMAL(10)) * CAST({n} + 1 AS DECIMAL(20)) div CAST({total} AS DECIMAL(20)))"


def term_shares(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Shares of the terms that stand in at least ``min_docs`` documents of their language, and the groups.

    The first result has a row for each such term and (lang, source) that uses
    it: n and share there, lang_n and lang_share in the language.  The second
    has each (lang, source) with its number of ``terms`` and the share
    ``unused`` that it gives to every kept term it lacks.
    """
    counts = saved(count_terms(docs), "term-counts")
    each = Window.partitionBy("lang", "term")
    kept = counts.filter("term != ''").select(
        "lang", "source", "term", "n", F.sum("n").over(each).alias("lang_n"), F.sum("docs").over(each).alias("lang_docs"),
        (F.min("source").over(each) == F.col("source")).alias("first")).filter(F.col("lang_docs") >= min_docs)
    kept = saved(kept.drop("lang_docs"), "kept-terms")
    lang = Window.partitionBy("lang")
    sizes = kept.groupBy("lang", "source").agg(
        F.sum("n").alias("size"), F.count(F.lit(1)).alias("terms"), F.count_if("first").alias("firsts"))
    groups = counts.filter("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").na.fill(0)
    groups = groups.select("lang", "source", "terms", "size", F.sum("size").over(lang).alias("lang_size"),
                           F.sum("firsts").over(lang).alias("vocabulary"))
    groups = saved(groups.withColumn("unused", F.expr(f"CASE WHEN vocabulary > 0 THEN {_share('0', 'size + vocabulary')} END")), "term-groups")
    shares = kept.drop("first").join(groups.select("lang", "source", "size", "lang_size", "vocabulary"), ["lang", "source"])
    return shares.select(
        "lang", "source", "term", "n", "lang_n", F.expr(_share("n", "size + vocabulary")).alias("share"),
        F.expr(_share("lang_n", "lang_size + vocabulary")).alias("lang_share")), groups


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source and each other one of its language (``item``), the summed difference of their shares.

    Tasks take whole terms and add up a small matrix over the sources of each
    language, which is as large as their part of the result.
    """
    sources: dict[str, list[str]] = defaultdict(list)
    unused: dict[str, list[int]] = defaultdict(list)
    for lang, source, share in groups.select("lang", "source", "unused").orderBy("lang", "source").collect():
        sources[lang].append(source)
        unused[lang].append(share or 1)

    rows_at_once = MATRIX // max(map(len, sources.values()), default=1) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for table in sorted_groups(batches, "term", rows_at_once):
            for lang in pc.unique(table.column("lang")).to_pylist():
                names = sources[lang]
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                own = table.filter((pc.field("lang") == lang) & pc.field("source").is_valid())
                if not own.num_rows:
                    continue
                term = own.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
                share = np.tile(np.array(unused[lang], np.int64), (term.max() + 1, 1))
                share[term, pc.index_in(own.column("source"), pa.array(names)).to_numpy()] = own.column("share").to_numpy()
                for i in range(len(names)):
                    difference = share[:, i : i + 1] - share
                    total[i] += (difference * difference // share).sum(0)
        for lang, total in sums.items():
            names, n = sources[lang], len(total)
            apart = ~np.eye(n, dtype=bool).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * int(apart.sum()), pa.string()), pa.array(np.repeat(np.array(names, object), n)[apart], pa.string()),
                 pa.array(np.tile(np.array(names, object), n)[apart], pa.string()), pa.array(total.ravel()[apart])],
                ["lang", "source", "item", "value"])

    # a row without a source for each language, so that one without terms has its pairs too
    seen = groups.select("lang").distinct().select("lang", F.lit("").alias("term"), F.lit(None).cast("string").alias("source"),
                                                   F.lit(0).cast("bigint").alias("share"))
    rows = shares.select("lang", "term", "source", "share").unionByName(seen)
    rows = rows.repartition("term").sortWithinPartitions("term")
    return rows.mapInArrow(run, "lang string, source string, item string, value bigint").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))


def skyband(more: np.ndarray, less: np.ndarray, k: int, block: int = 512) -> np.ndarray:
    """Places that fewer than ``k`` earlier ones dominate, with at least as large a ``more`` and at most as large a ``less``.

    It is enough to count those that are in the skyband themselves: what they
    dominate, their own dominators dominate too.
    """
    # of equal pairs, only the first k can be in it
    order = np.lexsort((less, more))
    starts = np.r_[True, (np.diff(more[order]) != 0) | (np.diff(less[order]) != 0)] if len(order) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    open_places = np.sort(order[np.arange(len(order)) - first < k])
    kept = np.zeros(0, np.int64)
    for start in range(0, len(open_places), block):
        new = open_places[start : start + block]
        ahead = ((more[kept] >= more[new, None]) & (less[kept] <= less[new, None])).sum(1)
        new, ahead = new[ahead < k], ahead[ahead < k]
        ahead = ahead + np.tril((more[new] >= more[new, None]) & (less[new] <= less[new, None]), -1).sum(1)
        kept = np.concatenate([kept, new[ahead < k]])
    return kept


def telling_terms(shares: DataFrame, groups: DataFrame, top: int = TOP, part_terms: int = PART_TERMS) -> DataFrame:
    """The ``top`` terms (``item``) by which each source stands out from its language most."""

    def keep(table: pa.Table) -> pa.Table:
        table = table.sort_by("term")
        return table.take(pa.array(skyband(table.column("n").to_numpy(), table.column("lang_n").to_numpy(), top)))

    parts = max(1, -(-(groups.agg(F.max("terms")).first()[0] or 0) // part_terms))
    rows = shares.filter("share > lang_share").select(
        "lang", "source", "term", "n", "lang_n", F.expr("(share - lang_share) * (share - lang_share) div lang_share").alias("value"),
        F.pmod(F.xxhash64("term"), F.lit(parts)).alias("bucket"))
    while True:
        rows = rows.groupBy("lang", "source", "bucket").applyInArrow(keep, rows.schema)
        if parts == 1:
            break
        parts = -(-parts // MERGED)
        rows = rows.withColumn("bucket", F.floor(F.col("bucket") / MERGED).cast("bigint"))
    return _ranked(rows.select("lang", "source", F.col("term").alias("item"), "value")).filter(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP, part_terms: int = PART_TERMS) -> DataFrame:
    """How each (lang, source) of ``docs`` (text, lang, source) differs from the others of its language.

    Returns lang, source, part, item, value and rank (from 1 in each group and
    part).  In part ``pair`` the items are the other sources, in part ``term``
    the ``top`` terms that the source uses more than its language does.  Nulls
    count as empty text; repeated rows count each time.
    """
    shares, groups = term_shares(docs, min_docs)
    shares = saved(shares, "term-shares")
    found = [_ranked(source_distances(shares, groups)).withColumn("part", F.lit("pair")),
             telling_terms(shares, groups, top, part_terms).withColumn("part", F.lit("term"))]
    return found[0].unionByName(found[1]).select("lang", "source", "part", "item", "value", "rank")


def audit_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the whole ``documents`` table."""
    return audit_sources(read_table(spark, root, "documents"))
