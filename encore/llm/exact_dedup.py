"""Exact de-duplication with a cuckoo-filter index of live text digests.

Two short fingerprints per digest say which texts are certainly new.  A
fingerprint hit is verified against the full digest stored in the same slot,
so false hits cost one comparison and never a wrong result.  When an insertion
finds no room, the filter doubles and is refilled from the stored digests.

The index is used twice: each input partition first combines its own copies,
so a text that holds a third of all rows leaves every task as one row; then
the combined rows meet by digest.  Digests are handled one prefix at a time,
so an index never holds more than a small share of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import read_table

SLOTS = 4
MAX_MOVES = 200
LOCAL_ENTRIES = 200_000
GROUPS = "text_sha256 binary, keep_id bigint, group_size bigint"


class CuckooIndex:
    """Digests with a value each: ``find``, ``insert`` and ``delete`` in constant time."""

    def __init__(self, buckets: int = 64):
        self.count = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = [0] * (buckets * SLOTS)
        self.entries: list = [None] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[-2:], "big") or 1
        first = int.from_bytes(digest[-10:-2], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 3 & self.mask)

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        """The stored ``[digest, ...]`` entry, to read or change in place; None when the digest is not live."""
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot]

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.prints[slot], self.entries[slot] = 0, None
        self.count -= 1
        return True

    def insert(self, entry: list) -> None:
        """Store a new entry whose first item is its digest (which must not be live yet)."""
        self.count += 1
        while (entry := self._place(entry)) is not None:
            stored = [*self.live(), entry]
            size = (self.mask + 1) * 2
            while stored:
                self._clear(size)
                if all(self._place(x) is None for x in stored):
                    return
                size *= 2

    def _place(self, entry: list) -> list | None:
        """Put an entry into a free slot, moving others; returns the one left without a slot, if any."""
        mark, bucket, second = self._places(entry[0])
        for b in (bucket, second):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.entries[slot] = mark, entry
                    return None
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + (move + mark) % SLOTS
            self.prints[slot], mark = mark, self.prints[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, mark)
            for free in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.prints[free]:
                    self.prints[free], self.entries[free] = mark, entry
                    return None
        return entry

    def live(self) -> Iterator[list]:
        return (e for e in self.entries if e is not None)


def _combine(batches: Iterator[pa.RecordBatch], by_prefix: bool) -> Iterator[pa.RecordBatch]:
    """Fold (digest, largest id, rows) triples through an index; rows below zero withdraw their digest."""
    index, prefix = CuckooIndex(), None

    def done() -> pa.RecordBatch:
        found = sorted(index.live())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*found) if found else ((), (), ()), (pa.binary(), pa.int64(), pa.int64()))],
            ["text_sha256", "keep_id", "group_size"])

    for batch in batches:
        for digest, keep, rows in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (by_prefix and digest[:2] != prefix) or index.count >= LOCAL_ENTRIES > 0 and not by_prefix:
                yield done()
                index, prefix = CuckooIndex(), digest[:2]
            entry = index.find(digest)
            if rows < 0:
                if entry:
                    index.delete(digest)
            elif entry is None:
                index.insert([digest, keep, rows])
            else:
                if entry[1] is None or (keep is not None and keep > entry[1]):
                    entry[1] = keep
                entry[2] += rows
    yield done()


def text_groups(digests: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """One row per distinct digest: ``text_sha256`` (binary), the largest ``doc_id`` (``keep_id``) and its ``group_size``.

    ``digests`` has ``text_sha256`` and ``doc_id``.  Digests listed in
    ``withdrawn`` (``text_sha256``) are deleted from the index again, so their
    texts have no row.
    """
    rows = digests.select("text_sha256", F.col("doc_id").cast("bigint"), F.lit(1).cast("bigint").alias("n"))
    combined = rows.mapInArrow(lambda b: _combine(b, False), GROUPS)
    if withdrawn is not None:
        combined = combined.unionByName(withdrawn.select(
            "text_sha256", F.lit(None).cast("bigint").alias("keep_id"), F.lit(-1).cast("bigint").alias("group_size")))
    ordered = combined.repartition("text_sha256").sortWithinPartitions(
        F.substring("text_sha256", 1, 2), F.col("group_size").desc())
    return ordered.mapInArrow(lambda b: _combine(b, True), GROUPS)


def _digest(text: str = "text"):
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its group of identical texts.

    Returns doc_id, keep_id (the group's largest doc_id, null ids last),
    group_size, kept and text_sha256 (lowercase hex).  A null text counts as
    empty.  Of rows that repeat both id and text one is kept.  Withdrawn texts
    have no keep_id, size 0 and are not kept.  Other columns are ignored.
    """
    digests = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _digest().alias("text_sha256"))
    rows = digests.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("n"))
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))
    return rows.join(text_groups(digests, withdrawn), "text_sha256", "left").select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(0).cast("bigint")).alias("group_size"), "text_sha256",
        copy.alias("copy"),
    ).select(
        "doc_id", "keep_id", "group_size",
        ((F.col("group_size") > 0) & F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies of a text; of each group the largest doc_id stays, with all its columns."""
    rows = docs.select("doc_id", _digest().alias("text_sha256"), F.struct(*docs.columns).alias("row"))
    groups = text_groups(docs.select("doc_id", _digest().alias("text_sha256"))).select(
        F.col("text_sha256").alias("digest"), "keep_id")
    same = rows["doc_id"].eqNullSafe(groups["keep_id"]) & (rows["text_sha256"] == groups["digest"])
    first = Window.partitionBy("doc_id", "text_sha256").orderBy(F.lit(0))
    kept = rows.join(groups, same, "left_semi").withColumn("copy", F.row_number().over(first))
    return kept.filter("copy = 1").select("row.*")


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, root, "documents"))
