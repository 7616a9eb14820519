"""Remove long passages that occur more than once in a corpus, with suffix arrays.

A byte goes when a string of ``width`` bytes that covers it also starts
somewhere else.  Comparing all suffixes of a corpus in one place is not
possible, so they are first dealt into groups that any two equal strings share:

* every ``width``-byte window of a text is named by the smallest hash of the
  ``PART``-byte strings in it, and neighbouring windows mostly have the same
  name, so a text becomes a short list of names;
* only stretches whose name occurs again can hold repeats; they are cut out,
  equal ones are merged, and they meet by name;
* a group that is still too large is dealt again, its windows named by longer
  strings, at last by themselves.

Each group is sorted as a suffix array in two stages.  Suffixes smaller than
their successor are sorted directly.  All others follow from them: one scan
over the buckets of first bytes, from small to large, places the suffix before
each sorted one.  Neighbours in that order with a common prefix of ``width``
bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import RangeHash, sorted_groups, text_buffer, text_slices
from encore.llm.tables import read_table, saved

WIDTH = 400
PART = 200
BLOCK_ROWS = 1_000
#: Groups with more different stretches than this are dealt again, by longer strings.
MOST_ROWS = 20_000


def named_stretches(data: np.ndarray, width: int, part: int) -> tuple[np.ndarray, ...]:
    """Name, first window, number of windows and occurrences of the name, for each stretch of windows with one name.

    A name occurs wherever its ``part``-byte string does: a window that repeats
    within a text brings the string along, so the name of both occurs twice.
    """
    hashes, span = RangeHash(data).windows(part), width - part + 1
    count = len(hashes) - span + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4
    # smallest hash of each window: minima from both ends of blocks as long as a window
    blocks = np.concatenate([hashes, np.full(-len(hashes) % span, ~np.uint64(0))]).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    name = smallest[first]
    places = np.sort(hashes[hashes <= name.max()])
    times = np.searchsorted(places, name, "right") - np.searchsorted(places, name)
    return name.view(np.int64), first, np.diff(np.append(first, count)), times


def _occurrences(data: np.ndarray, width: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names of a text and how often each occurs in it."""
    name, _, _, times = named_stretches(data, width, part)
    names, where = np.unique(name, return_index=True)
    return names, times[where]


def suffix_order(text: np.ndarray, wanted: np.ndarray, keys) -> np.ndarray:
    """Positions of ``text`` in suffix order, in two stages.

    ``text`` holds values up to 256 and a 0 after each string.  ``wanted`` marks
    the positions to sort; a run of them ends at a 0 or at a position smaller
    than its successor.  ``keys(positions)`` gives sort ranks for the latter.
    """
    change = np.flatnonzero(text[1:] != text[:-1])
    turn = change[np.minimum(np.searchsorted(change, np.arange(len(text))), len(change) - 1)]
    rising = (text[turn] < text[turn + 1]) & (text > 0)
    direct = np.flatnonzero(rising & wanted)
    direct = direct[np.argsort(keys(direct), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(258))
    induced: list[list[np.ndarray]] = [[] for _ in range(257)]
    induced[0].append(np.flatnonzero(wanted & (text == 0)))
    falls = wanted & ~rising & (text > 0)
    order = []

    def place_before(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[falls[before]]
        first = text[before]
        by_first = np.argsort(first, kind="stable")
        values, starts = np.unique(first[by_first], return_index=True)
        for value, group in zip(values.tolist(), np.split(before[by_first], starts[1:])):
            induced[value].append(group)

    for value in range(257):
        while induced[value]:  # a run of one byte puts suffixes into the bucket being scanned
            found = np.concatenate(induced[value])
            induced[value] = []
            order.append(found)
            place_before(found)
        found = direct[bounds[value] : bounds[value + 1]]
        if len(found):
            order.append(found)
            place_before(found)
    return np.concatenate(order)


def repeated_windows(data: np.ndarray, ends: np.ndarray, copies: np.ndarray, width: int) -> np.ndarray:
    """Which positions of the strings in ``data`` start a window of ``width`` bytes that occurs at least twice.

    ``ends`` are the ``n + 1`` bounds of the strings, each of at least ``width``
    bytes; ``copies`` says how often each string occurs.
    """
    sizes = np.diff(ends)
    starts = ends[:-1] + np.arange(len(sizes))
    text = np.zeros(len(data) + len(sizes), np.int16)
    text[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data.astype(np.int16) + 1
    stops = starts + sizes
    last = stops - width
    step = np.zeros(len(text) + 1, np.int64)
    # sorting the last window also needs what follows it, up to a position smaller than its successor
    rise = np.flatnonzero(np.append(text[1:] > text[:-1], True) & (text > 0) | (text == 0))
    step[starts] += 1
    step[rise[np.searchsorted(rise, last)] + 1] -= 1
    wanted = np.cumsum(step[:-1]) > 0
    hashes, raw = RangeHash((text & 255).astype(np.uint8)), (text - 1).astype(np.uint8).tobytes()

    def keys(positions: np.ndarray) -> np.ndarray:
        stop = np.minimum(positions + width, stops[np.searchsorted(stops, positions)])
        _, some, which = np.unique(hashes(positions, stop), return_index=True, return_inverse=True)
        parts = [raw[a:b] for a, b in zip(positions[some].tolist(), stop[some].tolist())]
        rank = np.empty(len(parts), np.int64)
        rank[sorted(range(len(parts)), key=parts.__getitem__)] = np.arange(len(parts))
        return rank[which]

    order = suffix_order(text, wanted, keys)
    owner = np.searchsorted(stops, order)
    inside = order <= last[np.minimum(owner, len(last) - 1)]
    order, owner = order[inside], owner[inside]
    prefix = hashes(order, order + width)
    same = prefix[1:] == prefix[:-1]
    again = copies[owner] > 1
    again[1:] |= same
    again[:-1] |= same
    found = np.zeros(len(data), bool)
    found[order[again] - owner[again]] = True
    return found


def _runs(mask: np.ndarray) -> np.ndarray:
    """First and end position of each run of true values, one after another."""
    return np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))


def _name_texts(width: int, part: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, ends = text_buffer(batch.column("text"))
            names = [_occurrences(data[a:b], width, part) for a, b in zip(ends, ends[1:])]
            bounds = pa.array(np.cumsum([0, *(len(n) for n, _ in names)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("text_key"), batch.column("doc_id"),
                *(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([x[i] for x in names]).astype(np.int64))) for i in (0, 1)),
            ], ["text_key", "doc_id", "names", "times"])

    return run


def _cut_stretches(width: int, part: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, ends = text_buffer(batch.column("text"))
            rows = []
            for key, copies, again, a, b in zip(
                    batch.column("text_key").to_pylist(), batch.column("copies").to_pylist(), batch.column("again"), ends, ends[1:]):
                name, first, count, _ = named_stretches(data[a:b], width, part)
                wanted = np.isin(name, again.values.to_numpy()) if again.is_valid else np.ones(len(name), bool)
                for i in np.flatnonzero(wanted).tolist():
                    stretch = data[a + first[i] : a + first[i] + count[i] + width - 1].tobytes()
                    rows.append((int(name[i]), hashlib.blake2b(stretch, digest_size=16).digest(), stretch, copies, key, int(first[i])))
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.int64()))],
                ["name", "stretch_key", "stretch", "copies", "text_key", "at"])

    return run


def _sort_suffixes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "name", BLOCK_ROWS):
            data, ends = text_buffer(table.column("stretch").combine_chunks())
            again = repeated_windows(data, ends, table.column("copies").to_numpy(), width)
            runs = [_runs(again[a:b]).astype(np.int64) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [table.column("stretch_key").combine_chunks(), pa.array(runs, pa.list_(pa.int64()))], ["stretch_key", "runs"])

    return run


def _stretches(texts: DataFrame, width: int, part: int) -> DataFrame:
    """The stretches of ``texts`` (text_key, copies, again, text) with a name in ``again``, or all where that is null."""
    return saved(texts.mapInArrow(
        _cut_stretches(width, part),
        "name bigint, stretch_key binary, stretch binary, copies bigint, text_key binary, at bigint"), "stretches")


def _repeated_runs(stretches: DataFrame, width: int, part: int, most_rows: int) -> DataFrame:
    """Runs of repeated windows of each different stretch, as first and end positions one after another."""
    merged = stretches.groupBy("name", "stretch_key", "stretch").agg(F.sum("copies").alias("copies"))
    sizes = stretches.select("name", "stretch_key").distinct().groupBy("name").count()
    large = sizes.filter(F.col("count") > most_rows).select("name")
    split = part < width and not large.isEmpty()
    small = merged.join(large, "name", "left_anti") if split else merged
    found = small.repartition("name").sortWithinPartitions("name").mapInArrow(
        _sort_suffixes(width), "stretch_key binary, runs array<bigint>")
    if not split:
        return found
    part = width - (width - part) // 4
    pieces = _stretches(merged.join(large, "name", "left_semi").select(
        F.col("stretch_key").alias("text_key"), "copies", F.lit(None).cast("array<bigint>").alias("again"),
        F.col("stretch").alias("text")), width, part)
    inner = _repeated_runs(pieces, width, part, most_rows).filter(F.size("runs") > 0)
    return found.unionByName(pieces.select("text_key", "stretch_key", "at").join(inner, "stretch_key").groupBy("text_key").agg(
        F.flatten(F.collect_list(F.transform("runs", lambda x: x + F.col("at")))).alias("runs")).withColumnRenamed("text_key", "stretch_key"))


def _remove(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, ends = text_buffer(batch.column("text"))
            rows = []
            for key, found, a, b in zip(batch.column("text_key").to_pylist(), batch.column("found").to_pylist(), ends, ends[1:]):
                step = np.zeros(b - a + 1, np.int64)
                for stretch in found:
                    runs = np.array(stretch["runs"], np.int64).reshape(-1, 2) + stretch["at"]
                    np.add.at(step, runs[:, 0], 1)
                    np.add.at(step, runs[:, 1] + width - 1, -1)
                gone = np.cumsum(step[:-1]) > 0
                rows.append((key, int(gone.sum()), len(_runs(gone)) // 2, hashlib.sha256(data[a:b][~gone].tobytes()).hexdigest(),
                             data[a:b][~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["text_key", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeated_text(docs: DataFrame, width: int = WIDTH, part: int = PART, most_rows: int = MOST_ROWS) -> DataFrame:
    """``docs`` (doc_id, text) without the passages of at least ``width`` bytes that occur elsewhere.

    Texts are UTF-8 bytes, null is empty, matches end at a text's ends, and all
    occurrences go, also those in the same text.  Returns per row doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the
    bytes left) and kept, the bytes left, or null where nothing was removed.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).withColumn(
        "text_key", F.unhex(F.sha2("text", 256)))
    named = saved(rows.mapInArrow(
        _name_texts(width, part), "text_key binary, doc_id bigint, names array<bigint>, times array<bigint>"), "named-texts")
    # equal texts are one from here on; the one with the smallest id stands for them
    texts = named.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "names", "times")).alias("r")).select(
        "text_key", "copies", "r.doc_id", F.explode(F.arrays_zip("r.names", "r.times")).alias("n")).select(
        "text_key", "copies", "doc_id", F.col("n.names").alias("name"), (F.col("n.times") * F.col("copies")).alias("times"))
    repeated = texts.groupBy("name").agg(F.sum("times").alias("n")).filter("n > 1").select("name")
    wanted = texts.join(repeated, "name").groupBy("text_key", "copies", "doc_id").agg(F.collect_list("name").alias("again"))
    source = rows.withColumnRenamed("text_key", "_key").withColumnRenamed("doc_id", "_id")
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    held = saved(source.join(wanted, same).select("text_key", "copies", "again", "text"), "texts-with-repeats")
    stretches = _stretches(held, width, part)
    found = _repeated_runs(stretches, width, part, most_rows)
    placed = stretches.select("text_key", "stretch_key", "at").join(found.filter(F.size("runs") > 0), "stretch_key")
    spans = placed.groupBy("text_key").agg(F.collect_list(F.struct("at", "runs")).alias("found"))
    # texts that were repeated row by row are one text
    cleaned = held.select("text_key", "text").dropDuplicates(["text_key"]).join(spans, "text_key").mapInArrow(
        _remove(width), "text_key binary, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    none = F.lit(0).cast("bigint")
    return rows.select("doc_id", "text_key", F.length("text").cast("bigint").alias("n_bytes")).join(
        cleaned, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", F.lower(F.hex("text_key"))).alias("kept_sha256"), "kept")


def find_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages of 400 bytes take from each text of the whole ``documents`` table."""
    return remove_repeated_text(read_table(spark, root, "documents")).drop("kept")
