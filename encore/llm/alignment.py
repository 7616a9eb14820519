"""Align the tokens of two tokenizers and count which ids they link corpus-wide.

Both tokenizers cut the same bytes.  Where tokens of both end, the text falls
into groups; tokens of a group whose bytes overlap are linked.  How often two
ids are linked in the whole corpus tells which links of a document are usual.

Counting works like an external sort.  Every task turns its documents into
runs: records of (pair of ids, document), sorted by the second tokenizer's id
and compressed.  A run also keeps its pair totals, split by that id, and only
these travel: each part of the ids merges the runs with a heap, so that all
totals of a pair stand side by side and all pairs of an id follow each other,
which gives the counts and the highest one.  The counts then stream back to
the runs, which add them up for their documents.  A pair that stands in most
documents is one small entry per run.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.batches import text_buffer, text_slices
from encore.llm.tables import read_table, saved
from encore.llm.tokens import PLAIN, coder, default_tokenizer

SPACE_MARK = "▁"
RUN_BYTES = 8 << 20
#: Each part of the ids merges about this many runs' entries at a time, in passes of at most MERGED runs.
PARTS = 64
MERGED = 512
DOCUMENT = "struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>"


def _joined(names: pa.Array, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids of several texts, the names they stand for as one buffer, the end of each name and of each text there."""
    every = np.concatenate([np.zeros(0, np.int64), *ids])
    data, ends = text_buffer(names.take(pa.array(every)))
    return every, data, ends[1:], ends[np.cumsum([0, *map(len, ids)])]


class Aligner:
    """Both tokenizers, with the bytes of their ids, to align whole texts in bulk."""

    def __init__(self, byte_pairs: str, pieces: str):
        self.plain = coder(byte_pairs).coder
        self.library = Tokenizer.from_file(byte_pairs)
        self.library.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        known = coder(byte_pairs).texts
        left = [known.get(i, b"") for i in range(self.library.get_vocab_size())]
        right = [self._piece_bytes(i) for i in range(self.pieces.vocab_size())]
        self.names = [pa.array(side, pa.binary()) for side in (left, right)]
        # ids as text, followed by what separates them from the next one
        self.count = max(len(left), len(right))
        self.written = pa.array([f"{i}{after}" for after in ",|;" for i in range(self.count)])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def _encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int64)
        if PLAIN.fullmatch(text):
            return self.plain.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        return np.array(self.library.encode(" " + text, add_special_tokens=False).ids, np.int64)

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """For each text (tokens of both sides, groups, links, digest of the groups); the id pair and text number of all links."""
        ids = [list(map(self._encode, texts)), [np.array(x, np.int64) for x in self.pieces.encode(texts, num_threads=1)]]
        whole = [f" {t}".encode() if t else b"" for t in texts]
        for side, names in zip(ids, self.names):
            _, data, _, ends = _joined(names, side)
            for i, text in enumerate(whole):
                if data[ends[i] : ends[i + 1]].tobytes() != text:
                    ids[0][i] = ids[1][i] = np.zeros(0, np.int64)
                    whole[i] = None
        (a, _, a_ends, texts_end), (b, _, b_ends, _) = (_joined(names, side) for side, names in zip(ids, self.names))
        # bit 0: a token of side a ends at this byte, bit 1: one of side b; each stretch between ends is a link
        marks = np.zeros(texts_end[-1] + 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] |= 2
        at = np.flatnonzero(marks)
        ended = marks[at]
        first, second = ended & 1, ended >> 1
        pair = (b[np.cumsum(second, dtype=np.int64) - second] << 32) + a[np.cumsum(first, dtype=np.int64) - first]
        links = np.searchsorted(at, texts_end, "right")
        groups = np.r_[0, np.cumsum(ended == 3)][links]
        # the groups as text: a token stands behind those of all groups before, side a before side b
        a_last, b_last = marks[a_ends] == 3, marks[b_ends] == 3
        a_starts, b_starts = np.r_[0, np.flatnonzero(a_last) + 1], np.r_[0, np.flatnonzero(b_last) + 1]
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_starts[np.cumsum(a_last) - a_last]] = a + self.count * a_last
        codes[np.arange(len(b)) + a_starts[np.cumsum(b_last) - b_last + 1]] = b + 2 * self.count * b_last
        sizes = [list(map(len, side)) for side in ids]
        data, ends = text_buffer(self.written.take(pa.array(codes)))
        cuts = ends[np.cumsum([0, *map(sum, zip(*sizes))])].tolist()
        digests = [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(cuts, cuts[1:])]
        return (list(zip(*sizes, np.diff(groups).tolist(), np.diff(links).tolist(), digests)), pair,
                np.repeat(np.arange(len(texts)), np.diff(links)))


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one compressed block."""
    table = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_batch(table)
    return zstandard.ZstdCompressor(level=1).compress(sink.getvalue())


def _unpack(block: bytes) -> list[np.ndarray]:
    with pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(block)) as found:
        return [c.to_numpy() for c in found.read_all().columns]


def records(pair: list[np.ndarray], doc: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, document, number of links), by pair and document, from the links of documents in their order."""
    pairs, docs = np.concatenate([np.zeros(0, np.int64), *pair]), np.concatenate([np.zeros(0, np.int64), *doc])
    order = np.argsort(pairs, kind="stable")
    pairs, docs = pairs[order], docs[order]
    new = np.flatnonzero(np.r_[len(pairs) > 0, (pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1])])
    return pairs[new], docs[new], np.diff(np.r_[new, len(pairs)])


def aligned_runs(docs: DataFrame, byte_pairs: str, pieces: str, run_bytes: int = RUN_BYTES, parts: int = PARTS) -> DataFrame:
    """Runs of ``docs`` (doc_id, text): a row with the documents and their records, and rows with the pair totals.

    ``part`` is null for the former, else the remainder of the second side's
    id; both pair lists are sorted by that id, then by the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, schema = Aligner(byte_pairs, pieces), pa.schema(
            [("run", pa.int64()), ("part", pa.int32()), ("block", pa.binary()), ("docs", pa.list_(pa.struct(
                [(n, pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [("groups_sha256", pa.string())])))])
        number = TaskContext.get().partitionId() << 32

        def rows() -> pa.RecordBatch:
            pair, doc, links = records(pairs, numbers)
            names, first = np.unique(pair, return_index=True)
            totals = np.add.reduceat(links, first) if len(first) else links
            part = (names >> 32) % parts
            found = [{"run": number, "part": None, "block": _pack(pair, doc.astype(np.int32), links), "docs": [
                dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), d)) for d in held]}]
            for k in np.unique(part).tolist():
                found.append({"run": number, "part": k, "block": _pack(names[part == k], totals[part == k]), "docs": None})
            return pa.RecordBatch.from_pylist(found, schema)

        held, pairs, numbers, size = [], [], [], 0
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found, pair, doc = aligner.align(texts)
            pairs.append(pair)
            numbers.append(doc + len(held))
            held += [(i, *f) for i, f in zip(batch.column("doc_id").to_pylist(), found)]
            size += sum(map(len, texts))
            if size >= run_bytes:
                yield rows()
                held, pairs, numbers, size, number = [], [], [], 0, number + 1
        if held:
            yield rows()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, f"run bigint, part int, block binary, docs array<{DOCUMENT}>")


def _entries(block: bytes) -> Iterator[tuple[int, int]]:
    pair, links = _unpack(block)
    return zip(pair.tolist(), links.tolist())


def merge_runs(blocks: list[bytes]) -> bytes:
    """One run with the totals of the pairs of several, merged in order with a heap."""
    pairs, totals = [], []
    for pair, same in groupby(heapq.merge(*map(_entries, blocks)), itemgetter(0)):
        pairs.append(pair)
        totals.append(sum(map(itemgetter(1), same)))
    return _pack(np.array(pairs, np.int64), np.array(totals, np.int64))


def pair_counts(runs: DataFrame, merged: int = MERGED) -> DataFrame:
    """The corpus-wide totals of all id pairs by ``part``, merged from the runs in one or more passes."""
    totals = runs.filter("part IS NOT NULL").select("part", "run", "block")
    count = runs.filter("part IS NULL").count()

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"part": table.column("part")[:1], "run": table.column("run")[:1],
                         "block": pa.array([merge_runs(table.column("block").to_pylist())], pa.binary())})

    while True:
        groups = -(-count // merged)
        totals = totals.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(max(1, groups))))
        totals = totals.groupBy("part", "run").applyInArrow(merge, "part int, run bigint, block binary")
        if groups <= 1:
            return totals.select("part", F.col("block").alias("counts"))
        count = groups


def _usual(pair: np.ndarray, total: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each of a run's ``own`` pairs, and whether no pair of the same second id has a higher one."""
    side = pair >> 32
    first = np.flatnonzero(np.r_[True, side[1:] != side[:-1]])
    highest = np.repeat(np.maximum.reduceat(total, first), np.diff(np.r_[first, len(side)]))
    at = np.searchsorted(pair, own)
    return total[at], total[at] == highest[at]


def align_tokenizers(docs: DataFrame, byte_pairs: str, pieces: str, run_bytes: int = RUN_BYTES, parts: int = PARTS,
                     merged: int = MERGED) -> DataFrame:
    """Token alignment of each row of ``docs`` (doc_id, text) and how usual its links are in all of them.

    ``byte_pairs`` is the path of a byte-level BPE file (side a, reads a space
    and the text), ``pieces`` that of a piece model (side b, adds the space
    itself).  Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose
    count is the highest of their b id), count_sum (counts of all links) and
    groups_sha256.  A text that is null, empty, or not restored by the bytes of
    both sides' tokens has zeros and an empty groups_sha256.  Repeated rows
    count each time.
    """
    runs = saved(aligned_runs(docs, byte_pairs, pieces, run_bytes, parts), "aligned-runs")

    def look_up(own: pa.Table, counted: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own.select(["run", "block"])
        pair, total = _unpack(counted.column("counts")[0].as_py())
        found = [_unpack(block)[0] for block in own.column("block").to_pylist()]
        return pa.table({"run": own.column("run"), "block": pa.array([_pack(p, *_usual(pair, total, p)) for p in found], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        docs = next(filter(None, table.column("docs").to_pylist()))
        pair, doc, links = _unpack(next(filter(None, table.column("block").to_pylist())))
        usual = [_unpack(c) for c in table.column("counts").to_pylist() if c]
        sums = np.zeros((2, len(docs)), np.int64)
        if usual:
            own, count, best = map(np.concatenate, zip(*usual))
            order = np.argsort(own)
            at = order[np.searchsorted(own, pair, sorter=order)]
            np.add.at(sums[0], doc, links * best[at])
            np.add.at(sums[1], doc, links * count[at])
        return pa.Table.from_pylist([{**d, "n_best": b, "count_sum": c} for d, b, c in zip(docs, *sums.tolist())], schema=pa.schema(
            [(n, pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [("groups_sha256", pa.string())]))

    # the counts of a part go to each group of its runs, so that no task meets all runs
    groups = F.lit(max(1, -(-runs.filter("part IS NULL").count() // merged))).cast("bigint")
    own = runs.filter("part IS NOT NULL").select("part", F.pmod(F.xxhash64("run"), groups).alias("group"), "run", "block")
    counted = pair_counts(runs, merged).select("part", F.explode(F.sequence(F.lit(0).cast("bigint"), groups - 1)).alias("group"), "counts")
    back = own.groupBy("part", "group").cogroup(counted.groupBy("part", "group")).applyInArrow(look_up, "run bigint, block binary")
    rows = runs.filter("part IS NULL").select("run", "block", "docs").unionByName(
        back.select("run", F.col("block").alias("counts")), allowMissingColumns=True)
    return rows.groupBy("run").applyInArrow(
        add_up, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")


def align_corpus(spark: SparkSession, root: str, byte_pairs: str | None = None, pieces: str | None = None) -> DataFrame:
    """The alignment over the whole ``documents`` table; files default to those in the folder that ``TOKENIZER_DIR`` names."""
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, root, "documents"), byte_pairs or default_tokenizer(), pieces)
