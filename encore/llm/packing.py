"""Pack tokenised documents into fixed-length training sequences by best-fit decreasing.

Documents longer than a sequence are cut into full ones and a shorter first
piece.  The pieces meet in large groups; each group places them by falling
length, every piece into the open sequence with the least room that still
holds it.  A segment tree over room sizes finds that sequence in logarithmic
time.  Only lengths are shuffled, never token ids, and a group's size is fixed,
so memory does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import sorted_groups, text_slices
from encore.llm.tables import read_table, saved
from encore.llm.tokens import coder, default_tokenizer

LENGTH = 1024
END = 2
GROUP = 100_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenSequences:
    """Open sequences by the room they have left, with a segment tree over the room sizes in use."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the smallest room of at least ``least``; None when there is none."""
        node = least + self.leaves
        while not self.used[node]:
            # up to the next subtree on the right, then down again
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return room, sequence


def best_fit(lengths: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for pieces of 1 to ``length`` tokens."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, made = OpenSequences(length), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = rooms.take(size)
        if found is None:
            found, made = (length, made), made + 1
        room, number = found
        sequence[i], offset[i] = number, length - room
        if room > size:
            rooms.add(room - size, number)
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Token pieces of each row of ``docs`` (doc_id, text): its ids and the ``end`` id, in pieces of at most ``length``.

    Only the first piece of a document may be shorter.  Returns doc_id, piece
    (from 0), start, length and ids_crc32, the unsigned CRC-32 of the piece's
    ids as little-endian 32-bit numbers.  A null text is empty: one piece with
    the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, last = coder(tokenizer), np.array([end], "<u4").tobytes()
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(bpe.ids(text or "") + last)
                total = len(ids) // 4
                first = total % length or length
                for piece, stop in enumerate(range(first, total + 1, length)):
                    start = max(0, stop - length) if piece else 0
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, PIECES)


def pack_pieces(pieces: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length``; each sequence is filled from 0 without gaps."""
    pieces = saved(pieces, "token-pieces")
    groups = max(1, -(-pieces.count() // group))
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "_group"):
            numbers = table.column("_group").to_numpy()
            lengths = table.column("length").to_numpy()
            ids, offsets = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(cuts, cuts[1:]):
                sequence, offsets[a:b] = best_fit(lengths[a:b], length)
                ids[a:b] = (numbers[a] << 32) + sequence
            yield from table.select(columns).append_column("sequence_id", pa.array(ids)).append_column(
                "offset", pa.array(offsets)).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    spread = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(groups)).alias("_group")
    return pieces.select("*", spread).repartition(groups, "_group").sortWithinPartitions("_group").mapInArrow(
        run, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Where each token piece of ``docs`` (doc_id, text) stands in the packed training sequences."""
    return pack_pieces(cut_documents(docs, tokenizer, length, end), length)


def pack_corpus(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The packing of the whole ``documents`` table."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer or default_tokenizer())
