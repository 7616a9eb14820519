"""Byte-level BPE with exact token counts at every prefix of a text.

A text falls into chunks at single spaces between other characters: no token
crosses such a space from the left, so chunks are encoded independently.  For
each distinct chunk a dynamic program over its bytes finds, for every prefix,
the one last token that a valid encoding can end with; the count at a prefix
is one more than the count where that token begins.  The table of a chunk is
kept while a task runs.  The counts of a document's prefixes are sums of table
entries: how many tokens a truncated text has, or where a token budget ends,
is answered without encoding anything again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.batches import text_slices
from encore.llm.tables import read_table

LIMIT = 512
KNOWN_CHUNKS = 800_000
KNOWN_CHARS = 16_000_000
# how byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = regex.compile(PIECES)
CONTRACTION = re.compile("'(re|ve|ll)")
BREAK = re.compile(r"(?<=\S) (?=\S)")
WHITE = regex.compile(r"\s+")
OTHER_SPACES = "\t\n\x0b\x0c\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
# all libraries class these characters alike; the tokenizer itself cuts text with others into pieces
PLAIN = re.compile(r"[\x00-\x1b\x20-\x84\x86-ɏ‐-‧€]*")


def _byte_names() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class BytePairs:
    """A byte-level BPE vocabulary read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = _byte_names()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(names[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.special = special
        self.mark = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.coder = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens=special)
        self.library = Tokenizer.from_file(path)
        self.texts = {i: token for token, i in self.ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.tables: dict[str, bytes | array] = {}
        self.totals: dict[str, int] = {}
        self.held = 0

    def plain(self, text: str) -> bool:
        return PLAIN.fullmatch(text) is not None and not self.mark.search(text)

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The text cut before each single space between other characters; joining by a space restores it."""
        wide = "  " in text or text[:1] == " " or text[-1:] == " " or any(
            c + " " in text or " " + c in text for c in OTHER_SPACES if c in text)
        return BREAK.split(text) if wide else text.split(" ")

    # ids

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if not self.plain(text):
            return _packed(self.library.encode(text, add_special_tokens=False).ids)
        return self.coder.encode_to_numpy(text).astype("<u4").tobytes()

    # counts

    def _merge(self, text: bytes) -> list[bytes]:
        """The tokens of a short text: join the pair with the lowest rank until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while True:
            rank, i = min(((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(pairwise(parts))),
                          default=(len(self.ranks), 0))
            if rank == len(self.ranks):
                return parts
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _joins(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side, that is, their text encodes to just these two."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) > KNOWN_CHUNKS:
                self.pairs.clear()
            both = self.texts[left] + self.texts[right]
            found = self.pairs[left, right] = both not in self.ranks and (
                self.coder.encode_ordinary(both.decode()) == [left, right] if both.isascii()
                else self._merge(both) == [self.texts[left], self.texts[right]])
        return found

    def piece_counts(self, piece: str) -> list[int]:
        """Token counts at every character of one piece, from its start to its end."""
        text, ranks, pairs = piece.encode(), self.ranks, self.pairs
        counts, last, begin = [0], [0], 0
        for end in range(1, len(text) + 1):
            # one token fits; it mostly goes on from where the one before began, or is the new byte
            token = ranks.get(text[begin:end])
            if token is None or begin and not pairs.get((last[begin], token)) and not self._joins(last[begin], token):
                for begin in range(end - 1, -1, -1):
                    token = ranks.get(text[begin:end])
                    if token is not None and (not begin or pairs.get((last[begin], token)) or self._joins(last[begin], token)):
                        break
            counts.append(counts[begin] + 1)
            last.append(token)
        return counts if len(text) == len(piece) else [counts[0], *(counts[n] for n in accumulate(len(c.encode()) for c in piece))]

    def _pieces(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def chunk_counts(self, chunk: str) -> list[int]:
        """Token counts at every character of a chunk, each that of the text up to there on its own."""
        plain = PLAIN.fullmatch(chunk)
        if plain and chunk[1:].isalpha() and chunk[:1] == " ":
            return self.piece_counts(chunk)
        counts, base, space = [0], 0, ""
        for piece in CUT.findall(chunk) if plain else self._pieces(chunk):
            own = self.piece_counts(piece)
            after = [base + n for n in own[1:]] if base else own[1:]
            if piece[0] == "'" and CONTRACTION.fullmatch(piece):  # cut short, it is a sign and a word
                after[1] = base + 2
            if space and WHITE.match(piece):  # a text that ends here ends in one piece of white space
                after[0] = base - self.piece_counts(space)[-1] + self.piece_counts(space + piece[0])[-1]
            base += own[-1]
            counts += after
            space = piece if WHITE.fullmatch(piece) else ""
        return counts

    def _learn(self, chunks: list[str]) -> None:
        """Store the tables of chunks that follow a space."""
        if len(self.tables) > KNOWN_CHUNKS or self.held > KNOWN_CHARS:
            self.tables.clear()
            self.totals.clear()
            self.held = 0
        for chunk in chunks:
            if chunk not in self.tables:
                table = self.chunk_counts(" " + chunk)
                self.totals[chunk] = table[-1]
                self.tables[chunk] = bytes(table) if len(table) < 256 else array("I", table)
                self.held += len(chunk)

    def prefix_counts(self, text: str) -> list[int]:
        """The exact token count of every prefix of a text, by length in characters (the last is the whole text's)."""
        if self.mark.search(text):
            return self._marked_counts(text)
        first, *rest = self.chunks(text)
        self._learn(rest)
        counts = self.chunk_counts(first)
        for chunk in rest:
            base = counts[-1]
            counts += [base + n for n in self.tables[chunk][1:]]
        return counts

    def _marked_counts(self, text: str) -> list[int]:
        """Prefix counts of a text with special strings: each is one token, but cut short it is ordinary text."""
        counts, base, start = [0], 0, 0
        for mark in self.mark.finditer(text):
            own = self.prefix_counts(text[start : mark.end() - 1])
            counts += [base + n for n in own[1:]]
            base += own[mark.start() - start] + 1
            counts.append(base)
            start = mark.end()
        return counts + [base + n for n in self.prefix_counts(text[start:])[1:]]

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the whole text, and the length in characters of its longest prefix within ``budget`` tokens."""
        if self.mark.search(text):
            counts = self.prefix_counts(text)
            return counts[-1], len(text) if counts[-1] <= budget else max(n for n, count in enumerate(counts) if count <= budget)
        first, *rest = self.chunks(text)
        table = self.chunk_counts(first)
        try:
            total = table[-1] + sum(map(self.totals.__getitem__, rest))
        except KeyError:
            self._learn(rest)
            total = table[-1] + sum(map(self.totals.__getitem__, rest))
        if total <= budget:
            return total, len(text)
        tokens = length = fits = 0
        for table in chain([table], map(self.tables.__getitem__, rest)):
            if tokens >= budget:
                break
            if tokens + max(table) <= budget:
                fits = length + len(table) - 1
            else:
                fits = length + max(n for n, count in enumerate(table) if tokens + count <= budget)
            tokens, length = tokens + table[-1], length + len(table) - 1
        return total, fits


_CODERS: dict[str, BytePairs] = {}


def coder(path: str) -> BytePairs:
    """The vocabulary of ``path``, read once per Python worker."""
    if path not in _CODERS:
        _CODERS[path] = BytePairs(path)
    return _CODERS[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Exact token counts of the whole text of each row of ``docs`` (doc_id, text); a null text is empty.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit and fitting_chars,
    the length of the longest prefix of at most ``limit`` tokens.  ``tokenizer``
    is the path of a byte-level BPE file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(tokenizer)
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [bpe.measure(t, limit) for t in texts]
            tokens = pa.array([n for n, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), tokens,
                pa.array([n > limit for n, _ in found]), pa.array([n for _, n in found], pa.int64()),
            ], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint")


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_corpus_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts over the whole ``documents`` table."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer or default_tokenizer())
