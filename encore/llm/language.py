"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a sample of labelled texts;
it recognises every string inside them, of any length.  A text is parsed
against an automaton by taking the longest known string again and again.  Text
in the automaton's own language falls into few long phrases, other text into
many short ones, so the language with the fewest phrases, weighted by the cost
of naming one, wins.  Only letters count: all between two words is one space.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.batches import text_slices
from encore.llm.tables import read_table

#: The models hold about this many characters of whole labelled texts of each language.
LEARN_CHARS = 60_000
#: Texts count as at least this long when they are drawn, so that their number is bounded too.
LEAST_CHARS = 20
FOLDS = 5
UNDETERMINED = "und"
#: Texts are parsed in stretches of this many letters and spaces, all at once; phrases end with them.
STRETCH = 512
#: Characters are told apart by codes: 0 is all between words, the most frequent letters have their own, others share.
CODES = 64
OWN_CODES = 48


class SuffixAutomaton:
    """All substrings of a sequence, as transitions from state 0."""

    def __init__(self, text: Sequence):
        self.next: list[dict] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            state = len(self.next)
            self.next.append({})
            link.append(0)
            length.append(length[last] + 1)
            at, last = last, state
            while at >= 0 and char not in self.next[at]:
                self.next[at][char] = state
                at = link[at]
            if at < 0:
                continue
            target = self.next[at][char]
            if length[target] != length[at] + 1:
                # the target also ends longer strings: split off the short ones
                copy = len(self.next)
                self.next.append(dict(self.next[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and self.next[at].get(char) == target:
                    self.next[at][char] = copy
                    at = link[at]
                target = copy
            link[state] = target


class Models:
    """The automata of all languages as one list of transitions, to parse many texts at once.

    Most states know a single letter, so only known transitions are stored: a
    state has one bit for each code that it knows, and the place of its targets.
    """

    def __init__(self, learned: dict[str, str]):
        self.langs = sorted(learned)
        often = [c for c, _ in Counter(c for t in learned.values() for c in t.lower() if c.isalpha()).most_common(OWN_CODES)]
        shared = CODES - 1 - len(often)
        self.codes = np.zeros(0x110000, np.uint8)
        letters = [i for i in range(0x110000) if chr(i).isalpha()]
        own = {c: 1 + i for i, c in enumerate(often)}
        self.codes[letters] = [own.get(chr(i).lower()[0]) or 1 + len(often) + ord(chr(i).lower()[0]) % shared for i in letters]
        # state 0 knows no string at all
        known, targets, roots, size = [np.zeros(1, np.uint64)], [np.zeros(1, np.int32)], [], 1
        for lang in self.langs:
            after = SuffixAutomaton(self.encode([learned[lang]])[0].tolist()).next
            known.append(np.fromiter((sum(1 << code for code in steps) for steps in after), np.uint64, len(after)))
            # highest code first
            targets.append(np.fromiter((size + steps[code] for steps in after for code in sorted(steps, reverse=True)), np.int32))
            roots.append([size + after[0][code] if code in after[0] else 0 for code in range(CODES)])
            size += len(after)
        self.known, self.targets = np.concatenate(known), np.concatenate(targets)
        self.roots = np.array(roots, np.int32).reshape(-1, CODES).T
        # the targets of a state stand right after this place
        degrees = np.bitwise_count(self.known).astype(np.int32)
        self.before = np.cumsum(degrees, dtype=np.int32) - degrees
        self.bits = np.array([math.log2(len(learned[k]) + 2) for k in self.langs])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all texts, each starting and ending with 0 and with one 0 between words, and where each starts."""
        codes = self.codes[np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum([0, *(len(t) + 2 for t in texts)])
        kept = codes > 0
        kept[1:] |= codes[:-1] > 0
        kept[starts[:-1]] = True
        return codes[kept], np.r_[0, np.cumsum(kept)][starts]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """For each text and language, the number of longest known strings that the text falls into.

        An unknown letter is one of its own; a text without letters has none.
        """
        codes, starts = self.encode(texts)
        sizes = np.diff(starts)
        sizes[sizes == 1] = 0
        rows = -(-sizes // STRETCH)
        first = np.cumsum(rows) - rows
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        stretches = np.full((STRETCH, rows.sum()), -1, np.int8)
        stretches[place % STRETCH, first[text] + place // STRETCH] = codes[starts[text] + place]
        # long stretches first, so that a step takes those that still go on
        order = np.argsort(-(stretches >= 0).sum(0), kind="stable")
        stretches = stretches[:, order]
        going = (stretches >= 0).sum(1)
        counts, state = np.zeros((len(order), len(self.langs)), np.int64), np.zeros((len(order), len(self.langs)), np.int32)
        for n, step in zip(going, stretches):
            # the bits of this code and all higher ones
            known = self.known[state[:n]] >> step[:n, None].astype(np.uint64)
            ended = (known & np.uint64(1)) == 0
            counts[:n] += ended
            state[:n] = np.where(ended, self.roots[step[:n]], self.targets[self.before[state[:n]] + np.bitwise_count(known)])
        total = np.zeros((len(texts), len(self.langs)), np.int64)
        np.add.at(total, np.repeat(np.arange(len(texts)), rows)[order], counts)
        return total


def fold(doc_id: str = "doc_id") -> Column:
    """The fold of a document, by the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def learn_languages(labelled: DataFrame, chars: int = LEARN_CHARS) -> dict[str, str]:
    """A sample of running text for each language of ``labelled`` (text, lang).

    Whole texts are drawn by their hash, copies once, as long as about
    ``chars`` characters hold them; of a language whose texts are all longer,
    the shortest is taken.  Every language with a letter in its texts is learned.
    """
    texts = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("key"))
    # the texts are chosen by hash and length; only those chosen are moved
    sizes = texts.groupBy("lang", "key").agg(F.min(F.length("text")).alias("size"))
    fitting = sizes.join(sizes.groupBy("lang").agg(F.min("size").alias("least")), "lang").filter(
        F.col("size") <= F.greatest(F.lit(chars // 4), "least"))
    order = Window.partitionBy("lang").orderBy("key")
    first = fitting.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= max(1, chars // LEAST_CHARS))
    chosen = first.withColumn("end", F.sum("size").over(order)).filter(F.col("end") - F.col("size") < chars)
    held = texts.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"], "left_semi").groupBy("lang", "key").agg(
        F.min("text").alias("text"))
    sample = F.transform(F.array_sort(F.collect_list(F.struct("key", "text"))), lambda r: r["text"])
    return {lang: text for lang, text in held.groupBy("lang").agg(F.array_join(sample, " ")).collect()}


_MODELS: dict[str, Models] = {}


def models(learned: dict[str, str]) -> Models:
    """The models of these samples, built once per Python worker."""
    key = repr(sorted(learned.items()))
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = Models(learned)
    return _MODELS[key]


def predict_language(docs: DataFrame, learned: dict[str, str]) -> DataFrame:
    """``docs`` with lang_pred and score, from the whole ``text`` alone.

    lang_pred is a key of ``learned``, or ``und`` with score 0 when the text is
    null or has no letter, or nothing was learned.  score is near 1 when the
    other languages need many more phrases, and near 0.5 when the runner-up
    needs as many.  Equal texts get equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = models(learned)
        for batch in text_slices(batches, "text"):
            found = []
            for total in known.phrases([t or "" for t in batch.column("text").to_pylist()]) * known.bits:
                if not total.any():
                    found.append((UNDETERMINED, 0.0))
                    continue
                best, other = int(total.argmin()), np.sort(total)[1] if len(total) > 1 else math.inf
                found.append((known.langs[best], float(1 - total[best] / (total[best] + other))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(run, schema)


def fill_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, and any others) whose text has a language; a null ``lang`` is filled with it.

    The languages are learned from the rows' own labels.  Without any, each
    text with a letter stays, its ``lang`` null.
    """
    learned = learn_languages(docs.select("text", "lang"))
    found = predict_language(docs.select("text", F.struct(*docs.columns).alias("row")), learned or {"any": " a "})
    lang = F.coalesce("row.lang", F.col("lang_pred") if learned else F.lit(None).cast("string"))
    return found.filter(F.col("lang_pred") != UNDETERMINED).withColumn("row", F.col("row").withField("lang", lang)).select("row.*")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each row of ``documents``; a fifth of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    learned = learn_languages(docs.filter(fold() != 0).select("text", "lang"))
    rows = docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "text")
    return predict_language(rows, learned).drop("text")
