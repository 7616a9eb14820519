"""Fingerprints of documents: bottom-k sketches of their shingle hashes.

A fingerprint holds the smallest hashes of a text's distinct word shingles.
Fingerprints of parts can be merged into that of the whole, and two of them
tell how much their texts resemble each other, how much of one is contained in
the other and how many distinct shingles a text has.  Texts with fewer
shingles than a fingerprint holds are compared exactly.  All of it is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.quality import SPACE, SPACES
from encore.llm.tables import read_table

SHINGLE = 5
KEEP = 128
HASHES = 1 << 63
#: Neighbours are found in ranges of ids: about this many documents each, and longer ones beyond this many ranges.
RANGE_ROWS = 200
MOST_RANGES = 100_000


def with_sketch(rows: DataFrame, text: str, name: str, size: int = SHINGLE, keep: int = KEEP) -> DataFrame:
    """``rows`` with a column ``name``: the ``keep`` smallest hashes of the ``size``-word shingles of column ``text``.

    Words are runs of characters other than space and x09 to x0D, in lower
    case.  A text with fewer words is one shingle; without words, or null, it
    has none.
    """
    words, trimmed = F.col("_words"), F.btrim(F.lower(text), F.lit(SPACES))
    found = rows.withColumn("_words", F.when(trimmed != "", F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>")))
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))
    hashes = F.transform(places, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + k) for k in range(size)]), 1))
    return found.withColumn(name, F.slice(F.sort_array(F.array_distinct(hashes)), 1, keep)).drop("_words")


def merged(a: Column, b: Column, keep: int = KEEP) -> Column:
    """The sketch of two texts together; complete when both sketches are."""
    complete = (F.size(a) < keep) & (F.size(b) < keep)
    return F.slice(F.sort_array(F.array_union(a, b)), F.lit(1), F.when(complete, F.lit(2 * keep)).otherwise(F.lit(keep)))


def distinct_shingles(sketch: Column, keep: int = KEEP) -> Column:
    """Number of distinct shingles: exact below ``keep``, else estimated from the largest hash kept."""
    spread = F.element_at(sketch, -1) / F.lit(float(HASHES))
    return F.when(F.size(sketch) < keep, F.size(sketch).cast("double")).otherwise((F.size(sketch) - 1) / spread)


def resemblance(a: Column, b: Column, keep: int = KEEP) -> Column:
    """Estimated share of shingles that two texts have in common, of all they have; 1 for equal sketches."""
    both = merged(a, b, keep)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(a == b, F.lit(1.0)).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, keep: int = KEEP) -> Column:
    """Estimated share of the first text's shingles that the second one has too; 1 when it has none."""
    together = distinct_shingles(merged(a, b, keep), F.when((F.size(a) < keep) & (F.size(b) < keep), 2 * keep).otherwise(keep))
    part = resemblance(a, b, keep) * together / distinct_shingles(a, keep)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(part, F.lit(1.0)))


def written(sketch: Column) -> Column:
    """A sketch as text: its hashes, eight bytes each, in base 64."""
    digits = F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")


def read_sketch(fingerprint: Column) -> Column:
    """The sketch that ``written`` turned into text."""
    digits = F.hex(F.unbase64(fingerprint))
    places = F.when(F.length(digits) > 0, F.sequence(F.lit(1), F.length(digits), F.lit(16))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.conv(F.substr(digits, i, F.lit(16)), 16, 10).cast("bigint"))


def merge_fingerprints(parts: DataFrame, by: str, sketch: str = "sketch", keep: int = KEEP) -> DataFrame:
    """One sketch for each value of ``by``, from the sketches of its parts (documents of a source, pieces of a text).

    Equal hashes merge before the shuffle and each task passes on only the
    smallest ones, so a value may hold most of the rows.
    """
    hashes = parts.select(by, F.explode_outer(sketch).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(by).orderBy(F.asc_nulls_last("_hash")))
    lowest = hashes.withColumn("_place", place).filter(F.col("_place") <= keep)
    return lowest.groupBy(by).agg(F.array_sort(F.collect_list("_hash")).alias(sketch))


def _range_starts(docs: DataFrame, rows: int) -> tuple[list[int], int]:
    """Ids at which ranges begin, ascending: the smallest id, and ids drawn by their hash."""
    count, first = docs.agg(F.count(F.lit(1)), F.min("_id")).first()
    rate = max(rows, count // MOST_RANGES)
    drawn = docs.filter(F.pmod(F.xxhash64("_id"), F.lit(rate)) == 0).select("_id").distinct()
    return sorted({first, *(r[0] for r in drawn.collect())} - {None})


def with_next_text(docs: DataFrame, rows: int = RANGE_ROWS) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text`` and ``next_sketch``, of the document with the next larger doc_id.

    After the last document comes the first.  Rows without a doc_id stand
    before all others, rows with the same one in the order of their texts.
    Documents meet in ranges of ids; the first of a range also stands at the
    end of the range before, so each text is shuffled once.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-HASHES)).alias("_id"))
    starts = _range_starts(docs, rows)
    if not starts:
        return with_sketch(docs, "text", "sketch").select("doc_id", "text", "sketch", F.col("text").alias("next_text"),
                                                          F.col("sketch").alias("next_sketch"))
    known, at = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), F.col("_range")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))])
    # binary search for the last range that starts at or before the id
    found = F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(known, i + step) <= F.col("_id"), i + step).otherwise(i))
    ranged = docs.withColumn("_range", found)
    before = F.struct(F.pmod(at - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("copy"), (at == 0).alias("wrap"))
    own = F.struct(at.alias("range"), F.lit(False).alias("copy"), F.lit(False).alias("wrap"))
    places = F.when(F.get(known, at) == F.col("_id"), F.array(own, before)).otherwise(F.array(own))
    ranged = ranged.select("doc_id", "text", "_id", F.explode(places).alias("_place")).select("doc_id", "text", "_id", "_place.*")
    ranged = with_sketch(ranged.repartition("range"), "text", "sketch")
    order = Window.partitionBy("range").orderBy("wrap", "copy", "_id", "text")
    return ranged.select(
        "doc_id", "text", "sketch", "copy", F.lead("text").over(order).alias("next_text"),
        F.lead("sketch").over(order).alias("next_sketch")).filter(~F.col("copy")).drop("copy")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each row of ``docs`` (doc_id, text) and of an edited version of its text; a null text is empty.

    The edited text has its last quarter of characters replaced by as many
    from the start of the next document, or by all of it.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (resemblance to the edited text and to the next document),
    n_shingles (distinct ones, estimated) and within_edited (share of the
    shingles that the edited text still has).
    """
    rows = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    rows = rows.select(
        "doc_id", n.cast("bigint").alias("n_chars"), "sketch", "next_sketch",
        F.concat(F.substr("text", F.lit(1), n - cut), F.substr("next_text", F.lit(1), cut)).alias("edited"))
    rows = with_sketch(rows, "edited", "edited_sketch")
    own, edited = F.col("sketch"), F.col("edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written(own).alias("fingerprint"),
        written(edited).alias("edited_fingerprint"), resemblance(own, edited).alias("near_edited"),
        resemblance(own, F.col("next_sketch")).alias("near_next"), distinct_shingles(own).alias("n_shingles"),
        containment(own, edited).alias("within_edited"))


def fingerprint_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints over the whole ``documents`` table."""
    return fingerprint_documents(read_table(spark, root, "documents"))
