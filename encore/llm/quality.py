"""Quality rules judged per document and per host.

Each document is measured against simple text rules.  The failures are summed
by host, and each host's failure rate is drawn towards the usual rate by a
beta prior fitted to all hosts, so a host with few documents is not condemned
by one bad page.  Documents of a host whose rate stays high are dropped with
it.  All of it is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table, saved

SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _windows(words: Column) -> Column:
    """The three-word windows of a text, as their hash and place, equal ones side by side."""
    places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.sort_array(F.transform(places, lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place"))))


def _repeated_places(words: Column, windows: Column) -> Column:
    """Places of the windows that occur again; windows with the same hash are compared word by word."""

    def same(v: Column, other: Column) -> Column:
        equal = v["hash"] == other["hash"]
        for k in range(3):
            equal = equal & (F.get(words, v["place"] + k) == F.get(words, other["place"] + k))
        return F.coalesce(equal, F.lit(False))

    found = F.filter(windows, lambda v, k: same(v, F.get(windows, k + 1)) | same(v, F.get(windows, k - 1)))
    return F.sort_array(F.transform(found, lambda v: v["place"]))


def text_measures(docs: DataFrame) -> DataFrame:
    """Measure the whole text of each row of ``docs`` (doc_id, text, source); a null text has no words.

    n_words; word_chars (characters in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words inside a three-word window that occurs at least twice).
    """
    text, words = F.col("text"), F.col("words")
    trimmed = F.btrim(text, F.lit(SPACES))
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.when(trimmed != "", F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>")).alias("words"))
    rows = rows.select(
        "doc_id", "source", "words", F.size(words).cast("bigint").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
        _windows(words).alias("windows"))
    rows = rows.select("*", _repeated_places(words, F.col("windows")).alias("places"))
    covered = F.transform("places", lambda p, k: F.coalesce(F.least(F.lit(3), F.get("places", k + 1) - p), F.lit(3)))
    return rows.select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda s, x: s + x).alias("n_repeat_words"))


def host_rates(judged: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """Failure rate per host, shrunk towards the overall rate.

    The beta prior comes from the hosts themselves: its mean is the overall
    failure rate, and its weight follows from how far the hosts' rates differ
    beyond chance.  Returns ``host``, n, failures and ``host_rate``.
    """
    hosts = saved(judged.groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(failed)).alias("failures")), "host-failures")
    n, failures, count = hosts.agg(F.sum("n"), F.sum("failures"), F.count(F.lit(1))).first()
    mean = (failures or 0) / (n or 1)
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failures") / F.col("n") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    between = max((spread - count * chance) / (n or 1), chance / 1e4)
    weight = max(1.0, chance / between - 1) if chance else 1.0
    return hosts.withColumn("host_rate", (F.col("failures") + mean * weight) / (F.col("n") + weight))


def judge_documents(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdicts for each row of ``docs`` (doc_id, text, source).

    A document fails with fewer than 50 words or when over half of its words
    are repeated; it is kept when it passes and its host's shrunken failure
    rate is at most ``max_host_rate``.  Rows without a source form one host.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = saved(text_measures(docs).withColumn("base_failed", failed), "text-measures")
    hosts = host_rates(judged).select(F.col("source").alias("_host"), "host_rate")
    return judged.join(hosts, judged["source"].eqNullSafe(hosts["_host"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"), "host_rate")


def judge_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts over the whole ``documents`` table."""
    return judge_documents(read_table(spark, root, "documents"))
