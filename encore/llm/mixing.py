"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  Dividing it by the source's size
gives each of its documents the same, mostly fractional, number of copies.
Rounding pairs two documents and moves probability between them, in
proportion to their words, until one of the two is a whole number; the other
goes on to meet the next document.  So the words taken never drift: a whole
source misses its target by less than one document.

The pairing runs as a reduction tree.  Documents meet in small groups, each
group leaves one open document, and those meet in groups of the next level.
All of it is built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table, saved
from encore.operators.batching import number_ids

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
GROUP = 128
WORD = r"[^\x20\x09-\x0D]+"
NEARLY = 1e-9


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and x09 to x0D; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Target words per source from rows of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source's size; what is above is shared again among the others.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")),
                   "source-sizes")
    named = number_ids(totals, "source").withColumnRenamed("id", "source")
    last = named.count()
    place = F.coalesce("k", F.lit(last + 1)) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighed = saved(totals.join(named, "source", "left").select(
        "source", "source_size", "rows", weight.cast("double").alias("weight")), "source-weights")
    everything = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # only the common level (words per unit of weight) and totals come to the driver
        above = F.col("weight") * level > most * F.col("source_size")
        full_now, spent, open_weight = weighed.agg(
            F.count_if(above), F.sum(F.when(above, most * F.col("source_size"))), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if full_now == full or not open_weight:
            break
        full, level = full_now, (everything - (spent or 0)) / open_weight
    target = F.least(F.col("weight") * level, most * F.col("source_size")).cast("double")
    return weighed.select("source", "source_size", "rows", target.alias("target"))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _draw(unit: Column, salt: str) -> Column:
    """A repeatable number in [0, 1) for a document."""
    return F.pmod(F.xxhash64(unit["h"], F.lit(salt)), F.lit(1 << 40)) / float(1 << 40)


def _meet(state: Column, unit: Column, salt: str) -> Column:
    """Move mass between the open document ``a`` and the next one ``b`` until one is a whole number."""
    a, b = state["open"], unit
    ratio = a["size"] / b["size"]

    def moved(m: Column) -> Column:
        up = _draw(b, salt) * (m["rise"] + m["fall"]) < m["fall"]
        step = F.when(up, m["rise"]).otherwise(-m["fall"])
        return F.struct((a["p"] + step).alias("pa"), (b["p"] - step * ratio).alias("pb"))

    def settled(q: Column) -> Column:
        closed = (q["pa"] < NEARLY) | (q["pa"] > 1 - NEARLY)
        new_a, new_b = a.withField("p", q["pa"]), b.withField("p", q["pb"])
        return F.struct(F.when(closed, new_b).otherwise(new_a).alias("open"),
                        F.concat(state["done"], F.array(F.when(closed, new_a).otherwise(new_b))).alias("done"))

    limits = F.struct(F.least(1 - a["p"], b["p"] / ratio).alias("rise"), F.least(a["p"], (1 - b["p"]) / ratio).alias("fall"))
    return _let(_let(limits, moved), settled)


def pivotal_rounding(units: DataFrame, most_rows: int, group: int = GROUP) -> DataFrame:
    """Round the probabilities ``p`` of ``units`` to 0 or 1 while keeping the words of each source.

    ``units``: source, unit struct<order, h, ..., size double > 0, p double>;
    ``h`` is a hash to draw by.  Long documents meet first, so that the one left
    open at the end, which alone moves the total, is a short one.  ``most_rows`` is the row count of the
    largest source.  Returns (source, unit) with ``unit.p`` 0.0 or 1.0.
    """
    levels = max(1, math.ceil(math.log(max(2, most_rows), group)))
    done = []
    for level in range(levels):
        # each level has about a group-th of the rows of the one before; the last has one group per source
        groups = F.ceil(F.col("rows") / group ** (level + 1)) if level < levels - 1 else F.lit(1)
        spread = F.pmod(F.xxhash64("unit.h", F.lit(f"group-{level}")), groups)
        rows = units.groupBy("source", "rows", spread.alias("g")).agg(F.sort_array(F.collect_list("unit")).alias("units"))
        first = F.struct(F.element_at("units", 1).alias("open"), F.slice("units", 1, 0).alias("done"))
        salt = f"draw-{level}"
        state = F.aggregate(F.slice("units", 2, F.greatest(F.lit(1), F.size("units"))), first, lambda s, u: _meet(s, u, salt))
        folded = saved(rows.select("source", "rows", state.alias("state")), f"mixing-{level}")
        done.append(folded.select("source", F.explode("state.done").alias("unit")))
        units = folded.select("source", "rows", F.col("state.open").alias("unit"))
    done.append(units.select("source", "unit"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    whole = F.when(F.col("unit.p") < NEARLY, 0.0).when(F.col("unit.p") > 1 - NEARLY, 1.0).otherwise(
        (_draw(F.col("unit"), "last") < F.col("unit.p")).cast("double"))
    return out.withColumn("unit", F.col("unit").withField("p", whole))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """How many copies of each row of ``docs`` (doc_id, text, source) the mix takes.

    Returns doc_id, text_hash, size (words, 0 for a null text), source_size
    and target of its source, copies, and taken (size times copies).  A rerun
    gives the same rows.  Texts without words add nothing to the mix and are
    rounded on their own.  Rows without id are told apart by their text.
    """
    rows = saved(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "source",
        word_count().alias("size")), "mixing-sizes")
    targets = saved(source_targets(rows, weights, share, most), "source-targets")
    named = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(rows["source"])
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    unit = F.struct(
        (-F.col("size")).alias("order"), F.xxhash64("doc_id", "text_hash").alias("h"), "doc_id", "text_hash", F.col("size").cast("double").alias("size"),
        (each - F.floor(each)).alias("p"))
    units = named.select("source", "rows", unit.alias("unit"))
    most_rows = targets.agg(F.max("rows")).first()[0] or 1
    rounded = pivotal_rounding(units.filter("unit.size > 0"), most_rows)
    alone = units.filter("unit.size = 0").select("source", F.col("unit").withField(
        "p", (_draw(F.col("unit"), "empty") < F.col("unit.p")).cast("double")).alias("unit"))
    chosen = rounded.unionByName(alone)
    return chosen.join(targets, chosen["source"].eqNullSafe(targets["source"])).select(
        "unit.doc_id", "unit.text_hash", F.col("unit.size").cast("bigint").alias("size"), "source_size", "target",
        (F.floor(each) + F.col("unit.p")).cast("bigint").alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))


def mixed_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    copies = mix_sources(docs, **options).filter("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "copies").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    same = rows["doc_id"].eqNullSafe(copies["id"]) & (rows["text_hash"] == copies["hash"])
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The source mix of the whole ``documents`` table."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
