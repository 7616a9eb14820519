"""Scenes of the related-artists network: groups with more links inside than their artists' numbers of links suggest.

With ``m`` links, a scene with ``L`` links inside, whose artists have ``D``
link ends in all, adds ``L/m - (D/2m)^2`` to the quality of a division.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.graph import connected_components
from encore.operators.payloads import ParsedTables, responses
from encore.session import run_folder

#: Moves end after so many turns in a row that did not raise the best quality by this much.
IDLE_TURNS = 2
LEAST_GAIN = 0.001


def related_links(payloads: DataFrame | ParsedTables) -> DataFrame:
    """Links (``a`` < ``b``), once each, between artists and those on their latest related-artists list."""
    latest = responses(payloads, "related_artists").groupBy("request_key").agg(F.max_by("items", "date_save").alias("items"))
    pairs = latest.select("request_key", F.explode("items.id").alias("id")).filter(F.col("request_key") != F.col("id"))
    return pairs.select(F.least("request_key", "id").alias("a"), F.greatest("request_key", "id").alias("b")).distinct()


def _written(rows: DataFrame) -> DataFrame:
    """The rows as a table read back.

    A checkpoint would keep what the planner derived about the columns, which
    multiplies from round to round until planning no longer ends.
    """
    spark, path = rows.sparkSession, run_folder(rows.sparkSession, "scenes")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _gain(links, ends, other_ends, m: int):
    """What joining two groups adds to the quality, by the links between them and their link ends."""
    return links / m - ends * other_ends / (2.0 * m * m)


def moved_groups(ways: DataFrame, groups: DataFrame, m: int) -> tuple[DataFrame, float]:
    """Move groups to the neighbouring scene that adds most to the quality, many at once.

    ``ways`` has the links between groups in both directions (``a``, ``b``,
    ``n``), ``groups`` has ``node``, ``degree`` and the ``scene`` to start from.
    In each turn about half of the groups may move, so that neighbours seldom
    swap places; the number of turns hardly depends on the number of groups.
    Moves made at once can lower the quality.  The best division met is
    returned, with what it adds to the quality of the first.
    """
    start = best = found = None
    idle = 0
    for turn in count():
        ends = groups.groupBy("scene").agg(F.sum("degree").alias("ends"))
        here = groups.join(ends, "scene").select("node", "degree", "scene", "ends")
        towards = ways.join(here.select(F.col("node").alias("b"), F.col("scene").alias("to"), F.col("ends").alias("to_ends")), "b").groupBy(
            F.col("a").alias("node"), "to", "to_ends").agg(F.sum("n").alias("n"))
        home = F.col("to") == F.col("scene")
        gain = _gain(F.col("n"), F.col("degree"), F.col("to_ends"), m)
        options = towards.join(here, "node").groupBy("node").agg(
            F.sum(F.when(home, F.col("n"))).alias("inside"), F.max(F.when(~home, F.struct(gain.alias("gain"), "to"))).alias("go"))
        inside = F.coalesce("inside", F.lit(0))
        better = F.coalesce(F.col("go.gain") > _gain(inside, F.col("degree"), F.col("ends") - F.col("degree"), m) + 1e-12, F.lit(False))
        state = _written(here.join(options, "node", "left").select(
            "node", "degree", "scene", "ends", inside.alias("inside"), F.when(better, F.col("go.to")).alias("wish")))
        sums = state.agg(F.sum("inside"), F.sum(F.col("degree") * F.col("ends")), F.count("wish")).first()
        quality = sums[0] / (2.0 * m) - sums[1] / (4.0 * m * m)
        start = quality if start is None else start
        idle = 0 if best is None or quality > best + LEAST_GAIN else idle + 1
        if best is None or quality > best:
            best, found = quality, state.select("node", "degree", "scene")
        if idle == IDLE_TURNS or not sums[2]:
            return found, best - start
        may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        groups = state.select("node", "degree", F.coalesce(F.when(may_move, F.col("wish")), "scene").alias("scene"))


def divided(links: DataFrame, degrees: DataFrame, m: int) -> DataFrame:
    """Scenes of high quality: artists move, then whole scenes as one group each, as long as that helps, and artists again."""
    artists = degrees.select(F.col("artist_id").alias("node"), "degree")
    artist_ways = ways = _written(_both_ways(links).withColumn("n", F.lit(1).cast("bigint")))
    groups, scenes = artists.withColumn("scene", F.col("node")), None
    while True:
        found, gain = moved_groups(ways, groups, m)
        step = found.select(F.col("node").alias("scene"), F.col("scene").alias("to"))
        scenes = found if scenes is None else _written(scenes.join(step, "scene").select("node", "degree", F.col("to").alias("scene")))
        if gain <= LEAST_GAIN:
            return moved_groups(artist_ways, scenes, m)[0].withColumnRenamed("node", "artist_id")
        for end in "ab":
            ways = ways.join(found.select(F.col("node").alias(end), F.col("scene").alias(f"s{end}")), end)
        ways = _written(ways.filter("sa != sb").groupBy(F.col("sa").alias("a"), F.col("sb").alias("b")).agg(F.sum("n").alias("n")))
        groups = _written(found.groupBy(F.col("scene").alias("node")).agg(F.sum("degree").alias("degree"))).withColumn("scene", F.col("node"))


def artist_scenes(payloads: DataFrame | ParsedTables) -> DataFrame:
    """Each linked artist's scene, named by its smallest artist id, and the scene's size.

    Artists and then whole scenes move while the quality grows.  A scene that
    a move left in pieces is split, which never lowers the quality; so any two
    artists of a scene are joined by links inside it.
    """
    links = related_links(payloads)
    links = _written(links)
    m = links.count()
    degrees = _written(_both_ways(links).groupBy(F.col("a").alias("artist_id")).agg(F.count(F.lit(1)).alias("degree")))

    scenes = divided(links, degrees, m) if m else degrees.withColumn("scene", F.col("artist_id"))
    inside = links
    for end in "ab":
        inside = inside.join(scenes.select(F.col("artist_id").alias(end), F.col("scene").alias(f"s{end}")), end)
    pieces = connected_components(inside.filter("sa = sb").select(F.col("a").alias("u"), F.col("b").alias("v")))
    scenes = degrees.join(pieces.select(F.col("node").alias("artist_id"), F.col("component").alias("scene")), "artist_id", "left").select(
        "artist_id", F.coalesce("scene", "artist_id").alias("scene"))
    sizes = scenes.groupBy("scene").agg(F.count(F.lit(1)).alias("size"))
    return scenes.join(sizes, "scene").select("artist_id", "scene", "size")
