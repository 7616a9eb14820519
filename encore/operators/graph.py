"""The artist collaboration graph: co-credit edges and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.music import album_objects, track_objects
from encore.session import work_root


def credited_works(payloads: DataFrame) -> DataFrame:
    """One row per (work id, distinct credited artist ids): tracks, albums, and the albums of top tracks."""
    tracks = track_objects(payloads)
    works = tracks.select(F.col("e.id").alias("work"), F.col("e.artists.id").alias("ids")).unionByName(
        tracks.filter(F.col("endpoint") == "top_tracks").select(
            F.col("e.album.id").alias("work"), F.col("e.album.artists.id").alias("ids")
        )
    ).unionByName(album_objects(payloads).select(F.col("e.id").alias("work"), F.col("e.artists.id").alias("ids")))
    return works.filter(F.col("work").isNotNull()).select(
        "work", F.array_sort(F.array_distinct(F.filter("ids", lambda x: x.isNotNull()))).alias("ids")
    ).filter(F.size("ids") >= 2)


def collaboration_edges(payloads: DataFrame) -> DataFrame:
    """Undirected co-credit edges (artist_a < artist_b) with the number of distinct works crediting both.

    Pairs are formed inside each work's own (short) credit list.
    """
    works = credited_works(payloads)
    pairs = F.flatten(
        F.transform("ids", lambda a: F.transform(F.filter("ids", lambda b: b > a), lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b"))))
    )
    edges = works.select("work", F.inline(pairs)).distinct()
    return edges.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("works"))


SALTS = 32


def _smallest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its ``v``."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest neighbour ``m`` of ``u``.

    The edges of one node are dealt over ``SALTS`` keys and its smallest
    neighbour is repeated for each, so a hub's edges never meet in one task.
    """
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
    copies = _smallest(edges).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["u", "salt"]).select("u", "v", "m")


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Tie the smaller neighbours of each node to the smallest; the edges of ``e`` point to the smaller end."""
    linked = _with_smallest(e)
    moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v"))
    return moved.unionByName(linked.select("u", F.col("m").alias("v"))).distinct()


def _is_forest_of_stars(e: DataFrame) -> bool:
    """Whether each node has one edge up and no node is both below and above another."""
    ends = e.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        e.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.filter((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component (large-star / small-star rounds).

    ``edges`` has columns ``u`` and ``v``.  Each round's edges are written to
    the checkpoint folder to cut lineage.  Rounds go on until every edge leads
    straight to a component's smallest node.
    """
    work_root(edges.sparkSession)
    e = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v")).distinct().checkpoint()
    while not _is_forest_of_stars(e):
        e = _small_star(_large_star(e)).checkpoint()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def collaboration_components(payloads: DataFrame) -> DataFrame:
    """Connected clusters of the collaboration graph: each artist's component (smallest id) and its size."""
    ids = credited_works(payloads).select("ids").distinct()
    edges = ids.select(F.element_at("ids", 1).alias("v"), F.explode(F.slice("ids", 2, F.size("ids"))).alias("u"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("artist_id"), "component", "size")
