"""Scouting: rank untracked artists by a random walk over the related-artists network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import work_root


def latest_pointers(related: DataFrame) -> DataFrame:
    """The rows of each artist's latest related-artists list."""
    latest = related.groupBy("artist_id").agg(F.max("date_save").alias("date_save"))
    return related.join(latest, ["artist_id", "date_save"], "left_semi").filter(F.col("related_id").isNotNull())


def walk_shares(edges: DataFrame, restart: float = 0.15, tolerance: float = 1e-11, steps: int = 5) -> DataFrame:
    """Long-run share of steps (id, score) of a walker over distinct ``edges`` (src, dst).

    The walker jumps to a random source with probability ``restart``, and
    always from an artist that points to nobody.  Shares are proportional to
    the visits expected between two jumps.  Only sources pass visits on, so
    the iteration keeps sources alone; visits only grow, and it ends when
    ``steps`` further steps add less than ``tolerance`` of them.
    """
    work_root(edges.sparkSession)
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree")).checkpoint()
    n = degree.count()
    moves = edges.join(degree, "src").select("src", "dst", ((1 - restart) / F.col("degree")).alias("p")).checkpoint()
    inner = moves.join(degree.select(F.col("src").alias("dst")), "dst", "left_semi").checkpoint()
    start = degree.select(F.col("src").alias("id"), F.lit(1.0 / max(n, 1)).alias("visits"))

    def step(visits: DataFrame, along: DataFrame) -> DataFrame:
        passed = along.join(visits, F.col("src") == F.col("id")).select(F.col("dst").alias("id"), (F.col("p") * F.col("visits")).alias("visits"))
        return start.unionByName(passed).groupBy("id").agg(F.sum("visits").alias("visits"))

    visits, total = start, 1.0
    while n:
        for _ in range(steps):
            visits = step(visits, inner)
        visits = visits.checkpoint()
        before, total = total, visits.agg(F.sum("visits")).first()[0]
        if total - before <= tolerance * total:
            break
    everyone = step(visits, moves).checkpoint()
    whole = everyone.agg(F.sum("visits")).first()[0]
    return everyone.select("id", (F.col("visits") / F.lit(whole)).alias("score"))


def scouting_candidates(related: DataFrame, registry: DataFrame) -> DataFrame:
    """Artists that tracked ones are related to and the registry lacks, with their score and latest metrics."""
    pointers = latest_pointers(related)
    scores = walk_shares(pointers.select(F.col("artist_id").alias("src"), F.col("related_id").alias("dst")).distinct())
    daily = pointers.groupBy(F.col("related_id").alias("id"), "date_save").agg(
        F.min("related_name").alias("name"), F.max("followers").alias("followers"), F.max("popularity").alias("popularity")
    )
    latest = daily.groupBy("id").agg(F.max_by(F.struct("name", "followers", "popularity"), "date_save").alias("m"))
    listed = pointers.groupBy(F.col("related_id").alias("id")).agg(F.count_distinct("artist_id").alias("listed_by"))
    unknown = latest.join(registry.select("id"), "id", "left_anti")
    return unknown.join(listed, "id").join(scores, "id").select(
        "id", "m.name", "m.followers", "m.popularity", "listed_by", "score"
    )
