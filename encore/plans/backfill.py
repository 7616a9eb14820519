"""Backfill: registry refresh, then the music, video and post snapshots for every landed day.

Restartable: each collector's day is written by its own job, through Spark's
dynamic partition overwrite (a stopped job leaves the partition as it was),
and marked complete before the next one starts.  The rows of ``DAYS_AT_ONCE``
days are worked out together before, so the landed tables are not read again
for every day.  A restart skips marked days and rebuilds the others;
registry versions are rebuilt into the run's own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import identity, music, social, video
from encore.plans.common import all_days, as_list
from encore.plans.tables import parsed_tables
from encore.session import run_folder
from encore.sources import landed
from encore.sources.sinks import day_state, replace_days, write_lookup_versions

COLLECTORS = ("music", "video", "post")
DAYS_AT_ONCE = 7


def registry_versions(spark: SparkSession, roster: DataFrame, registry: DataFrame, payloads: DataFrame,
                      days: list, out: str) -> DataFrame:
    """The registry that the refresh of each day leaves, written to ``out`` by day and read back."""
    hits = identity.first_search_hits(payloads, days)
    added, _ = identity.replay_refreshes(roster, registry, hits)
    write_lookup_versions(identity.registry_versions(registry, added, days), out)
    return landed.read_registry_versions(spark, out)


def _by_day(rows: DataFrame, path: str) -> DataFrame:
    """The rows written once to the new folder ``path``, by day, and read back."""
    rows.hint("rebalance", F.col("date_save")).write.partitionBy("date_save").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def backfill_daily_snapshots(spark: SparkSession, root: str, out: str | None = None, days=None) -> DataFrame:
    """Run every landed day (or ``days``) in order; returns (collector, date_save, rows) for every collector-day."""
    out = (out or run_folder(spark, "backfill")).rstrip("/")
    p = landed.payloads(spark, root)
    v = landed.visits(spark, root)
    roster = landed.roster(spark, root)
    channels = landed.channel_map(spark, root)
    days = as_list(days) or all_days(p)
    # every body is parsed once for all collectors, days and restarts
    p = parsed_tables(p, f"{out}/parsed_tables")
    todo = [(d, c) for d in days for c in COLLECTORS if day_state(spark, f"{out}/{c}", d) != "complete"]
    if any(c == "music" for _, c in todo):
        regs = registry_versions(spark, roster, landed.registry(spark, root), p, days,
                                 f"{out}/registry/{uuid.uuid4().hex[:12]}")
    for first in range(0, len(days), DAYS_AT_ONCE):
        part = [(d, c) for d, c in todo if d in days[first : first + DAYS_AT_ONCE]]
        built = {}
        for collector in COLLECTORS:
            own = [d for d, c in part if c == collector]
            if not own:
                continue
            if collector == "music":
                rows = music.music_snapshot(regs.filter(F.col("date_save").isin(own)), p, own)
            elif collector == "video":
                rows = video.video_snapshot(channels, p, v, own)
            else:
                rows = social.post_snapshot(roster, v, own)
            built[collector] = _by_day(rows, run_folder(spark, f"backfill-{collector}"))
        for day, collector in part:
            replace_days(built[collector].filter(F.col("date_save") == F.lit(day)), f"{out}/{collector}", [day])
    counts = None
    for c in COLLECTORS:
        saved = (
            spark.read.option("basePath", f"{out}/{c}").parquet(f"{out}/{c}/date_save=*")
            if _has_files(spark, f"{out}/{c}") else None
        )
        day_df = spark.createDataFrame([(d,) for d in days], "date_save date")
        if saved is not None:
            n = saved.groupBy("date_save").agg(F.count(F.lit(1)).alias("rows"))
            per_day = day_df.join(n, "date_save", "left")
        else:
            per_day = day_df.withColumn("rows", F.lit(None).cast("bigint"))
        per_day = per_day.select(F.lit(c).alias("collector"), "date_save",
                                 F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
        counts = per_day if counts is None else counts.unionByName(per_day)
    return counts


def _has_files(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root + "/date_save=*/*.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0
