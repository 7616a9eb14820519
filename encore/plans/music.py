"""Music jobs over a landed root: each takes ``(spark, root)`` and returns a DataFrame.

``days=None`` runs every landed day in one plan; a day or list of days
restricts the scan (partition pruning on ``date_save``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import utc_date
from encore.operators import batching, graph, music, music_reports, scenes, scouting
from encore.operators.payloads import ParsedTables, for_days, late_rows_report
from encore.plans.common import all_days, as_list, latest_day
from encore.plans.tables import parsed_tables
from encore.session import run_folder
from encore.sources import landed
from encore.sources.sinks import kept_versions, replace_days, write_daily_partitions

MUSIC_ENDPOINTS = ["search", "artists", "top_tracks", "artist_albums", "albums", "tracks"]

SNAPSHOT_SCHEMA = (
    "artist_name string, followers bigint, artist_popularity bigint, artist_id string, track_id string, "
    "track_name string, track_popularity bigint, track_number bigint, album_id string, album_name string, "
    "album_date string, album_type string, type string, date_save date"
)


def top_tracks_daily(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Each tracked artist's top tracks of the day with its followers and popularity."""
    return music.top_tracks_daily(landed.registry(spark, root), landed.payloads(spark, root), days)


def save_music_snapshot(snapshot: DataFrame, tables: ParsedTables, out: str, days: list) -> DataFrame:
    """Write the snapshot days once under ``out`` and the rejected music responses beside it.

    Returns the saved history read back from ``out``.
    """
    # rejects of a day are written once, like the day's snapshot
    rejects = tables.rejects().filter(F.col("endpoint").isin(MUSIC_ENDPOINTS) & F.col("date_save").isin(days))
    write_daily_partitions(rejects.drop("body"), out.rstrip("/") + "_rejects", days=days)
    write_daily_partitions(snapshot, out, days=days)
    return landed.read_snapshots(snapshot.sparkSession, out, SNAPSHOT_SCHEMA)


def music_snapshot(spark: SparkSession, root: str, days=None, out: str | None = None, tables: str | None = None) -> DataFrame:
    """Build and save the daily artist x catalog snapshot; returns the saved rows of those days.

    The responses come from the typed tables kept under ``tables``, which are
    brought up to date first; without a folder they are parsed for this run.
    """
    p = landed.payloads(spark, root)
    days = as_list(days) or all_days(p)
    wanted = for_days(p.filter(F.col("endpoint").isin(MUSIC_ENDPOINTS)), days)
    parsed = parsed_tables(wanted, tables or run_folder(spark, "parsed_tables"))
    snap = music.music_snapshot(landed.registry(spark, root), parsed, days)
    saved = save_music_snapshot(snap, parsed, out or run_folder(spark, "music_snapshot"), days)
    return saved.filter(F.col("date_save").isin(days))


def artist_follower_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily followers and popularity per artist with the change since its previous reported day."""
    return music.artist_follower_trend(landed.payloads(spark, root))


def follower_growth_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` artists by follower gain between their first and last reported day."""
    return music_reports.follower_growth_top(landed.payloads(spark, root), k)


def follower_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line follower trend per artist with a next-day projection."""
    return music_reports.follower_trend_fit(landed.payloads(spark, root))


def follower_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days with a follower change far outside the artist's usual daily change."""
    return music_reports.follower_anomalies(landed.payloads(spark, root))


def artist_popularity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of artists by popularity on each day."""
    return music_reports.artist_popularity_rank(landed.payloads(spark, root))


def _merge_new_days(spark: SparkSession, root: str, days, out: str, empty: DataFrame, merge, in_order: bool) -> DataFrame:
    """Merge the days that the table kept under ``out`` does not hold yet, and return the table.

    Each run that has new days writes one version: its rows, then the list of
    merged days, whose success marker completes it.  A stopped run leaves an
    incomplete version, which later runs ignore.
    """
    payloads = landed.payloads(spark, root)
    versions = kept_versions(spark, out, "days")
    kept = spark.read.schema(empty.schema).parquet(f"{versions[-1]}/rows") if versions else empty
    merged = {r[0] for r in spark.read.parquet(f"{versions[-1]}/days").collect()} if versions else set()
    new = sorted(set(as_list(days) or all_days(payloads)) - merged)
    if not new:
        return kept
    if in_order and merged and new[0] < max(merged):
        raise ValueError(f"{new[0]} is before {max(merged)}, the last day merged into {out}")
    version = f"{out.rstrip('/')}/v={len(versions):06d}-{uuid.uuid4().hex[:8]}"
    merge(kept, music.artist_daily(payloads, new)).write.parquet(f"{version}/rows")
    spark.createDataFrame([(d,) for d in sorted(merged | set(new))], "day date").coalesce(1).write.parquet(f"{version}/days")
    return spark.read.schema(empty.schema).parquet(f"{version}/rows")


def artist_current_state(spark: SparkSession, root: str, days=None, out: str | None = None) -> DataFrame:
    """Merge each new day's artist metrics into the current-state table kept under ``out``, keyed by id."""
    state = _merge_new_days(spark, root, days, out or run_folder(spark, "artist_state"),
                            music_reports.empty_artist_state(spark), music_reports.merge_artist_state, in_order=False)
    return music_reports.artist_state_view(state)


def artist_history_scd2(spark: SparkSession, root: str, days=None, out: str | None = None) -> DataFrame:
    """Merge each new day into the type-2 history of artist name and popularity kept under ``out``.

    Days are merged in order: one before the last merged day is an error.
    """
    return _merge_new_days(spark, root, days, out or run_folder(spark, "artist_history"),
                           music_reports.empty_history(spark), music_reports.merge_history, in_order=True)


def track_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per track with its latest attributes and the number of days seen."""
    return music_reports.track_dimension(landed.payloads(spark, root))


def track_popularity_movers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` tracks by absolute popularity change between first and last day seen."""
    return music_reports.track_popularity_movers(landed.payloads(spark, root), k)


def top_track_churn(spark: SparkSession, root: str) -> DataFrame:
    """Tracks entering or leaving each artist's top tracks day over day."""
    return music_reports.top_track_churn(landed.payloads(spark, root))


def catalog_size_daily(spark: SparkSession, root: str) -> DataFrame:
    """Listed releases by type per artist and day."""
    return music_reports.catalog_size_daily(landed.payloads(spark, root))


def duplicate_album_names(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Same-name full albums in an artist's listing on ``day`` (default: latest) and the one kept."""
    p = landed.payloads(spark, root)
    return music_reports.duplicate_album_names(p, day or latest_day(p))


def request_batch_counts(spark: SparkSession, root: str, day=None, size: int = 20) -> DataFrame:
    """Album-detail requests each artist needs on ``day`` (default: latest)."""
    p = landed.payloads(spark, root)
    return music_reports.request_batch_counts(p, day or latest_day(p), size)


def plan_request_batches(spark: SparkSession, root: str, size: int = 50, shards: int = 1) -> DataFrame:
    """Batches of the registry's distinct artist ids for multi-id lookups."""
    return batching.plan_request_batches(landed.registry(spark, root), size, shards)


def collaboration_edges(spark: SparkSession, root: str) -> DataFrame:
    """Co-credit edges between artists with the number of shared works."""
    return graph.collaboration_edges(landed.payloads(spark, root))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of the collaboration graph."""
    return graph.collaboration_components(landed.payloads(spark, root))


def approx_distinct_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tracks and albums over all music responses."""
    return music_reports.approx_distinct_tracks(landed.payloads(spark, root))


def related_artists(spark: SparkSession, root: str) -> DataFrame:
    """Related artists of each tracked artist, flattened, from the table that their own fetch job lands."""
    responses = landed.table(spark, root, "related_payloads").select(*landed.PAYLOAD_COLUMNS)
    return music_reports.related_artists(responses, landed.registry(spark, root))


def artist_weekly_history(spark: SparkSession, root: str) -> DataFrame:
    """Followers and popularity week by week over the old snapshot history and the landed responses."""
    return music_reports.artist_weekly_history(landed.payloads(spark, root), landed.legacy_snapshots(spark, root))


def snapshot_dropouts(spark: SparkSession, root: str) -> DataFrame:
    """Tracked artists that each day's music snapshot has no row of, and why."""
    p, reg = landed.payloads(spark, root), landed.registry(spark, root)
    return music_reports.snapshot_dropouts(reg, p, music.music_snapshot(reg, p), all_days(p))


def repair_late_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save each day's music snapshot from the responses that were on time, then bring changed days up to date.

    Days that ``out`` holds are not built again.  Only days with late
    responses are compared, and only partitions whose rows differ are replaced.
    """
    p, reg = landed.payloads(spark, root), landed.registry(spark, root)
    out = out or run_folder(spark, "music_snapshot")
    days = all_days(p)
    on_time = p.filter(~F.coalesce(utc_date("fetched_at") > F.col("date_save"), F.lit(False)))
    write_daily_partitions(music.music_snapshot(reg, on_time), out, days=days)
    late = late_rows_report(p).groupBy("date_save").agg(F.sum("late_rows").alias("late_rows"))
    late_days = all_days(late)
    work = run_folder(spark, "music_repair")
    music.music_snapshot(reg, p, late_days).write.parquet(f"{work}/rows")
    repaired = spark.read.parquet(f"{work}/rows")
    saved = landed.read_snapshots(spark, out, SNAPSHOT_SCHEMA).select(*repaired.columns)
    is_late = F.col("date_save").isin(late_days)
    changes = music_reports.snapshot_differences(saved.filter(is_late), repaired).unionByName(
        saved.filter(~is_late).groupBy("date_save").agg(
            F.count(F.lit(1)).alias("rows_before"), F.count(F.lit(1)).alias("rows_after"),
            F.lit(0).cast("bigint").alias("removed"), F.lit(0).cast("bigint").alias("added"),
        )
    )
    # the report is written before any partition that it reads is replaced
    report = spark.createDataFrame([(d,) for d in days], "date_save date").join(late, "date_save", "left").join(
        changes, "date_save", "left"
    )
    report.na.fill(0).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    replace_days(repaired, out, all_days(report.filter(F.col("removed") + F.col("added") > 0)))
    return report.select("date_save", "late_rows", "rows_before", "rows_after", "removed", "added")


def scouting_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Artists nobody tracks yet, scored by how close they stand to the tracked ones."""
    return scouting.scouting_candidates(related_artists(spark, root), landed.registry(spark, root))


def artist_scenes(spark: SparkSession, root: str) -> DataFrame:
    """The circles that the related-artists network falls into, with the artists of each."""
    return scenes.artist_scenes(landed.table(spark, root, "related_payloads").select(*landed.PAYLOAD_COLUMNS))
