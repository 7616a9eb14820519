"""Video jobs: the daily video snapshot, channel and playlist reports, and video statistics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import batching, requests, songs, video, video_reports
from encore.operators.payloads import for_days
from encore.plans.common import all_days, as_list, latest_day
from encore.plans.tables import parsed_tables
from encore.session import run_folder
from encore.sources import landed
from encore.sources.sinks import write_daily_partitions

VIDEO_ENDPOINTS = ["channel_statistics", "channel_snippet", "channel_content", "playlist_items", "video_statistics", "video_snippet"]

SNAPSHOT_SCHEMA = (
    "artist_name string, channel string, title string, date_video timestamp_ntz, liked bigint, disliked bigint, "
    "views bigint, comment bigint, followers bigint, url string, date_save date"
)
COLUMNS = ["artist_name", "date_save", "channel", "title", "date_video", "liked", "disliked", "views", "comment",
           "followers", "url"]


def video_snapshot(spark: SparkSession, root: str, days=None, out: str | None = None,
                   prefix: str = video.WATCH_PREFIX, channel_map_csv: str | None = None, tables: str | None = None) -> DataFrame:
    """Build and save the daily artist x first-10-videos table; returns the saved rows of those days.

    The channel map comes from the landed root, or from the kept ``;`` CSV
    (``Null`` meaning absent) when its path is given.  The responses come from
    the typed tables kept under ``tables``, which are brought up to date
    first; without a folder they are parsed for this run.
    """
    p = landed.payloads(spark, root)
    days = as_list(days) or all_days(p)
    cm = landed.read_channel_map(spark, channel_map_csv) if channel_map_csv else landed.channel_map(spark, root)
    wanted = for_days(p.filter(F.col("endpoint").isin(VIDEO_ENDPOINTS)), days)
    parsed = parsed_tables(wanted, tables or run_folder(spark, "parsed_tables"))
    snap = video.video_snapshot(cm, parsed, landed.visits(spark, root), days, prefix)
    out = out or run_folder(spark, "video_snapshot")
    write_daily_partitions(snap, out, days=days)
    saved = landed.read_snapshots(spark, out, SNAPSHOT_SCHEMA)
    return saved.filter(F.col("date_save").isin(days)).select(*COLUMNS)


def playlist_coverage(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Per channel-map artist on ``day`` (default: latest): is the uploads playlist complete enough."""
    p = landed.payloads(spark, root)
    day = day or latest_day(p)
    return video.playlist_coverage(landed.channel_map(spark, root), p, day).select(
        "artist", "request_key", "uploads", "items", "failed", "fallback"
    )


def channel_directory(spark: SparkSession, root: str) -> DataFrame:
    """One current row per looked-up channel."""
    return video.channel_directory(landed.payloads(spark, root))


def channel_subscriber_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily subscribers per channel with the change since its previous reported day."""
    return video.channel_subscriber_trend(landed.payloads(spark, root))


def stale_channels(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Channel-map rows whose lookup found no channel on ``day`` (default: latest)."""
    p = landed.payloads(spark, root)
    return video.stale_channels(landed.channel_map(spark, root), p, day or latest_day(p))


def video_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per video seen in playlists or snippet lookups."""
    return video_reports.video_catalog(landed.payloads(spark, root))


def video_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per video and day with its counters."""
    return video.video_daily_stats(landed.payloads(spark, root)).select(
        "video_id", "date_save", "views", "likes", "dislikes", "comments"
    )


def video_view_growth(spark: SparkSession, root: str) -> DataFrame:
    """Views gained per video between its first and last day with statistics."""
    return video_reports.video_view_growth(landed.payloads(spark, root))


def top_videos_by_views(spark: SparkSession, root: str, day=None, k: int = 3) -> DataFrame:
    """The most viewed videos of each uploads playlist on ``day`` (default: latest)."""
    p = landed.payloads(spark, root)
    return video_reports.top_videos_by_views(p, day or latest_day(p), k)


def video_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily views, likes and like rate per uploads playlist."""
    return video_reports.video_engagement_daily(landed.payloads(spark, root))


def upload_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Uploads per channel playlist and calendar month."""
    return video_reports.upload_cadence(landed.payloads(spark, root))


def missing_video_statistics(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Requested playlist videos of ``day`` (default: latest) that got no statistics."""
    p = landed.payloads(spark, root)
    return video_reports.missing_video_statistics(p, day or latest_day(p))


def fallback_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: channel-map artists served by playlist, fallback or nothing, with their video rows."""
    p = landed.payloads(spark, root)
    cm = landed.channel_map(spark, root)
    snap = video.video_snapshot(cm, p, landed.visits(spark, root))
    return video_reports.fallback_usage_daily(cm, p, snap)


def approx_distinct_videos_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct playlist videos per day."""
    return video_reports.approx_distinct_videos_daily(landed.payloads(spark, root))


def view_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate view-count quantiles per day."""
    return video_reports.view_count_quantiles(landed.payloads(spark, root))


def views_forecast(spark: SparkSession, root: str, horizon_days: int = 7) -> DataFrame:
    """Each video's views ``horizon_days`` after its last statistics day, from a least-squares daily trend."""
    return video_reports.views_forecast(landed.payloads(spark, root), horizon_days)


def video_snapshot_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the video snapshot of every landed day that ``out`` lacks, then follow each video over all saved days."""
    out = out or run_folder(spark, "video_snapshot")
    video_snapshot(spark, root, out=out)
    return video_reports.video_snapshot_history(landed.read_snapshots(spark, out, SNAPSHOT_SCHEMA))


def song_reach(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked song's popularity beside the views of its videos on the artist's channel."""
    return songs.song_reach(landed.registry(spark, root), landed.channel_map(spark, root), landed.payloads(spark, root))


def plan_daily_requests(spark: SparkSession, root: str) -> DataFrame:
    """Batches of the albums, tracks and video statistics to request after each day's listings."""
    ids = requests.follow_up_ids(landed.registry(spark, root), landed.channel_map(spark, root), landed.payloads(spark, root))
    return batching.plan_endpoint_batches(ids)


def upload_effect(spark: SparkSession, root: str) -> DataFrame:
    """Whether each channel gained subscribers faster in the week after an upload than in the week before."""
    return video_reports.upload_effect(landed.payloads(spark, root))
