"""Cross-platform views of each roster artist: daily audience side by side, and platform coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import normalize_name, utc_date
from encore.operators.identity import roster_artists
from encore.operators.music import artist_daily
from encore.operators.social import page_rows, profile_followers
from encore.operators.video import channel_directory, channel_keys, channel_subscriber_trend
from encore.operators.video_reports import video_catalog


def _roster(roster: DataFrame) -> DataFrame:
    return roster_artists(roster).withColumn("name_common", normalize_name("artist"))


def _music(roster: DataFrame, registry: DataFrame, payloads: DataFrame) -> DataFrame:
    ids = registry.select("name_common", "id").distinct()
    return (
        _roster(roster).join(ids, "name_common", "inner")
        .join(artist_daily(payloads).select("id", "date_save", "followers"), "id", "inner")
        .select("artist", "date_save", "followers")
    )


def _video(roster: DataFrame, channel_map: DataFrame, payloads: DataFrame) -> DataFrame:
    keys = channel_keys(channel_map).filter(F.col("request_key").isNotNull()).select("artist", "request_key").distinct()
    subs = channel_subscriber_trend(payloads).select("request_key", "date_save", "subscribers")
    return (
        roster_artists(roster).join(keys, "artist", "inner").join(subs, "request_key", "inner")
        .select("artist", "date_save", "subscribers")
    )


def cross_platform_daily(roster: DataFrame, registry: DataFrame, channel_map: DataFrame,
                         payloads: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per roster artist and landed day with music followers, video subscribers and social followers."""
    music = _music(roster, registry, payloads).groupBy("artist", "date_save").agg(F.max("followers").alias("music_followers"))
    video = _video(roster, channel_map, payloads).groupBy("artist", "date_save").agg(
        F.max("subscribers").alias("video_subscribers")
    )
    social = profile_followers(visits).join(roster_artists(roster), "artist", "left_semi").select(
        "artist", "date_save", F.col("followers").alias("social_followers")
    )
    days = payloads.select("date_save").distinct()
    joined = music.join(video, ["artist", "date_save"], "full").join(social, ["artist", "date_save"], "full")
    joined = joined.join(days, "date_save", "left_semi")
    return joined.join(_roster(roster), "artist", "inner").filter(
        F.col("music_followers").isNotNull() | F.col("video_subscribers").isNotNull() | F.col("social_followers").isNotNull()
    ).select("artist", "name_common", "date_save", "music_followers", "video_subscribers", "social_followers")


def platform_coverage(roster: DataFrame, registry: DataFrame, channel_map: DataFrame,
                      payloads: DataFrame, visits: DataFrame) -> DataFrame:
    """Per roster artist: registry resolution, music days, channel key, video days and social days."""
    artists = _roster(roster)
    known = registry.select(normalize_name("name").alias("name_common")).distinct().withColumn("in_registry", F.lit(True))
    music = _music(roster, registry, payloads).groupBy("artist").agg(F.count_distinct("date_save").alias("music_days"))
    keys = channel_keys(channel_map).filter(F.col("request_key").isNotNull()).select("artist").distinct().withColumn(
        "has_channel", F.lit(True)
    )
    video = _video(roster, channel_map, payloads).groupBy("artist").agg(F.count_distinct("date_save").alias("video_days"))
    social = (
        visits.filter(F.col("kind") == "profile").select("artist", "date_save").distinct()
        .groupBy("artist").agg(F.count(F.lit(1)).alias("social_days"))
    )
    out = (
        artists.join(known, "name_common", "left").join(music, "artist", "left").join(keys, "artist", "left")
        .join(video, "artist", "left").join(social, "artist", "left")
    )
    return out.select(
        "artist",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce("music_days", F.lit(0)).alias("music_days"),
        F.coalesce("has_channel", F.lit(False)).alias("has_channel"),
        F.coalesce("video_days", F.lit(0)).alias("video_days"),
        F.coalesce("social_days", F.lit(0)).alias("social_days"),
    )


def _week(day):
    return F.trunc(day, "week").alias("week")


def weekly_artist_report(roster: DataFrame, registry: DataFrame, channel_map: DataFrame,
                         payloads: DataFrame, visits: DataFrame) -> DataFrame:
    """Per roster artist and week (by its Monday): each platform's last audience, its change, and what was published.

    A change is measured from the latest earlier week that has a value.  A
    post counts in the week in which the artist's pages first showed it.
    """
    daily = cross_platform_daily(roster, registry, channel_map, payloads, visits)
    counts = ["music_followers", "video_subscribers", "social_followers"]
    weekly = daily.groupBy("artist", _week("date_save")).agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date_save"))).alias(c) for c in counts))
    earlier = Window.partitionBy("artist").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    changes = [x for c in counts for x in (F.col(c), (F.col(c) - F.last(c, ignorenulls=True).over(earlier)).alias(f"{c}_change"))]
    # published videos are counted by playlist before they meet the artists
    uploads = channel_directory(payloads).select("request_key", F.col("uploads").alias("playlist_id"))
    playlists = channel_keys(channel_map).select("artist", "request_key").join(uploads, "request_key").select("artist", "playlist_id").distinct()
    published = video_catalog(payloads).groupBy("playlist_id", _week(utc_date("published"))).agg(F.count(F.lit(1)).alias("n"))
    videos = playlists.join(published, "playlist_id").groupBy("artist", "week").agg(F.sum("n").alias("new_videos"))
    first_shown = visits.filter((F.col("kind") == "post") & F.col("url").isNotNull()).groupBy("artist", "url").agg(F.min("date_save").alias("day"))
    posts = first_shown.groupBy("artist", _week("day")).agg(F.count(F.lit(1)).alias("new_posts"))
    return weekly.select("artist", "week", *changes).join(videos, ["artist", "week"], "left").join(
        posts, ["artist", "week"], "left").na.fill(0, ["new_videos", "new_posts"])
