"""Songs across platforms: tracks and videos matched by their cleaned titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import normalize_name
from encore.operators.music_reports import track_dimension
from encore.operators.video import channel_directory, channel_keys, playlist_videos, video_daily_stats
from encore.operators.video_reports import video_catalog


def song_title(title) -> Column:
    """The title before its first ``(``, ``[`` or `` - ``, in lower case without outer spaces; null when empty."""
    song = F.trim(F.lower(F.get(F.split(title, r"\(|\[| - ", 2), 0)))
    return F.when(song != "", song)


def video_song(title) -> Column:
    """The song of a video title, which may start with the artist and `` - ``."""
    return song_title(F.regexp_replace(title, r"(?s)\A.*? - ", ""))


def artist_videos(registry: DataFrame, channel_map: DataFrame, payloads: DataFrame) -> DataFrame:
    """Distinct (artist_id, video_id) of the uploads playlists of each registry artist's channels."""
    ids = registry.select("name_common", F.col("id").alias("artist_id")).dropna().distinct()
    channels = channel_keys(channel_map).select(normalize_name("artist").alias("name_common"), "request_key").join(
        ids, "name_common"
    )
    uploads = channels.join(channel_directory(payloads), "request_key").select(
        "artist_id", F.col("uploads").alias("playlist_id")
    ).distinct()
    listed = playlist_videos(payloads).select("playlist_id", "video_id").distinct()
    return uploads.join(listed, "playlist_id").select("artist_id", "video_id").distinct()


def song_reach(registry: DataFrame, channel_map: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per registry artist and song: its tracks and their largest popularity, its videos and their latest views."""
    tracks = track_dimension(payloads).select(
        F.explode(F.array_distinct("artist_ids")).alias("artist_id"), "track_id", song_title(F.col("name")).alias("song"), "popularity"
    ).filter(F.col("song").isNotNull())
    tracks = tracks.join(registry.select(F.col("id").alias("artist_id")).distinct(), "artist_id", "left_semi")
    tracks = tracks.groupBy("artist_id", "song").agg(
        F.count(F.lit(1)).alias("tracks"), F.max("popularity").alias("popularity")
    )
    views = video_daily_stats(payloads).filter(F.col("views").isNotNull()).groupBy("video_id").agg(
        F.max_by("views", "date_save").alias("views")
    )
    titles = video_catalog(payloads).select("video_id", video_song(F.col("title")).alias("song")).filter(F.col("song").isNotNull())
    videos = artist_videos(registry, channel_map, payloads).join(titles, "video_id").join(views, "video_id", "left")
    videos = videos.groupBy("artist_id", "song").agg(F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"))
    return tracks.join(videos, ["artist_id", "song"], "left").select(
        "artist_id", "song", "tracks", F.coalesce("videos", F.lit(0)).alias("videos"), "popularity", "views"
    )
