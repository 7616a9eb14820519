"""Follow-up requests: the ids that a day's listings call for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.music import album_listing, album_objects, dedupe_albums, filter_full_albums, registry_ids
from encore.operators.video import playlist_coverage, playlist_videos


def follow_up_ids(registry: DataFrame, channel_map: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rows (date_save, endpoint, id), repeats possible.

    ``albums``: the registry artists' full albums, one per name; ``tracks``: the
    tracks on those albums; ``video_statistics``: the videos of every uploads
    playlist that is complete enough to be used.
    """
    listing = filter_full_albums(album_listing(payloads)).join(registry_ids(registry, "artist_id"), "artist_id", "left_semi")
    albums = dedupe_albums(listing).select("date_save", "id").distinct()
    tracks = (
        album_objects(payloads).select("date_save", F.col("e.id").alias("id"), F.col("e.tracks.items.id").alias("tracks"))
        .join(albums, ["date_save", "id"], "left_semi")
        .select("date_save", F.explode("tracks").alias("id"))
    )
    playlists = playlist_coverage(channel_map, payloads).filter(~F.col("fallback")).select(
        "date_save", F.col("uploads").alias("playlist_id")
    ).distinct()
    videos = playlist_videos(payloads).join(playlists, ["date_save", "playlist_id"], "left_semi").select(
        "date_save", F.col("video_id").alias("id")
    )
    parts = {"albums": albums, "tracks": tracks, "video_statistics": videos}
    tagged = [ids.select("date_save", F.lit(endpoint).alias("endpoint"), "id") for endpoint, ids in parts.items()]
    return tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
