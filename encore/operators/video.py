"""Video-platform operators: channels, uploads playlists, video statistics and the daily video snapshot.

Channels are looked up by ``user/X`` (legacy user name) when the channel map
has one, else by ``channel/X``.  Each channel response fills one part
(statistics, snippet or content details); they are merged per request key and
day.  Videos are paired with their statistics by video id, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.json import PLAYLIST_ITEMS, field, parsed
from encore.functions.text import api_counter, channel_request_key, publish_time_ntz, video_id_from_url, watch_url
from encore.operators.identity import clean_channel_map
from encore.operators.payloads import ParsedTables, entities, for_days, responses

WATCH_PREFIX = "https://tube.example.net/watch?v="
MIN_PLAYLIST_ITEMS = 10
VIDEOS_KEPT = 10


# ---------------------------------------------------------------- channels

def channel_keys(channel_map: DataFrame) -> DataFrame:
    """Distinct channel-map rows with their lookup key; ``request_key`` is null when neither id is present."""
    return clean_channel_map(channel_map).withColumn("request_key", channel_request_key("channel", "username"))


def channel_parts(payloads: DataFrame, days=None) -> DataFrame:
    """Per (date_save, request_key): the first item of each channel response, merged.

    ``has_item`` tells whether the statistics response has an item;
    ``subscribers``, ``title`` and ``uploads`` come from the statistics,
    snippet and content responses.
    """
    rows = responses(payloads, ["channel_statistics", "channel_snippet", "channel_content"], days)
    first = F.get(F.col("items"), 0)
    ep = F.col("endpoint")
    return rows.groupBy("date_save", "request_key").agg(
        F.bool_or((ep == "channel_statistics") & (F.coalesce(F.size("items"), F.lit(0)) > 0)).alias("has_item"),
        F.bool_or(ep == "channel_statistics").alias("has_statistics"),
        F.max(F.when(ep == "channel_statistics", api_counter(first["statistics"]["subscriberCount"]))).alias("subscribers"),
        F.max(F.when(ep == "channel_snippet", first["snippet"]["title"])).alias("title"),
        F.max(F.when(ep == "channel_content", first["contentDetails"]["relatedPlaylists"]["uploads"])).alias("uploads"),
    )


def channel_subscriber_trend(payloads: DataFrame) -> DataFrame:
    """Daily subscriber count per looked-up channel, with the change since its previous reported day."""
    stats = responses(payloads, "channel_statistics").filter(F.coalesce(F.size("items"), F.lit(0)) > 0)
    daily = stats.select(
        "request_key", "date_save",
        api_counter(F.get(F.col("items"), 0)["statistics"]["subscriberCount"]).alias("subscribers"),
    )
    w = Window.partitionBy("request_key").orderBy("date_save")
    return daily.withColumn("subscribers_change", F.col("subscribers") - F.lag("subscribers").over(w))


def channel_directory(payloads: DataFrame) -> DataFrame:
    """One current row per channel key; each field from its own endpoint's latest day with an item."""
    rows = responses(payloads, ["channel_statistics", "channel_snippet", "channel_content"]).filter(
        F.coalesce(F.size("items"), F.lit(0)) > 0
    )
    first = F.get(F.col("items"), 0)
    ep = F.col("endpoint")
    rows = rows.select(
        "request_key", "date_save", "endpoint",
        F.when(ep == "channel_statistics", api_counter(first["statistics"]["subscriberCount"])).alias("subscribers"),
        F.when(ep == "channel_snippet", first["snippet"]["title"]).alias("title"),
        F.when(ep == "channel_content", first["contentDetails"]["relatedPlaylists"]["uploads"]).alias("uploads"),
    )
    return rows.groupBy("request_key").agg(
        F.max_by("title", F.when(ep == "channel_snippet", F.col("date_save"))).alias("title"),
        F.max_by("subscribers", F.when(ep == "channel_statistics", F.col("date_save"))).alias("subscribers"),
        F.max_by("uploads", F.when(ep == "channel_content", F.col("date_save"))).alias("uploads"),
        F.max("date_save").alias("last_seen"),
    )


# ---------------------------------------------------------------- playlists

def playlist_requests(payloads: DataFrame, days=None) -> DataFrame:
    """Per playlist page request: whether a usable row exists and its item count (body parsed map-side)."""
    if isinstance(payloads, ParsedTables):
        usable = F.col("kept") == "parsed"
        return payloads.of(["playlist_items"], days).groupBy("date_save", "request_key", "page").agg(
            F.bool_or(usable).alias("usable"), F.max(F.when(usable, F.coalesce(F.size("items"), F.lit(0)))).alias("items"))
    p = for_days(payloads.filter(F.col("endpoint") == "playlist_items"), days)
    v = parsed("body")
    ok = (F.col("status") == 200) & v.isNotNull()
    flagged = p.select(
        "date_save", "request_key", "page", ok.alias("ok"),
        F.when(ok, F.coalesce(F.size(field(v, PLAYLIST_ITEMS)), F.lit(0))).alias("n"),
    )
    return flagged.groupBy("date_save", "request_key", "page").agg(
        F.bool_or("ok").alias("usable"), F.max("n").alias("items")
    )


def playlist_status(payloads: DataFrame, days=None) -> DataFrame:
    """Per (date_save, playlist): usable pages, whether a page failed and the total item count."""
    return playlist_requests(payloads, days).groupBy("date_save", "request_key").agg(
        F.count(F.when(F.col("usable"), 1)).alias("pages"),
        F.bool_or(~F.col("usable")).alias("failed"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
    ).withColumnRenamed("request_key", "uploads")


def playlist_coverage(channel_map: DataFrame, payloads: DataFrame, days=None, n: int = MIN_PLAYLIST_ITEMS) -> DataFrame:
    """Per channel-map artist and day: is the uploads playlist complete, or must the browser fallback be used."""
    keys = channel_keys(channel_map).filter(F.col("request_key").isNotNull()).select("artist", "request_key").distinct()
    parts = channel_parts(payloads, days).filter(F.col("has_item"))
    found = keys.join(parts, "request_key", "inner")
    status = playlist_status(payloads, days)
    cov = found.join(status, ["date_save", "uploads"], "left")
    items = F.when(F.col("uploads").isNull(), F.lit(0)).otherwise(F.coalesce(F.col("items"), F.lit(0)))
    failed = F.when(F.col("uploads").isNull(), F.lit(False)).otherwise(F.coalesce(F.col("failed"), F.lit(False)))
    return cov.select(
        "date_save", "artist", "request_key", "uploads", items.alias("items"), failed.alias("failed"),
        "title", "subscribers",
    ).withColumn("fallback", F.col("uploads").isNull() | F.col("failed") | (F.col("items") < n))


def playlist_videos(payloads: DataFrame, days=None) -> DataFrame:
    """Items of usable uploads pages in (page, pos) order, copies once."""
    return entities(payloads, "playlist_items", days).select(
        "date_save", F.col("request_key").alias("playlist_id"), "page", "pos",
        F.col("e.snippet.resourceId.videoId").alias("video_id"),
        F.col("e.snippet.title").alias("title"),
        F.col("e.snippet.publishedAt").alias("published_at"),
    )


# ---------------------------------------------------------------- videos

def video_items(payloads: DataFrame, endpoint: str, days=None) -> DataFrame:
    return entities(payloads, endpoint, days).select(
        "date_save", "request_key", "fetched_at", "pos", F.col("e.id").alias("video_id"), "e"
    )


def video_daily_stats(payloads: DataFrame, days=None) -> DataFrame:
    """One row per (video_id, date_save): each counter the largest readable value among that day's items."""
    items = video_items(payloads, "video_statistics", days).filter(F.col("video_id").isNotNull())
    s = F.col("e.statistics")
    return items.groupBy("video_id", "date_save").agg(
        F.max(api_counter(s["viewCount"])).alias("views"),
        F.max(api_counter(s["likeCount"])).alias("likes"),
        F.max(api_counter(s["dislikeCount"])).alias("dislikes"),
        F.max(api_counter(s["commentCount"])).alias("comments"),
    )


def video_snippets(payloads: DataFrame, days=None) -> DataFrame:
    """Per (date_save, video_id): title and publish time of the latest-landed snippet item."""
    items = video_items(payloads, "video_snippet", days).filter(F.col("video_id").isNotNull())
    latest = F.max_by(F.struct(F.col("e.snippet.title").alias("title"), F.col("e.snippet.publishedAt").alias("published_at")),
                      F.struct("fetched_at", "request_key", "pos"))
    return items.groupBy("date_save", "video_id").agg(latest.alias("s")).select(
        "date_save", "video_id", "s.title", "s.published_at"
    )


def fallback_videos(visits: DataFrame, payloads: DataFrame, days=None) -> DataFrame:
    """Browser-found videos per artist and day: watch URLs with a snippet, in visit order."""
    v = for_days(visits.filter(F.col("kind") == "video"), days).dropDuplicates(["date_save", "kind", "artist", "pos"])
    found = v.select("date_save", "artist", "pos", "url", video_id_from_url("url").alias("video_id")).filter(
        F.col("video_id").isNotNull()
    )
    return found.join(video_snippets(payloads, days), ["date_save", "video_id"], "inner")


def first_videos(df: DataFrame, keys, order, n: int = VIDEOS_KEPT) -> DataFrame:
    """Keep the first ``n`` rows per key in the given order.

    Re-delivered copies share their position, so a dense rank keeps them
    together; the limit runs per task before the shuffle (a window group
    limit), and copies are dropped from the few rows left.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("seq", F.dense_rank().over(w)).filter(F.col("seq") <= n)
    return ranked.dropDuplicates([*keys, *order])


def video_snapshot(channel_map: DataFrame, payloads: DataFrame, visits: DataFrame, days=None,
                   prefix: str = WATCH_PREFIX, n: int = VIDEOS_KEPT) -> DataFrame:
    """The daily artist x first-10-videos table.

    Primary source: the uploads playlist; fallback: the browser's video
    visits when the playlist is missing, failed or short.  The first ``n`` are
    kept before statistics are joined by video id, and each video row
    repeats the artist, channel title and subscriber count.
    """
    cov = playlist_coverage(channel_map, payloads, days)
    top = first_videos(playlist_videos(payloads, days), ["date_save", "playlist_id"], ["page", "pos"], n)
    fb = first_videos(fallback_videos(visits, payloads, days), ["date_save", "artist"], ["pos"], n)
    chosen = choose_video_source(cov, top, fb, prefix)
    out = attach_channel(join_video_stats(chosen, video_daily_stats(payloads, days)))
    return out.select(
        "artist_name", "date_save", "channel", "title", publish_time_ntz("published_at").alias("date_video"),
        "liked", "disliked", "views", "comment", "followers", "url",
    )


def choose_video_source(coverage: DataFrame, playlist_top: DataFrame, fallback_top: DataFrame,
                        prefix: str = WATCH_PREFIX) -> DataFrame:
    """Per artist and day, the playlist videos, or, when coverage flags a fallback, the browser videos instead.

    Fallback videos replace the playlist ones even when they are fewer.
    Playlist videos get watch addresses; fallback videos keep the visited URL.
    """
    keys = ["date_save", "artist", "request_key", "title", "subscribers"]
    primary = coverage.filter(~F.col("fallback")).select(*keys, "uploads").join(
        playlist_top.select("date_save", F.col("playlist_id").alias("uploads"), "seq", "video_id",
                            F.col("title").alias("video_title"), "published_at",
                            watch_url("video_id", prefix).alias("url")),
        ["date_save", "uploads"], "inner",
    ).drop("uploads")
    fallback = coverage.filter(F.col("fallback")).select(*keys).join(
        fallback_top.select("date_save", "artist", "seq", "video_id", F.col("title").alias("video_title"),
                            "published_at", "url"),
        ["date_save", "artist"], "inner",
    )
    return primary.unionByName(fallback)


def join_video_stats(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Each video with its day's counters, paired by video id (missing statistics give nulls)."""
    s = stats.select("date_save", "video_id", F.col("likes").alias("liked"), F.col("dislikes").alias("disliked"),
                     "views", F.col("comments").alias("comment"))
    return videos.join(s, ["date_save", "video_id"], "left")


def attach_channel(videos: DataFrame) -> DataFrame:
    """Repeat the artist name, channel title and subscriber count on each video row."""
    return videos.select(
        F.col("artist").alias("artist_name"), "date_save", F.col("title").alias("channel"),
        F.col("video_title").alias("title"), "published_at", "liked", "disliked", "views", "comment",
        F.col("subscribers").alias("followers"), "url", "video_id", "seq",
    )


def stale_channels(channel_map: DataFrame, payloads: DataFrame, day) -> DataFrame:
    """Channel-map rows whose lookup gives no channel on ``day``: 'unknown' (a response without
    items), 'missing' (no usable response) or 'no_key' (neither id present)."""
    keys = channel_keys(channel_map).select("artist", "request_key").distinct()
    stats = responses(payloads, "channel_statistics", day).groupBy("request_key").agg(
        F.bool_or(F.coalesce(F.size("items"), F.lit(0)) > 0).alias("item")
    )
    joined = keys.join(stats, "request_key", "left")
    reason = (
        F.when(F.col("request_key").isNull(), F.lit("no_key"))
        .when(F.col("item").isNull(), F.lit("missing"))
        .when(~F.col("item"), F.lit("unknown"))
    )
    return joined.select("artist", "request_key", reason.alias("reason")).filter(F.col("reason").isNotNull()).distinct()
