"""Reports over video responses: catalog, daily statistics, growth, rankings and landing coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import publish_time_utc, utc_date, video_id_from_url
from encore.operators.payloads import for_days, responses
from encore.operators.video import (
    channel_directory, channel_keys, channel_subscriber_trend, playlist_coverage, playlist_videos, video_daily_stats, video_items,
)


def video_catalog(payloads: DataFrame) -> DataFrame:
    """One row per video seen in uploads playlists or snippet lookups.

    Title and publish time come from the latest day (playlist items preferred
    over snippets on the same day); the playlist is the smallest one listing it.
    """
    listed = playlist_videos(payloads).select(
        "video_id", "playlist_id", "title", "published_at", "date_save", F.lit(1).alias("pref")
    )
    looked_up = video_items(payloads, "video_snippet").select(
        "video_id", F.lit(None).cast("string").alias("playlist_id"),
        F.col("e.snippet.title").alias("title"), F.col("e.snippet.publishedAt").alias("published_at"),
        "date_save", F.lit(0).alias("pref"),
    )
    rows = listed.unionByName(looked_up).filter(F.col("video_id").isNotNull())
    best = F.max(F.struct("date_save", "pref", "title", "published_at")).alias("best")
    return rows.groupBy("video_id").agg(
        best, F.min("playlist_id").alias("playlist_id"),
        F.min("date_save").alias("first_seen"), F.max("date_save").alias("last_seen"),
    ).select(
        "video_id", "playlist_id", F.col("best.title").alias("title"),
        publish_time_utc("best.published_at").alias("published"), "first_seen", "last_seen",
    )


def video_view_growth(payloads: DataFrame) -> DataFrame:
    """Per video: views gained between its first and last day with a view count, and per day."""
    daily = video_daily_stats(payloads).filter(F.col("views").isNotNull())
    g = daily.groupBy("video_id").agg(
        F.min("date_save").alias("first_day"), F.max("date_save").alias("last_day"),
        F.min_by("views", "date_save").alias("views_first"), F.max_by("views", "date_save").alias("views_last"),
    )
    span = F.datediff("last_day", "first_day")
    return g.withColumn("gained", F.col("views_last") - F.col("views_first")).withColumn(
        "per_day", F.when(span > 0, F.col("gained") / span)
    )


def top_videos_by_views(payloads: DataFrame, day, k: int = 3) -> DataFrame:
    """The ``k`` most viewed videos of each uploads playlist on ``day`` (ties by video id)."""
    items = playlist_videos(payloads, day).filter(F.col("video_id").isNotNull())
    listed = items.groupBy("playlist_id", "video_id").agg(F.min_by("title", F.struct("page", "pos")).alias("title"))
    views = video_daily_stats(payloads, day).filter(F.col("views").isNotNull()).select("video_id", "views")
    ranked = listed.join(views, "video_id", "inner")
    w = Window.partitionBy("playlist_id").orderBy(F.desc("views"), F.asc("video_id"))
    return ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "playlist_id", "rank", "video_id", "title", "views"
    )


def video_engagement_daily(payloads: DataFrame) -> DataFrame:
    """Per playlist and day: videos with statistics, total views and likes, and the like rate."""
    ids = playlist_videos(payloads).select("playlist_id", "date_save", "video_id").filter(
        F.col("video_id").isNotNull()
    ).distinct()
    joined = ids.join(video_daily_stats(payloads), ["video_id", "date_save"], "inner")
    both = F.col("views").isNotNull() & F.col("likes").isNotNull()
    g = joined.groupBy("playlist_id", "date_save").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum(F.when(both, F.col("likes"))).alias("_l"), F.sum(F.when(both, F.col("views"))).alias("_v"),
    )
    return g.withColumn("like_rate", F.when(F.col("_v") != 0, F.col("_l") / F.col("_v"))).drop("_l", "_v")


def upload_cadence(payloads: DataFrame) -> DataFrame:
    """Per uploads playlist and calendar month (UTC): distinct videos first published then."""
    items = playlist_videos(payloads).filter(F.col("video_id").isNotNull())
    first = items.groupBy("playlist_id", "video_id").agg(F.min(publish_time_utc("published_at")).alias("published"))
    month = F.trunc(F.to_date(F.to_utc_timestamp("published", F.current_timezone())), "month")
    return first.filter(F.col("published").isNotNull()).groupBy("playlist_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("uploads")
    )


def missing_video_statistics(payloads: DataFrame, day) -> DataFrame:
    """Playlist videos of ``day`` that were requested for statistics but got no statistics item."""
    stats = responses(payloads, "video_statistics", day)
    requested = stats.select(F.explode(F.split("request_key", ",")).alias("video_id")).distinct()
    answered = stats.select(F.explode("items").alias("e")).select(F.col("e.id").alias("video_id")).filter(
        F.col("video_id").isNotNull()
    ).distinct()
    listed = playlist_videos(payloads, day).select("playlist_id", "video_id").filter(F.col("video_id").isNotNull()).distinct()
    return listed.join(requested, "video_id", "left_semi").join(answered, "video_id", "left_anti").select(
        "playlist_id", "video_id"
    )


def fallback_usage_daily(channel_map: DataFrame, payloads: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per day: channel-map artists served by the playlist, by the browser fallback, or not at all.

    ``snapshot`` is the video snapshot of the same days (its rows are counted per class).
    """
    cov = playlist_coverage(channel_map, payloads)
    classes = cov.select(
        "date_save", "artist", F.when(F.col("fallback"), F.lit("fallback")).otherwise(F.lit("primary")).alias("source")
    ).distinct()
    per_artist = snapshot.groupBy("date_save", F.col("artist_name").alias("artist")).agg(F.count(F.lit(1)).alias("n"))
    counted = classes.join(per_artist, ["date_save", "artist"], "left").groupBy("date_save", "source").agg(
        F.count(F.lit(1)).alias("artists"), F.coalesce(F.sum("n"), F.lit(0)).alias("videos")
    )
    total = channel_map.select("artist").distinct().count()
    covered = cov.groupBy("date_save").agg(F.count_distinct("artist").alias("covered"))
    days = payloads.select("date_save").distinct()
    none = days.join(covered, "date_save", "left").select(
        "date_save", F.lit("none").alias("source"),
        (F.lit(total) - F.coalesce(F.col("covered"), F.lit(0))).alias("artists"), F.lit(0).cast("bigint").alias("videos"),
    ).filter(F.col("artists") > 0)
    return counted.unionByName(none)


def approx_distinct_videos_daily(payloads: DataFrame, precision: int = 16) -> DataFrame:
    """Per day: estimated distinct videos listed by uploads playlists.

    One sketch of 2**``precision`` registers per day; it counts a few hundred
    videos exactly and stays within about 1 % beyond.
    """
    ids = playlist_videos(payloads).select("date_save", "video_id").filter(F.col("video_id").isNotNull())
    sketch = F.hll_sketch_agg("video_id", F.lit(precision))
    return ids.groupBy("date_save").agg(F.hll_sketch_estimate(sketch).alias("videos"))


def view_count_quantiles(payloads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: the number of videos with a view count and approximate p50, p90 and p99 of views."""
    views = video_daily_stats(payloads).filter(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return views.groupBy("date_save").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "date_save", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def views_forecast(payloads: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast each video's views ``horizon_days`` after its last statistics day.

    A least-squares line of views over days (per video, from its daily
    statistics) is extended; videos with one day keep their last count.  The
    forecast never falls below the last observed count (views only grow).
    """
    daily = video_daily_stats(payloads).filter(F.col("views").isNotNull()).select(
        "video_id", "date_save", F.col("views").cast("double").alias("y")
    )
    t = F.datediff("date_save", F.lit("1970-01-01").cast("date")).cast("double")
    g = daily.withColumn("t", t).groupBy("video_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.max("date_save").alias("last_day"),
        F.max_by("y", "t").alias("last_views"), F.max("t").alias("tmax"),
        F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"),
    )
    target = F.col("tmax") + F.lit(horizon_days)
    line = F.col("intercept") + F.col("slope") * target
    forecast = F.greatest(F.coalesce(line, F.col("last_views")), F.col("last_views"))
    return g.select(
        "video_id", "days", "last_day", F.col("last_views").cast("bigint").alias("last_views"),
        F.date_add("last_day", horizon_days).alias("forecast_day"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("daily_gain"),
        F.round(forecast).cast("bigint").alias("forecast_views"),
    )


def video_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """One row per kept video and day over saved video snapshots, with the views gained since its last kept day.

    A video that several rows of a day show is represented by the row smallest
    in (artist, channel, title, address), nulls last.
    """
    shown = ["artist_name", "channel", "title", "date_video", "liked", "disliked", "views", "comment", "followers", "url"]
    first = ["artist_name", "channel", "title", "url"]
    order = F.struct(*[x for i, c in enumerate([*first, *(c for c in shown if c not in first)])
                       for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"c{i}"))])
    daily = snapshots.withColumn("video_id", video_id_from_url("url")).filter(F.col("video_id").isNotNull())
    daily = daily.groupBy("video_id", "date_save").agg(F.min_by(F.struct(*shown), order).alias("r")).select(
        "video_id", "date_save", "r.*"
    )
    w = Window.partitionBy("video_id").orderBy("date_save")
    return daily.withColumn("views_change", F.col("views") - F.lag("views").over(w))


def upload_effect(payloads: DataFrame, days: int = 7) -> DataFrame:
    """Subscribers gained per day in the ``days`` before and after each upload, per channel key and video.

    A gain runs from the first to the last count in its window, the day of
    the upload included in both, and is null with fewer than two counts.
    ``uploads`` counts the playlist's videos published within ``days`` of this
    one, itself included: above 1 the effects overlap.
    """
    videos = video_catalog(payloads).select("playlist_id", "video_id", utc_date("published").alias("uploaded")).filter(
        F.col("playlist_id").isNotNull() & F.col("uploaded").isNotNull())
    near = Window.partitionBy("playlist_id").orderBy(F.unix_date("uploaded")).rangeBetween(-days, days)
    per_day = videos.groupBy("playlist_id", "uploaded").agg(F.count(F.lit(1)).alias("n")).withColumn("uploads", F.sum("n").over(near))
    keys = channel_directory(payloads).select("request_key", F.col("uploads").alias("playlist_id"))
    uploads = keys.join(per_day.drop("n"), "playlist_id")
    # a window holds few days, so each is matched by equality instead of a range over all counts of the channel
    window = F.sequence(F.date_sub("uploaded", days), F.date_add("uploaded", days))
    counts = channel_subscriber_trend(payloads).filter(F.col("subscribers").isNotNull()).select("request_key", "date_save", "subscribers")
    counted = uploads.select("request_key", "uploaded").distinct().withColumn("date_save", F.explode(window)).join(
        counts, ["request_key", "date_save"])

    def gain(inside):
        day = F.when(inside, F.col("date_save"))
        span = F.datediff(F.max(day), F.min(day))
        return F.when(span > 0, (F.max_by("subscribers", day) - F.min_by("subscribers", day)) / span)

    gains = counted.groupBy("request_key", "uploaded").agg(
        gain(F.col("date_save") <= F.col("uploaded")).alias("gain_before"),
        gain(F.col("date_save") >= F.col("uploaded")).alias("gain_after"))
    return uploads.join(gains, ["request_key", "uploaded"], "left").join(videos, ["playlist_id", "uploaded"]).select(
        "request_key", "video_id", "uploaded", "gain_before", "gain_after",
        (F.col("gain_after") - F.col("gain_before")).alias("lift"), "uploads")
