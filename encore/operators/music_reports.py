"""Reports over music responses: follower trends, rankings, state tables and catalog dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import legacy_date
from encore.operators.music import (
    album_listing, album_objects, artist_daily, artist_elements, artist_follower_trend, track_objects,
)
from encore.operators.payloads import entities, responses

TREND_ORIGIN = dt.date(2026, 5, 4)


def follower_growth_top(payloads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with the largest follower gain between their first and last reported day."""
    d = artist_daily(payloads)
    g = d.groupBy("id").agg(
        F.min("date_save").alias("first_day"), F.max("date_save").alias("last_day"),
        F.min_by("followers", "date_save").alias("followers_first"),
        F.max_by("followers", "date_save").alias("followers_last"),
    ).withColumn("growth", F.col("followers_last") - F.col("followers_first"))
    top = g.orderBy(F.desc_nulls_last("growth"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("growth"), F.asc("id"))
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "id", "first_day", "last_day", "followers_first", "followers_last", "growth"
    )


def follower_trend_fit(payloads: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of followers over days since ``origin`` per artist (two or more days)."""
    d = artist_daily(payloads).select(
        "id", F.datediff("date_save", F.lit(origin)).cast("double").alias("t"), F.col("followers").cast("double").alias("y")
    ).filter(F.col("y").isNotNull())
    g = d.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"),
        F.regr_r2("y", "t").alias("r2_raw"), F.var_pop("y").alias("vy"), F.max("t").alias("tmax"),
    ).filter(F.col("days") >= 2)
    return g.select(
        "id", "days", "slope", "intercept",
        F.when(F.col("vy") > 0, F.col("r2_raw")).alias("r2"),
        (F.col("intercept") + F.col("slope") * (F.col("tmax") + 1)).alias("next_day"),
    )


def follower_anomalies(payloads: DataFrame, min_changes: int = 5, z: float = 3.0) -> DataFrame:
    """Days whose follower change lies more than ``z`` population deviations from the artist's mean change."""
    ch = artist_follower_trend(payloads).filter(F.col("followers_change").isNotNull()).select(
        "id", "date_save", F.col("followers_change").alias("change")
    )
    stats = ch.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("change").alias("mean"), F.stddev_pop("change").alias("stddev")
    ).filter(F.col("n") >= min_changes)
    j = ch.join(stats, "id", "inner").withColumn("z", (F.col("change") - F.col("mean")) / F.col("stddev"))
    return j.filter((F.col("stddev") > 0) & (F.abs(F.col("change") - F.col("mean")) > z * F.col("stddev"))).select(
        "id", "date_save", "change", "mean", "stddev", "z"
    )


def artist_popularity_rank(payloads: DataFrame) -> DataFrame:
    """Per day, the dense rank of each artist by popularity (highest first).

    Ranks are computed over the few distinct (day, popularity) values and
    joined back, so no single task sorts a whole day's artists.
    """
    d = artist_daily(payloads).select("date_save", "id", "popularity")
    levels = d.select("date_save", "popularity").distinct()
    w = Window.partitionBy("date_save").orderBy(F.desc_nulls_last("popularity"))
    ranked = levels.select(F.col("date_save").alias("day"), F.col("popularity").alias("level"),
                           F.row_number().over(w).cast("int").alias("rank"))
    same = (F.col("date_save") == F.col("day")) & F.col("popularity").eqNullSafe(F.col("level"))
    return d.join(ranked, same, "left").select("date_save", "id", "popularity", "rank")


# ---------------------------------------------------------------- kept state tables

STATE_SCHEMA = (
    "id string, name string, followers bigint, popularity bigint, first_seen date, last_seen date, seen array<date>"
)


def empty_artist_state(spark) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


def merge_artist_state(state: DataFrame, daily: DataFrame) -> DataFrame:
    """Upsert daily artist values into the current-state table keyed by id.

    Each row keeps the set of days merged, so merging a day twice, or days in
    any order, gives the same table; the latest day's values win.
    """
    incoming = daily.select(
        "id", "name", "followers", "popularity",
        F.col("date_save").alias("first_seen"), F.col("date_save").alias("last_seen"),
        F.array("date_save").alias("seen"),
    )
    both = state.select(*incoming.columns).unionByName(incoming)
    latest = F.max_by(F.struct("name", "followers", "popularity"), "last_seen").alias("v")
    return both.groupBy("id").agg(
        latest, F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"),
    ).select("id", "v.name", "v.followers", "v.popularity", "first_seen", "last_seen", "seen")


def artist_state_view(state: DataFrame) -> DataFrame:
    """The current-state table as reported: ``days`` = number of days merged."""
    return state.select(
        "id", "name", "followers", "popularity", "first_seen", "last_seen", F.size("seen").cast("int").alias("days")
    )


HISTORY_SCHEMA = "id string, name string, popularity bigint, valid_from date, valid_to date, is_current boolean"


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def _history_versions(daily: DataFrame) -> DataFrame:
    """Type-2 versions of the (id, date_save, name, popularity) rows: one starts whenever the values change."""
    w = Window.partitionBy("id").orderBy("date_save")
    same = F.lag("name").over(w).eqNullSafe(F.col("name")) & F.lag("popularity").over(w).eqNullSafe(F.col("popularity"))
    starts = daily.withColumn("first", F.lag("date_save").over(w).isNull()).withColumn("same", same).filter(
        F.col("first") | ~F.col("same")
    )
    return starts.withColumn("valid_to", F.lead("date_save").over(w)).select(
        "id", "name", "popularity", F.col("date_save").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_history(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Merge one or more later days into a slowly-changing (type 2) history of name and popularity.

    An id's open version is closed on the day its values change and a new
    version opens; unchanged values and re-merged days change nothing.
    """
    current = history.filter("is_current").select("id", F.col("valid_from").alias("date_save"), "name", "popularity",
                                                  F.col("valid_from").alias("open_from"))
    days = daily.select("id", "date_save", "name", "popularity", F.lit(None).cast("date").alias("open_from"))
    rows = current.unionByName(days).withColumn("since", F.max("open_from").over(Window.partitionBy("id")))
    later = rows.filter("since is null or open_from is not null or date_save > since")
    return history.filter("not is_current").unionByName(_history_versions(later))


def artist_history_batch(payloads: DataFrame) -> DataFrame:
    """The same history built in one pass over all days."""
    return _history_versions(artist_daily(payloads).select("id", "date_save", "name", "popularity"))


# ---------------------------------------------------------------- tracks and albums

def track_dimension(payloads: DataFrame) -> DataFrame:
    """One row per track: the latest object's name, album, credited artists and popularity, and days seen."""
    t = track_objects(payloads).select(
        F.col("e.id").alias("track_id"), "date_save",
        F.struct(
            F.col("date_save").alias("d"), F.col("e.popularity").alias("popularity"), F.col("e.name").alias("name"),
            F.col("e.album.id").alias("album_id"), F.col("e.album.name").alias("album_name"),
            F.col("e.album.album_type").alias("album_type"), F.col("e.album.release_date").alias("release_date"),
            F.col("e.artists.id").alias("artist_ids"),
        ).alias("o"),
    ).filter(F.col("track_id").isNotNull())
    g = t.groupBy("track_id").agg(F.max("o").alias("o"), F.count_distinct("date_save").cast("int").alias("days_seen"))
    return g.select(
        "track_id", "o.name", "o.album_id", "o.album_name", "o.album_type", "o.release_date", "o.artist_ids",
        "o.popularity", "days_seen",
    )


def track_popularity_movers(payloads: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tracks whose popularity changed most between their first and last day seen."""
    daily = track_objects(payloads).select(F.col("e.id").alias("track_id"), "date_save", F.col("e.popularity").alias("p")).filter(
        F.col("track_id").isNotNull()
    ).groupBy("track_id", "date_save").agg(F.max("p").alias("p"))
    g = daily.groupBy("track_id").agg(
        F.min("date_save").alias("first_day"), F.max("date_save").alias("last_day"),
        F.min_by("p", "date_save").alias("popularity_first"), F.max_by("p", "date_save").alias("popularity_last"),
    ).withColumn("change", F.col("popularity_last") - F.col("popularity_first"))
    order = [F.desc_nulls_last(F.abs("change")), F.asc("track_id")]
    top = g.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "track_id", "first_day", "last_day", "popularity_first", "popularity_last", "change"
    )


def top_track_churn(payloads: DataFrame) -> DataFrame:
    """Tracks entering or leaving each artist's top tracks since the artist's previous reported day."""
    resp = responses(payloads, "top_tracks").select(F.col("request_key").alias("artist_id"), "date_save", "items")
    days = resp.select("artist_id", "date_save").distinct()
    w = Window.partitionBy("artist_id").orderBy("date_save")
    steps = days.withColumn("prev_day", F.lag("date_save").over(w)).filter(F.col("prev_day").isNotNull())
    sets = resp.select("artist_id", "date_save", F.explode("items").alias("e")).filter(F.col("e").isNotNull()).select(
        "artist_id", "date_save", F.col("e.id").alias("track_id")
    ).distinct()
    cur = steps.join(sets, ["artist_id", "date_save"], "inner")
    prev = steps.join(sets.withColumnRenamed("date_save", "prev_day"), ["artist_id", "prev_day"], "inner")
    entered = cur.join(prev.select("artist_id", "date_save", "track_id"), ["artist_id", "date_save", "track_id"], "left_anti")
    left = prev.join(cur.select("artist_id", "date_save", "track_id"), ["artist_id", "date_save", "track_id"], "left_anti")
    return entered.select("artist_id", "date_save", "track_id", F.lit("entered").alias("change")).unionByName(
        left.select("artist_id", "date_save", "track_id", F.lit("left").alias("change"))
    )


def catalog_size_daily(payloads: DataFrame) -> DataFrame:
    """Per artist and day: listed releases by type (all listing pages) and distinct full-album names."""
    items = album_listing(payloads, first_page_only=False)
    t = F.col("album_type")
    return items.groupBy("artist_id", "date_save").agg(
        F.count_distinct("id").alias("releases"),
        F.count_distinct(F.when(t == "album", F.col("id"))).alias("albums"),
        F.count_distinct(F.when(t == "single", F.col("id"))).alias("singles"),
        F.count_distinct(F.when(t == "compilation", F.col("id"))).alias("compilations"),
        F.count_distinct(F.when(t == "album", F.col("name"))).alias("album_names"),
    )


def duplicate_album_names(payloads: DataFrame, day) -> DataFrame:
    """Full albums sharing an exact name in one artist's first listing page, and the one kept."""
    items = album_listing(payloads, day).filter(F.col("album_type") == "album")
    g = items.groupBy("artist_id", "name").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("pos", "id")))).alias("s")
    ).filter(F.size("s") >= 2)
    return g.select(
        "artist_id", "name", F.transform("s", lambda x: x["id"]).alias("album_ids"), F.col("s")[0]["id"].alias("kept_id")
    )


def request_batch_counts(payloads: DataFrame, day, size: int = 20) -> DataFrame:
    """Per artist: full albums to fetch (one per exact name) and the batches of ``size`` they need."""
    items = album_listing(payloads, day)
    artists = items.select("artist_id").union(
        responses(payloads, "artist_albums", day).filter(F.col("page") == 0).select(F.col("request_key").alias("artist_id"))
    ).distinct()
    kept = items.filter(F.col("album_type") == "album").groupBy("artist_id", "name").agg(
        F.min_by("id", "pos").alias("id")
    ).groupBy("artist_id").agg(F.count_distinct("id").alias("albums"))
    return artists.join(kept, "artist_id", "left").select(
        "artist_id", F.coalesce(F.col("albums"), F.lit(0)).alias("albums")
    ).withColumn("batches", F.ceil(F.col("albums") / F.lit(size)).cast("bigint"))


def approx_distinct_tracks(payloads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct track ids and album ids over every track-bearing response."""
    tracks = track_objects(payloads).select(F.col("e.id").alias("track_id"), F.col("e.album.id").alias("album_id"))
    # one parse of each album body: its id repeats on every track row (harmless for a distinct count) and
    # explode_outer keeps albums without track items
    album_tracks = album_objects(payloads).select(
        F.col("e.id").alias("album_id"), F.explode_outer("e.tracks.items").alias("t")
    ).select(F.col("t.id").alias("track_id"), "album_id")
    allrows = tracks.unionByName(album_tracks)
    return allrows.agg(
        F.approx_count_distinct("track_id", rsd).alias("tracks"), F.approx_count_distinct("album_id", rsd).alias("albums")
    )


def related_artists(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Related artists of each tracked artist, flattened (responses of the ``related_artists`` endpoint)."""
    ids = registry.select(F.col("id").alias("request_key")).distinct()
    rel = entities(payloads, "related_artists", dedupe=True).join(ids, "request_key", "left_semi")
    return rel.select(
        F.col("request_key").alias("artist_id"), "date_save", F.col("pos").alias("rank"),
        F.col("e.id").alias("related_id"), F.col("e.name").alias("related_name"),
        F.col("e.followers.total").alias("followers"), F.col("e.popularity").alias("popularity"),
    )


def artist_weekly_history(payloads: DataFrame, legacy: DataFrame) -> DataFrame:
    """Followers and popularity of each artist at the end of each week, over old snapshots and responses.

    A day found in both takes the responses' values.  Weeks start on Monday;
    a week without values gets no row, and ``gap_weeks`` tells how far back
    the compared week lies.
    """
    old = legacy.select(
        F.col("artist_id"), legacy_date("date").alias("day"), "followers", F.col("artist_popularity").alias("popularity")
    ).filter(F.col("day").isNotNull()).groupBy("artist_id", "day").agg(
        F.max("followers").alias("followers"), F.max("popularity").alias("popularity")
    )
    new = artist_daily(payloads).select(F.col("id").alias("artist_id"), F.col("date_save").alias("day"), "followers", "popularity")
    daily = old.withColumn("source", F.lit(0)).unionByName(new.withColumn("source", F.lit(1))).filter(
        F.col("artist_id").isNotNull()
    )
    last = F.max_by(F.struct("followers", "popularity"), F.struct("day", "source"))
    weeks = daily.groupBy("artist_id", F.to_date(F.date_trunc("week", "day")).alias("week")).agg(
        F.count_distinct("day").alias("days"), last.alias("v")
    ).select("artist_id", "week", "days", "v.followers", "v.popularity")
    w = Window.partitionBy("artist_id").orderBy("week")
    return weeks.select(
        "*", (F.col("followers") - F.lag("followers").over(w)).alias("followers_change"),
        (F.datediff("week", F.lag("week").over(w)) / 7).cast("int").alias("gap_weeks"),
    )


def snapshot_dropouts(registry: DataFrame, payloads: DataFrame, snapshot: DataFrame, days: list) -> DataFrame:
    """Registry ids without a row in a day's music snapshot, with the reason.

    ``no_response``: no artist object landed; ``renamed``: no landed name is a
    registry name; ``no_catalog``: matched, but nothing is credited to it.
    """
    every_day = F.explode(F.array(*[F.lit(d) for d in days]))
    tracked = registry.select("id").filter(F.col("id").isNotNull()).distinct().select("id", every_day.alias("date_save"))
    lost = tracked.join(snapshot.select(F.col("artist_id").alias("id"), "date_save").distinct(), ["id", "date_save"], "left_anti")
    names = registry.select(F.col("name").alias("artist_name")).distinct().withColumn("known", F.lit(True))
    seen = artist_elements(payloads).select("id", "date_save", "artist_name").distinct().join(names, "artist_name", "left")
    seen = seen.groupBy("id", "date_save").agg(
        F.min("artist_name").alias("platform_name"), F.coalesce(F.bool_or("known"), F.lit(False)).alias("known")
    )
    reason = F.when(F.col("known").isNull(), "no_response").when(~F.col("known"), "renamed").otherwise("no_catalog")
    return lost.join(seen, ["id", "date_save"], "left").select("date_save", "id", reason.alias("reason"), "platform_name")


def snapshot_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day: row counts of two versions of a snapshot, and the rows only one of them has (nulls are equal)."""
    columns = before.columns
    tagged = before.withColumn("old", F.lit(1)).withColumn("new", F.lit(0)).unionByName(
        after.withColumn("old", F.lit(0)).withColumn("new", F.lit(1))
    )
    rows = tagged.groupBy(*columns).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return rows.groupBy("date_save").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
        F.count_if(F.col("new") == 0).alias("removed"), F.count_if(F.col("old") == 0).alias("added"),
    )


def track_history(history: DataFrame) -> DataFrame:
    """Each track row of a snapshot history by artist, track and date, with the change since its closest earlier date.

    Repeated rows count once: the largest popularity and the smallest name stand.
    """
    digits = F.when(F.col("track_popularity").rlike("^[0-9]+$"), F.col("track_popularity").try_cast("bigint"))
    daily = history.filter((F.col("type") == "track") & (F.col("track_id") != "")).groupBy("artist_id", "track_id", "date_save").agg(
        F.min("track_name").alias("track_name"), F.max(digits).alias("popularity"))
    w = Window.partitionBy("artist_id", "track_id").orderBy("date_save")
    return daily.select(
        "*", (F.col("popularity") - F.lag("popularity").over(w)).alias("popularity_change"),
        F.datediff("date_save", F.lag("date_save").over(w)).alias("days_since"))
