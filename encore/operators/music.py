"""Music-platform operators: artist metrics, catalog rows and the daily artist x catalog snapshot.

Catalog rows have two grains (a track row, or an album row whose
``track_id``/``track_name`` are comma-joined lists, whose ``track_popularity``
is the album's popularity and ``track_number`` its track count); filter on
``type`` before aggregating.  Every operator is keyed by ``date_save``, so one
plan serves one day or a whole backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import join_arrays, primary_artist
from encore.operators.payloads import entities, responses

CATALOG_COLUMNS = [
    "artist_id", "track_id", "track_name", "track_popularity", "track_number",
    "album_id", "album_name", "album_date", "album_type", "type",
]
SNAPSHOT_COLUMNS = ["artist_name", "followers", "artist_popularity", *CATALOG_COLUMNS, "date_save"]


# ---------------------------------------------------------------- artists

def artist_elements(payloads: DataFrame, days=None) -> DataFrame:
    """Non-null artist objects of usable ``artists`` responses, flattened."""
    return entities(payloads, "artists", days).select(
        "date_save", "request_key", "fetched_at", "pos",
        F.col("e.id").alias("id"),
        F.col("e.name").alias("artist_name"),
        F.col("e.followers.total").alias("followers"),
        F.col("e.popularity").alias("artist_popularity"),
    )


def artist_daily(payloads: DataFrame, days=None) -> DataFrame:
    """One row per (id, date_save): the artist object from the latest-landed response of that day."""
    latest = F.max(F.struct("fetched_at", "followers", "artist_popularity", "artist_name")).alias("m")
    return (
        artist_elements(payloads, days)
        .groupBy("id", "date_save")
        .agg(latest)
        .select("id", "date_save", F.col("m.artist_name").alias("name"),
                F.col("m.followers").alias("followers"), F.col("m.artist_popularity").alias("popularity"))
    )


def artist_follower_trend(payloads: DataFrame) -> DataFrame:
    """Daily followers and popularity per artist with the change since its previous reported day."""
    w = Window.partitionBy("id").orderBy("date_save")
    return artist_daily(payloads).withColumn(
        "followers_change", F.col("followers") - F.lag("followers").over(w)
    )


def _day_keys(registry: DataFrame) -> list[str]:
    """A registry may carry ``date_save`` (one version per day, as in a backfill); joins then match the day too."""
    return ["date_save"] if "date_save" in registry.columns else []


def lookup_entities(entities_df: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """Entities whose id is in ``ids`` (a semi-join standing in for a multi-id lookup)."""
    return entities_df.join(ids.select(F.col(column).alias("_lookup_id")).distinct(),
                            F.col("e.id") == F.col("_lookup_id"), "left_semi")


def registry_ids(registry: DataFrame, alias: str = "id") -> DataFrame:
    """Distinct registry ids (per day when the registry is versioned by day)."""
    return registry.select(*_day_keys(registry), F.col("id").alias(alias)).distinct()


def tracked_artists(payloads: DataFrame, registry: DataFrame, days=None, on: str = "name") -> DataFrame:
    """Artist metrics of registry artists, named by the registry's normalised name.

    The object's id must be a registry id; with ``on='name'`` it then joins the
    registry on the exact platform name (renamed artists drop out, namesakes
    repeat), with ``on='id'`` on the id.
    """
    dk = _day_keys(registry)
    reg = registry.select(*dk, "name", "name_common", "id").distinct()
    arts = artist_elements(payloads, days).join(registry_ids(registry), [*dk, "id"], "left_semi")
    if on == "name":
        joined = arts.join(reg.select(*dk, F.col("name").alias("artist_name"), "name_common"), [*dk, "artist_name"], "inner")
    elif on == "id":
        joined = arts.join(reg.select(*dk, "id", "name_common"), [*dk, "id"], "inner")
    else:
        raise ValueError("on must be 'name' or 'id'")
    return joined.select(
        "id", "date_save", F.col("name_common").alias("artist_name"), "followers", "artist_popularity"
    )


# ---------------------------------------------------------------- catalog rows

def track_objects(payloads: DataFrame, endpoints=("top_tracks", "tracks"), days=None) -> DataFrame:
    """Non-null track objects of usable track-bearing responses with their request and position."""
    return entities(payloads, list(endpoints), days, keep_null=False)


def flatten_top_tracks(tracks: DataFrame, credit: str = "concat") -> DataFrame:
    """Top-track objects as catalog rows.

    ``credit='concat'`` credits the concatenation of all album artist ids (so
    a track on a multi-artist album matches no artist); ``'first'`` credits
    the first album artist.
    """
    album_artists = F.col("e.album.artists.id")
    artist_id = join_arrays(album_artists, "") if credit == "concat" else F.get(album_artists, 0)
    return tracks.select(
        "date_save", "request_key",
        artist_id.alias("artist_id"),
        F.col("e.id").alias("track_id"),
        F.col("e.name").alias("track_name"),
        F.col("e.popularity").alias("track_popularity"),
        F.col("e.track_number").alias("track_number"),
        F.col("e.album.id").alias("album_id"),
        F.col("e.album.name").alias("album_name"),
        F.col("e.album.release_date").alias("album_date"),
        F.col("e.album.album_type").alias("album_type"),
        F.col("e.type").alias("type"),
    )


def flatten_tracks(tracks: DataFrame) -> DataFrame:
    """Track objects as catalog rows credited to the first track artist."""
    return tracks.select(
        "date_save",
        primary_artist("e.artists").alias("artist_id"),
        F.col("e.id").alias("track_id"),
        F.col("e.name").alias("track_name"),
        F.col("e.popularity").alias("track_popularity"),
        F.col("e.track_number").alias("track_number"),
        F.col("e.album.id").alias("album_id"),
        F.col("e.album.name").alias("album_name"),
        F.col("e.album.release_date").alias("album_date"),
        F.col("e.album.album_type").alias("album_type"),
        F.col("e.type").alias("type"),
    )


def album_listing(payloads: DataFrame, days=None, first_page_only: bool = True) -> DataFrame:
    """Items of usable ``artist_albums`` responses: artist id, page, position, album id, name and type."""
    rows = entities(payloads, "artist_albums", days)
    if first_page_only:
        rows = rows.filter(F.col("page") == 0)
    return rows.select(
        "date_save", F.col("request_key").alias("artist_id"), "page", "pos",
        F.col("e.id").alias("id"), F.col("e.name").alias("name"), F.col("e.album_type").alias("album_type"),
    )


def filter_full_albums(df: DataFrame, column: str = "album_type") -> DataFrame:
    """Keep full albums only."""
    return df.filter(F.col(column) == "album")


def dedupe_albums(listing: DataFrame) -> DataFrame:
    """One album per exact name within each artist's listing: the lowest position wins."""
    return listing.groupBy("date_save", "artist_id", "name").agg(
        F.min_by("id", F.struct("page", "pos")).alias("id"),
        F.min(F.struct("page", "pos")).alias("first"),
    ).select("date_save", "artist_id", "name", "id", F.col("first.page").alias("page"), F.col("first.pos").alias("pos"))


def album_objects(payloads: DataFrame, days=None) -> DataFrame:
    """Non-null album objects of usable ``albums`` responses."""
    return entities(payloads, "albums", days)


def flatten_albums(albums: DataFrame) -> DataFrame:
    """Album objects as album-grain catalog rows credited to the first album artist."""
    return albums.select(
        "date_save",
        primary_artist("e.artists").alias("artist_id"),
        join_arrays("e.tracks.items.id", ",").alias("track_id"),
        join_arrays("e.tracks.items.name", ",").alias("track_name"),
        F.col("e.popularity").alias("track_popularity"),
        F.col("e.total_tracks").alias("track_number"),
        F.col("e.id").alias("album_id"),
        F.col("e.name").alias("album_name"),
        F.col("e.release_date").alias("album_date"),
        F.col("e.album_type").alias("album_type"),
        F.col("e.type").alias("type"),
    )


def explode_track_ids(album_rows: DataFrame) -> DataFrame:
    """One (date_save, track id) per id in an album row's comma-joined list, empty ids dropped."""
    return (
        album_rows.select("date_save", F.explode(F.split("track_id", ",")).alias("track_id"))
        .filter(F.col("track_id") != "")
        .distinct()
    )


def union_catalog(*parts: DataFrame) -> DataFrame:
    """UNION ALL of catalog parts by column name."""
    cols = ["date_save", *CATALOG_COLUMNS]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def join_artist_catalog(artists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Artist metrics on each catalog row; rows credited to untracked artists drop out."""
    a = artists.select(F.col("id").alias("artist_id"), "date_save", "artist_name", "followers", "artist_popularity")
    return catalog.join(a, ["artist_id", "date_save"], "inner").select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- snapshots

def top_track_rows(payloads: DataFrame, registry: DataFrame, days=None, credit: str = "concat") -> DataFrame:
    """Catalog rows of the top tracks of registry artists."""
    tops = track_objects(payloads, ["top_tracks"], days).join(
        registry_ids(registry, "request_key"), [*_day_keys(registry), "request_key"], "left_semi"
    )
    return flatten_top_tracks(tops, credit)


def top_tracks_daily(registry: DataFrame, payloads: DataFrame, days=None, credit: str = "concat") -> DataFrame:
    """Each tracked artist's top tracks of the day with its followers and popularity."""
    artists = tracked_artists(payloads, registry, days)
    rows = join_artist_catalog(artists, top_track_rows(payloads, registry, days, credit))
    return rows.distinct()


def wanted_albums(payloads: DataFrame, registry: DataFrame, days=None) -> DataFrame:
    """(date_save, album_id) of each registry artist's full albums, one per exact name (lowest position)."""
    listing = filter_full_albums(album_listing(payloads, days)).join(
        registry_ids(registry, "artist_id"), [*_day_keys(registry), "artist_id"], "left_semi"
    )
    return dedupe_albums(listing).select("date_save", F.col("id").alias("album_id")).distinct()


def album_rows(payloads: DataFrame, registry: DataFrame, days=None) -> DataFrame:
    """Album-grain rows of each registry artist's full albums, one per exact name (lowest position)."""
    wanted = wanted_albums(payloads, registry, days)
    objects = album_objects(payloads, days).withColumn("album_id", F.col("e.id"))
    picked = objects.join(wanted, ["date_save", "album_id"], "left_semi")
    return filter_full_albums(flatten_albums(picked))


def album_track_rows(payloads: DataFrame, albums: DataFrame, days=None) -> DataFrame:
    """Track rows of the tracks listed on the album rows, found in ``tracks`` responses."""
    ids = explode_track_ids(albums)
    found = track_objects(payloads, ["tracks"], days).withColumn("track_id", F.col("e.id"))
    return flatten_tracks(found.join(ids, ["date_save", "track_id"], "left_semi"))


def music_snapshot(registry: DataFrame, payloads: DataFrame, days=None, credit: str = "concat") -> DataFrame:
    """The daily artist x catalog table: top tracks, full albums and album tracks with artist metrics."""
    artists = tracked_artists(payloads, registry, days)
    albums = album_rows(payloads, registry, days)
    catalog = union_catalog(
        top_track_rows(payloads, registry, days, credit),
        albums,
        album_track_rows(payloads, albums, days),
    )
    return join_artist_catalog(artists, catalog).distinct()


def stamp_snapshot(df: DataFrame, day) -> DataFrame:
    """Add the run day to every row; the day is an argument, never the clock."""
    return df.withColumn("date_save", F.lit(day).cast("date"))


def distinct_snapshot(df: DataFrame) -> DataFrame:
    """Drop whole-row duplicates."""
    return df.distinct()
