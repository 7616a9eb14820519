"""The music snapshot of every day, kept current while responses stream in.

An album, its tracks and its artist may arrive in any order, days after the
day that they belong to.  Each batch therefore stores what its responses say
as *facts*: tracked artists, wanted albums, album rows and track rows.  Only
facts that are new, and older ones that a new fact completes, are joined; the
rows that come of it are added to their days.  Nothing that was right becomes
wrong later, since a request has one usable body, so rows are never taken back.

Layout under ``out``: tables ``responses`` (parsed, rejected ones with their
reason), ``facts``, ``catalog`` and ``rows``, each with one folder
``v=<batch>-<tag>`` for each batch.  Spark's success marker on that of ``rows``
completes a batch: one that was stopped is done again, a complete one is not
repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import music
from encore.operators.music import CATALOG_COLUMNS, SNAPSHOT_COLUMNS
from encore.operators.payloads import PARSED_SCHEMA, ParsedTables, for_days, parse_responses
from encore.plans.common import all_days
from encore.plans.music import MUSIC_ENDPOINTS, SNAPSHOT_SCHEMA
from encore.session import run_folder
from encore.sources import landed
from encore.sources.landed import PAYLOADS_SCHEMA
from encore.sources.sinks import kept_versions
from encore.streaming.ingest import stream_table

FACTS_SCHEMA = f"{SNAPSHOT_SCHEMA}, part string"


def complete_batches(spark: SparkSession, out: str) -> list[str]:
    """Folder names of the batches that are complete, oldest first."""
    return [v.rsplit("/", 1)[1] for v in kept_versions(spark, f"{out}/rows")]


def _read(spark: SparkSession, out: str, table: str, batches: list[str], schema: str, days=None) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{out}/{table}").parquet(*(f"{out}/{table}/{b}" for b in batches))
    return for_days(rows.drop("v"), days)


def _write(rows: DataFrame, path: str) -> None:
    """Write rows by day and part, so that later batches open only the days that they touch."""
    by = [c for c in ("date_save", "part") if c in rows.columns]
    rows.hint("rebalance", *map(F.col, by)).write.partitionBy(*by).parquet(path)


def _part(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(F.col("part") == name)


def _labelled(**parts: DataFrame) -> DataFrame:
    """The parts as one table of snapshot columns; those that a part lacks are null."""
    out = None
    for name, rows in parts.items():
        rows = rows.withColumn("part", F.lit(name))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def snapshot_facts(responses: ParsedTables, registry: DataFrame) -> DataFrame:
    """What responses say about snapshot rows, whether or not the other parts of a row are known yet."""
    return _labelled(
        artist=music.tracked_artists(responses, registry).withColumnRenamed("id", "artist_id"),
        top_track=music.top_track_rows(responses, registry).drop("request_key"),
        wanted=music.wanted_albums(responses, registry),
        album=music.filter_full_albums(music.flatten_albums(music.album_objects(responses))),
        track=music.flatten_tracks(music.track_objects(responses, ["tracks"])),
    ).distinct()


def completed_catalog(new: DataFrame, old: DataFrame, old_catalog: DataFrame) -> DataFrame:
    """Catalog rows that the new facts add: new ones whose condition is met, and older ones whose condition is new.

    An album row counts once a tracked artist lists the album, a track row
    once such an album row names the track.
    """
    def met(part: str, conditions_new: DataFrame, conditions_old: DataFrame, key: str) -> DataFrame:
        on = ["date_save", key]
        every = conditions_new.select(*on).unionByName(conditions_old.select(*on))
        fresh = conditions_new.select(*on)
        return _part(new, part).join(every, on, "left_semi").unionByName(_part(old, part).join(fresh, on, "left_semi"))

    albums = met("album", _part(new, "wanted"), _part(old, "wanted"), "album_id")
    tracks = met("track", music.explode_track_ids(albums), music.explode_track_ids(_part(old_catalog, "album")), "track_id")
    rows = _part(new, "top_track").unionByName(albums).unionByName(tracks)
    return rows.select("date_save", *CATALOG_COLUMNS, "part").distinct()


def merge_responses(batch: DataFrame, batch_id: int, registry: DataFrame, out: str) -> None:
    """Add to the kept snapshots the rows that a batch of landed responses completes."""
    spark, done = batch.sparkSession, complete_batches(batch.sparkSession, out)
    number = f"v={batch_id:010d}-"
    if any(b.startswith(number) for b in done):
        return
    this = number + uuid.uuid4().hex[:8]
    parse_responses(batch).write.partitionBy("kept", "endpoint").parquet(f"{out}/responses/{this}")
    _write(snapshot_facts(ParsedTables(_read(spark, out, "responses", [this], PARSED_SCHEMA)), registry), f"{out}/facts/{this}")
    new = _read(spark, out, "facts", [this], FACTS_SCHEMA)
    days = all_days(new)
    old = _read(spark, out, "facts", done, FACTS_SCHEMA, days)
    catalog = _read(spark, out, "catalog", done, FACTS_SCHEMA, days)
    _write(completed_catalog(new, old, catalog), f"{out}/catalog/{this}")
    added = _read(spark, out, "catalog", [this], FACTS_SCHEMA)

    def joined(facts: DataFrame, rows: DataFrame) -> DataFrame:
        artists = _part(facts, "artist").withColumnRenamed("artist_id", "id")
        return music.join_artist_catalog(artists, rows.select("date_save", *CATALOG_COLUMNS))

    rows = joined(new.unionByName(old), added).unionByName(joined(new, catalog))
    # repeated responses complete rows that are there already
    held = _read(spark, out, "rows", done, SNAPSHOT_SCHEMA, days).select(*SNAPSHOT_COLUMNS)
    _write(rows.subtract(held), f"{out}/rows/{this}")


def live_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The unusable responses among those streamed into ``out`` so far, once each, with their reason."""
    return ParsedTables(_read(spark, out, "responses", complete_batches(spark, out), PARSED_SCHEMA)).rejects()


def live_music_snapshot(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Bring every day's music snapshot up to date with the responses that landed since the last run.

    Progress lives in a checkpoint under ``out``, so a stopped run goes on
    where it was.  Returns the snapshot rows of all days.
    """
    out = (out or run_folder(spark, "live_music")).rstrip("/")
    registry = landed.registry(spark, root)
    responses = stream_table(spark, root, "payloads", PAYLOADS_SCHEMA, files_per_batch)
    (
        responses.filter(F.col("endpoint").isin(MUSIC_ENDPOINTS))
        .writeStream.foreachBatch(lambda batch, batch_id: merge_responses(batch, batch_id, registry, out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True).start().awaitTermination()
    )
    return _read(spark, out, "rows", complete_batches(spark, out), SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)
