"""Identity jobs: registry refresh and replay, roster and registry reports, and the channel map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import identity
from encore.plans.common import all_days, latest_day
from encore.session import run_folder
from encore.sources import landed
from encore.sources.landed import CHANNEL_MAP_SCHEMA
from encore.sources.sinks import write_lookup_csv, write_lookup_versions


def pending_artists(spark: SparkSession, root: str) -> DataFrame:
    """Normalised roster names the registry does not hold yet."""
    return identity.pending_artists(landed.roster(spark, root), landed.registry(spark, root))


def refresh_step(spark: SparkSession, roster: DataFrame, registry: DataFrame, hits: DataFrame, day, out: str) -> tuple[DataFrame, bool]:
    """One registry refresh for ``day``: count pending names; when some are pending, resolve them
    with the day's first search hits and write the new version as one ``;`` CSV to ``out``
    (never over the input).

    ``hits`` is :func:`identity.first_search_hits` (any days).  Returns the new
    registry (read back from ``out`` when written) and whether it was written.
    """
    pending = identity.pending_artists(roster, registry)
    resolved = identity.resolve_hits(pending, hits, day).join(registry, identity.REGISTRY_COLUMNS, "left_anti")
    tagged = identity.registry_counts(pending, registry).select("pending", "registry", F.lit(0).alias("new")).unionByName(
        resolved.select(F.lit(0).alias("pending"), F.lit(0).alias("registry"), F.lit(1).alias("new"))
    )
    counts = tagged.agg(F.sum("pending").alias("pending"), F.sum("new").alias("new")).first()
    if not counts["pending"]:
        # nothing to look up: this day's version is the previous one
        return registry, False
    write_lookup_csv(identity.append_registry(registry, resolved), out)
    return landed.read_registry(spark, out), True


def refresh_registry(spark: SparkSession, root: str, day=None, out: str | None = None,
                     roster_csv: str | None = None, registry_csv: str | None = None) -> DataFrame:
    """Resolve pending roster names with ``day``'s searches (default: latest day) and write the new registry.

    The roster and registry come from the landed root, or from the kept
    ``;`` CSV files when their paths are given (a missing registry file reads
    as an empty registry).
    """
    p = landed.payloads(spark, root)
    day = day or latest_day(p)
    out = out or run_folder(spark, "registry") + f"/{day}"
    roster = landed.read_roster(spark, roster_csv) if roster_csv else landed.roster(spark, root)
    registry = landed.read_registry(spark, registry_csv) if registry_csv else landed.registry(spark, root)
    hits = identity.first_search_hits(p, day)
    reg, _ = refresh_step(spark, roster, registry.distinct(), hits, day, out)
    return reg.select("name", "name_common", "id")


def _replay(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame, list]:
    """Replay the daily refreshes and write the registry of each day that had names to look up to its own path.

    Returns the starting registry, the rows added, the names pending at first
    (see :func:`identity.replay_refreshes`) and those days.
    """
    p, start = landed.payloads(spark, root), landed.registry(spark, root).select("name", "name_common", "id").distinct()
    added, pending = identity.replay_refreshes(landed.roster(spark, root), start, identity.first_search_hits(p))
    added = added.checkpoint()
    last, never = pending.agg(F.max("known"), F.count_if(F.col("known").isNull())).first()
    days = [d for d in all_days(p) if never or last and d <= last]
    if days:
        write_lookup_versions(identity.registry_versions(start, added, days), out)
    return start, added, pending, days


def registry_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the daily refresh over every landed day in order; each day's version is kept at its own path.

    Returns the final registry with the first day each row appeared (null for the starting rows).
    """
    start, added, _, _ = _replay(spark, root, out or run_folder(spark, "registry_replay"))
    return start.withColumn("added", F.lit(None).cast("date")).unionByName(added)


def registry_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each day of the registry replay changed: the rows it added and the names it left pending."""
    _, added, pending, days = _replay(spark, root, out or run_folder(spark, "registry_changes"))
    none, every = F.lit(None).cast("string"), F.array(*[F.lit(d).cast("date") for d in days]).cast("array<date>")
    left = F.filter(every, lambda d: F.col("known").isNull() | (F.col("known") > d))
    names = pending.select(
        F.explode(left).alias("date_save"), F.lit("pending").alias("change"), none.alias("name"),
        F.col("artists").alias("name_common"), none.alias("id"))
    return added.select(F.col("added").alias("date_save"), F.lit("added").alias("change"), "name", "name_common", "id").unionByName(names)


def correct_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace wrong first search hits in the replayed registry and report which names stay open.

    The corrected registry is written as a new version under ``out``, beside the versions of the replay.
    """
    out = out or run_folder(spark, "correct_registry")
    start, added, _, _ = _replay(spark, root, f"{out}/replay")
    registry = start.unionByName(added.drop("added"))
    identity.corrected_identities(registry, landed.payloads(spark, root)).write.parquet(f"{out}/report")
    report = spark.read.schema("name_common string, id string, name string, status string").parquet(f"{out}/report")
    write_lookup_csv(identity.corrected_registry(registry, report), f"{out}/corrected")
    return report


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registry names with several ids and ids with several names."""
    return identity.registry_conflicts(landed.registry(spark, root))


def roster_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How roster rows collapse under normalisation and which names the registry knows."""
    return identity.roster_quality_report(landed.roster(spark, root), landed.registry(spark, root))


def search_hit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per search response: hit count, first hit and whether it matches the searched name."""
    return identity.search_hit_audit(landed.payloads(spark, root))


def _search_day(visits: DataFrame):
    return latest_day(visits.filter(F.col("kind") == "channel_search"))


def resolve_channels(spark: SparkSession, root: str, day=None, out: str | None = None) -> DataFrame:
    """The channel map resolved from ``day``'s channel searches (default: latest search day), written as CSV."""
    v = landed.visits(spark, root)
    day = day or _search_day(v)
    result = identity.resolve_channels(landed.roster(spark, root), v, day)
    write_lookup_csv(result, out or run_folder(spark, "channel_map") + f"/{day}", null_text="Null")
    return result


def merge_channel_map(spark: SparkSession, root: str, day=None, out: str | None = None, kept: str | None = None) -> DataFrame:
    """Upsert ``day``'s resolved channels into the kept channel map and write it to a new path.

    ``kept`` is the CSV that an earlier merge wrote; without it the landed map is the start.
    """
    v = landed.visits(spark, root)
    day = day or _search_day(v)
    new = identity.resolve_channels(landed.roster(spark, root), v, day)
    merged = identity.merge_channel_map(landed.read_channel_map(spark, kept) if kept else landed.channel_map(spark, root), new)
    write_lookup_csv(merged, out or run_folder(spark, "channel_map_merged") + f"/{day}", null_text="Null")
    return merged


def channel_map_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the channels of every search day, in order, into the map that the day before kept.

    Each day's map is a Parquet table at its own path under ``out``; the last
    one is also written as a ``;`` CSV with ``Null`` for absent values.
    Returns it with the last day that resolved each artist.
    """
    out = out or run_folder(spark, "channel_map_replay")
    # one pass over the visits; each merge then reads its own day only
    identity.daily_channels(landed.roster(spark, root), landed.visits(spark, root)).write.parquet(f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    kept = identity.clean_channel_map(landed.channel_map(spark, root))
    for day in all_days(resolved):
        today = resolved.filter(F.col("date_save") == F.lit(day))
        identity.merge_channel_map(kept, today).write.parquet(f"{out}/maps/date_save={day}")
        kept = spark.read.schema(CHANNEL_MAP_SCHEMA).parquet(f"{out}/maps/date_save={day}")
    write_lookup_csv(kept, f"{out}/csv", null_text="Null")
    updated = resolved.groupBy("artist").agg(F.max("date_save").alias("updated"))
    return kept.join(updated, "artist", "left").select("artist", "channel", "username", "updated")


def orphan_visits(spark: SparkSession, root: str) -> DataFrame:
    """Crawled pages for artists not on the roster as typed."""
    return identity.orphan_visits(landed.visits(spark, root), landed.roster(spark, root))
