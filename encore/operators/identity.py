"""Identity resolution: roster names, the music registry and the video channel map.

``normalize_name`` (lower case, ASCII spaces removed, leading byte-order mark
dropped) is the only name comparison the registry uses; exact text is used
for the channel map and crawled pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import without_accents
from encore.functions.text import after_marker, normalize_name, present, strip_bom
from encore.operators.payloads import entities, responses
from encore.session import work_root

REGISTRY_COLUMNS = ["name", "name_common", "id"]


def roster_artists(roster: DataFrame) -> DataFrame:
    """Distinct non-null roster values with the byte-order mark removed (exact spellings)."""
    return (
        roster.filter(F.col("artists").isNotNull())
        .select(strip_bom("artists").alias("artist"))
        .distinct()
    )


def pending_artists(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalised roster names the registry does not hold yet (EXCEPT DISTINCT on normalised names)."""
    wanted = roster.filter(F.col("artists").isNotNull()).select(normalize_name("artists").alias("artists"))
    known = registry.select(normalize_name("name").alias("artists"))
    return wanted.subtract(known)


def first_search_hits(payloads: DataFrame, days=None) -> DataFrame:
    """The first hit of each usable search response: (date_save, request_key, name, id)."""
    hits = responses(payloads, "search", days)
    first = F.get(F.col("items"), 0)
    return hits.filter(first.isNotNull()).select(
        "date_save", "request_key", first["name"].alias("name"), first["id"].alias("id")
    )


def append_registry(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Registry plus the newly resolved rows, distinct."""
    return registry.select(*REGISTRY_COLUMNS).unionByName(new_rows.select(*REGISTRY_COLUMNS)).distinct()


def resolve_hits(pending: DataFrame, hits: DataFrame, day) -> DataFrame:
    """New registry rows: each pending name's first search hit of ``day`` (the first hit wins)."""
    day_hits = hits.filter(F.col("date_save") == F.lit(day)).select(
        F.col("request_key").alias("name_common"), "name", "id"
    )
    return day_hits.join(pending.select(F.col("artists").alias("name_common")), "name_common", "left_semi")


def resolve_pending(pending: DataFrame, payloads: DataFrame, day) -> DataFrame:
    """New registry rows from ``day``'s usable search responses."""
    return resolve_hits(pending, first_search_hits(payloads, day), day)


def replay_refreshes(roster: DataFrame, registry: DataFrame, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What refreshing the registry on every day of ``hits``, in order, would add, worked out for all days at once.

    Returns the rows added with the day they are ``added``, and the roster
    names that the registry lacks at first (``artists``) with the day that made
    each ``known``, or null.  A name is looked up until it is known, and any
    name's hit can make another one known.  So the days follow from each other
    by names, not by days: each round corrects them, and rounds end when none
    changes, after as many as the longest chain of names needs.
    """
    work_root(registry.sparkSession)
    pending = pending_artists(roster, registry).withColumn("known", F.lit(None).cast("date")).checkpoint()
    found = hits.select("date_save", "name", F.col("request_key").alias("name_common"), "id").join(
        pending.select(F.col("artists").alias("name_common")), "name_common", "left_semi").checkpoint()
    while True:
        looked_up = found.join(pending.withColumnRenamed("artists", "name_common"), "name_common").filter(
            F.col("known").isNull() | (F.col("date_save") <= F.col("known"))).drop("known")
        days = looked_up.groupBy(normalize_name("name").alias("artists")).agg(F.min("date_save").alias("day"))
        after = pending.join(days, "artists", "left").checkpoint()
        pending = after.select("artists", F.col("day").alias("known"))
        if after.filter(~F.col("known").eqNullSafe(F.col("day"))).isEmpty():
            break
    own = registry.select(*REGISTRY_COLUMNS, F.lit(True).alias("held")).distinct()
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in REGISTRY_COLUMNS]
    added = looked_up.groupBy(*REGISTRY_COLUMNS).agg(F.min("date_save").alias("added")).alias("a").join(own.alias("r"), same, "left_anti")
    return added, pending


def registry_versions(registry: DataFrame, added: DataFrame, days: list) -> DataFrame:
    """The registry as it is after each of ``days`` (``date_save``)."""
    rows = registry.select(*REGISTRY_COLUMNS, F.lit(None).cast("date").alias("added")).distinct().unionByName(added)
    since = F.filter(F.array(*[F.lit(d).cast("date") for d in days]), lambda d: F.col("added").isNull() | (F.col("added") <= d))
    return rows.select(*REGISTRY_COLUMNS, F.explode(since).alias("date_save"))


def registry_counts(pending: DataFrame, registry: DataFrame) -> DataFrame:
    """One row: the number of pending names and of registry rows."""
    tagged = pending.select(F.lit(1).alias("p"), F.lit(0).alias("r")).unionByName(
        registry.select(F.lit(0).alias("p"), F.lit(1).alias("r"))
    )
    return tagged.agg(
        F.coalesce(F.sum("p"), F.lit(0)).alias("pending"), F.coalesce(F.sum("r"), F.lit(0)).alias("registry")
    )


def refresh_registry(roster: DataFrame, registry: DataFrame, payloads: DataFrame, day) -> DataFrame:
    """The next registry version: old rows plus the pending names resolved by ``day``'s searches."""
    pending = pending_artists(roster, registry)
    return append_registry(registry, resolve_pending(pending, payloads, day))


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Ambiguous identities: a name_common with several ids, or an id with several name_commons."""
    reg = registry.select(*REGISTRY_COLUMNS).distinct()
    by_name = (
        reg.groupBy("name_common").agg(F.count_distinct("id").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("name_common").alias("kind"), F.col("name_common").alias("value"), "n")
    )
    by_id = (
        reg.groupBy("id").agg(F.count_distinct("name_common").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("id").alias("kind"), F.col("id").alias("value"), "n")
    )
    return by_name.unionByName(by_id)


def roster_quality_report(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """How roster rows collapse under normalisation, and which names the registry knows."""
    known = registry.select(normalize_name("name").alias("name_common")).distinct().withColumn("known", F.lit(True))
    named = roster.select(
        F.when(F.col("artists").isNotNull(), normalize_name("artists")).alias("name_common"), "artists"
    )
    grouped = named.groupBy("name_common").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("artists").alias("spellings")
    )
    return grouped.join(known, "name_common", "left").select(
        "name_common", "rows", "spellings",
        (F.col("name_common").isNotNull() & F.coalesce(F.col("known"), F.lit(False))).alias("in_registry"),
    )


def search_hit_audit(payloads: DataFrame) -> DataFrame:
    """Per search response: hit count, first hit and whether it plausibly is the searched name."""
    hits = responses(payloads, "search")
    first = F.get(F.col("items"), 0)
    first_name = first["name"]
    match = F.when(first.isNotNull(), F.replace(F.lower(first_name), F.lit(" "), F.lit("")) == F.col("request_key"))
    return hits.select(
        "date_save", "request_key",
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("int").alias("hits"),
        first["id"].alias("first_id"), first_name.alias("first_name"), match.alias("match"),
    )


# ---------------------------------------------------------------- channels

def classify_channel_urls(visits: DataFrame, keys: tuple = ("artist",)) -> DataFrame:
    """Channel rows from search-result URLs: ``/user/X`` gives a user-name row,
    ``/channel/X`` a channel row; both give two rows, neither none."""
    user = after_marker("url", "/user/")
    chan = after_marker("url", "/channel/")
    pairs = F.array(
        F.struct(F.lit(None).cast("string").alias("channel"), user.alias("username")),
        F.struct(chan.alias("channel"), F.lit(None).cast("string").alias("username")),
    )
    return (
        visits.select(*keys, F.inline(pairs))
        .filter(F.col("channel").isNotNull() | F.col("username").isNotNull())
    )


def daily_channels(roster: DataFrame, visits: DataFrame) -> DataFrame:
    """Per day and roster artist, the channel ids in the artist's first channel-search result."""
    v = visits.filter(F.col("kind") == "channel_search")
    v = v.join(roster_artists(roster).withColumnRenamed("artist", "a"), F.col("artist") == F.col("a"), "left_semi")
    first = v.groupBy("date_save", "artist").agg(F.min_by("url", "pos").alias("url"))
    return classify_channel_urls(first, ("date_save", "artist")).distinct()


def resolve_channels(roster: DataFrame, visits: DataFrame, day) -> DataFrame:
    """The channel map of ``day``: for each roster artist, the ids in its first channel-search result."""
    return daily_channels(roster, visits.filter(F.col("date_save") == F.lit(day))).select("artist", "channel", "username")


def clean_channel_map(channel_map: DataFrame) -> DataFrame:
    """Distinct channel-map rows with the text ``Null`` read as null."""
    return channel_map.select(
        "artist", present("channel").alias("channel"), present("username").alias("username")
    ).distinct()


def merge_channel_map(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: every new row, plus the old rows of artists without a new row (exact artist text)."""
    kept = clean_channel_map(old).join(new.select("artist").distinct(), "artist", "left_anti")
    return new.select("artist", "channel", "username").unionByName(kept)


def orphan_visits(visits: DataFrame, roster: DataFrame) -> DataFrame:
    """Visits whose artist is no roster value exactly: per (kind, artist), distinct visits and day span."""
    keys = ["date_save", "kind", "artist", "pos"]
    orphans = visits.select(*keys).dropDuplicates(keys).join(roster_artists(roster), "artist", "left_anti")
    return orphans.groupBy("kind", "artist").agg(
        F.count(F.lit(1)).alias("visits"), F.min("date_save").alias("first_day"), F.max("date_save").alias("last_day")
    )


def corrected_identities(registry: DataFrame, payloads: DataFrame) -> DataFrame:
    """The identity whose platform spelling fits each registry name, accents and spaces aside.

    Every hit ever found for the name is considered beside the registry's own
    rows.  Of several fitting ids the registry's wins, then the one listed
    highest, then the smallest.  ``status``: ``kept`` when the registry holds
    just that id, ``corrected`` when not, ``open`` when none fits.
    """
    own = registry.select("name_common", "id", "name", F.lit(True).alias("held"), F.lit(None).cast("int").alias("pos"))
    hits = entities(payloads, "search").select(
        F.col("request_key").alias("name_common"), "e.id", "e.name", F.lit(False).alias("held"), "pos")
    hits = hits.join(registry.select("name_common").distinct(), "name_common", "left_semi")
    # the same hits return day after day, so they are merged before their names are compared
    found = own.unionByName(hits).groupBy("name_common", "id", "name").agg(F.bool_or("held").alias("held"), F.min("pos").alias("pos"))

    def folded(c):
        return without_accents(F.replace(F.lower(c), F.lit(" "), F.lit("")))

    fits = folded("name") == folded("name_common")
    ids = found.withColumn("fits", fits).groupBy("name_common", "id").agg(
        F.bool_or("held").alias("held"), F.min("pos").alias("pos"), F.min(F.when(F.col("fits"), F.col("name"))).alias("name"))
    order = F.struct((~F.col("held")).alias("foreign"), F.col("pos").isNull().alias("unlisted"), "pos", "id", "name")
    best = ids.groupBy("name_common").agg(
        F.min(F.when(F.col("name").isNotNull() & F.col("id").isNotNull(), order)).alias("b"), F.count_if("held").alias("own_ids"))
    kept = ~F.col("b.foreign") & (F.col("own_ids") == 1)
    return best.select(
        "name_common", "b.id", "b.name",
        F.when(F.col("b").isNull(), "open").when(kept, "kept").otherwise("corrected").alias("status"))


def corrected_registry(registry: DataFrame, identities: DataFrame) -> DataFrame:
    """The registry with one row for each name that has a fitting identity; names that stay open keep their rows."""
    settled = identities.filter(F.col("status") != "open")
    rest = registry.join(settled.select("name_common"), "name_common", "left_anti")
    return append_registry(rest, settled)
