"""Landed API responses: the usable-response rule, entity unwrapping and landing quality reports.

A *request* is (date_save, endpoint, request_key, page).  Rows equal on the
request and ``status`` are exact re-deliveries.  A response is *usable* when
its status is 200 and its body is one complete JSON value; everything else is
rejected with a reason.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.json import ENDPOINT_SCHEMAS, LIST_COLUMNS, field, fields_of, list_column, parsed
from encore.functions.text import utc_date

REQUEST = ["date_save", "endpoint", "request_key", "page"]
ROW_KEY = REQUEST + ["status"]


def for_days(df: DataFrame, days=None, column: str = "date_save") -> DataFrame:
    """Restrict to the given day(s) (a partition filter on the landed layout); None keeps all."""
    if days is None:
        return df
    if not isinstance(days, (list, tuple, set)):
        days = [days]
    return df.filter(F.col(column).isin(list(days)))


PARSED_SCHEMA = ", ".join([
    "date_save date", "request_key string", "page int", "status int", "fetched_at timestamp", "reason string", "body string",
    *(f"{name} {ddl}" for name, (_, ddl) in LIST_COLUMNS.items()), "kept string", "endpoint string",
])


class ParsedTables:
    """Landed responses whose bodies were parsed before; operators take it in place of the landed rows.

    ``rows`` has the columns of ``PARSED_SCHEMA``: a usable response holds its
    entities in its endpoint's list column, a rejected one (``kept`` is
    ``rejected``) its reason and body.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def of(self, endpoints, days=None) -> DataFrame:
        """Landed rows of the given endpoints, which share one list type, with their list as ``items``."""
        name = list_column(endpoints[0])
        return for_days(self.rows.filter(F.col("endpoint").isin(list(endpoints))), days).withColumn("items", F.col(name))

    def responses(self, endpoints, days=None) -> DataFrame:
        return self.of(endpoints, days).filter(F.col("kept") == "parsed").select(*REQUEST, "fetched_at", "items")

    def rejects(self) -> DataFrame:
        return self.rows.filter(F.col("kept") == "rejected").select(*ROW_KEY, "fetched_at", "reason", "body").dropDuplicates(ROW_KEY)


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Landed rows as ``PARSED_SCHEMA``: each body is parsed once, into the list column of its endpoint."""
    endpoint = F.col("endpoint")
    rows = payloads.select(*ROW_KEY, "fetched_at", "body", F.when(F.col("status") == 200, parsed("body")).alias("v"))
    reason = F.when(F.col("status") != 200, F.lit("status")).when(F.col("v").isNull(), F.lit("unparsable"))
    rows = rows.select("*", reason.alias("reason"))
    lists = [F.when(endpoint.isin([e for e, own in ENDPOINT_SCHEMAS.items() if own == spec]), field("v", spec)).alias(name)
             for name, spec in LIST_COLUMNS.items()]
    rejected = F.col("reason").isNotNull()
    return rows.select(
        "date_save", "request_key", "page", "status", "fetched_at", "reason", F.when(rejected, F.col("body")).alias("body"),
        *lists, F.when(rejected, F.lit("rejected")).otherwise(F.lit("parsed")).alias("kept"), "endpoint")


def parsed_entities(tables: ParsedTables) -> DataFrame:
    """One row per non-null entity of all parsed responses: its request, position, id and name.

    Playlist items are known by their video id; what has a snippet is named by its title.
    Copies of a response are dropped while it is still one row, so its request moves once, not with every entity.
    """
    def named(name: str):
        def of(e):
            ident = e["snippet"]["resourceId"]["videoId"] if name == "playlist" else e["id"]
            title = e["snippet"]["title"] if name in ("playlist", "videos", "channels") else e["name"]
            return F.when(e.isNotNull(), F.struct(ident.alias("entity_id"), title.alias("name")))
        return F.transform(name, of)

    items = F.coalesce(*map(named, LIST_COLUMNS))
    rows = tables.rows.filter(F.col("kept") == "parsed").select(*REQUEST, items.alias("items"))
    once = rows.repartition(*REQUEST).dropDuplicates(REQUEST)
    return once.select(*REQUEST, F.posexplode("items").alias("pos", "e")).filter(F.col("e").isNotNull()).select(
        "date_save", "endpoint", "request_key", "page", "pos", "e.*")


def usable(payloads: DataFrame, endpoints, days=None) -> DataFrame:
    """Status-200 responses of the given endpoints with the body parsed once into ``v``.

    ``v`` is null for a body that is not one complete JSON value.  The null
    check is left to the consumer (an explode of a null list yields nothing;
    :func:`responses` filters after its de-duplication), because a filter on
    ``v`` right here would be pushed below the projection and parse twice.
    """
    if isinstance(endpoints, str):
        endpoints = [endpoints]
    p = for_days(payloads.filter(F.col("endpoint").isin(list(endpoints))), days)
    return p.filter(F.col("status") == 200).select(*REQUEST, "fetched_at", parsed("body").alias("v"))


def entities(payloads: DataFrame | ParsedTables, endpoint, days=None, spec=None, keep_null: bool = False,
             dedupe: bool = False) -> DataFrame:
    """One row per entity of the usable responses (``pos`` = index in the body's list).

    Columns: the request, ``fetched_at``, ``pos`` and the entity struct ``e``.
    Null elements are dropped unless asked.  Exact re-deliveries give repeated
    rows unless ``dedupe``; most consumers aggregate idempotently (max, distinct
    counts, a final distinct), which avoids shuffling every entity for nothing.
    """
    endpoints = [endpoint] if isinstance(endpoint, str) else list(endpoint)
    if isinstance(payloads, ParsedTables):
        rows = payloads.responses(endpoints, days).select(*REQUEST, "fetched_at", F.posexplode("items").alias("pos", "e"))
    else:
        rows = usable(payloads, endpoints, days).select(
            *REQUEST, "fetched_at", F.posexplode(field("v", spec or ENDPOINT_SCHEMAS[endpoints[0]])).alias("pos", "e"))
    if not keep_null:
        rows = rows.filter(F.col("e").isNotNull())
    return rows.dropDuplicates(REQUEST + ["pos"]) if dedupe else rows


def responses(payloads: DataFrame | ParsedTables, endpoint, days=None, spec=None) -> DataFrame:
    """One row per usable response: the request, ``fetched_at`` and its entity list ``items`` (may be null)."""
    endpoints = [endpoint] if isinstance(endpoint, str) else list(endpoint)
    if isinstance(payloads, ParsedTables):
        return payloads.responses(endpoints, days).dropDuplicates(REQUEST)
    spec = spec or ENDPOINT_SCHEMAS[endpoints[0]]
    rows = usable(payloads, endpoints, days).select(
        *REQUEST, "fetched_at", F.col("v").isNotNull().alias("ok"), field("v", spec).alias("items")
    )
    return rows.dropDuplicates(REQUEST).filter(F.col("ok")).drop("ok")


def classify_responses(payloads: DataFrame) -> DataFrame:
    """Distinct landed rows with ``accepted`` and the rejection ``reason`` (null when accepted)."""
    ok_json = parsed("body").isNotNull()
    reason = F.when(F.col("status") != 200, F.lit("status")).when(~ok_json, F.lit("unparsable"))
    checked = payloads.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return checked.dropDuplicates(ROW_KEY)


def quarantine_payloads(payloads: DataFrame) -> DataFrame:
    """Rejected distinct rows with their reason; ``recovered`` when the request also has an accepted row."""
    checked = classify_responses(payloads.select(*ROW_KEY, "fetched_at", "body")).drop("body")
    recovered = (
        checked.groupBy(*REQUEST).agg(F.bool_or("accepted").alias("recovered"))
    )
    return (
        checked.filter(~F.col("accepted"))
        .join(recovered, REQUEST, "left")
        .select("endpoint", "request_key", "page", "status", "date_save", "fetched_at", "reason", "recovered")
    )


def request_outcomes(payloads: DataFrame) -> DataFrame:
    """Per request: landed rows, distinct rows, failed distinct rows and whether a usable row exists.

    Copies of a row share its status, so distinct rows are distinct statuses.
    Two aggregations with map-side combining (per row key, then per
    request), the body parsed before the first shuffle.
    """
    flagged = payloads.select(
        *REQUEST, "status", ((F.col("status") == 200) & parsed("body").isNotNull()).alias("ok")
    )
    per_row = flagged.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n"), F.bool_or("ok").alias("ok"))
    return per_row.groupBy(*REQUEST).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("status") != 200, 1)).alias("failures"),
        F.bool_or("ok").alias("usable"),
    ).select("date_save", "endpoint", "request_key", "page", "rows", "distinct_rows", "failures", "usable")


def daily_fetch_summary(payloads: DataFrame) -> DataFrame:
    """Per day and endpoint: requests, usable, failed, retried and re-delivered row counts."""
    o = request_outcomes(payloads)
    return o.groupBy("date_save", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
        F.count(F.when(~F.col("usable"), 1)).alias("failed"),
        F.count(F.when(F.col("distinct_rows") > 1, 1)).alias("retried"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("redelivered"),
    )


def late_rows_report(payloads: DataFrame) -> DataFrame:
    """Per day and endpoint: distinct rows that landed on a later UTC day, and the largest delay in days."""
    landed = utc_date("fetched_at")
    late = (
        payloads.select(*ROW_KEY, landed.alias("landed_day"))
        .filter(F.col("landed_day") > F.col("date_save"))
        .dropDuplicates(ROW_KEY)
    )
    return late.groupBy("date_save", "endpoint").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.datediff("landed_day", "date_save")).cast("int").alias("max_delay_days"),
    )


def field_drift(payloads: DataFrame) -> DataFrame:
    """Which fields the usable responses of each endpoint carry, by path and type, in how many and from when to when.

    A body is reduced to the list of its fields before anything moves, and
    most bodies of an endpoint have one of few such lists, so they are counted
    as wholes first.
    """
    good = payloads.filter((F.col("status") == 200) & parsed("body").isNotNull())
    lists = good.select(*REQUEST, fields_of("body").alias("fields")).dropDuplicates(REQUEST)
    days = F.min("date_save").alias("first_seen"), F.max("date_save").alias("last_seen")
    kinds = lists.groupBy("endpoint", "fields").agg(F.count(F.lit(1)).alias("responses"), *days)
    return kinds.select("*", F.explode("fields").alias("field")).groupBy("endpoint", "field.path", "field.type").agg(
        F.sum("responses").alias("responses"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def _as_ddl(found: str) -> str:
    """A type that Spark found in parsed JSON, as one to read it with; what has no single type is read as text."""
    names = {"OBJECT<>": "STRING", "OBJECT<": "STRUCT<", "VARIANT": "STRING", "VOID": "STRING"}
    return re.sub(r"`(?:``|[^`])*`|OBJECT<>|OBJECT<|\b(?:VARIANT|VOID)\b(?!:)", lambda m: names.get(m[0], m[0]), found)


def inferred_bodies(payloads: DataFrame) -> DataFrame:
    """The usable bodies, each once, as columns whose types are found in the data.

    One aggregation merges the types of all bodies; only the merged type
    reaches the driver.  Without a usable body the result is empty and has no
    columns.
    """
    good = payloads.filter(F.col("status") == 200).select(*REQUEST, parsed("body").alias("v"))
    found = good.agg(F.schema_of_variant_agg("v")).first()[0]
    if not found.startswith("OBJECT<") or found == "OBJECT<>":
        return payloads.sparkSession.createDataFrame([], T.StructType([]))
    rows = good.select(*REQUEST, F.try_variant_get("v", "$", _as_ddl(found)).alias("b")).filter(F.col("b").isNotNull())
    return rows.dropDuplicates(REQUEST).select("b.*")
