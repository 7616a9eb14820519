"""Landing-quality and cross-platform jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import audience, payloads as pl
from encore.session import run_folder
from encore.sources import landed


def quarantine_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected responses with their reason, written to a rejects table partitioned by day."""
    rejects = pl.quarantine_payloads(landed.payloads(spark, root))
    out = out or run_folder(spark, "rejects")
    rejects.write.partitionBy("date_save").parquet(out)
    return spark.read.parquet(out).select(
        "endpoint", "request_key", "page", "status", "date_save", "fetched_at", "reason", "recovered"
    )


def payload_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields that each endpoint's responses carry, with their types and the days on which they were seen."""
    related = landed.table(spark, root, "related_payloads").select(*landed.PAYLOAD_COLUMNS)
    return pl.field_drift(landed.payloads(spark, root).unionByName(related))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per landed request: landed rows, distinct rows, failures and whether a usable response exists."""
    return pl.request_outcomes(landed.payloads(spark, root))


def daily_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day and endpoint: requests, usable, failed, retried and re-delivered counts."""
    return pl.daily_fetch_summary(landed.payloads(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and endpoint: distinct responses that landed on a later UTC day, and the largest delay."""
    return pl.late_rows_report(landed.payloads(spark, root))


def infer_payload_schema(spark: SparkSession, root: str, endpoint: str | None = None) -> DataFrame:
    """Read the usable bodies of every endpoint (or one) with a schema inferred from the data."""
    p = landed.payloads(spark, root)
    return pl.inferred_bodies(p if endpoint is None else p.filter(F.col("endpoint") == endpoint))


def cross_platform_daily(spark: SparkSession, root: str) -> DataFrame:
    """One row per roster artist and landed day with music followers, video subscribers and social followers."""
    return audience.cross_platform_daily(
        landed.roster(spark, root), landed.registry(spark, root), landed.channel_map(spark, root),
        landed.payloads(spark, root), landed.visits(spark, root),
    )


def platform_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per roster artist: registry resolution, days with music data, channel key, video days and social days."""
    return audience.platform_coverage(
        landed.roster(spark, root), landed.registry(spark, root), landed.channel_map(spark, root),
        landed.payloads(spark, root), landed.visits(spark, root),
    )


def weekly_artist_report(spark: SparkSession, root: str) -> DataFrame:
    """Week by week, how each roster artist's audience moved on every platform and what the artist published."""
    return audience.weekly_artist_report(
        landed.roster(spark, root), landed.registry(spark, root), landed.channel_map(spark, root),
        landed.payloads(spark, root), landed.visits(spark, root),
    )
