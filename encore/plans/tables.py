"""Typed tables of everything that the landed responses contain, kept between runs.

Every run that finds new responses adds one version: the parsed responses by
endpoint, and the rejected ones with their reason.  Spark's success marker
completes a version; what a stopped run left is ignored.  The tables remember
the responses they hold, so a body is parsed once however many jobs and runs
read it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.payloads import PARSED_SCHEMA, ROW_KEY, ParsedTables, for_days, parse_responses, parsed_entities
from encore.plans.common import all_days
from encore.session import run_folder
from encore.sources import landed
from encore.sources.sinks import kept_versions


def _held(spark: SparkSession, versions: list[str]) -> DataFrame:
    parts = [spark.read.schema(PARSED_SCHEMA).parquet(f"{v}/responses") for v in versions]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], PARSED_SCHEMA)


def parsed_tables(payloads: DataFrame, out: str) -> ParsedTables:
    """Bring the tables kept under ``out`` up to date with the landed rows and return them.

    Responses are known by request and status; copies of a held one are not
    parsed again.  Bodies are read only of days that have new responses, late
    ones included; a run without any writes nothing.
    """
    spark = payloads.sparkSession
    versions = kept_versions(spark, out, "responses")
    if versions:
        found = run_folder(spark, "new_responses")
        held = _held(spark, versions).select(*ROW_KEY).distinct()
        payloads.select(*ROW_KEY).distinct().join(held, ROW_KEY, "left_anti").write.parquet(found)
        new = spark.read.schema(held.schema).parquet(found)
        days = all_days(new)
        if not days:
            return ParsedTables(_held(spark, versions))
        payloads = for_days(payloads, days).join(new, ROW_KEY, "left_semi")
    version = f"{out.rstrip('/')}/v={len(versions):06d}-{uuid.uuid4().hex[:8]}"
    parse_responses(payloads).write.option("compression", "zstd").partitionBy("kept", "endpoint").parquet(f"{version}/responses")
    return ParsedTables(_held(spark, [*versions, version]))


def refresh_parsed_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the landed responses that the tables under ``out`` lack; returns every entity they hold, by id and name."""
    related = landed.table(spark, root, "related_payloads").select(*landed.PAYLOAD_COLUMNS)
    payloads = landed.payloads(spark, root).unionByName(related)
    return parsed_entities(parsed_tables(payloads, out or run_folder(spark, "parsed_tables")))
