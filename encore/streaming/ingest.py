"""Streaming landing jobs.

Each job reads a landed table as a file stream with a declared schema and
writes through ``foreachBatch``.  Progress lives in the query's checkpoint
folder, so a restart resumes where it stopped; every batch write is
idempotent (re-running a batch after a failure changes nothing), which turns
the at-least-once batch replay into exactly-once results.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.music import artist_elements
from encore.session import run_folder
from encore.sources.landed import PAYLOADS_SCHEMA, VISITS_SCHEMA
from encore.sources.sinks import path_exists

PAYLOAD_KEY = ["date_save", "endpoint", "request_key", "page", "status"]
VISIT_KEY = ["date_save", "kind", "artist", "pos"]


def stream_table(spark: SparkSession, root: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files or folders named ``<name>*.parquet`` under ``root``, read as a stream with a declared
    schema as they land (``<name>.parquet`` itself, then e.g. ``<name>-0001.parquet``)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def stream_files(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The paths of the files that :func:`stream_table` would read; their content is not opened."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{root.rstrip('/')}/{name}*.parquet").select("path")


def _fits(found: T.StructType, declared: T.StructType) -> bool:
    """Whether the declared columns that a file has are of the declared type."""
    kinds = {f.name: f.dataType for f in found.fields}
    return all(kinds.get(f.name, f.dataType).typeName().removesuffix("_ntz") == f.dataType.typeName() for f in declared.fields)


def split_files(spark: SparkSession, files: list[str], declared: T.StructType) -> tuple[list[str], dict[str, str]]:
    """The files that the declared schema can read, and the reason for each of the others.

    One distributed pass merges the schemas of all files; only when they
    disagree is each file looked at alone.
    """
    try:
        if _fits(spark.read.option("mergeSchema", True).parquet(*files).schema, declared):
            return files, {}
    except (PySparkException, Py4JJavaError):
        pass
    rejected = {}
    for file in files:
        try:
            if not _fits(spark.read.parquet(file).schema, declared):
                rejected[file] = "column type"
        except (PySparkException, Py4JJavaError) as e:
            if "CANNOT_READ_FILE_FOOTER" not in str(e):
                raise
            rejected[file] = "not a parquet file"
    return [f for f in files if f not in rejected], rejected


def dedup_append(rows: DataFrame, table: str, key: list, partition_by: list, schema: T.StructType) -> None:
    """Append the rows whose key is not in ``table`` yet (copies among them once).

    The partition values of the batch become literal filters, so only the
    partitions that it touches are read, whatever the size of the table.
    """
    spark = rows.sparkSession
    rows = rows.dropDuplicates(key)
    if path_exists(spark, table):
        existing = spark.read.schema(schema).parquet(table)
        touched = rows.select(*partition_by).distinct().collect()
        for i, column in enumerate(partition_by):
            existing = existing.filter(F.col(column).isin(sorted({r[i] for r in touched})))
        rows = rows.join(existing.select(*key), key, "left_anti")
    rows.hint("rebalance", *map(F.col, partition_by)).write.mode("append").partitionBy(*partition_by).parquet(table)


def run_ingest(files: DataFrame, out: str, key: list, partition_by: list, schema: T.StructType,
               checkpoint: str | None = None) -> DataFrame:
    """Land a stream of files into ``out`` de-duplicated on ``key`` and return the landed table.

    Rows with a null, and files whose columns have another type, go to
    ``out``_quarantine as (file, reason, row as JSON): one folder for each
    batch, which a replay of the batch replaces.
    """
    out = out.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, other = split_files(spark, [r["path"] for r in batch.collect()], schema)
        as_json = F.to_json(F.struct("*")).alias("row")
        rejected = spark.createDataFrame(
            [(f, why, None) for f, why in other.items() if why != "column type"], "file string, reason string, row string")
        for file, why in other.items():
            if why == "column type":
                rejected = rejected.unionByName(spark.read.parquet(file).select(F.lit(file).alias("file"), F.lit(why).alias("reason"), as_json))
        if good:
            rows = spark.read.schema(schema).parquet(*good)
            broken = reduce(or_, (F.col(c).isNull() for c in schema.names))
            dedup_append(rows.filter(~broken), out, key, partition_by, schema)
            rejected = rejected.unionByName(rows.filter(broken).select(
                F.col("_metadata.file_path").alias("file"), F.lit("null").alias("reason"), as_json))
        rejected.write.mode("overwrite").parquet(f"{out}_quarantine/batch_id={batch_id}")

    (
        files.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint or f"{out}_checkpoint")
        .trigger(availableNow=True).start().awaitTermination()
    )
    spark = files.sparkSession
    landed = spark.read.schema(schema).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], schema)
    return landed.select(*schema.names)


def ingest_payloads_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land API responses into a de-duplicated raw table partitioned by day and endpoint."""
    out = out or run_folder(spark, "raw_payloads")
    return run_ingest(stream_files(spark, root, "payloads"), out, PAYLOAD_KEY, ["date_save", "endpoint"], PAYLOADS_SCHEMA)


def ingest_visits_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land crawled pages into a de-duplicated raw table partitioned by day and kind."""
    out = out or run_folder(spark, "raw_visits")
    return run_ingest(stream_files(spark, root, "visits"), out, VISIT_KEY, ["date_save", "kind"], VISITS_SCHEMA)


STATE_COLUMNS = ["id", "name", "followers", "popularity", "date_save", "fetched_at"]


def latest_followers(changes: DataFrame) -> DataFrame:
    """Per artist id, the values with the greatest (date_save, fetched_at)."""
    best = F.max(F.struct("date_save", "fetched_at", "name", "followers", "popularity")).alias("b")
    return changes.groupBy("id").agg(best).select(
        "id", "b.name", "b.followers", "b.popularity", "b.date_save", "b.fetched_at"
    )


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Complete versions ``v=<batch>-<tag>`` of a kept table (those with Spark's success marker), oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append((int(name[2:].split("-")[0]), st.getPath().toString()))
    return sorted(found)


def upsert_current_state(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge a batch of changed artists into the kept current-state table keyed by id.

    Each batch writes a new version folder; a batch whose version is already
    complete (replayed after a restart) is skipped, and merging keeps the
    greatest (date_save, fetched_at), so a replay or a late response for an
    earlier day never moves an id backwards.
    """
    spark = batch.sparkSession
    versions = _versions(spark, root)
    if any(v == batch_id for v, _ in versions):
        return
    earlier = [p for v, p in versions if v < batch_id]
    merged = batch.select(*STATE_COLUMNS)
    if earlier:
        merged = spark.read.parquet(earlier[-1]).select(*STATE_COLUMNS).unionByName(merged)
    latest_followers(merged).write.parquet(f"{root}/v={batch_id:010d}-{uuid.uuid4().hex[:8]}")


def latest_followers_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep each artist's most recent followers and popularity as responses stream in.

    A streaming aggregation keeps one state row per artist id (the element of
    the latest day, ties to the latest landing) and emits the ids each batch
    changed; those are upserted into the kept current-state table.  Progress
    and state live in the checkpoint, so a restart resumes where it stopped.
    """
    out = (out or run_folder(spark, "latest_followers")).rstrip("/")
    src = stream_table(spark, root, "payloads", PAYLOADS_SCHEMA)
    elements = artist_elements(src).select(
        "id", "date_save", "fetched_at", F.col("artist_name").alias("name"), "followers",
        F.col("artist_popularity").alias("popularity"),
    )
    changed = latest_followers(elements)
    (
        changed.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: upsert_current_state(batch, batch_id, f"{out}/current"))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True).start().awaitTermination()
    )
    versions = _versions(spark, f"{out}/current")
    if not versions:
        return spark.createDataFrame([], "id string, name string, followers bigint, popularity bigint, date_save date")
    return spark.read.parquet(versions[-1][1]).select("id", "name", "followers", "popularity", "date_save")


def landing_counts_hourly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Responses and failures per endpoint in one-hour windows of landing time, as a stream.

    No watermark: late rows still update their window (the state is one row
    per endpoint and hour).  Each batch appends its updated windows; the latest
    update of a window is its count.
    """
    out = (out or run_folder(spark, "landing_counts")).rstrip("/")
    src = stream_table(spark, root, "payloads", PAYLOADS_SCHEMA)
    counts = src.groupBy("endpoint", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("status") != 200, 1)).alias("failures")
    ).select("endpoint", F.col("w.start").alias("window_start"), "responses", "failures")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/updates")

    (
        counts.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True).start().awaitTermination()
    )
    updates = spark.read.parquet(f"{out}/updates")
    latest = F.max_by(F.struct("responses", "failures"), "batch_id").alias("c")
    return updates.groupBy("endpoint", "window_start").agg(latest).select(
        "endpoint", "window_start", "c.responses", "c.failures"
    )
