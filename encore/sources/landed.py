"""Readers for the landed inputs and the lookup files kept between runs.

A *landed root* is a folder holding one Parquet table per input, named
``<root>/<table>.parquet``: ``roster``, ``registry``, ``channel_map``,
``payloads`` (one row per API response), ``visits`` (one row per crawled page)
and ``legacy_snapshots`` (the old snapshot history).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from encore.functions.text import BOM

REGISTRY_SCHEMA = "name string, name_common string, id string"
CHANNEL_MAP_SCHEMA = "artist string, channel string, username string"
DAY_FOLDER = re.compile(r"(?:date_save=)?(\d{4})-?(\d{2})-?(\d{2})")
#: How lookup CSV files are written and read, and the text that stands for an absent value.
LOOKUP_FORMAT = {"sep": ";", "header": True, "escape": '"'}
NO_VALUE = "\\N"
PAYLOAD_COLUMNS = ["endpoint", "request_key", "page", "status", "body", "date_save", "fetched_at"]
VISIT_COLUMNS = ["kind", "artist", "pos", "url", "html", "date_save", "visited_at"]

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("date_save", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
VISITS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("date_save", T.DateType()),
        T.StructField("visited_at", T.TimestampType()),
    ]
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table of ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "payloads").select(*PAYLOAD_COLUMNS)


def visits(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "visits").select(*VISIT_COLUMNS)


def roster(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "roster").select("artists")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "registry").select("name", "name_common", "id")


def channel_map(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "channel_map").select("artist", "channel", "username")


def legacy_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "legacy_snapshots")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept roster: a ``;`` CSV with header, possibly starting with a byte-order mark."""
    df = spark.read.csv(path, sep=";", header=True, encoding="UTF-8")
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df.select(F.col("artists").cast("string"))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry CSV (``;``, header); a missing path gives an empty typed table."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).options(**LOOKUP_FORMAT, multiLine=True, nullValue=NO_VALUE).csv(path)


def read_registry_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every day's registry under ``root``, with its ``date_save``."""
    schema = f"{REGISTRY_SCHEMA}, date_save date"
    return spark.read.schema(schema).options(**LOOKUP_FORMAT, multiLine=True, nullValue=NO_VALUE).csv(root)


def read_channel_map(spark: SparkSession, path: str) -> DataFrame:
    """The channel map CSV (``;``, header), where the text ``Null`` means absent."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], CHANNEL_MAP_SCHEMA)
    return spark.read.schema(CHANNEL_MAP_SCHEMA).options(**LOOKUP_FORMAT, multiLine=True, nullValue="Null").csv(path)


def read_snapshots(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Every daily partition under a snapshot root as one table.

    ``date_save=YYYY-MM-DD`` folders become the ``date_save`` date column (and
    allow partition pruning); nothing is skipped.
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(f"{root.rstrip('/')}/date_save=*")
    except AnalysisException as e:
        if schema is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def day_folders(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The day folders under ``root``, named ``yyyyMMdd`` or ``date_save=yyyy-MM-dd``, by day."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs, found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), {}
    for entry in fs.listStatus(path) if fs.exists(path) else []:
        day = DAY_FOLDER.fullmatch(entry.getPath().getName())
        if day:
            found[dt.date(*map(int, day.groups()))] = entry.getPath().toString()
    return found


def read_history(spark: SparkSession, roots, schema: str, days=None) -> DataFrame:
    """Snapshots kept under several roots, in bare ``yyyyMMdd`` folders or ``date_save=`` partitions, as one table.

    ``schema`` is that of the files.  With ``days``, only the folders of those
    days are listed and opened.  A day found under two roots is read from the first.
    """
    folders: dict = {}
    for root in roots:
        folders = {**day_folders(spark, root), **folders}
    wanted = [path for day, path in sorted(folders.items()) if days is None or day in days]
    if not wanted:
        return spark.createDataFrame([], f"{schema}, date_save date")
    # the day is in the folder's name in both layouts
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*wanted)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:date_save=)?(\d{4}-?\d{2}-?\d{2})/[^/]*$", 1)
    return rows.withColumn("date_save", F.to_date(F.replace(day, F.lit("-"), F.lit("")), "yyyyMMdd"))
