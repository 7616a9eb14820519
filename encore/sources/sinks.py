"""Writers: write-once daily partitions, lookup CSVs, dated CSVs and history exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import format_day, legacy_date
from encore.session import run_folder
from encore.sources.landed import LOOKUP_FORMAT, NO_VALUE, day_folders

SUCCESS = "_SUCCESS"
#: CSV text is written as it is, outer spaces included.
EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Lookup files: quotes are doubled, and an absent value has a text of its own, so every name can be read back.
LOOKUP = {**LOOKUP_FORMAT, **EXACT}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def _mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def _touch(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def mark_day(spark: SparkSession, root: str, day, column: str = "date_save") -> None:
    """Create a day folder's completion marker (and the folder, for a day without rows)."""
    folder = f"{root.rstrip('/')}/{column}={day}"
    if not path_exists(spark, folder):
        _mkdirs(spark, folder)
    _touch(spark, f"{folder}/{SUCCESS}")


def kept_versions(spark: SparkSession, root: str, part: str = "") -> list[str]:
    """Complete version folders ``v=<number>-<tag>`` of a kept table, oldest first.

    A version is complete when its ``part`` folder has Spark's success marker.
    """
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = [st.getPath().toString() for st in fs.listStatus(path) if st.getPath().getName().startswith("v=")]
    return sorted(v for v in found if path_exists(spark, "/".join(filter(None, [v, part, SUCCESS]))))


class IncompletePartition(RuntimeError):
    """A day folder exists without its success marker: an earlier run stopped while writing it."""


def day_state(spark: SparkSession, root: str, day, column: str = "date_save") -> str:
    """``'complete'``, ``'missing'`` or ``'incomplete'`` for one day folder of a snapshot root."""
    folder = f"{root.rstrip('/')}/{column}={day}"
    if not path_exists(spark, folder):
        return "missing"
    return "complete" if path_exists(spark, f"{folder}/{SUCCESS}") else "incomplete"


def write_daily_partitions(df: DataFrame, root: str, column: str = "date_save", days=None, order=()) -> list:
    """Write each day of ``df`` once as ``<root>/<column>=<day>/`` with its own success marker.

    Complete days already present are left untouched; a day folder without a
    marker (a stopped run) raises :class:`IncompletePartition`.  All new days
    are written by one partitioned job, then marked.  Returns the days written.
    Rows sorted by the columns of ``order`` take less room in the files.
    """
    spark = df.sparkSession
    if days is None:
        days = [r[0] for r in df.select(column).distinct().collect()]
    todo = []
    for day in sorted(days):
        state = day_state(spark, root, day, column)
        if state == "incomplete":
            raise IncompletePartition(f"{root}/{column}={day} has no {SUCCESS} marker")
        if state == "missing":
            todo.append(day)
    if todo:
        (
            df.filter(F.col(column).isin(todo))
            .hint("rebalance", F.col(column))
            .sortWithinPartitions(column, *order)
            .write.mode("append")
            .option("compression", "zstd")
            .partitionBy(column)
            .parquet(root)
        )
        for day in todo:
            mark_day(spark, root, day, column)
    return todo


def replace_days(df: DataFrame, root: str, days: list, column: str = "date_save") -> None:
    """Write the given days of ``df`` under ``root`` and mark each complete.

    Spark's dynamic partition overwrite replaces only those partitions, and only when the job ends well.
    """
    spark = df.sparkSession
    if not days:
        return
    (
        df.filter(F.col(column).isin(days))
        .hint("rebalance", F.col(column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(root)
    )
    for day in days:
        mark_day(spark, root, day, column)


def write_snapshot(df: DataFrame, root: str, day, column: str = "date_save") -> bool:
    """Write one day's snapshot once; returns False when that day was already complete."""
    return bool(write_daily_partitions(df.filter(F.col(column) == F.lit(day)), root, column, [day]))


def write_lookup_csv(df: DataFrame, path: str, null_text: str = NO_VALUE) -> str:
    """Write a lookup table (registry, channel map) as one ``;`` CSV with header to a new path.

    The target must not exist, so a lookup is never rewritten over the table
    it was read from.  ``null_text`` is written for absent values.
    """
    df.repartition(1).write.mode("errorifexists").options(**LOOKUP, nullValue=null_text).csv(path)
    return path


def write_lookup_versions(versions: DataFrame, root: str, column: str = "date_save") -> None:
    """Write each day's version of a lookup table as one CSV under ``<root>/<column>=<day>``, all by one job."""
    versions.repartition(column).write.mode("errorifexists").options(**LOOKUP, nullValue=NO_VALUE).partitionBy(column).csv(root)


def write_dated_csv(df: DataFrame, root: str, day) -> str:
    """One comma CSV with header in ``<root>/<ISO day>``; a rerun of the day replaces it."""
    if isinstance(day, (dt.date, dt.datetime)):
        day = day.strftime("%Y-%m-%d")
    path = f"{root.rstrip('/')}/{day}"
    df.repartition(1).write.mode("overwrite").options(header=True, **EXACT).csv(path)
    return path


def export_history_csv(history: DataFrame, out: str, files: int = 1, pattern: str = "yyyy-MM-dd",
                       column: str = "date_save") -> DataFrame:
    """The whole history as comma CSV with header in ``files`` files, replacing ``out``.

    Returns the exported rows (dates rendered in ``pattern``).  A single file
    is written straight from the saved history, whose columns take far less
    room than rows moved between tasks.
    """
    rendered = history.withColumn(column, format_day(column, pattern))
    parts = rendered.coalesce(1) if files == 1 else rendered.repartition(files)
    parts.write.mode("overwrite").options(header=True, **EXACT).csv(out)
    return rendered


def _move(spark: SparkSession, source: str, target: str) -> None:
    p, fs = _fs(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{source} could not become {target}")


def write_day_folders(df: DataFrame, root: str, column: str = "date_save") -> list:
    """Write each day of ``df`` as a bare ``yyyyMMdd`` folder under ``root``, all by one job; returns the days.

    Rows without a day are not written.
    """
    spark, staged = df.sparkSession, run_folder(df.sparkSession, "day_folders")
    rows = df.filter(F.col(column).isNotNull())
    rows.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(staged)
    _mkdirs(spark, root)
    days = sorted(day_folders(spark, staged))
    for day in days:
        _move(spark, f"{staged}/{column}={day}", f"{root.rstrip('/')}/{day:%Y%m%d}")
    return days


def migrate_snapshots(legacy: DataFrame, dst: str, old: str = "date", new: str = "date_save") -> dict:
    """Rewrite the old history with a real date column, one partition per date, under a fresh root.

    Fails when ``dst`` exists.  Rows whose date parses neither as dd/MM/yyyy
    nor as dd/MM/yy go to ``<dst>_quarantine``.  The source is read once: one
    job writes all rows and counts them, and the partition without a date then
    becomes the quarantine.  Returns both paths and the counts.
    """
    spark, quarantine = legacy.sparkSession, dst.rstrip("/") + "_quarantine"
    for path in (dst, quarantine):
        if path_exists(spark, path):
            raise FileExistsError(path)
    cols = [c for c in legacy.columns if c != old]
    day, seen = legacy_date(old), Observation()
    rows = legacy.select(*cols, F.when(day.isNull(), F.col(old)).alias(old), day.alias(new)).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(new).isNull()).alias("unreadable"))
    rows.hint("rebalance", F.col(new)).write.mode("errorifexists").partitionBy(new).parquet(dst)
    undated = f"{dst.rstrip('/')}/{new}=__HIVE_DEFAULT_PARTITION__"
    if path_exists(spark, undated):
        _move(spark, undated, quarantine)
    else:
        spark.createDataFrame([], legacy.schema).write.parquet(quarantine)
    return {"root": dst, "quarantine": quarantine, **seen.get}
