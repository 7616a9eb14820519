"""Request batching: split id sets into comma-joined request keys of a fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import work_root

#: Most ids that one multi-id request of an endpoint takes.
BATCH_SIZES = {"artists": 50, "albums": 20, "tracks": 50, "video_statistics": 40}


def number_ids(ids: DataFrame, column: str = "id", by: tuple = ()) -> DataFrame:
    """Give each distinct id its 1-based rank in ascending code-point order, without a single-task sort.

    With ``by`` (columns without nulls) ids are ranked within each group.  Rows
    are range-partitioned and sorted within partitions; a small table of the
    counts per partition and group gives each of them its offset, so a group
    of any size spreads over tasks.
    """
    work_root(ids.sparkSession)
    distinct = ids.select(*by, F.col(column).alias("id")).filter(F.col("id").isNotNull()).distinct()
    sorted_ids = (
        distinct.repartitionByRange(*by, "id").sortWithinPartitions(*by, "id")
        .select(*by, "id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("mid"))
        .checkpoint()
    )
    counts = sorted_ids.groupBy("part", *by).agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("base"))
    w = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return sorted_ids.join(offsets, ["part", *by]).select(
        *by, "id", (F.col("offset") + F.col("mid") - F.col("base") + 1).alias("k")
    )


def plan_endpoint_batches(ids: DataFrame, sizes: dict = BATCH_SIZES) -> DataFrame:
    """Request batches per day and endpoint from rows (date_save, endpoint, id); empty ids are left out.

    Ids are taken in ascending order, ``sizes[endpoint]`` to a batch, so each
    id stands in exactly one batch of its day and endpoint.
    """
    by = ("date_save", "endpoint")
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("endpoint")]
    numbered = number_ids(ids.filter(F.col("id") != ""), by=by).withColumn(
        "batch", F.floor((F.col("k") - 1) / size).cast("bigint")
    )
    return numbered.groupBy(*by, "batch").agg(
        F.array_join(F.array_sort(F.collect_list("id")), ",").alias("request_key"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


def plan_request_batches(ids: DataFrame, size: int = 50, shards: int = 1, column: str = "id") -> DataFrame:
    """Request table of comma-joined id batches.

    With ``shards=1`` ids are numbered in ascending order and the k-th id goes
    to batch ``(k-1) // size``.  With ``shards > 1`` ids are first split by a
    stable hash and numbered within each shard (at most one short batch per
    shard).  Each batch holds at most ``size`` ids, so collecting them is bounded.
    """
    if shards <= 1:
        numbered = number_ids(ids, column).withColumn("batch", F.floor((F.col("k") - 1) / size).cast("bigint"))
    else:
        distinct = ids.select(F.col(column).alias("id")).filter(F.col("id").isNotNull()).distinct()
        shard = F.pmod(F.xxhash64("id"), F.lit(shards))
        w = Window.partitionBy("shard").orderBy("id")
        numbered = distinct.withColumn("shard", shard).withColumn("k", F.row_number().over(w))
        per_shard = F.floor((F.col("k") - 1) / size)
        numbered = numbered.withColumn("batch", (per_shard * shards + F.col("shard")).cast("bigint"))
    return numbered.groupBy("batch").agg(
        F.array_join(F.array_sort(F.collect_list("id")), ",").alias("request_key"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


def batch_counts(ids: DataFrame, size: int, by) -> DataFrame:
    """Number of requests of ``size`` ids needed per group, by ceiling division."""
    by = [by] if isinstance(by, str) else list(by)
    return ids.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("bigint").alias("batches"))
