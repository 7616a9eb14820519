"""Readers and scratch tables shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import run_folder


#: Whether Spark deletes a query's shuffle files as soon as the query ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Cuts the lineage with files that survive a lost executor, so an expensive
    step is neither repeated by later readers nor kept in executor memory.
    The step's shuffle files are deleted at once, so a chain of steps needs the
    disk of one.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
