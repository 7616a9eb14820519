"""Shared helpers of the jobs: day selection and table access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_day(df: DataFrame, column: str = "date_save"):
    """The latest day present in ``df`` (one scalar)."""
    return df.agg(F.max(column)).first()[0]


def all_days(df: DataFrame, column: str = "date_save") -> list:
    """Distinct days of ``df``, ascending (one row per day reaches the driver)."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def as_list(days) -> list | None:
    if days is None:
        return None
    if isinstance(days, (list, tuple, set)):
        return sorted(days)
    return [days]
