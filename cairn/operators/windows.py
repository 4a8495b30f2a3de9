"""Rolling and running window operators over daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_days_sum(
    df: DataFrame, keys: Sequence[str], day: str, value: str, days: int, out: str
) -> DataFrame:
    """Sum of ``value`` over the current and previous ``days - 1`` calendar days.

    The frame is a range over the day number, so missing days are simply
    absent rather than shifting the frame as a row frame would.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-(days - 1), 0)
    )
    return df.withColumn(out, F.sum(value).over(w))


def running_total_by_year(
    df: DataFrame, keys: Sequence[str], day: str, value: str, out: str
) -> DataFrame:
    """Cumulative sum that restarts each calendar year; same-day rows share the total."""
    w = (
        Window.partitionBy(*keys, F.year(F.col(day)))
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(out, F.sum(value).over(w))
