"""Interval operators over business dates (inclusive ends, NULL end open)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = "9999-12-31"


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Merge inclusive intervals of the same key that share at least a day.

    Sorted by start, a row opens a new group only when its start is later
    than every earlier end (a running maximum, so a nested interval never
    splits a group).  A NULL end is open and later than any date.
    """
    far = F.lit(OPEN).cast("date")
    e = F.coalesce(F.col(end), far)
    w = Window.partitionBy(*keys).orderBy(F.col(start), e)
    prev_max = F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_new", F.when(prev_max.isNull() | (F.col(start) > prev_max), 1).otherwise(0))
    df = df.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = df.groupBy(*keys, "_grp").agg(F.min(start).alias(start), F.max(e).alias(end))
    return merged.withColumn(end, F.when(F.col(end) != far, F.col(end))).drop("_grp")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    start: str = "valid_from",
    end: str = "valid_to",
    status: str | None = None,
) -> DataFrame:
    """Merge consecutive periods with the same value, even across gaps (A, B, A stays three runs).

    Invalid periods (end before start) are dropped, and so are open-ended
    periods whose ``status`` is Terminated when a status column is given.
    """
    d = df.filter(F.col(end).isNull() | (F.col(end) >= F.col(start)))
    if status is not None:
        d = d.filter(~(F.col(end).isNull() & (F.lower(F.trim(F.col(status))) == "terminated")))
    w = Window.partitionBy(*keys).orderBy(start, F.coalesce(F.col(end), F.lit(OPEN).cast("date")))
    d = d.withColumn("_chg", F.when(F.lag(value).over(w).eqNullSafe(F.col(value)), 0).otherwise(1))
    d = d.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    far = F.lit(OPEN).cast("date")
    out = d.groupBy(*keys, "_run", value).agg(F.min(start).alias(start), F.max(F.coalesce(F.col(end), far)).alias(end))
    return out.withColumn(end, F.when(F.col(end) != far, F.col(end))).drop("_run")


def clip_overlaps(df: DataFrame, keys: Sequence[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """An interval that is open or reaches the next start ends the day before that start."""
    w = Window.partitionBy(*keys).orderBy(start)
    nxt = F.lead(start).over(w)
    clipped = F.when(nxt.isNotNull() & (F.col(end).isNull() | (F.col(end) >= nxt)), F.date_sub(nxt, 1)).otherwise(F.col(end))
    return df.withColumn(end, clipped)


def point_in_time_join(
    facts: DataFrame, history: DataFrame, keys: Sequence[str], at: str, start: str = "valid_from", end: str = "valid_to"
) -> DataFrame:
    """Attach each version whose inclusive interval holds the fact's date; unmatched facts stay."""
    h = history.select(*[F.col(k).alias(f"_h_{k}") for k in keys], *[c for c in history.columns if c not in keys])
    cond = None
    for k in keys:
        t = F.col(k) == F.col(f"_h_{k}")
        cond = t if cond is None else cond & t
    cond = cond & (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) <= F.col(end)))
    return facts.join(h, cond, "left").drop(*[f"_h_{k}" for k in keys])


def expand_days(df: DataFrame, start: str, end: str, as_of: Column, out: str = "day") -> DataFrame:
    """One row per day an interval touches, open ends running to ``as_of``; reversed intervals give none."""
    last = F.coalesce(F.col(end), as_of)
    return df.filter(F.col(start) <= last).withColumn(out, F.explode(F.sequence(F.col(start), last, F.expr("interval 1 day"))))
