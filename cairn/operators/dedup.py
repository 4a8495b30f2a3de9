"""Keep one row per key.

``latest_per_key`` is the workhorse of every staging step: the current
extract of an employee, the latest landing of a payroll record, the newest
registry row of a vehicle.  It is written as ``row_number() == 1`` so that
Spark inserts a partial window-group limit before the shuffle: each task
keeps only its best row per key, which bounds the shuffle even when one key
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]
) -> DataFrame:
    """First row per key under ``order`` (give it a total order for determinism)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
