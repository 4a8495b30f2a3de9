"""Typed loads with an error budget.

A load coerces raw rows to a target schema, gives every row that breaks a
rule the first failing rule as its reason, appends accepted rows to the
target, quarantines the rejected ones, and gives the whole load a status:

* ``error``   -- nothing accepted, or more than ``max_error_rate`` rejected;
* ``partial`` -- some rows rejected;
* ``success`` -- none rejected.

Counting happens in one aggregate over the coerced rows; both writes read
the same coerced frame, which is persisted for the duration of the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.attempts import AttemptLog


def reject_reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate holds (a failure), else NULL."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(list(rules)):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def load_status(accepted: Column, rejected: Column, max_error_rate: float = 0.5) -> Column:
    total = accepted + rejected
    return (
        F.when((accepted == 0) | (rejected > total * F.lit(max_error_rate)), "error")
        .when(rejected > 0, "partial")
        .otherwise("success")
    )


def load_summary(typed: DataFrame, reason_col: str = "reject_reason", max_error_rate: float = 0.5) -> DataFrame:
    """One row: accepted and rejected counts and the load status."""
    counts = typed.agg(
        F.count_if(F.col(reason_col).isNull()).alias("accepted"),
        F.count_if(F.col(reason_col).isNotNull()).alias("rejected"),
    )
    return counts.withColumn("status", load_status(F.col("accepted"), F.col("rejected"), max_error_rate))


class LoadFailed(RuntimeError):
    """Raised when a load exceeds its error budget."""


@dataclass
class LoadResult:
    accepted: int
    rejected: int
    status: str


def load_with_budget(
    typed: DataFrame,
    folder: str,
    load_id: str,
    reason_col: str = "reject_reason",
    max_error_rate: float = 0.5,
) -> LoadResult:
    """Add accepted rows, and rejected rows with their reason, to the tables kept in a folder.

    Both are committed together, once per ``load_id``: a load that was stopped
    can be repeated, and one that is repeated after its commit changes nothing.
    The status is computed first; an ``error`` load writes nothing and raises.
    """
    log = AttemptLog(typed.sparkSession, folder)
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = load_summary(typed, reason_col, max_error_rate).first()
        result = LoadResult(int(row["accepted"]), int(row["rejected"]), row["status"])
        if result.status == "error":
            raise LoadFailed(
                f"load rejected: {result.rejected} of {result.accepted + result.rejected} rows failed"
            )
        if f"load={load_id}" not in log.committed():
            accepted = typed.filter(F.col(reason_col).isNull()).drop(reason_col)
            log.write(f"load={load_id}", accepted=accepted, rejected=typed.filter(F.col(reason_col).isNotNull()))
        return result
    finally:
        typed.unpersist()


def loaded_rows(spark: SparkSession, folder: str, table: str = "accepted") -> DataFrame | None:
    """The accepted (or rejected) rows of all committed loads; None before the first."""
    rows = AttemptLog(spark, folder).read(table)
    return rows.drop("load") if rows is not None else None
