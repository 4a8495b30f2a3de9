"""Declarative data-quality rules.

Each rule yields its violating rows; ``run_checks`` reports one count per
rule.  Apart from ``not_null``, a NULL in the tested column is not a
violation.  Unique rules count the distinct values (or combinations, NULLs
grouping together) that occur more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table: str
    text: str
    violations: Callable[[dict[str, DataFrame]], DataFrame]


def not_null(table: str, col: str) -> Callable[[dict[str, DataFrame]], DataFrame]:
    return lambda t: t[table].filter(F.col(col).isNull())


def unique(table: str, cols: Sequence[str]) -> Callable[[dict[str, DataFrame]], DataFrame]:
    return lambda t: t[table].groupBy(*cols).count().filter(F.col("count") > 1).drop("count")


def accepted_values(table: str, col: str, values: Sequence[str]) -> Callable[[dict[str, DataFrame]], DataFrame]:
    return lambda t: t[table].filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def accepted_range(table: str, expr: Column, lo, hi) -> Callable[[dict[str, DataFrame]], DataFrame]:
    return lambda t: t[table].filter(expr.isNotNull() & ~expr.between(lo, hi))


def holds(table: str, tested: Column, predicate: Column) -> Callable[[dict[str, DataFrame]], DataFrame]:
    return lambda t: t[table].filter(tested.isNotNull() & ~F.coalesce(predicate, F.lit(False)))


def references(table: str, col: str, parent: str, parent_col: str) -> Callable[[dict[str, DataFrame]], DataFrame]:
    def violations(t: dict[str, DataFrame]) -> DataFrame:
        child = t[table].filter(F.col(col).isNotNull())
        keys = t[parent].select(F.col(parent_col).alias("_ref")).distinct()
        return child.join(keys, F.col(col) == F.col("_ref"), "left_anti")

    return violations


def run_checks(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its violation count (never raises on a violation)."""
    parts = [
        r.violations(tables).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.table).alias("table_name"),
            F.lit(r.text).alias("rule"),
            "violations",
        )
        for r in rules
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_violations(tables: dict[str, DataFrame], rules: Sequence[Rule], out_dir: str) -> None:
    """Write each rule's violating rows under ``out_dir/rule_<id>`` (a new folder; nothing is replaced)."""
    for r in rules:
        r.violations(tables).write.mode("errorifexists").parquet(f"{out_dir}/rule_{r.rule_id}")


def compare_counts(source: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Row counts of each copied table in both stores, with a match flag.

    A mismatch (or a table missing on one side) is recorded, never raised.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(side).alias("side"), "rows"
        )
        for side, frames in (("source", source), ("target", target))
        for name, df in frames.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    out = stacked.groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "source", F.col("rows"))).alias("source_rows"),
        F.max(F.when(F.col("side") == "target", F.col("rows"))).alias("target_rows"),
    )
    return out.withColumn("matches", F.coalesce(F.col("source_rows") == F.col("target_rows"), F.lit(False)))
