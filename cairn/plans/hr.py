"""HR staging: current extracts, attribute bags and their audit trails.

An HR extract carries an attribute bag keyed by numeric field id; each field
has a current value and an audit trail of dated values.  Field 8 is the
department (its HR external id), 37 the hire date, 38 the termination date,
1046 the employee group and 1051 the contract type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.dates import open_end, parse_iso_date
from cairn.functions.text import norm_id
from cairn.operators.dedup import latest_per_key
from cairn.plans.org import department_lookup

DEPARTMENT = "8"
HIRE_DATE = "37"
TERMINATION_DATE = "38"
GROUP = "1046"
CONTRACT_TYPE = "1051"


def field(fields: Column, field_id: str) -> Column:
    """The bag entry for one field id (NULL when the bag lacks it)."""
    return F.get(F.filter(fields, lambda f: f["field_id"] == F.lit(field_id)), 0)


def field_value(fields: Column, field_id: str) -> Column:
    return field(fields, field_id)["value"]


def current_extracts(employees: DataFrame) -> DataFrame:
    """The latest extract per trimmed, non-blank employee id."""
    e = employees.withColumn("employee_id", F.trim("employee_id")).filter(F.col("employee_id") != "")
    return latest_per_key(
        e,
        ["employee_id"],
        [F.col("extracted_at").desc(), F.col("full_name").asc_nulls_last(), F.col("status").asc_nulls_last()],
    )


def audit_entries(current: DataFrame, field_ids: list[str]) -> DataFrame:
    """Effective audit entries (timeline '1') of the chosen fields as dated values."""
    f = current.select("employee_id", F.explode("fields").alias("f")).filter(
        F.col("f.field_id").isin(field_ids)
    )
    a = f.select(
        "employee_id", F.col("f.field_id").alias("field_id"), F.explode("f.audit").alias("a")
    ).filter(F.col("a.timeline") == "1")
    return a.select(
        "employee_id",
        "field_id",
        F.col("a.value").alias("value"),
        parse_iso_date(F.col("a.valid_from")).alias("valid_from"),
        open_end(F.col("a.valid_to")).alias("valid_to"),
        F.col("a.changed_at").alias("changed_at"),
    )


def department_intervals(current: DataFrame, org: DataFrame) -> DataFrame:
    """Field-8 audit intervals with the department and division they name."""
    entries = audit_entries(current, [DEPARTMENT]).filter(F.col("valid_from").isNotNull())
    return entries.join(department_lookup(org), norm_id(F.col("value")) == F.col("dept_key"), "left").select(
        "employee_id", "value", "valid_from", "valid_to", "changed_at", "department_id", "division_id"
    )


def department_segments(intervals: DataFrame) -> DataFrame:
    """Non-overlapping date segments per employee with the department in force.

    Segment boundaries are every entry's start and the day after every
    entry's end, so within a segment the set of covering audit entries does
    not change; the winner is the covering entry with the latest valid_from
    (then the latest change, then the smallest value).  Days no entry covers
    have no segment.  This is a per-employee computation over a handful of
    entries, done once, so that facts never meet the raw audit trail.
    """
    starts = intervals.select("employee_id", F.col("valid_from").alias("seg_start"))
    ends = intervals.filter(F.col("valid_to").isNotNull()).select(
        "employee_id", F.date_add("valid_to", 1).alias("seg_start")
    )
    bounds = starts.union(ends).distinct()
    w = Window.partitionBy("employee_id").orderBy("seg_start")
    segs = bounds.withColumn("seg_end", F.date_sub(F.lead("seg_start").over(w), 1))
    iv = intervals.select(
        F.col("employee_id").alias("_e"), "valid_from", "valid_to", "changed_at", "value", "department_id", "division_id"
    )
    cand = segs.join(
        iv,
        (F.col("employee_id") == F.col("_e"))
        & (F.col("valid_from") <= F.col("seg_start"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("seg_start"))),
        "inner",
    )
    best = latest_per_key(
        cand,
        ["employee_id", "seg_start"],
        [F.col("valid_from").desc(), F.col("changed_at").desc_nulls_last(), F.col("value").asc_nulls_last()],
    )
    return best.select("employee_id", "seg_start", "seg_end", "department_id", "division_id")


def department_on_day(
    facts: DataFrame, employee_col: str, day_col: str, intervals: DataFrame, unique_days: bool = False
) -> DataFrame:
    """Attach department_id and division_id as of each fact's day.

    Each day falls in at most one department segment, so the range join
    never multiplies rows and needs no ranking.  Facts with many rows per
    employee and day (payroll lines) are resolved on their distinct
    (employee, day) pairs and joined back on that pair, which spreads a hot
    employee over its days; facts that already hold one row per employee and
    day (``unique_days``) join the segments directly.  Facts without a
    segment keep NULLs.
    """
    segs = department_segments(intervals).withColumnRenamed("employee_id", "_seg_emp")

    def attach(df: DataFrame, emp: str, day: str) -> DataFrame:
        cond = (
            (F.col(emp) == F.col("_seg_emp"))
            & (F.col(day) >= F.col("seg_start"))
            & (F.col("seg_end").isNull() | (F.col(day) <= F.col("seg_end")))
        )
        return df.join(segs, cond, "left").drop("_seg_emp", "seg_start", "seg_end")

    if unique_days:
        return attach(facts, employee_col, day_col)
    keys = facts.select(F.col(employee_col).alias("_emp"), F.col(day_col).alias("_day")).distinct()
    resolved = attach(keys, "_emp", "_day")
    return facts.join(
        resolved,
        (F.col(employee_col).eqNullSafe(F.col("_emp"))) & (F.col(day_col).eqNullSafe(F.col("_day"))),
        "left",
    ).drop("_emp", "_day")
