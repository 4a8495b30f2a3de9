"""Workforce: employee dimension, history intervals, employment periods,
daily status and the headcount reports built on it.

Everything starts from the current HR extract of each employee (its bag of
attributes and their audit trails).  Interval logic runs per employee:
windows are partitioned by employee, whose event lists are short, and the
employee-by-day table is generated per period with ``sequence`` rather than
by joining a calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import parse_iso_date
from cairn.functions.keys import surrogate_key
from cairn.functions.text import blank_to_null, norm_id
from cairn.operators.intervals import merge_intervals
from cairn.plans import hr
from cairn.plans.org import department_lookup
from cairn.plans.payroll import current_records, live_lines
from cairn.sources import read_table

REPORT_START = "2024-01-01"
REPORT_END = "2025-06-30"
FOREIGN_CREW = "Foreign crew"
WORKDAYS_PER_MONTH = 22


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return hr.current_extracts(read_table(spark, base_dir, "employees"))


def employee_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """HR employees outside the foreign crew group plus payroll-only external staff."""
    employees = read_table(spark, base_dir, "employees")
    org = read_table(spark, base_dir, "org_units")
    cur = hr.current_extracts(employees).select(
        "employee_id",
        "full_name",
        "gender",
        "collar",
        "company_id",
        hr.field_value(F.col("fields"), hr.GROUP).alias("group"),
        hr.field_value(F.col("fields"), hr.DEPARTMENT).alias("dept"),
        hr.field_value(F.col("fields"), hr.HIRE_DATE).alias("hire"),
        hr.field_value(F.col("fields"), hr.TERMINATION_DATE).alias("term"),
        hr.field_value(F.col("fields"), hr.CONTRACT_TYPE).alias("contract_type"),
    )
    cur = cur.filter(F.col("group").isNotNull() & (F.col("group") != FOREIGN_CREW))
    cur = cur.join(department_lookup(org), norm_id(F.col("dept")) == F.col("dept_key"), "left")
    hr_part = cur.select(
        "employee_id",
        F.trim("full_name").alias("full_name"),
        F.upper("gender").alias("gender"),
        "collar",
        "company_id",
        F.col("department_id").cast("int").alias("department_id"),
        F.col("division_id").cast("int").alias("division_id"),
        parse_iso_date(F.col("hire")).alias("hire_date"),
        parse_iso_date(F.col("term")).alias("termination_date"),
        "contract_type",
        F.lit(False).alias("is_external"),
    )
    hr_ids = employees.select(F.trim("employee_id").alias("employee_id")).filter(F.col("employee_id") != "")
    payroll = read_table(spark, base_dir, "payroll_lines")
    booked = (
        payroll.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)) & (F.coalesce(F.size("lines"), F.lit(0)) > 0))
        .select(blank_to_null(F.col("employee_number")).alias("employee_id"))
        .filter(F.col("employee_id").isNotNull())
        .distinct()
        .join(hr_ids, "employee_id", "left_anti")
    )
    nulls = {c: F.lit(None).cast(t) for c, t in hr_part.dtypes if c not in ("employee_id", "is_external")}
    ext_part = booked.select(
        "employee_id", *[v.alias(k) for k, v in nulls.items()], F.lit(True).alias("is_external")
    )
    return hr_part.unionByName(ext_part)


def split_name(name: Column) -> tuple[Column, Column, Column]:
    """First, middle and last name from a trimmed full name split on single spaces."""
    words = F.split(name, " ")
    n = F.size(words)
    first = F.get(words, 0)
    last = F.when(n >= 2, F.element_at(words, -1))
    middle = F.when(n >= 3, F.array_join(F.slice(words, 2, n - 2), " "))
    return first, middle, last


def employee_name_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First, middle and last name of each current employee."""
    cur = _current(spark, base_dir).select("employee_id", blank_to_null(F.col("full_name")).alias("name"))
    first, middle, last = split_name(F.col("name"))
    return cur.select(
        "employee_id",
        F.when(F.col("name").isNotNull(), first).alias("first_name"),
        F.when(F.col("name").isNotNull(), middle).alias("middle_name"),
        F.when(F.col("name").isNotNull(), last).alias("last_name"),
    )


ATTRIBUTES = {hr.DEPARTMENT: "department", hr.GROUP: "group", hr.CONTRACT_TYPE: "contract_type"}


def org_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged department, group and contract-type intervals per employee with their status."""
    cur = _current(spark, base_dir)
    org = read_table(spark, base_dir, "org_units")
    entries = hr.audit_entries(cur, list(ATTRIBUTES)).filter(F.col("valid_from").isNotNull())
    attr = F.col("field_id")
    for fid, name in ATTRIBUTES.items():
        attr = F.when(F.col("field_id") == fid, F.lit(name)).otherwise(attr)
    entries = entries.withColumn("attribute", attr).withColumn("value", F.trim("value"))
    entries = entries.join(department_lookup(org), norm_id(F.col("value")) == F.col("dept_key"), "left")
    entries = entries.withColumn(
        "value",
        F.when(
            (F.col("attribute") == "department") & F.col("department_id").isNotNull(),
            F.col("department_id").cast("string"),
        ).otherwise(F.col("value")),
    )
    merged = merge_intervals(entries.select("employee_id", "attribute", "value", "valid_from", "valid_to"),
                             ["employee_id", "attribute", "value"])
    status = cur.select("employee_id", F.upper(F.trim("status")).alias("_status"))
    return merged.join(status, "employee_id", "left")


def employee_org_intervals(spark: SparkSession, base_dir: str, as_of: str = REPORT_END) -> DataFrame:
    """Merged validity intervals of department, group and contract type with an active flag."""
    m = org_intervals(spark, base_dir)
    active = (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(as_of).cast("date"))) & ~F.coalesce(
        F.col("_status") == "TERMINATED", F.lit(False)
    )
    return m.select("employee_id", "attribute", "value", "valid_from", "valid_to", active.alias("is_active"))


def periods_from_events(cur: DataFrame) -> DataFrame:
    """Employment periods from hire (field 37) and termination (field 38) audit dates.

    Candidate starts are hires (joiners, which win ties) and the day after
    each termination.  A period ends at the next strictly later termination
    when that precedes the next later hire (a leaver), else the day before
    the next later hire, else stays open; an open non-joiner is a leaver
    when the current termination value is blank.  Only joiner or leaver
    periods are kept.  The look-ahead is a range frame over later days.
    """
    ev = hr.audit_entries(cur, [hr.HIRE_DATE, hr.TERMINATION_DATE]).select(
        "employee_id", "field_id", parse_iso_date(F.col("value")).alias("d")
    ).filter(F.col("d").isNotNull())
    hires = ev.filter(F.col("field_id") == hr.HIRE_DATE).select("employee_id", "d", F.lit(True).alias("is_hire"))
    terms = ev.filter(F.col("field_id") == hr.TERMINATION_DATE).select(
        "employee_id", "d", F.lit(True).alias("is_term")
    )
    after_terms = terms.select("employee_id", F.date_add("d", 1).alias("d"), F.lit(True).alias("is_after_term"))
    points = (
        hires.unionByName(terms, allowMissingColumns=True)
        .unionByName(after_terms, allowMissingColumns=True)
        .groupBy("employee_id", "d")
        .agg(
            F.coalesce(F.bool_or("is_hire"), F.lit(False)).alias("is_hire"),
            F.coalesce(F.bool_or("is_term"), F.lit(False)).alias("is_term"),
            F.coalesce(F.bool_or("is_after_term"), F.lit(False)).alias("is_after_term"),
        )
    )
    later = (
        Window.partitionBy("employee_id")
        .orderBy(F.unix_date("d"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    points = points.withColumn("next_term", F.min(F.when(F.col("is_term"), F.col("d"))).over(later)).withColumn(
        "next_hire", F.min(F.when(F.col("is_hire"), F.col("d"))).over(later)
    )
    starts = points.filter(F.col("is_hire") | F.col("is_after_term"))
    blank_term = cur.select(
        "employee_id", blank_to_null(hr.field_value(F.col("fields"), hr.TERMINATION_DATE)).isNull().alias("_open_term")
    )
    starts = starts.join(blank_term, "employee_id", "left")
    to_term = F.col("next_term").isNotNull() & (F.col("next_hire").isNull() | (F.col("next_term") < F.col("next_hire")))
    end = F.when(to_term, F.col("next_term")).when(F.col("next_hire").isNotNull(), F.date_sub("next_hire", 1))
    leaver = F.when(to_term, True).when(F.col("next_hire").isNotNull(), False).otherwise(
        ~F.col("is_hire") & F.coalesce(F.col("_open_term"), F.lit(False))
    )
    out = starts.select(
        "employee_id",
        F.col("d").alias("start_date"),
        end.alias("end_date"),
        F.col("is_hire").alias("is_joiner"),
        leaver.alias("is_leaver"),
    )
    return out.filter(F.col("is_joiner") | F.col("is_leaver"))


def employment_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employment periods per employee, marking joiners and leavers."""
    return periods_from_events(_current(spark, base_dir))


def daily_status(
    spark: SparkSession, base_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Employee by employed day with organisation, demographics and boundary flags."""
    cur = _current(spark, base_dir)
    org = read_table(spark, base_dir, "org_units")
    periods = periods_from_events(cur)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    first = F.greatest(F.col("start_date"), lo)
    last = F.least(F.coalesce(F.col("end_date"), hi), hi)
    days = periods.filter(first <= last).select(
        "employee_id",
        "start_date",
        "end_date",
        "is_joiner",
        "is_leaver",
        F.explode(F.sequence(first, last, F.expr("interval 1 day"))).alias("day"),
    )
    days = days.groupBy("employee_id", "day").agg(
        F.bool_or(F.col("is_joiner") & (F.col("day") == F.col("start_date"))).alias("is_joiner_day"),
        F.bool_or(F.coalesce(F.col("is_leaver") & (F.col("day") == F.col("end_date")), F.lit(False))).alias(
            "is_leaver_day"
        ),
    )
    days = hr.department_on_day(days, "employee_id", "day", hr.department_intervals(cur, org), unique_days=True)
    attrs = cur.select(
        F.col("employee_id").alias("_eid"),
        F.upper(F.trim(F.col("gender"))).alias("gender"),
        "collar",
        hr.field_value(F.col("fields"), hr.CONTRACT_TYPE).alias("_contract"),
    )
    d = days.join(attrs, F.col("employee_id") == F.col("_eid"), "left")
    return d.select(
        "employee_id",
        "day",
        F.col("department_id").cast("int").alias("department_id"),
        F.col("division_id").cast("int").alias("division_id"),
        "gender",
        "collar",
        F.coalesce(F.col("_contract") == "Apprentice", F.lit(False)).alias("is_apprentice"),
        F.coalesce(F.col("_contract") == "Temporary", F.lit(False)).alias("is_temporary"),
        "is_joiner_day",
        "is_leaver_day",
    )


def employee_daily_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per employee and employed day of the reporting window."""
    return daily_status(spark, base_dir)


def month_end_divisions(daily: DataFrame) -> DataFrame:
    """Each employee's division on the last employed day of each month (NULL months skipped)."""
    return (
        daily.groupBy("employee_id", F.trunc("day", "month").alias("month"))
        .agg(F.max_by("division_id", "day").alias("division_id"))
        .filter(F.col("division_id").isNotNull())
    )


def transitions(monthly: DataFrame) -> DataFrame:
    """-1 for the division left and +1 for the division joined, in the later of two adjacent months."""
    w = Window.partitionBy("employee_id").orderBy("month")
    m = monthly.withColumn("_prev_month", F.lag("month").over(w)).withColumn(
        "_prev_div", F.lag("division_id").over(w)
    )
    moved = m.filter(
        (F.add_months("_prev_month", 1) == F.col("month")) & (F.col("_prev_div") != F.col("division_id"))
    )
    pairs = F.array(
        F.struct(F.col("_prev_div").alias("division_id"), F.lit(-1).alias("move")),
        F.struct(F.col("division_id").alias("division_id"), F.lit(1).alias("move")),
    )
    return moved.select("employee_id", "month", F.inline(pairs))


def division_moves(spark: SparkSession, base_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Signed monthly moves between divisions.

    ``daily`` is the employee daily status when it is already built (the
    nightly build passes its written table); otherwise it is computed.
    """
    daily = daily if daily is not None else daily_status(spark, base_dir)
    return transitions(month_end_divisions(daily))


def employee_months(daily: DataFrame) -> DataFrame:
    """Distinct (employee, month, department, division) of the employed days."""
    return daily.select(
        "employee_id", F.trunc("day", "month").alias("month"), "department_id", "division_id"
    ).distinct()


def capacity_by_level(
    spark: SparkSession, base_dir: str, days: int = WORKDAYS_PER_MONTH, daily: DataFrame | None = None
) -> DataFrame:
    """Distinct people times workdays per month, stacked at division, department and project level.

    The employed days are first reduced to distinct (employee, month,
    department, division); both organisation levels count from that one
    smaller table.
    """
    daily = daily if daily is not None else daily_status(spark, base_dir)
    months = employee_months(daily.filter(F.col("department_id").isNotNull()))
    dept = months.groupBy("month", F.col("department_id").cast("string").alias("unit")).agg(
        F.count_distinct("employee_id").alias("people")
    ).withColumn("level", F.lit("department"))
    div = months.filter(F.col("division_id").isNotNull()).groupBy(
        "month", F.col("division_id").cast("string").alias("unit")
    ).agg(F.count_distinct("employee_id").alias("people")).withColumn("level", F.lit("division"))
    lines = live_lines(current_records(read_table(spark, base_dir, "payroll_lines"))).filter(
        F.col("project_number").isNotNull()
    )
    proj = lines.groupBy(F.trunc("work_date", "month").alias("month"), F.col("project_number").alias("unit")).agg(
        F.count_distinct("employee").alias("people")
    ).withColumn("level", F.lit("project"))
    out = div.unionByName(dept).unionByName(proj).filter((F.col("people") > 0) & F.col("month").isNotNull())
    return out.select(
        "month", "level", "unit", "people", (F.col("people") * days).cast("bigint").alias("possible_workdays")
    )


UNKNOWN_GROUP = "Unknown"


def employee_group_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct employee groups with an MD5 key and member counts, plus an Unknown member."""
    employees = read_table(spark, base_dir, "employees")
    values = (
        employees.select(blank_to_null(hr.field_value(F.col("fields"), hr.GROUP)).alias("group_name"))
        .filter(F.col("group_name").isNotNull())
        .union(spark.range(1).select(F.lit(UNKNOWN_GROUP).alias("group_name")))
        .distinct()
    )
    members = (
        hr.current_extracts(employees)
        .select("employee_id", blank_to_null(hr.field_value(F.col("fields"), hr.GROUP)).alias("group_name"))
        .filter(F.col("group_name").isNotNull())
        .groupBy("group_name")
        .agg(F.count_distinct("employee_id").alias("employees"))
    )
    out = values.join(members, "group_name", "left")
    return out.select(
        surrogate_key("group_name").alias("group_key"),
        "group_name",
        F.coalesce(F.col("employees"), F.lit(0).cast("bigint")).alias("employees"),
    )


def overlap_condition(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Half-open spans overlap when their starts are equal or each starts before the other ends."""
    return (s1 == s2) | ((s1 < e2) & (s2 < e1))


def org_intervals_with_periods(spark: SparkSession, base_dir: str, as_of: str = REPORT_END) -> DataFrame:
    """Department intervals joined to the employment periods they overlap."""
    cur = _current(spark, base_dir)
    dept = org_intervals(spark, base_dir).filter(F.col("attribute") == "department")
    periods = periods_from_events(cur).select(
        F.col("employee_id").alias("_pid"), "start_date", "end_date", "is_joiner", "is_leaver"
    )
    cap = F.lit(as_of).cast("date")

    def span(a: Column, b: Column) -> tuple[Column, Column]:
        b2 = F.coalesce(b, cap)
        return F.least(a, b2), F.greatest(a, b2)

    s1, e1 = span(F.col("valid_from"), F.col("valid_to"))
    s2, e2 = span(F.col("start_date"), F.col("end_date"))
    j = dept.join(periods, (F.col("employee_id") == F.col("_pid")) & overlap_condition(s1, e1, s2, e2), "left")
    return j.select(
        "employee_id",
        F.col("value").alias("department"),
        "valid_from",
        "valid_to",
        F.col("start_date").alias("period_start"),
        F.col("end_date").alias("period_end"),
        "is_joiner",
        "is_leaver",
    )
