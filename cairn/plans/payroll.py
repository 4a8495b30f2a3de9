"""Approved payroll time: current records, the time ledger and hour reports.

A payroll record is landed again whenever it changes, so every report starts
from the current landing of each record (latest ``extracted_at``), drops
soft-deleted records and unnests the record's lines.  The department an
employee belonged to on the work date comes from the HR audit trail
(``cairn.plans.hr.department_on_day``).

Hot employees (a few book most of the overtime) never reach a window as raw
lines: hours are summed per employee and day first, so every window partition
holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import instant_utc, iso_date_prefix, month_range
from cairn.functions.text import blank_to_null
from cairn.operators.dedup import latest_per_key
from cairn.operators.windows import rolling_days_sum, running_total_by_year
from cairn.plans import hr
from cairn.sources import read_table

# Line type ids: ordinary time, the two overtime rates, and the sick-leave types.
ORDINARY_TYPES = ["102"]
OVERTIME_TYPES = ["133", "134"]
SICK_TYPES = ["301", "302", "303", "304", "305"]
LEDGER_TYPES = ORDINARY_TYPES + OVERTIME_TYPES + SICK_TYPES

# Overtime limits per company: (hours per 28 days, hours per calendar year).
OVERTIME_LIMITS: dict[int, tuple[int, int]] = {1: (50, 200), 2: (40, 300)}

# Sick-leave time codes grouped into the three reported kinds; plain SYK is not reported.
SICK_LEAVE_KINDS: dict[str, list[str]] = {
    "short_certified": ["SYKM", "SYKA"],
    "long_certified": ["SYKL"],
    "self_reported": ["SYKE"],
}

REPORT_START = "2024-01-01"
REPORT_END = "2025-06-30"

DEC = "decimal(20,4)"


def hour_category(type_id: Column) -> Column:
    """Ordinary, Sick Leave, Overtime or Other from a trimmed line type id."""
    return (
        F.when(type_id.isin(ORDINARY_TYPES), "Ordinary")
        .when(type_id.isin(SICK_TYPES), "Sick Leave")
        .when(type_id.isin(OVERTIME_TYPES), "Overtime")
        .otherwise("Other")
    )


def current_records(payroll: DataFrame) -> DataFrame:
    """The current landing of each record: latest extracted_at, then latest modification."""
    return latest_per_key(
        payroll,
        ["record_id"],
        [
            F.col("extracted_at").desc(),
            instant_utc(F.col("modified_at")).desc_nulls_last(),
            F.col("modified_at").desc_nulls_last(),
            # Rows equal in record and modification time are copies; these cheap
            # columns only make the choice deterministic if that ever fails.
            F.col("employee_number").asc_nulls_last(),
            F.col("trans_date").asc_nulls_last(),
            F.size("lines").desc(),
        ],
    )


def live_lines(current: DataFrame, require_employee: bool = True) -> DataFrame:
    """One row per line of the live (not deleted) current records.

    Adds ``employee`` (trimmed employee number), ``work_date`` (first ten
    characters of trans_date) and the line fields with ``type`` trimmed.
    """
    rec = current.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)) & F.col("lines").isNotNull())
    rec = rec.withColumn("employee", blank_to_null(F.col("employee_number")))
    if require_employee:
        rec = rec.filter(F.col("employee").isNotNull())
    return rec.select(
        "record_id",
        "employee",
        "employee_number",
        "company_id",
        "trans_date",
        iso_date_prefix(F.col("trans_date")).alias("work_date"),
        F.explode("lines").alias("l"),
    ).select(
        "record_id",
        "employee",
        "employee_number",
        "company_id",
        "trans_date",
        "work_date",
        F.col("l.line_id").alias("line_id"),
        F.trim(F.col("l.type_id")).alias("type"),
        F.col("l.time_code").alias("time_code"),
        F.col("l.qty").alias("qty"),
        blank_to_null(F.col("l.project_number")).alias("project_number"),
        blank_to_null(F.col("l.task_number")).alias("task_number"),
    )


def _hr_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    current = hr.current_extracts(read_table(spark, base_dir, "employees"))
    return hr.department_intervals(current, read_table(spark, base_dir, "org_units"))


def records_of(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """The current payroll records: ``records`` if they are already built."""
    return records if records is not None else current_records(read_table(spark, base_dir, "payroll_lines"))


def payroll_lines_of(
    spark: SparkSession, base_dir: str, types: list[str] | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Live lines of the current payroll records, optionally of some line types only."""
    lines = live_lines(records_of(spark, base_dir, records))
    if types is not None:
        lines = lines.filter(F.col("type").isin(types))
    return lines


def with_organisation(spark: SparkSession, base_dir: str, facts: DataFrame, summed: bool = True) -> DataFrame:
    """Attach department_id and division_id as of each row's work_date (keyed by ``employee``).

    ``summed`` facts have a few rows per employee and day, other than raw lines.
    """
    return hr.department_on_day(facts, "employee", "work_date", _hr_intervals(spark, base_dir), unique_days=summed)


def ledger_lines(
    spark: SparkSession, base_dir: str, types: list[str] | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Live payroll lines with the employee's department and division on the work date."""
    return with_organisation(spark, base_dir, payroll_lines_of(spark, base_dir, types, records), summed=False)


def time_ledger(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Current hour and sick-leave lines with the organisation as of the work date."""
    led = ledger_lines(spark, base_dir, LEDGER_TYPES, records)
    return led.select(
        "line_id",
        "record_id",
        F.col("employee").alias("employee_number"),
        "company_id",
        "division_id",
        "department_id",
        "work_date",
        "project_number",
        "task_number",
        F.col("type").alias("type_id"),
        "time_code",
        F.col("qty").cast(DEC).alias("hours"),
        F.col("type").isin(OVERTIME_TYPES).alias("is_overtime"),
        F.col("type").isin(SICK_TYPES).alias("is_sick"),
    )


def _limit_expr(limits: Mapping[int, tuple[int, int]], company: Column, which: int) -> Column:
    expr = F.lit(None).cast("int")
    for company_id, pair in limits.items():
        expr = F.when(company == company_id, F.lit(pair[which])).otherwise(expr)
    return expr


def breaches(
    daily: DataFrame,
    series_keys: list[str],
    limits: Mapping[int, tuple[int, int]],
    window_days: int = 28,
) -> DataFrame:
    """Days whose rolling or year-to-date total is strictly above the company limit.

    ``daily`` holds one row per series key, company and work_date with
    ``hours``.  Totals run over the series keys only (any company), as a
    calendar range frame, so several company rows of one day add up.
    """
    d = rolling_days_sum(daily, series_keys, "work_date", "hours", window_days, "total_28d")
    d = running_total_by_year(d, series_keys, "work_date", "hours", "total_ytd")
    d = d.withColumn("limit_28d", _limit_expr(limits, F.col("company_id"), 0)).withColumn(
        "limit_ytd", _limit_expr(limits, F.col("company_id"), 1)
    )
    candidates = F.array(
        F.struct(
            F.lit("28_day").alias("breach_type"),
            F.col("total_28d").alias("total_hours"),
            F.col("limit_28d").alias("limit_hours"),
        ),
        F.struct(
            F.lit("year_to_date").alias("breach_type"),
            F.col("total_ytd").alias("total_hours"),
            F.col("limit_ytd").alias("limit_hours"),
        ),
    )
    hit = F.filter(candidates, lambda c: c["total_hours"] > c["limit_hours"])
    return d.select(*series_keys, "company_id", "work_date", F.inline(hit)).withColumn(
        "total_hours", F.col("total_hours").cast(DEC)
    )


def overtime_breaches(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Employee days where 28-day or year-to-date overtime exceeds the company limit.

    Overtime is summed per employee, division (as of the work date), company
    and day; totals run per employee and division.  Lines are summed per
    employee, company and day before the division is attached: the division
    depends only on the employee and the day, so the as-of join sees one row
    per employee day instead of one per line.
    """
    lines = payroll_lines_of(spark, base_dir, OVERTIME_TYPES, records)
    per_day = lines.groupBy("employee", "company_id", "work_date").agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("hours")
    )
    daily = with_organisation(spark, base_dir, per_day).withColumnRenamed("employee", "employee_number")
    out = breaches(daily, ["employee_number", "division_id"], OVERTIME_LIMITS)
    return out.select(
        "employee_number", "company_id", "division_id", "work_date", "breach_type", "total_hours", "limit_hours"
    )


def project_overtime_breaches(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Employee days where overtime on one project exceeds the company limit."""
    lines = live_lines(records_of(spark, base_dir, records)).filter(
        F.col("type").isin(OVERTIME_TYPES) & F.col("project_number").isNotNull()
    )
    daily = lines.groupBy(
        F.col("employee").alias("employee_number"), "project_number", "company_id", "work_date"
    ).agg(F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("hours"))
    out = breaches(daily, ["employee_number", "project_number", "company_id"], OVERTIME_LIMITS)
    return out.select(
        "employee_number", "project_number", "company_id", "work_date", "breach_type", "total_hours", "limit_hours"
    )


def hours_by_category(
    spark: SparkSession, base_dir: str, start: str = REPORT_START, end: str = REPORT_END, records: DataFrame | None = None
) -> DataFrame:
    """Hours per month, division and category with every grid cell present.

    Lines are summed per employee, day and category before the division is
    attached (it depends only on the employee and the day), and the result
    is aggregated before the small month x division x category grid is
    joined, so neither the as-of join nor the grid meets raw lines.
    """
    lines = payroll_lines_of(spark, base_dir, records=records)
    per_day = lines.groupBy("employee", "work_date", hour_category(F.col("type")).alias("category")).agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("hours")
    )
    agg = (
        with_organisation(spark, base_dir, per_day)
        .groupBy(F.trunc("work_date", "month").alias("month"), "division_id", "category")
        .agg(F.sum("hours").cast(DEC).alias("hours"))
    )
    divisions = read_table(spark, base_dir, "org_units").filter(F.col("level") == "division").select(
        F.col("unit_id").alias("division_id")
    )
    grid = (
        divisions.select(
            "division_id",
            F.explode(month_range(start, end)).alias("month"),
        )
        .select(
            "month",
            "division_id",
            F.explode(F.array(*[F.lit(c) for c in ["Ordinary", "Sick Leave", "Overtime", "Other"]])).alias(
                "category"
            ),
        )
    )
    out = grid.join(agg, ["month", "division_id", "category"], "full")
    return out.select(
        "month", "division_id", "category", F.coalesce(F.col("hours"), F.lit(0).cast(DEC)).alias("hours")
    )


def project_daily_hours(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Hours, lines and distinct employees per project, day and category."""
    lines = live_lines(
        records_of(spark, base_dir, records), require_employee=False
    ).filter(F.col("project_number").isNotNull())
    return lines.groupBy(
        "project_number", "work_date", hour_category(F.col("type")).alias("category")
    ).agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast(DEC).alias("hours"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("employee_number").alias("employees"),
    )


def _sick_kind(code: Column) -> Column:
    expr = F.lit(None).cast("string")
    for kind, codes in reversed(list(SICK_LEAVE_KINDS.items())):
        expr = F.when(code.isin(codes), F.lit(kind)).otherwise(expr)
    return expr


def sick_leave_by_type(
    spark: SparkSession, base_dir: str, start: str = REPORT_START, end: str = REPORT_END, records: DataFrame | None = None
) -> DataFrame:
    """Employees and hours per month for the three reported sick-leave kinds."""
    lines = live_lines(records_of(spark, base_dir, records))
    sick = lines.withColumn("leave_type", _sick_kind(F.trim(F.col("time_code")))).filter(
        F.col("leave_type").isNotNull()
    )
    agg = sick.groupBy(F.trunc("work_date", "month").alias("month"), "leave_type").agg(
        F.count_distinct("employee").alias("employees"),
        F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast(DEC).alias("hours"),
    )
    spark_kinds = F.array(*[F.lit(k) for k in SICK_LEAVE_KINDS])
    grid = (
        spark.range(1)
        .select(F.explode(month_range(start, end)).alias("month"))
        .select("month", F.explode(spark_kinds).alias("leave_type"))
    )
    out = grid.join(agg, ["month", "leave_type"], "left")
    return out.select(
        "month",
        "leave_type",
        F.coalesce(F.col("employees"), F.lit(0).cast("bigint")).alias("employees"),
        F.coalesce(F.col("hours"), F.lit(0).cast(DEC)).alias("hours"),
    )


def sick_lines(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Distinct sick-leave (employee, day, project, leave code) rows with division and gender.

    Both absence reports count distinct employees or employee days, so the
    lines are reduced to distinct rows before the division as of the day is
    attached.
    """
    lines = payroll_lines_of(spark, base_dir, SICK_TYPES, records).select(
        "employee", "work_date", "project_number", "time_code"
    ).distinct()
    led = with_organisation(spark, base_dir, lines)
    current = hr.current_extracts(read_table(spark, base_dir, "employees")).select(
        F.col("employee_id").alias("_gid"), F.upper(F.trim(F.col("gender"))).alias("gender")
    )
    led = led.join(current, F.col("employee") == F.col("_gid"), "left").drop("_gid")
    return led.select(
        "employee",
        F.col("work_date").alias("day"),
        "division_id",
        "project_number",
        F.col("time_code").alias("leave_code"),
        "gender",
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def absence_by_gender(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Distinct sick employees per day and (division, project, leave code, gender), zero-filled.

    Each combination seen in the sick lines gets every day from the earliest
    to the latest sick day.  Each counted day brings the days without sick
    employees up to the next one, so only counted days are shuffled and the
    far more numerous zeros are made where they are needed.
    """
    sick = sick_lines(spark, base_dir, records).filter(F.col("day").isNotNull())
    combo = ["division_id", "project_number", "leave_code", "gender"]
    counts = sick.groupBy("day", *combo).agg(F.count_distinct("employee").alias("sick_employees"))
    bounds = counts.agg(F.struct(F.min("day").alias("lo"), F.max("day").alias("hi"))).scalar()
    by_day = Window.partitionBy(*combo).orderBy("day")
    runs = counts.select(
        "*",
        F.when(F.lag("day").over(by_day).isNull(), bounds["lo"]).otherwise(F.col("day")).alias("_from"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), bounds["hi"]).alias("_to"),
    )
    days = F.explode(F.sequence("_from", "_to", F.expr("interval 1 day"))).alias("_day")
    return runs.select(days, "day", *combo, "sick_employees").select(
        F.col("_day").alias("day"),
        *combo,
        F.when(F.col("_day") == F.col("day"), F.col("sick_employees")).otherwise(F.lit(0).cast("bigint")).alias("sick_employees"),
    )


def absence_by_weekday(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Sick employee-days per weekday (Sunday 0) and (division, project, leave code)."""
    sick = sick_lines(spark, base_dir, records).filter(F.col("day").isNotNull())
    combo = ["division_id", "project_number", "leave_code"]
    sick = sick.withColumn("weekday_number", F.dayofweek("day") - 1)
    counts = (
        sick.select("employee", "day", "weekday_number", *combo)
        .distinct()
        .groupBy("weekday_number", *combo)
        .agg(F.count(F.lit(1)).alias("sick_days"))
    )
    spine = sick.select(*combo).distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday_number"), *combo
    )
    out = _null_safe_join(spine, counts, ["weekday_number", *combo])
    names = F.element_at(
        F.array(*[F.lit(n) for n in ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]]),
        F.col("weekday_number") + 1,
    )
    return out.select(
        F.col("weekday_number").cast("int").alias("weekday_number"),
        names.alias("weekday_name"),
        *combo,
        F.coalesce(F.col("sick_days"), F.lit(0).cast("bigint")).alias("sick_days"),
    )


def task_project_resolution(spark: SparkSession, base_dir: str, lengths: tuple[int, ...] = (6, 5, 4, 3, 2)) -> DataFrame:
    """Resolve each task code to the project named by its longest numeric prefix.

    Candidate prefixes are generated per code (at most ``len(lengths)`` rows
    each) and equi-joined to the company's project numbers; the longest hit
    wins.  The rest of the code is the production code.
    """
    projects = (
        read_table(spark, base_dir, "ledger_balances")
        .filter(F.col("feed") == "project_account")
        .select("company_id", F.trim("project_number").alias("project"))
        .filter(F.col("project").isNotNull())
        .distinct()
    )
    codes = (
        read_table(spark, base_dir, "payroll_lines")
        .select("company_id", F.explode("lines").alias("l"))
        .select("company_id", blank_to_null(F.col("l.task_number")).alias("task_number"))
        .filter(F.col("task_number").isNotNull())
        .distinct()
    )
    cand = (
        codes.select("company_id", "task_number", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("n"))
        .filter(F.col("n") <= F.length("task_number"))
        .withColumn("prefix", F.expr("substring(task_number, 1, n)"))
        .filter(F.col("prefix").rlike(r"^[0-9]+$"))
    )
    hits = cand.join(
        projects,
        (cand.company_id == projects.company_id) & (cand.prefix == projects.project),
        "inner",
    ).select(cand.company_id, "task_number", "n", "prefix")
    best = hits.groupBy("company_id", "task_number").agg(F.max_by("prefix", "n").alias("project_number"))
    out = codes.join(best, ["company_id", "task_number"], "left")
    rest = F.expr("substring(task_number, length(project_number) + 1)")
    return out.select(
        "company_id",
        "task_number",
        "project_number",
        F.when(F.col("project_number").isNull(), F.col("task_number"))
        .otherwise(F.when(rest != "", rest))
        .alias("production_code"),
    )


def double_booked_time(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Times at which an employee has two or more payroll records running at once.

    One row per longest stretch in which at least two run at every moment, with
    the records that run in it.  A record runs up to, but not including, its stop.

    Starts and stops are counted in order of time, so overlaps are found
    without comparing an employee's records with one another.  Records meet the
    stretches by employee and day.
    """
    records = (
        records_of(spark, base_dir, records)
        .filter(~F.coalesce("is_deleted", F.lit(False)))
        .select(
            blank_to_null("employee_number").alias("employee_number"),
            "record_id",
            instant_utc(F.col("start_time")).alias("start"),
            instant_utc(F.col("stop_time")).alias("stop"),
        )
        .filter("employee_number IS NOT NULL AND stop > start")
    )
    edges = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("step")))
    moments = records.select("employee_number", F.inline(edges)).groupBy("employee_number", "at").agg(F.sum("step").alias("step"))
    by_time = Window.partitionBy("employee_number").orderBy("at")
    turns = (
        moments.withColumn("running", F.sum("step").over(by_time))
        .filter(((F.col("running") >= 2) & (F.col("running") - F.col("step") < 2)) | ((F.col("running") < 2) & (F.col("running") - F.col("step") >= 2)))
        .withColumn("ended_at", F.lead("at").over(by_time))
    )
    stretches = turns.filter("running >= 2").select("employee_number", F.col("at").alias("started_at"), "ended_at")

    def by_day(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))

    met = by_day(stretches, "started_at", "ended_at").join(by_day(records, "start", "stop"), ["employee_number", "day"])
    # Over several common days a pair counts on the first one.
    met = met.filter((F.col("start") < F.col("ended_at")) & (F.col("stop") > F.col("started_at")) & (F.col("day") == F.to_date(F.greatest("start", "started_at"))))
    return met.groupBy("employee_number", "started_at", "ended_at").agg(F.array_sort(F.collect_list("record_id")).alias("ids")).select(
        "employee_number",
        "started_at",
        "ended_at",
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 60_000_000.0).cast("double").alias("minutes"),
        F.size("ids").cast("bigint").alias("records"),
        F.array_join("ids", ",").alias("record_ids"),
    )


def payroll_current_records(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Current state of every payroll record (later extracts replace earlier rows)."""
    cur = records_of(spark, base_dir, records)
    return cur.select(
        "record_id",
        "employee_number",
        "company_id",
        "trans_date",
        "modified_at",
        "approved",
        "is_deleted",
        "extracted_at",
        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("line_count"),
    )


def run_current_records(batch: DataFrame, store, batch_id: str) -> None:
    """Nightly step: upsert one landed payroll extract into the kept current-records table.

    Within the extract the latest modification per record wins; its rows
    replace the stored rows of the same records and other records stay.  The
    table lives in a ``HistoryStore``, so an applied extract is skipped and a
    stopped run resumes from the last committed one.
    """
    from cairn.operators.history import upsert

    latest = current_records(batch)
    store.apply(batch_id, lambda kept: latest if kept is None else upsert(kept, latest, ["record_id"]))
