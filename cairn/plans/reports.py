"""Management reports composed from the workforce, safety, payroll and ledger jobs.

All reports are long-form (one row per period, organisation unit and
metric) so that new metrics add rows, not columns, and every part is
aggregated before parts are stacked or aligned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import period_is_valid, period_start
from cairn.functions.keys import surrogate_key
from cairn.functions.text import blank_to_null
from cairn.plans import finance, haulage, office, payroll, safety, workforce
from cairn.plans.org import unit_levels
from cairn.sources import read_table

DEC = "decimal(20,4)"


def headcount_metrics(spark: SparkSession, base_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Monthly headcount metrics per division and employee, long form.

    Closing counts anyone employed on any day of the month in the division
    (a mover counts in both); opening is the previous month's closing, and in
    the first month of the report those employed before its first day.
    Joiners count in the month they join and leavers in the month after
    their last day.  Gender, collar, apprentice and temporary splits use the
    last employed day of the month in the division; permanent is closing
    minus apprentices and temporaries.  Moves are the signed division moves.
    Voluntary leavers are those whose exit form says so, either retired or
    other voluntary ones; all others, also those without a form, are
    involuntary.

    The employed days are aggregated once per (employee, month, division);
    both the metrics and the month-end division for moves come from that
    aggregate.  ``daily`` is the daily status when it is already built.
    """
    daily = daily if daily is not None else workforce.daily_status(spark, base_dir)
    month = F.trunc("day", "month").alias("month")
    last = F.max_by(F.struct("gender", "collar", "is_apprentice", "is_temporary"), "day")
    per_all = daily.groupBy("employee_id", month, "division_id").agg(
        last.alias("l"),
        F.bool_or("is_joiner_day").alias("joined"),
        F.bool_or("is_leaver_day").alias("left"),
        F.bool_or((F.col("day") == F.lit(workforce.REPORT_START).cast("date")) & ~F.col("is_joiner_day")).alias("at_start"),
        F.max("day").alias("last_day"),
        F.max(F.when(F.col("is_leaver_day"), F.col("day"))).alias("left_on"),
    )
    reasons = office.voluntary_leavers(spark, base_dir).select(F.col("employee_id").alias("_leaver"), F.col("end_date").alias("_left_on"), "kind")
    per = per_all.filter(F.col("division_id").isNotNull()).join(reasons, (F.col("employee_id") == F.col("_leaver")) & (F.col("left_on") == F.col("_left_on")), "left")
    g, c = F.col("l.gender"), F.col("l.collar")
    women, men = g == "F", g == "M"
    apprentice, temporary = F.col("l.is_apprentice"), F.col("l.is_temporary")

    def flag(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)

    def metric(name: str, value: Column, months_later: int = 0) -> Column:
        return F.struct(F.lit(name).alias("metric"), value.cast("int").alias("value"), F.lit(months_later).alias("shift"))

    # Same-month metrics and next-month ones (opening, leavers) in one pass.
    metrics = F.filter(
        F.array(
            metric("closing", F.lit(1)),
            metric("joiners", flag(F.col("joined"))),
            metric("women", flag(women)),
            metric("men", flag(men)),
            metric("women_white_collar", flag(women & (c == "white"))),
            metric("men_white_collar", flag(men & (c == "white"))),
            metric("women_blue_collar", flag(women & (c == "blue"))),
            metric("men_blue_collar", flag(men & (c == "blue"))),
            metric("apprentices", flag(apprentice)),
            metric("temporaries", flag(temporary)),
            metric("permanent", F.lit(1) - flag(apprentice) - flag(temporary)),
            metric("opening", flag(F.col("at_start"))),
            metric("opening", F.lit(1), 1),
            metric("leavers", flag(F.col("left")), 1),
            metric("voluntary_leavers", flag(F.col("left") & F.col("kind").isNotNull()), 1),
            metric("retired_leavers", flag(F.col("left") & (F.col("kind") == "retired")), 1),
            metric("other_voluntary_leavers", flag(F.col("left") & (F.col("kind") == "other_voluntary")), 1),
            metric("involuntary_leavers", flag(F.col("left") & F.col("kind").isNull()), 1),
        ),
        lambda m: m["value"] != 0,
    )
    counted = per.select("employee_id", "month", "division_id", F.inline(metrics)).select(
        "employee_id", F.add_months("month", F.col("shift")).alias("month"), "division_id", "metric", "value"
    )
    counted = counted.filter(F.col("month") <= F.lit(workforce.REPORT_END).cast("date"))
    month_end = (
        per_all.groupBy("employee_id", "month")
        .agg(F.max_by("division_id", "last_day").alias("division_id"))
        .filter(F.col("division_id").isNotNull())
    )
    moves = workforce.transitions(month_end).select(
        "employee_id", "month", "division_id", F.lit("moves").alias("metric"), F.col("move").alias("value")
    )
    return counted.unionByName(moves)


def workforce_scorecard(
    spark: SparkSession, base_dir: str, daily: DataFrame | None = None, headcount: DataFrame | None = None, hours: DataFrame | None = None
) -> DataFrame:
    """Monthly division scorecard: headcount sums, hand-entered figures, open roles, lost-time injuries and hours by category.

    Figures of departments count for the division they belong to.  Lost-time
    injuries are cases tagged with the injury-with-absence KPI.  ``headcount``
    and ``hours`` are the headcount metrics and the hours by category when they
    are already built.
    """
    headcount = headcount if headcount is not None else headcount_metrics(spark, base_dir, daily=daily)
    hours = hours if hours is not None else payroll.hours_by_category(spark, base_dir)
    hc = (
        headcount.groupBy("month", "division_id", "metric")
        .agg(F.sum("value").cast(DEC).alias("value"))
    )
    org = read_table(spark, base_dir, "org_units")
    cases = safety._with_department(safety.current_cases(read_table(spark, base_dir, "incidents")), org)
    divisions = unit_levels(org).select(F.col("unit_id").alias("_u"), F.col("division_id").alias("_div"))
    lti = (
        safety.case_metrics(cases)
        .filter(F.col("metric") == "H1")
        .join(divisions, F.col("department_id") == F.col("_u"), "left")
        .groupBy("month", F.col("_div").alias("division_id"))
        .agg(F.count_distinct("case_id").cast(DEC).alias("value"))
        .withColumn("metric", F.lit("lost_time_injuries"))
    )

    def by_division(rows: DataFrame, metric: Column, value: Column) -> DataFrame:
        placed = rows.join(divisions, F.col("department_id") == F.col("_u"), "left")
        return placed.groupBy("month", F.col("_div").alias("division_id"), metric.alias("metric")).agg(F.sum(value).cast(DEC).alias("value"))

    inputs = by_division(office.manual_inputs(spark, base_dir), F.col("measure"), F.col("value"))
    roles = by_division(office.open_vacancies(spark, base_dir), F.lit("open_roles"), F.col("open"))
    hours = hours.select(
        "month",
        "division_id",
        F.concat(F.lit("hours_"), F.lower(F.regexp_replace("category", " ", "_"))).alias("metric"),
        F.col("hours").cast(DEC).alias("value"),
    )
    return reduce(DataFrame.unionByName, [hc, inputs, roles, lti, hours])


SAFETY_FIGURES = ["total_waste", "residual_waste", "rented_hours", "subcontractor_hours", "injury_absence_days"]


def safety_report(
    spark: SparkSession, base_dir: str, capacity: DataFrame | None = None, grid: DataFrame | None = None
) -> DataFrame:
    """Monthly safety report per department: KPI counts beside waste, hired hours, injury absence days and capacity.

    Waste, absence days and the hours of hired people are the hand-entered
    figures of the department; hired hours are those of rented staff and of
    subcontractors.  Each part has one row per month and department before
    they are put side by side, so a department with only one kind of figure
    still appears and none is counted twice.
    """
    grid = grid if grid is not None else safety.incident_grid(spark, base_dir)
    kpis = grid.groupBy("month", "department_id").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("cases")).otherwise(0)).alias(m.lower()) for m in safety.KPI_CLASSES]
    )
    capacity = capacity if capacity is not None else workforce.capacity_by_level(spark, base_dir)
    workdays = capacity.filter(F.col("level") == "department").select("month", F.col("unit").cast("int").alias("department_id"), "possible_workdays")
    figures = office.monthly_figures(spark, base_dir, SAFETY_FIGURES).withColumn("department_id", F.col("department_id").cast("int"))
    counts = [m.lower() for m in safety.KPI_CLASSES] + ["possible_workdays"]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [kpis, workdays, figures])
    sums = stacked.groupBy("month", "department_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts], *[F.coalesce(F.sum(name), F.lit(0)).cast(DEC).alias(name) for name in SAFETY_FIGURES]
    )
    hired = (F.col("rented_hours") + F.col("subcontractor_hours")).cast(DEC).alias("hired_hours")
    return sums.select("month", "department_id", *counts, hired, "injury_absence_days", "total_waste", "residual_waste")


def earnings_and_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """EBIT and cost beside liquidity and interim balances and their period spend, at the level of each balance.

    Project rows and those of organisation units stand under one another and
    are never rolled up.  Projects have EBIT and cost from the portfolio, units
    EBIT from their own feed.  A project's ``unit_id`` is the latest one that
    the ledger gives it.
    """
    ledger = read_table(spark, base_dir, "ledger_balances")
    moves = finance.liquidity_period_change(spark, base_dir)
    balances = [
        moves.filter(F.col("feed") == feed).select(
            "company_id", "unit_id", "project_number", "period", F.col("amount_acc").alias(f"{feed}_acc"), F.col("movement").alias(f"{feed}_spend")
        )
        for feed in ("liquidity", "interim")
    ]
    units = (
        finance.current_balances(ledger, ["ebit"], ["company_id", "unit_id", "period"])
        .filter(period_is_valid(F.col("period")))
        .select("company_id", "unit_id", "period", F.col("amount_period").alias("ebit_period"), F.col("amount_ytd").alias("ebit_ytd"))
    )
    projects = finance.portfolio_reports(spark, base_dir).filter(F.col("period_date").isNotNull()).select(
        "company_id", "project_number", "period", F.col("ebit").alias("ebit_period"), "ebit_ytd", F.col("cost").alias("cost_period"), "cost_ytd"
    )
    amounts = ["ebit_period", "ebit_ytd", "cost_period", "cost_ytd", "liquidity_acc", "liquidity_spend", "interim_acc", "interim_spend"]
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [*balances, units, projects])
    project = blank_to_null(F.col("project_number"))
    rows = (
        stacked.withColumn("project_number", project)
        .withColumn("unit_id", F.when(project.isNull(), F.col("unit_id")))
        .groupBy("company_id", "unit_id", "project_number", "period")
        .agg(*[F.sum(name).cast(DEC).alias(name) for name in amounts])
    )
    levels = read_table(spark, base_dir, "org_units").groupBy(F.col("unit_id").alias("_unit")).agg(F.min("level").alias("_level"))
    homes = ledger.filter(project.isNotNull()).groupBy(F.col("company_id").alias("_company"), project.alias("_project")).agg(F.max_by("unit_id", "updated_at").alias("_home"))
    rows = rows.join(levels, F.col("unit_id") == F.col("_unit"), "left").join(
        homes, F.col("company_id").eqNullSafe(F.col("_company")) & (F.col("project_number") == F.col("_project")), "left"
    )
    return rows.select(
        F.when(F.col("project_number").isNotNull(), "project").otherwise(F.coalesce("_level", F.lit("unknown"))).alias("level"),
        "company_id",
        F.coalesce("unit_id", "_home").alias("unit_id"),
        "project_number",
        "period",
        period_start(F.col("period")).alias("period_date"),
        *amounts,
        (F.col("ebit_period") - F.col("liquidity_spend")).cast(DEC).alias("ebit_less_liquidity_spend"),
    )


def project_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project dimension across the ledger and payroll, with its tasks.

    One row per (company, project number) seen in any ledger feed or payroll
    line: a surrogate key, the most recent project name from payroll, the
    systems it appears in, and its resolved tasks (tasks whose code resolves
    to the project by the longest-prefix rule).
    """
    ledger = read_table(spark, base_dir, "ledger_balances").select(
        "company_id", blank_to_null(F.col("project_number")).alias("project_number"), F.lit(True).alias("in_ledger")
    ).filter(F.col("project_number").isNotNull()).distinct()
    pl = read_table(spark, base_dir, "payroll_lines").select(
        "company_id", "extracted_at", F.explode("lines").alias("l")
    ).select(
        "company_id",
        blank_to_null(F.col("l.project_number")).alias("project_number"),
        blank_to_null(F.col("l.project_name")).alias("project_name"),
        "extracted_at",
    ).filter(F.col("project_number").isNotNull())
    named = pl.groupBy("company_id", "project_number").agg(
        F.max_by("project_name", F.when(F.col("project_name").isNotNull(), F.col("extracted_at"))).alias("project_name"),
        F.lit(True).alias("in_payroll"),
    )
    tasks = (
        payroll.task_project_resolution(spark, base_dir)
        .filter(F.col("project_number").isNotNull())
        .groupBy("company_id", "project_number")
        .agg(F.count(F.lit(1)).alias("tasks"), F.sort_array(F.collect_set("production_code")).alias("production_codes"))
    )
    out = ledger.join(named, ["company_id", "project_number"], "full").join(tasks, ["company_id", "project_number"], "left")
    return out.select(
        surrogate_key("company_id", "project_number").alias("project_key"),
        "company_id",
        "project_number",
        "project_name",
        F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger"),
        F.coalesce(F.col("in_payroll"), F.lit(False)).alias("in_payroll"),
        F.coalesce(F.col("tasks"), F.lit(0).cast("bigint")).alias("tasks"),
        "production_codes",
    )


def project_scorecard(
    spark: SparkSession, base_dir: str, hours: DataFrame | None = None, loads: DataFrame | None = None, details: DataFrame | None = None
) -> DataFrame:
    """Hours, haulage margin, accepted change orders, EBIT and safety cases of each project and month.

    The measures are stacked and then summed, so rows of one source never
    multiply those of another.  Rows without a project or date are left out.
    The daily hours, load profitability and case details are given when they
    are already built.
    """
    hours = hours if hours is not None else payroll.project_daily_hours(spark, base_dir)
    loads = loads if loads is not None else haulage.load_profitability(spark, base_dir)
    details = details if details is not None else safety.incident_details(spark, base_dir)

    def measure(rows: DataFrame, day: str, name: str, amount: Column) -> DataFrame:
        placed = rows.select(F.trim(F.col("project_number").cast("string")).alias("project_number"), F.trunc(day, "month").alias("month"), amount.alias(name))
        return placed.where("project_number != '' and month is not null")

    hours = hours.where("category in ('Ordinary', 'Overtime')")
    orders = office.change_order_summary(spark, base_dir).where("period_kind = 'month'")
    cases = details.select("case_id", "project_number", "occurred_date").distinct()
    parts = [
        measure(hours, "work_date", "hours", F.col("hours")),
        measure(loads, "work_date", "haulage_margin", F.col("total_margin")),
        measure(orders, "period", "accepted_amount", F.col("accepted_amount")),
        measure(finance.portfolio_reports(spark, base_dir), "period_date", "ebit", F.col("ebit")),
        measure(cases, "occurred_date", "incidents", F.lit(1)),
    ]
    types = {"hours": "decimal(20,4)", "haulage_margin": "decimal(38,10)", "accepted_amount": "decimal(20,4)", "ebit": "decimal(20,4)", "incidents": "bigint"}
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("project_number", "month").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in types.items()])
