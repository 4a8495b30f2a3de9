"""Warehouse operations: table replication, copy verification and the nightly build.

``replicate`` copies source tables (any DataFrames: ``spark.read.jdbc`` with a
partition column for database sources, or landed Parquet) to a target store:
column names lose characters that are awkward in SQL, NaN and out-of-range
dates become NULL, and a status row per table records the outcome and both
row counts.  Each run copies into a new target folder, which replaces the
previous copy for readers; existing data is never deleted.  A failing table does not stop the
others; the run is ``partial_success`` then.

Outputs go under a run folder of the shared build location
(``cairn.operators.attempts.shared_root``).
"""

from __future__ import annotations

import os
import re
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.attempts import shared_root
from cairn.operators.quality import compare_counts
from cairn.sources.tables import RAW_SCHEMAS, read_table

RAW_TABLES = list(RAW_SCHEMAS)
EARLIEST_DATE = "0001-01-01"
LATEST_DATE = "9999-12-31"


def build_root(spark: SparkSession) -> str:
    return shared_root(spark, "cairn-build")


def clean_name(name: str) -> str:
    """Column name with '-' and white space turned into '_'."""
    return re.sub(r"[-\s]+", "_", name.strip())


def clean_frame(df: DataFrame) -> DataFrame:
    """Clean names, NaN to NULL in floating values, impossible dates to NULL, also inside structs and arrays."""
    return df.select(*[_clean_value(F.col(f"`{f.name}`"), f.dataType).alias(clean_name(f.name)) for f in df.schema.fields])


def _clean_value(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    if isinstance(kind, T.DateType):
        return F.when(c.between(F.lit(EARLIEST_DATE).cast("date"), F.lit(LATEST_DATE).cast("date")), c)
    if isinstance(kind, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_clean_value(c.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]))
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda item: _clean_value(item, kind.elementType))
    return c


def replicate(
    sources: Mapping[str, Callable[[], DataFrame]], target_dir: str, spark: SparkSession, parallelism: int = 4
) -> DataFrame:
    """Copy each source to a new ``target_dir/<name>`` and return one status row per table.

    A target that exists already is left as it is and its copy fails; a new run
    takes a new folder.

    Tables are copied up to ``parallelism`` at a time; a failing table is
    recorded and the others go on.
    """

    def copy_one(item):
        name, load = item
        started = time.time()
        try:
            df = clean_frame(load())
            path = os.path.join(target_dir, clean_name(name))
            df.write.mode("errorifexists").parquet(path)
            source_rows = load().count()
            target_rows = spark.read.parquet(path).count()
            status, error = ("success" if source_rows == target_rows else "count_mismatch"), None
        except Exception as exc:  # one failing table must not stop the others
            source_rows, target_rows, status, error = None, None, "failed", f"{type(exc).__name__}: {exc}"
        return (name, clean_name(name), status, source_rows, target_rows, error, round(time.time() - started, 3))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(copy_one, sources.items()))
    schema = (
        "source_table string, target_table string, status string, source_rows bigint, target_rows bigint, "
        "error string, seconds double"
    )
    out = spark.createDataFrame(rows, schema)
    overall = "success" if all(r[2] == "success" for r in rows) else (
        "failed" if all(r[2] == "failed" for r in rows) else "partial_success"
    )
    return out.withColumn("run_status", F.lit(overall))


def replicate_source_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replicate every raw table of a landing folder into a fresh target store."""
    target = os.path.join(build_root(spark), f"replica-{uuid.uuid4().hex[:12]}")
    sources = {name: (lambda n=name: read_table(spark, base_dir, n)) for name in RAW_TABLES}
    return replicate(sources, target, spark)


def copy_tables(
    spark: SparkSession, base_dir: str, names: list[str], target_dir: str, parallelism: int = 4
) -> dict[str, DataFrame]:
    """Copy raw tables to another store, up to ``parallelism`` at a time."""

    def copy_one(name: str) -> tuple[str, DataFrame]:
        path = os.path.join(target_dir, name)
        read_table(spark, base_dir, name).write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(pool.map(copy_one, names))


def copy_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the raw tables to another store and compare row counts per table (mismatches recorded)."""
    target = os.path.join(build_root(spark), f"copy-{uuid.uuid4().hex[:12]}")
    copied = copy_tables(spark, base_dir, RAW_TABLES, target)
    source = {name: read_table(spark, base_dir, name) for name in RAW_TABLES}
    return compare_counts(source, copied)


#: Jobs that later layers build on; every other job is a report.
EARLY_LAYERS = {
    "snapshot": ["payroll_history_snapshot", "employee_history_snapshot", "unpaid_invoice_snapshot",
                 "ledger_balance_snapshot", "vehicle_reading_history", "incident_change_staging"],
    "staging": ["payroll_current_records", "weigh_ticket_load", "incident_dedup", "event_hash",
                "source_quality_checks", "land_api_records"],
    "core": ["org_hierarchy", "resolve_external_ids", "employee_master", "employee_name_parts",
             "employee_org_intervals", "employment_periods", "time_ledger", "task_project_resolution",
             "vehicle_master", "incident_details", "enqueue_events", "project_master", "customer_master",
             "employee_group_dimension"],
    "mart": ["employee_daily_status", "org_intervals_with_periods", "vehicle_daily_usage",
             "vehicle_idle_time", "latest_position", "vehicle_alerts", "vehicle_trips", "load_profitability",
             "invoice_payment_status", "incident_grid", "pending_events", "archive_completed",
             "enqueue_batch_summary"],
    "measure": ["capacity_by_level"],
}
#: Reports that other reports read.
FIRST_REPORTS = ["headcount_metrics", "hours_by_category", "project_daily_hours"]
#: Jobs that copy or build whole stores themselves, or run on streams.
OWN_RUNS = {"warehouse_build", "copy_count_check", "replicate_source_tables"}


def build_order() -> list[tuple[str, list[str]]]:
    """Layers of the nightly build, each a list of job names, in dependency order; no job is left out.

    The reports come in two steps, as some read others.
    """
    from cairn.jobs import JOBS

    placed = {name for names in EARLY_LAYERS.values() for name in names} | set(FIRST_REPORTS)
    reports = [name for name in JOBS if name not in placed | OWN_RUNS and not name.startswith("stream_")]
    return [*EARLY_LAYERS.items(), ("report", FIRST_REPORTS), ("report", reports)]


def lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The code tables that jobs translate with, for readers of the warehouse."""
    from cairn.plans import office, payroll, returns, safety

    hour_types = spark.createDataFrame([(name,) for name in ["102", "133", "134", *payroll.SICK_TYPES, "401", "520"]], "type_id string")
    return {
        "hour_types": hour_types.withColumn("category", payroll.hour_category(F.col("type_id"))),
        "safety_kpis": spark.createDataFrame(list(safety.KPI_CLASSES.items()), "kpi string, kpi_id string"),
        "case_status_codes": spark.createDataFrame(list(returns.STATUS_CODES.items()), "status string, code int"),
        "voluntary_leaving_reasons": spark.createDataFrame(list(office.VOLUNTARY_REASONS.items()), "reason string, kind string"),
    }


# Large facts are written partitioned by month of their business date, so
# reports over a period read only its folders: table -> (date column).
MONTH_PARTITIONED: dict[str, str] = {
    "time_ledger": "work_date",
    "employee_daily_status": "day",
    "vehicle_reading_history": "created_at",
    "vehicle_daily_usage": "day",
    "vehicle_alerts": "created_at",
}

# Jobs that read an earlier result of the build instead of recomputing it:
# job -> {argument: table or shared input}.  Reading what is written also cuts the lineage.
BUILT_INPUTS: dict[str, dict[str, str]] = {
    **{
        name: {"records": "current_payroll"}
        for name in ("payroll_current_records", "time_ledger", "hours_by_category", "project_daily_hours", "overtime_breaches", "project_overtime_breaches",
                     "sick_leave_by_type", "absence_by_gender", "absence_by_weekday", "double_booked_time")
    },
    **{name: {"versions": "erp_versions"} for name in ("erp_project_ledger", "erp_unbilled_work", "erp_sync_star")},
    **{name: {"history": "vehicle_reading_history"} for name in ("vehicle_daily_usage", "vehicle_idle_time", "haulage_drive_check")},
    **{name: {"loads": "load_profitability"} for name in ("profitability_by_route", "profitability_by_vehicle")},
    **{name: {"events": "enqueue_events"} for name in ("pending_events", "archive_completed")},
    "division_moves": {"daily": "employee_daily_status"},
    "capacity_by_level": {"daily": "employee_daily_status"},
    "headcount_metrics": {"daily": "employee_daily_status"},
    "workforce_scorecard": {"daily": "employee_daily_status", "headcount": "headcount_metrics", "hours": "hours_by_category"},
    "safety_report": {"capacity": "capacity_by_level", "grid": "incident_grid"},
    "project_scorecard": {"hours": "project_daily_hours", "loads": "load_profitability", "details": "incident_details"},
    "group_star": {
        "records": "current_payroll",
        **{name: name for name in ("employee_master", "project_master", "task_project_resolution", "vehicle_master", "time_ledger", "invoice_payment_status")},
    },
}


def shared_inputs(spark: SparkSession, base_dir: str, root: str) -> dict[str, Callable[[], DataFrame | dict[str, DataFrame]]]:
    """What several jobs begin with, each to be built once under ``root`` or the build location."""
    from cairn.plans import erp, payroll

    def current_payroll() -> DataFrame:
        path = os.path.join(root, "shared", "current_payroll")
        payroll.records_of(spark, base_dir).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    return {"current_payroll": current_payroll, "erp_versions": lambda: erp.kept_versions(spark, base_dir)}


def warehouse_build(spark: SparkSession, base_dir: str, parallelism: int = 4) -> DataFrame:
    """Nightly full build: raw tables and lookups, then every job's table, layer by layer; one status row per table.

    Tables of one layer are independent, so up to ``parallelism`` of them are
    written at once (Spark schedules the concurrent jobs on the cluster).
    What several jobs begin with is built once, and jobs read the written tables
    of earlier steps (``BUILT_INPUTS``).  A table that fails keeps its row,
    with the error, and the others go on; jobs that would have read it compute
    their input themselves.
    """
    from cairn.jobs import JOBS

    root = os.path.join(build_root(spark), f"warehouse-{uuid.uuid4().hex[:12]}")
    lookups = lookup_tables(spark)
    given = {name: read_table(spark, base_dir, name) for name in RAW_TABLES} | lookups
    written: dict[str, DataFrame | dict[str, DataFrame]] = {}

    def build(layer: str, name: str) -> tuple:
        started = time.time()
        path = os.path.join(root, layer, name)
        try:
            table = write(name, path)
            return name, table, (layer, name, path, table.count(), round(time.time() - started, 3), None)
        except Exception as exc:  # one failing table must not stop the others
            return name, None, (layer, name, path, None, round(time.time() - started, 3), f"{type(exc).__name__}: {exc}")

    def share(make: Callable) -> DataFrame | dict[str, DataFrame] | None:
        try:
            return make()
        except Exception:  # the jobs that need it make it themselves and keep the error
            return None

    def write(name: str, path: str) -> DataFrame:
        if name in given:
            given[name].write.mode("errorifexists").parquet(path)
            return spark.read.parquet(path)
        reuse = {arg: written[table] for arg, table in BUILT_INPUTS.get(name, {}).items() if table in written}
        df = JOBS[name](spark, base_dir, **reuse)
        writer = df.write.mode("errorifexists")
        if name in MONTH_PARTITIONED:
            df = df.withColumn("month_key", F.date_format(F.col(MONTH_PARTITIONED[name]), "yyyy-MM"))
            # Adaptive execution splits the months that are large over several tasks.
            writer = df.hint("rebalance", "month_key").write.mode("errorifexists").partitionBy("month_key")
        writer.parquet(path)
        return spark.read.parquet(path)

    rows = []
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for layer, names in [("raw", RAW_TABLES), ("lookup", list(lookups)), *build_order()]:
            for name, table, row in pool.map(lambda n, lay=layer: build(lay, n), names):
                if table is not None:
                    written[name] = table.drop("month_key")
                rows.append(row)
            if layer == "lookup":
                shared = shared_inputs(spark, base_dir, root)
                written.update({name: made for name, made in zip(shared, pool.map(share, shared.values())) if made is not None})
            if layer == "staging":
                # The violating rows of every declared data test are kept beside
                # the counts; a violation never stops the build.
                from cairn.operators.quality import write_violations
                from cairn.plans.quality import source_rules, source_tables

                write_violations(source_tables(spark, base_dir), source_rules(), os.path.join(root, "quality"))
    return spark.createDataFrame(rows, "layer string, table_name string, path string, rows bigint, seconds double, error string")
