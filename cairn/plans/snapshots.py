"""History tables of the raw feeds and the outbound staging of safety cases.

Each job rebuilds the full history from the landed backlog with a bulk
replay (``cairn.operators.history``).  The nightly form, ``run_*``, applies one
new extract to the history kept in a ``HistoryStore``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import instant_utc
from cairn.functions.keys import fingerprint
from cairn.operators.dedup import latest_per_key
from cairn.operators.history import (
    HistoryStore,
    apply_by_check,
    apply_by_timestamp,
    apply_full_extract,
    replay_by_check,
    replay_by_timestamp,
    replay_full_extracts,
)
from cairn.sources import read_table

PAYROLL_KEY = ["record_id"]
EMPLOYEE_TRACKED = ["full_name", "gender", "collar", "company_id", "status", "fields"]
INVOICE_KEY = ["transaction_number", "sequence_number"]
INVOICE_TRACKED = [
    "customer_id",
    "invoice_date",
    "due_date",
    "payment_period",
    "amount",
    "remaining_amount",
    "currency",
]
LEDGER_KEY = ["feed", "company_id", "unit_id", "project_number", "task_number", "account", "measure", "period"]
CASE_CONTENT = ["status", "description", "case_type_id", "project_id", "actions"]


# Of rows with the same key and time, the first in these orders counts.


def _payroll_order() -> list[Column]:
    return [
        F.col("modified_at").desc_nulls_last(),
        F.col("employee_number").asc_nulls_last(),
        F.col("trans_date").asc_nulls_last(),
        F.size("lines").desc(),
    ]


def _ledger_order() -> list[Column]:
    return [F.col(name).desc_nulls_last() for name in ("amount_acc", "amount_ytd", "amount_period")]


def payroll_history(payroll: DataFrame) -> DataFrame:
    """Versions of payroll records: a strictly later modification time opens a version."""
    v = replay_by_timestamp(
        payroll,
        PAYROLL_KEY,
        "extracted_at",
        instant_utc(F.col("modified_at")),
        tie_break=_payroll_order(),
    )
    return v.select(
        "record_id",
        "employee_number",
        "company_id",
        "trans_date",
        "approved",
        F.col("is_deleted").alias("source_deleted"),
        "lines",
        "valid_from",
        "valid_to",
        "is_current",
    )


def payroll_history_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of payroll records."""
    return payroll_history(read_table(spark, base_dir, "payroll_lines"))


def _identified(employees: DataFrame) -> DataFrame:
    return employees.withColumn("employee_id", F.trim("employee_id")).filter(F.col("employee_id") != "")


def employee_history(employees: DataFrame) -> DataFrame:
    """Versions of HR extracts: any change of a tracked attribute opens a version."""
    v = replay_by_check(_identified(employees), ["employee_id"], "extracted_at", EMPLOYEE_TRACKED, tie_break=[fingerprint(*EMPLOYEE_TRACKED)])
    return v.select("employee_id", *EMPLOYEE_TRACKED, "valid_from", "valid_to", "is_current")


def employee_history_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of HR employee extracts."""
    return employee_history(read_table(spark, base_dir, "employees"))


def unpaid_invoice_history(receivables: DataFrame) -> DataFrame:
    """History of open invoices from full weekly extracts, with tombstones for settled ones."""
    unpaid = receivables.filter(F.col("feed") == "unpaid")
    v = replay_full_extracts(
        unpaid, INVOICE_KEY, "extract_date", INVOICE_TRACKED, F.col("extract_date").cast("timestamp_ntz")
    )
    return v.select(*INVOICE_KEY, *INVOICE_TRACKED, "valid_from", "valid_to", "is_deleted")


def unpaid_invoice_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of the unpaid-invoice extracts."""
    return unpaid_invoice_history(read_table(spark, base_dir, "receivables"))


def ledger_history(ledger: DataFrame) -> DataFrame:
    """Versions of monthly balances: each strictly later update time opens a version."""
    v = replay_by_timestamp(
        ledger,
        LEDGER_KEY,
        "updated_at",
        F.col("updated_at"),
        tie_break=_ledger_order(),
    )
    return v.select(*LEDGER_KEY, "amount_period", "amount_ytd", "amount_acc", "valid_from", "valid_to", "is_current")


def ledger_balance_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of ledger balances."""
    return ledger_history(read_table(spark, base_dir, "ledger_balances"))


def _case_content(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "case_id",
        "status",
        "description",
        F.col("case_type.id").alias("case_type_id"),
        F.col("project.id").alias("project_id"),
        "actions",
        "extracted_at",
    )


def case_changes(incidents: DataFrame) -> DataFrame:
    """Emissions of safety cases for an outbound integration (new or changed content).

    An emission keeps the case's first insert time; unchanged re-extracts emit
    nothing, so replaying a batch emits nothing.
    """
    c = _case_content(incidents)
    v = replay_by_check(c, ["case_id"], "extracted_at", CASE_CONTENT, tie_break=[fingerprint(*CASE_CONTENT)])
    v = v.withColumn("inserted_at", F.min("valid_from").over(Window.partitionBy("case_id")))
    return v.select(
        "case_id",
        "status",
        "description",
        "inserted_at",
        F.col("valid_from").alias("updated_at"),
        F.when(F.col("valid_from") == F.col("inserted_at"), "new").otherwise("changed").alias("change"),
    )


def incident_change_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged emissions of new or changed safety cases."""
    return case_changes(read_table(spark, base_dir, "incidents"))


def _no_versions(batch: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """The empty history that a first batch is applied to."""
    none = F.lit(None).cast("timestamp_ntz")
    return batch.select(*columns).filter(F.lit(False)).select("*", none.alias("valid_from"), none.alias("valid_to"), F.lit(None).cast("boolean").alias(flag))


PAYROLL_COLUMNS = ["record_id", "employee_number", "company_id", "trans_date", "approved", "source_deleted", "lines"]


def apply_payroll_batch(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Apply one landed payroll extract to the written payroll history (timestamp strategy)."""
    rows = batch.withColumnRenamed("is_deleted", "source_deleted")
    columns = [*PAYROLL_COLUMNS, "valid_from", "valid_to", "is_current"]
    if history is None:
        history = _no_versions(rows, PAYROLL_COLUMNS, "is_current")
    return apply_by_timestamp(
        history.select(*columns), rows, PAYROLL_KEY, instant_utc(F.col("modified_at")), tie_break=_payroll_order()
    ).select(*columns)


LEDGER_COLUMNS = [*LEDGER_KEY, "amount_period", "amount_ytd", "amount_acc"]


def apply_ledger_batch(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Apply one landed batch of ledger balances to the written history (timestamp strategy)."""
    columns = [*LEDGER_COLUMNS, "valid_from", "valid_to", "is_current"]
    if history is None:
        history = _no_versions(batch, LEDGER_COLUMNS, "is_current")
    return apply_by_timestamp(
        history.select(*columns), batch, LEDGER_KEY, F.col("updated_at"), tie_break=_ledger_order()
    ).select(*columns)


# Nightly steps: each applies one extract to the history kept in a store.  An
# extract that was applied before is skipped, and a stopped run is redone from
# the last complete history.


def run_payroll_history(batch: DataFrame, store: HistoryStore, batch_id: str) -> None:
    store.apply(batch_id, lambda history: apply_payroll_batch(history, batch))


def run_ledger_history(batch: DataFrame, store: HistoryStore, batch_id: str) -> None:
    store.apply(batch_id, lambda history: apply_ledger_batch(history, batch))


def run_employee_history(extract: DataFrame, store: HistoryStore, extracted_at: datetime) -> None:
    """``extract`` holds the employees extracted at that time."""
    _run_by_check(_identified(extract), store, "employee_id", EMPLOYEE_TRACKED, extracted_at)


def run_case_history(extract: DataFrame, store: HistoryStore, extracted_at: datetime) -> None:
    """``extract`` holds the safety cases extracted at that time."""
    _run_by_check(_case_content(extract), store, "case_id", CASE_CONTENT, extracted_at)


def _run_by_check(extract: DataFrame, store: HistoryStore, key: str, tracked: list[str], extracted_at: datetime) -> None:
    one = latest_per_key(extract, [key], [fingerprint(*tracked)]).select(key, *tracked)

    def step(history: DataFrame | None) -> DataFrame:
        known = history if history is not None else _no_versions(one, [key, *tracked], "is_current")
        return apply_by_check(known, one, [key], tracked, F.lit(extracted_at)).select(known.columns)

    store.apply(extracted_at.strftime("%Y%m%dT%H%M%S.%f"), step)  # no colons in file names


def run_unpaid_invoice_history(extract: DataFrame, store: HistoryStore, extract_date: date, expected_rows: int | None = None) -> None:
    """``extract`` is the whole list of unpaid invoices of that date; one with fewer rows than expected is refused."""

    def step(history: DataFrame | None) -> DataFrame:
        known = history if history is not None else _no_versions(extract, [*INVOICE_KEY, *INVOICE_TRACKED], "is_deleted")
        run_ts = F.lit(extract_date).cast("timestamp_ntz")
        return apply_full_extract(known, extract, INVOICE_KEY, INVOICE_TRACKED, run_ts, expected_rows=expected_rows).select(known.columns)

    store.apply(extract_date.isoformat(), step)
