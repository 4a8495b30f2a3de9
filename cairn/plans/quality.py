"""Data tests declared on the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import period_month
from cairn.operators.quality import (
    Rule,
    accepted_range,
    accepted_values,
    holds,
    not_null,
    references,
    run_checks,
    unique,
)
from cairn.sources import read_table

def source_rules() -> list[Rule]:
    """The rules declared on the raw feeds (built when a session is active)."""
    return [
        Rule(1, "payroll_lines", "record_id is not null", not_null("payroll_lines", "record_id")),
        Rule(2, "vehicles", "vehicle_id is unique", unique("vehicles", ["vehicle_id"])),
        Rule(3, "receivables", "feed in ('paid', 'unpaid')", accepted_values("receivables", "feed", ["paid", "unpaid"])),
        Rule(
            4,
            "ledger_balances",
            "period month between 1 and 12",
            accepted_range("ledger_balances", period_month(F.col("period")), 1, 12),
        ),
        Rule(
            5,
            "incidents",
            "occurred matches DD/MM/YYYY",
            holds("incidents", F.col("occurred"), F.col("occurred").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")),
        ),
        Rule(
            6,
            "work_order_lines",
            "vehicle_id references vehicles.vehicle_id",
            references("work_order_lines", "vehicle_id", "vehicles", "vehicle_id"),
        ),
        Rule(
            7,
            "vehicle_status",
            "fuel_level_pct between 0 and 100",
            accepted_range("vehicle_status", F.col("fuel_level_pct"), 0, 100),
        ),
        Rule(
            8,
            "receivables",
            "(feed, extract_date, transaction_number, sequence_number) is unique",
            unique("receivables", ["feed", "extract_date", "transaction_number", "sequence_number"]),
        ),
        Rule(
            9,
            "delivery_log",
            "event_id references outbox_events.submission_id",
            references("delivery_log", "event_id", "outbox_events", "submission_id"),
        ),
    ]


def source_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    names = {"payroll_lines", "vehicles", "receivables", "ledger_balances", "incidents", "work_order_lines",
             "vehicle_status", "delivery_log", "outbox_events"}
    return {n: read_table(spark, base_dir, n) for n in names}


def source_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation count of every declared rule on the raw tables."""
    return run_checks(source_tables(spark, base_dir), source_rules())
