"""Declared schemas of the raw feeds and a reader that applies them.

Reading with a declared schema (rather than letting Parquet footers decide)
keeps every job stable when a landing file gains a column, and lets Catalyst
prune nested fields: a job that only needs ``position.latitude`` reads only
that leaf.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_AUDIT = (
    "array<struct<timeline:string,valid_from:string,valid_to:string,"
    "changed_at:string,value:string,guid:string>>"
)

RAW_SCHEMAS: dict[str, str] = {
    "org_units": (
        "unit_id int, tenant_id int, level string, parent_id int, name string, "
        "external_ids array<struct<source_id:int,external_id:string>>, is_active boolean"
    ),
    "employees": (
        "employee_id string, extracted_at timestamp_ntz, full_name string, gender string, "
        "collar string, company_id int, status string, "
        f"fields array<struct<field_id:string,value:string,guid:string,audit:{_AUDIT}>>"
    ),
    "payroll_lines": (
        "record_id string, employee_number string, company_id int, trans_date string, "
        "start_time string, stop_time string, modified_at string, approved boolean, "
        "is_deleted boolean, lines array<struct<line_id:string,type_id:string,time_code:string,"
        "qty:decimal(20,4),project_number:string,task_number:string,project_name:string>>, "
        "extracted_at timestamp_ntz"
    ),
    "vehicles": (
        "vehicle_id bigint, vin string, plate string, make string, model string, "
        "fuel_type string, registered_on date, modified_at timestamp_ntz, status string"
    ),
    "vehicle_status": (
        "feed string, vin string, created_at timestamp_ntz, received_at timestamp_ntz, "
        "trigger_type string, trigger_context string, odometer_m bigint, engine_hours double, "
        "fuel_level_pct double, wheel_speed double, tacho_speed double, "
        "position struct<latitude:double,longitude:double,heading:int,position_at:timestamp_ntz>, "
        "driver_id string, door_status string, tell_tales string"
    ),
    "incidents": (
        "case_id bigint, occurred string, published string, description string, "
        "case_type struct<id:string,name:string>, project struct<id:string,name:string>, "
        "department string, status string, kpis array<struct<id:string,name:string>>, "
        "actions array<struct<planned:string,executed:string>>, reported_by string, "
        "extracted_at timestamp_ntz"
    ),
    "receivables": (
        "feed string, extract_date date, transaction_number string, sequence_number string, "
        "customer_id string, invoice_date date, due_date date, pay_date timestamp_ntz, "
        "payment_period int, amount decimal(20,4), remaining_amount decimal(20,4), currency string"
    ),
    "ledger_balances": (
        "feed string, company_id int, unit_id int, project_number string, task_number string, "
        "account int, measure string, period int, amount_period decimal(20,4), "
        "amount_ytd decimal(20,4), amount_acc decimal(20,4), updated_at timestamp_ntz"
    ),
    "work_order_lines": (
        "line_id bigint, work_order_id bigint, project_number string, work_date date, "
        "article string, vehicle_id bigint, plate string, route string, unit string, "
        "quantity decimal(20,4), price decimal(20,4), settlement decimal(20,4), "
        "disposal_cost decimal(20,4), modified_at timestamp_ntz"
    ),
    "weigh_tickets": (
        "source_file string, sheet_row int, ticket_day string, ticket_time string, plate string, "
        "project_id int, item string, weight decimal(20,4), entered_at timestamp_ntz"
    ),
    "outbox_events": (
        "submission_id bigint, event_type string, submitted_at timestamp_ntz, event_data string, "
        "batch_no int, producer string"
    ),
    "delivery_log": (
        "log_id bigint, event_id bigint, processed_at timestamp_ntz, processed_status string, "
        "processed_result string, processed_result_error string, integration_url string, "
        "integration_request_method string, integration_payload string"
    ),
    "change_orders": (
        "case_id bigint, case_number string, project_number string, case_type string, status string, title string, "
        "created_at timestamp_ntz, modified_at timestamp_ntz, total_amount decimal(20,4), "
        "accepted_amount decimal(20,4), declined_amount decimal(20,4), unhandled_amount decimal(20,4)"
    ),
    "office_records": (
        "feed string, record_id bigint, recorded_at timestamp_ntz, valid_to timestamp_ntz, title string, "
        "published_on date, deadline date, employee_id string, "
        "layers array<struct<dimension: string, option_id: string, text: string>>, vacancy_id bigint, "
        "applied_at timestamp_ntz, channel string, application_id bigint, status string, reason string, year int, "
        "month string, department_id bigint, project_number string, rented_hours decimal(20,4), "
        "subcontractor_hours decimal(20,4), rented_headcount decimal(20,4), injury_absence_days decimal(20,4), "
        "residual_waste decimal(20,4), total_waste decimal(20,4)"
    ),
    "sales_lines": (
        "line_id bigint, record_type string, document_number string, posted_on date, customer_code string, "
        "customer_name string, item_code string, item_group string, quantity decimal(20,4), "
        "line_total decimal(20,4), gross_profit decimal(20,4)"
    ),
    "erp_pages": "stream string, page_no int, fetched_at timestamp_ntz, parent_id string, body string",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one landed table under a landing folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table with its declared schema.

    Takes every file whose name begins with the table's, and every file in
    folders named like that, as a table of many files is a folder.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(base_dir, f"{name}*"))
