"""Registry of the runnable jobs and a small command line.

    python -m cairn.jobs NAME LANDING_DIR OUTPUT_DIR

runs one job over the raw tables in LANDING_DIR and writes its result as
Parquet under OUTPUT_DIR/NAME, which must not exist yet (nothing is replaced).
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cairn.streaming import outbox as outbox_stream
from cairn.streaming import telematics
from cairn.plans import erp, finance, fleet, haulage, office, org, outbox, payroll, quality, reports, safety, sales, snapshots, star, warehouse, workforce

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "overtime_breaches": payroll.overtime_breaches,
    "project_overtime_breaches": payroll.project_overtime_breaches,
    "time_ledger": payroll.time_ledger,
    "payroll_current_records": payroll.payroll_current_records,
    "double_booked_time": payroll.double_booked_time,
    "task_project_resolution": payroll.task_project_resolution,
    "hours_by_category": payroll.hours_by_category,
    "project_daily_hours": payroll.project_daily_hours,
    "sick_leave_by_type": payroll.sick_leave_by_type,
    "absence_by_gender": payroll.absence_by_gender,
    "absence_by_weekday": payroll.absence_by_weekday,
    "vehicle_master": fleet.vehicle_master,
    "latest_position": fleet.latest_position,
    "vehicle_daily_usage": fleet.vehicle_daily_usage,
    "vehicle_idle_time": fleet.vehicle_idle_time,
    "vehicle_alerts": fleet.vehicle_alerts,
    "vehicle_reading_history": fleet.vehicle_reading_history,
    "load_profitability": haulage.load_profitability,
    "haulage_drive_check": haulage.haulage_drive_check,
    "profitability_by_route": haulage.profitability_by_route,
    "profitability_by_vehicle": haulage.profitability_by_vehicle,
    "ticket_reconciliation": haulage.ticket_reconciliation,
    "weigh_ticket_load": haulage.weigh_ticket_load,
    "portfolio_reports": finance.portfolio_reports,
    "portfolio_month_matrix": finance.portfolio_month_matrix,
    "account_three_month_change": finance.account_three_month_change,
    "task_income_cost_net": finance.task_income_cost_net,
    "liquidity_period_change": finance.liquidity_period_change,
    "receivables_aging": finance.receivables_aging,
    "receivables_rollforward": finance.receivables_rollforward,
    "cash_inflow_forecast": finance.cash_inflow_forecast,
    "invoice_payment_status": finance.invoice_payment_status,
    "incident_dedup": safety.incident_dedup,
    "incident_reentries": safety.incident_reentries,
    "incident_details": safety.incident_details,
    "incident_grid": safety.incident_grid,
    "event_hash": outbox.event_hash,
    "enqueue_events": outbox.enqueue_events,
    "enqueue_batch_summary": outbox.enqueue_batch_summary,
    "pending_events": outbox.pending_events,
    "archive_completed": outbox.archive_completed,
    "source_quality_checks": quality.source_quality_checks,
    "employee_master": workforce.employee_master,
    "employee_name_parts": workforce.employee_name_parts,
    "employee_org_intervals": workforce.employee_org_intervals,
    "employment_periods": workforce.employment_periods,
    "employee_daily_status": workforce.employee_daily_status,
    "division_moves": workforce.division_moves,
    "capacity_by_level": workforce.capacity_by_level,
    "employee_group_dimension": workforce.employee_group_dimension,
    "org_intervals_with_periods": workforce.org_intervals_with_periods,
    "payroll_history_snapshot": snapshots.payroll_history_snapshot,
    "employee_history_snapshot": snapshots.employee_history_snapshot,
    "unpaid_invoice_snapshot": snapshots.unpaid_invoice_snapshot,
    "ledger_balance_snapshot": snapshots.ledger_balance_snapshot,
    "incident_change_staging": snapshots.incident_change_staging,
    "stream_latest_position": telematics.stream_latest_position,
    "stream_vehicle_daily_usage": telematics.stream_vehicle_daily_usage,
    "stream_vehicle_status_history": telematics.stream_vehicle_status_history,
    "stream_enqueue_events": outbox_stream.stream_enqueue_events,
    "headcount_metrics": reports.headcount_metrics,
    "workforce_scorecard": reports.workforce_scorecard,
    "safety_report": reports.safety_report,
    "earnings_and_liquidity": reports.earnings_and_liquidity,
    "project_master": reports.project_master,
    "copy_count_check": warehouse.copy_count_check,
    "replicate_source_tables": warehouse.replicate_source_tables,
    "warehouse_build": warehouse.warehouse_build,
    "group_star": star.group_star,
    "erp_sync_star": erp.erp_sync_star,
    "erp_unbilled_work": erp.erp_unbilled_work,
    "land_api_records": erp.land_api_records,
    "net_sales": sales.net_sales,
    "change_order_summary": office.change_order_summary,
    "change_order_report": office.change_order_report,
    "applicant_status": office.applicant_status,
    "open_vacancies": office.open_vacancies,
    "vacancy_outcomes": office.vacancy_outcomes,
    "manual_inputs": office.manual_inputs,
    "customer_master": sales.customer_master,
    "vehicle_trips": fleet.vehicle_trips,
    "incident_create_payloads": safety.incident_create_payloads,
    "project_scorecard": reports.project_scorecard,
    "erp_project_ledger": erp.erp_project_ledger,
    "org_hierarchy": org.org_hierarchy,
    "resolve_external_ids": org.resolve_external_ids,
}


def main(argv: list[str]) -> int:
    from cairn.session import build_session

    if len(argv) != 3:
        print(__doc__)
        return 2
    name, landing, output = argv
    spark = build_session()
    JOBS[name](spark, landing).write.mode("errorifexists").parquet(f"{output}/{name}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
