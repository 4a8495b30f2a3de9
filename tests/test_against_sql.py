"""Every job that has a SQL statement of what it returns must agree with it,
on the sf0.01 tables and on the small tables with nulls, repeats and
repeated keys."""

import os

import pytest

from cairn.jobs import JOBS
from cairn.plans import sql_statement, sql_statement_names
from tests.compare import diff


@pytest.mark.parametrize("name", sql_statement_names())
def test_job_matches_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    problem = diff(df, sql_statement(name), sf001)
    assert problem == "", problem


@pytest.mark.parametrize("name", sql_statement_names())
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    df = JOBS[name](spark, odd)
    problem = diff(df, sql_statement(name), odd)
    assert problem == "", problem


@pytest.mark.parametrize(
    "name", ["payroll_history_snapshot", "overtime_breaches", "stream_vehicle_daily_usage"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        problem = diff(JOBS[name](spark, sf001), sql_statement(name), sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert problem == "", problem
