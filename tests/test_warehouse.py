"""Nightly build, replication and copy checks on the smallest table set."""

import os

import pytest
from pyspark.sql import functions as F

from cairn.jobs import JOBS
from cairn.plans import warehouse
from cairn.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def test_replication_reports_success_and_counts(spark, sf0001):
    rows = warehouse.replicate_source_tables(spark, sf0001).collect()
    assert {r.source_table for r in rows} == set(RAW_SCHEMAS)
    assert all(r.status == "success" and r.source_rows == r.target_rows for r in rows)
    assert {r.run_status for r in rows} == {"success"}


def test_replication_records_a_failing_table_without_stopping(spark, sf0001, tmp_path):
    sources = {
        "ok table": lambda: spark.range(3).withColumn("a-b c", F.lit(float("nan"))),
        "broken": lambda: spark.read.parquet(str(tmp_path / "does-not-exist")),
    }
    rows = {r.source_table: r for r in warehouse.replicate(sources, str(tmp_path / "target"), spark).collect()}
    assert rows["ok table"].status == "success" and rows["broken"].status == "failed"
    assert rows["ok table"].run_status == "partial_success"
    copied = spark.read.parquet(str(tmp_path / "target" / "ok_table"))
    assert copied.columns == ["id", "a_b_c"] and copied.filter(F.col("a_b_c").isNull()).count() == 3


def test_copy_count_check_matches(spark, sf0001):
    rows = warehouse.copy_count_check(spark, sf0001).collect()
    assert len(rows) == len(RAW_SCHEMAS) and all(r.matches for r in rows)


def test_star_facts_reference_their_dimensions(spark, sf0001):
    from cairn.plans import star

    t = {r.table_name: spark.read.parquet(r.path) for r in star.group_star(spark, sf0001).collect()}
    checks = [
        ("fct_invoices", "customer_key", "dim_customer"),
        ("fct_vouchers", "account_key", "dim_account"),
        ("fct_hours", "time_code_key", "dim_time_code"),
        ("fct_hours", "task_key", "dim_task"),
        ("fct_work_orders", "article_key", "dim_article"),
        ("fct_work_orders", "vehicle_key", "dim_vehicle"),
    ]
    for fact, key, dim in checks:  # rows without a task or vehicle have the unknown member
        missing = t[fact].select(key).distinct().join(t[dim].select(key), key, "left_anti").count()
        assert missing == 0, (fact, key)
    for name, df in t.items():
        key = df.columns[0]
        if name.startswith("dim_"):
            assert df.count() == df.select(key).distinct().count(), name


def test_build_goes_on_after_a_failing_table(spark, sf0001, monkeypatch):
    def broken(spark, landing):
        raise ValueError("made up for the test")

    monkeypatch.setattr(warehouse, "build_order", lambda: [("core", ["org_hierarchy", "vehicle_master"]), ("mart", ["vehicle_alerts"])])
    monkeypatch.setitem(JOBS, "vehicle_master", broken)
    out = {r.table_name: r for r in warehouse.warehouse_build(spark, sf0001).collect()}
    assert "made up for the test" in out["vehicle_master"].error and out["vehicle_master"].rows is None
    assert out["vehicle_alerts"].error is None and out["org_hierarchy"].rows > 0


def test_cleaning_reaches_into_structs(spark):
    rows = spark.sql("select named_struct('x', double('NaN'), 'y', array(double('NaN'), 1d)) as p union all select null")
    found = {r.p and (r.p.x, tuple(r.p.y)) for r in warehouse.clean_frame(rows).collect()}
    assert found == {None, (None, (None, 1.0))}


def test_jobs_make_what_they_share_themselves_if_it_fails(spark, sf0001, monkeypatch):
    def broken():
        raise ValueError("made up for the test")

    monkeypatch.setattr(warehouse, "build_order", lambda: [("report", ["sick_leave_by_type"])])
    monkeypatch.setattr(warehouse, "shared_inputs", lambda *given: {"current_payroll": broken})
    out = {r.table_name: r for r in warehouse.warehouse_build(spark, sf0001).collect()}
    assert out["sick_leave_by_type"].error is None and out["sick_leave_by_type"].rows > 0
