"""Landed ERP pages, kept versions and the star; the pages are made up for the tests."""

import json
from datetime import date, datetime

import pytest

from cairn.plans import erp
from cairn.sources.landing import extract_records, last_good_fetches
from tests.landing import land

JANUARY, MARCH, JUNE = datetime(2025, 1, 1, 6), datetime(2025, 3, 1, 6), datetime(2025, 6, 1, 6)


def page(stream, fetched_at, records, page_no=1, parent_id=None):
    return stream, page_no, fetched_at, parent_id, records if isinstance(records, str) else json.dumps({"data": records, "total": len(records)})


def voucher(number, day, amount=10.0, changed="2025-01-01T00:00:00", account="3000", project="P1"):
    return {"id": number, "changed": changed, "voucherNumber": "V", "accountNo": account, "projectNo": project, "ledgerDate": day, "amount": amount, "text": None}


PAGES = [
    page("projects", JANUARY, [{"id": 1, "projectNo": "P1", "name": "Old bridge", "status": "open"}]),
    page("projects", MARCH, [{"id": 1, "projectNo": "P1", "name": "New bridge", "status": "open"}]),
    page("projects", JUNE, '{"error": "busy"}'),
    page("accounts", JANUARY, [{"accountNo": "3000", "description": " Sales ", "active": True}]),
    page("account_map", JANUARY, [{"accountNo": "3000", "accountName": "Sales", "accountGroup": "Revenue"}]),
    page("voucher_rows", MARCH, [voucher(1, "2024-12-31"), voucher(2, "2025-02-28"), voucher(3, "2025-03-01"), voucher(4, "2025-05-01", project="P9", account=None), voucher(5, None)]),
    page("voucher_rows", JUNE, [voucher(2, "2025-02-28", amount=99.0, changed="2025-05-05T00:00:00")], page_no=2),
    page("work_orders", JANUARY, [{"id": 7, "workOrderNo": 70, "projectNo": "P1", "name": "Dig", "created": "2025-04-01T00:00:00"}]),
    page("work_order_rows", JANUARY, "not JSON", parent_id="7"),
    page("work_order_rows", MARCH, [{"id": 71, "article": "Sand", "quantity": 2.5, "price": 100.0}, {"id": 72, "article": "Sand", "quantity": None, "price": 1.0}], parent_id="7"),
    page("work_order_rows", MARCH, [{"id": 73, "article": "Clay", "quantity": 1, "price": 5}], parent_id="8"),
    page("customer_invoices", MARCH, [{"id": 9, "invoiceNumber": "F", "customer": {"no": "C1", "name": "Ann"}, "projectNo": "P1", "invoiceDate": "2025-02-01", "amount": 40.0}]),
    page("customer_invoices", JUNE, [{"id": 10, "invoiceNumber": "G", "customer": {"no": "C1", "name": "Ann Ltd"}, "projectNo": "P1", "invoiceDate": "2025-05-01", "amount": 60.0}], page_no=2),
]


@pytest.fixture(scope="module")
def landing(spark):
    return land(spark, {"erp_pages": PAGES})


def test_pages_fetched_again_replace_earlier_ones_and_failures_do_not(spark, landing):
    pages = spark.read.parquet(f"{landing}/erp_pages.parquet")
    good = last_good_fetches(pages)
    names = extract_records(good, "projects", erp.STREAMS["projects"]).select("project_name", "fetched_at").collect()
    assert [tuple(row) for row in names] == [("New bridge", MARCH)]
    rows = {row.stream: row for row in erp.land_api_records(spark, landing).collect()}
    assert {name: (row.pages, row.failed_fetches, row.records, row.parents) for name, row in rows.items() if name in ("projects", "work_order_rows", "booked_hours")} == {
        "projects": (1, 1, 1, None), "work_order_rows": (2, 1, 3, 2), "booked_hours": (0, 0, 0, None)
    }
    lines = spark.read.parquet(rows["work_order_rows"].path).collect()
    assert {(row.work_order_id, row.row_id, row.article, row.quantity) for row in lines} == {(7, 71, "Sand", 2.5), (7, 72, "Sand", None), (8, 73, "Clay", 1)}

    again = land(spark, {"erp_pages": PAGES + [(*row[:2], JUNE, *row[3:]) for row in PAGES if row[0] == "work_order_rows" and row[4] != "not JSON"]})
    assert [row[2:] for row in erp.land_api_records(spark, again).orderBy("stream").collect()] == [rows[name][2:] for name in sorted(rows)]


def test_facts_point_to_the_version_of_their_day(spark, landing):
    tables = {row.table_name: row for row in erp.erp_sync_star(spark, landing).collect()}
    assert [row.kind for row in tables.values()].count("dimension") == 8 and len(tables) == 12
    read = {name: spark.read.parquet(row.path) for name, row in tables.items()}
    for name, fact in erp.FACTS.items():
        assert tables[name].rows == tables[name].distinct_keys
        for dimension in fact.members:
            key = erp.key_name(dimension)
            assert tables[dimension].rows == tables[dimension].distinct_keys
            assert read[name].count() == read[name].join(read[dimension].select(key), key).count(), (name, dimension)
    projects = read["fct_vouchers"].join(read["dim_project"].select("project_key", "project_name"), "project_key").collect()
    assert {row.voucher_id: row.project_name for row in projects} == {"1": "Old bridge", "2": "Old bridge", "3": "New bridge", "4": None, "5": "New bridge"}
    customers = read["fct_invoices"].join(read["dim_customer"].select("customer_key", "customer_name"), "customer_key", "left").select("invoice_id", read["dim_customer"].customer_name).collect()
    assert {tuple(row) for row in customers} == {(9, "Ann"), (10, "Ann Ltd")}
    assert {row.account_group for row in read["dim_account_mapping"].collect()} == {"Revenue", None}


def test_changed_vouchers_keep_their_earlier_version(spark, landing, tmp_path):
    pages = spark.read.parquet(f"{landing}/erp_pages.parquet")
    whole = erp.keep_versions(spark, pages, "voucher_rows", str(tmp_path / "whole"), "1")
    for batch, fetched_at in (("1", MARCH), ("2", JUNE), ("2", JUNE), ("3", MARCH)):  # one again, and an old one late
        nightly = erp.keep_versions(spark, pages.where(pages.fetched_at == fetched_at), "voucher_rows", str(tmp_path / "nightly"), batch)
    columns = ["voucher_id", "amount", "valid_from", "valid_to", "is_current"]
    assert sorted(map(str, whole.select(columns).collect())) == sorted(map(str, nightly.select(columns).collect()))
    second = whole.where("voucher_id = '2'").orderBy("valid_from").collect()
    assert [(row.amount, row.valid_to) for row in second] == [(10, datetime(2025, 5, 5)), (99, None)]


def test_unbilled_work(spark, landing):
    found = {(row.project_number, row.month): tuple(map(float, row[2:])) for row in erp.erp_unbilled_work(spark, landing).collect()}
    assert found == {("P1", date(2025, 2, 1)): (0, 0, 40, -40), ("P1", date(2025, 4, 1)): (250, 0, 0, 210), ("P1", date(2025, 5, 1)): (0, 0, 60, 150)}
