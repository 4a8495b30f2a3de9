"""Trips, customers, create requests, the project scorecard and the ERP ledger against brute-force versions."""

import hashlib
import json
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cairn.plans import erp, fleet, sales
from cairn.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(landing, name):
    return pq.read_table(os.path.join(landing, f"{name}.parquet")).to_pylist()


def _trips(readings):
    by_vin = defaultdict(dict)
    for r in readings:
        if r["vin"] is not None:
            by_vin[r["vin"]].setdefault(r["created_at"], r)
    found = {}
    for vin, own in by_vin.items():
        trip = None
        for at in sorted(own):
            kind = own[at]["trigger_type"]
            if trip is None and kind == "IGNITION_ON":
                trip = found[vin, at] = {"rows": [], "end": None}
            if trip is not None:
                trip["rows"].append(own[at])
                if kind == "IGNITION_OFF":
                    trip["end"], trip = at, None
    out = {}
    for key, trip in found.items():
        rows = trip["rows"]
        metres = [r["odometer_m"] for r in rows if (r["odometer_m"] or 0) > 0]
        minutes = (rows[-1]["created_at"] - rows[0]["created_at"]).total_seconds() / 60
        km = (metres[-1] - metres[0]) / 1000 if metres else None
        out[key] = (trip["end"], len(rows), pytest.approx(minutes), km if km is None else pytest.approx(km), len({r["driver_id"] for r in rows} - {None}))
    return out


def _found_trips(spark, landing):
    return {(r.vin, r.started_at): (r.ended_at, r.readings, r.minutes, r.km, r.drivers) for r in fleet.vehicle_trips(spark, landing).collect()}


def test_trips(spark, landing):
    expected = _trips(_rows(landing, "vehicle_status"))
    assert expected and _found_trips(spark, landing) == expected


def test_trips_over_midnight_and_without_an_end(spark, tmp_path):
    at = ["2024-03-30 23:00", "2024-03-30 23:30", "2024-04-02 01:00", "2024-04-02 02:00", "2024-04-05 08:00", "2024-04-06 09:00", "2024-04-06 10:00"]
    kinds = ["IGNITION_ON", "IGNITION_ON", "IGNITION_OFF", "IGNITION_OFF", "IGNITION_ON", None, "IGNITION_ON"]
    rows = spark.createDataFrame([("V", *row) for row in zip(at, kinds)], "vin string, at string, trigger_type string")
    rows = rows.withColumn("created_at", F.col("at").cast("timestamp_ntz"))
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spark.createDataFrame([], RAW_SCHEMAS["vehicle_status"]).schema]
    rows.select(columns).write.parquet(str(tmp_path / "vehicle_status.parquet"))
    found = sorted(_found_trips(spark, str(tmp_path)).values(), key=lambda trip: trip[0] is None)
    assert [trip[1:] for trip in found] == [(3, 50 * 60.0, None, 0), (3, 26 * 60.0, None, 0)]
    assert found[0][0] is not None and found[1][0] is None


def test_customers(spark, landing):
    feeds = {"receivables": {(r["customer_id"] or "").strip(" ") for r in _rows(landing, "receivables")} - {""}, "sales": set()}
    names = {}
    for r in _rows(landing, "sales_lines"):
        if customer := (r["customer_code"] or "").strip(" "):
            feeds["sales"].add(customer)
            if name := (r["customer_name"] or "").strip(" "):
                names[customer] = max(names.get(customer, ()), (str(r["posted_on"] or ""), r["line_id"], name))
    expected = {c: (hashlib.md5(c.encode()).hexdigest(), names.get(c, (None,))[-1], c in feeds["receivables"], c in feeds["sales"]) for c in feeds["receivables"] | feeds["sales"]}
    rows = sales.customer_master(spark, landing).collect()
    assert len(rows) == len(expected) and {r.customer_id: tuple(r)[1:] for r in rows} == expected


def test_erp_ledger(spark, landing):
    def records(stream):
        for page in sorted(_rows(landing, "erp_pages"), key=lambda p: p["fetched_at"]):
            if page["stream"] == stream:
                for r in json.loads(page["body"], parse_float=Decimal).get("data") or []:
                    yield page["fetched_at"], {k: v.strip(" ") or None if isinstance(v, str) else v for k, v in r.items()}

    groups = {r["accountNo"]: r["accountGroup"] for _, r in records("account_map")}
    current = {}
    for at, r in records("voucher_rows"):
        if r["id"] not in current or (r["changed"], at) >= current[r["id"]][0]:
            current[r["id"]] = ((r["changed"], at), r)
    expected = defaultdict(lambda: [0, Decimal(0)])
    for _, r in current.values():
        if r["ledgerDate"]:
            sums = expected[r["ledgerDate"][:7], r["projectNo"], groups.get(r["accountNo"])]
            sums[0] += 1
            sums[1] += r["amount"] or 0
    found = {(r.month.isoformat()[:7], r.project_number, r.account_group): [r.vouchers, r.amount] for r in erp.erp_project_ledger(spark, landing).collect()}
    assert found == dict(expected)
