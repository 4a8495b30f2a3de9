"""Hand-worked edge cases, run through the jobs on tiny tables built here."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from cairn.plans import fleet, payroll, workforce
from cairn.sources.sheets import split_sheet_tables
from tests.landing import land

DAY = dt.date


def test_rolling_window_is_calendar_days(spark):
    daily = spark.createDataFrame(
        [("e", None, 1, DAY(2024, 1, 1), D(1)), ("e", None, 1, DAY(2024, 1, 28), D(2)), ("e", None, 1, DAY(2024, 1, 29), D(4))],
        "employee_number string, division_id int, company_id int, work_date date, hours decimal(20,4)",
    )
    out = payroll.breaches(daily, ["employee_number", "division_id"], {1: (0, 1000)})
    got = sorted((r.work_date, float(r.total_hours)) for r in out.filter("breach_type = '28_day'").collect())
    assert got == [(DAY(2024, 1, 1), 1.0), (DAY(2024, 1, 28), 3.0), (DAY(2024, 1, 29), 6.0)]


def test_limit_must_be_strictly_exceeded(spark):
    daily = spark.createDataFrame(
        [("a", 11, 1, DAY(2024, 3, 1), D("50")), ("b", 11, 1, DAY(2024, 3, 1), D("50.5")), ("c", 11, 9, DAY(2024, 3, 1), D("999"))],
        "employee_number string, division_id int, company_id int, work_date date, hours decimal(20,4)",
    )
    out = payroll.breaches(daily, ["employee_number", "division_id"], payroll.OVERTIME_LIMITS).collect()
    # 50 is not above 50; company 9 has no limit
    assert [(r.employee_number, r.breach_type) for r in out] == [("b", "28_day")]


def test_merge_intervals_shares_a_day_and_nested_never_split(spark):
    rows = [
        ("x", DAY(2024, 1, 1), DAY(2024, 1, 10)), ("x", DAY(2024, 1, 10), DAY(2024, 1, 15)), ("x", DAY(2024, 1, 16), DAY(2024, 1, 20)),
        ("y", DAY(2024, 1, 1), DAY(2024, 1, 31)), ("y", DAY(2024, 1, 2), DAY(2024, 1, 3)), ("y", DAY(2024, 1, 10), DAY(2024, 1, 12)),
        ("z", DAY(2024, 2, 1), None), ("z", DAY(2024, 3, 1), DAY(2024, 3, 5)),
    ]
    df = spark.createDataFrame(rows, "k string, valid_from date, valid_to date")
    got = sorted(map(tuple, workforce.merge_intervals(df, ["k"]).select("k", "valid_from", "valid_to").collect()))
    assert got == [
        ("x", DAY(2024, 1, 1), DAY(2024, 1, 15)), ("x", DAY(2024, 1, 16), DAY(2024, 1, 20)),
        ("y", DAY(2024, 1, 1), DAY(2024, 1, 31)),
        ("z", DAY(2024, 2, 1), None),
    ]


def _audit(value):
    return [{"timeline": "1", "valid_from": value, "valid_to": "", "changed_at": None, "value": value, "guid": None}]


def _employee(eid, hires, terms, term_value="", extracted=dt.datetime(2025, 6, 30)):
    fields = [
        {"field_id": "37", "value": hires[-1] if hires else "", "guid": None, "audit": [a for h in hires for a in _audit(h)]},
        {"field_id": "38", "value": term_value, "guid": None, "audit": [a for t in terms for a in _audit(t)]},
        {"field_id": "1046", "value": "Hourly", "guid": None, "audit": []},
    ]
    return {"employee_id": eid, "extracted_at": extracted, "full_name": "Made Up Person", "gender": "F",
            "collar": "blue", "company_id": 1, "status": "ACTIVE", "fields": fields}


def test_employment_periods_joiner_and_leaver(spark):
    base = land(spark, {"employees": [
        _employee("E1", ["2024-01-01", "2024-06-01"], ["2024-03-31"]),
        # a repeated extract row and an older extract of the same employee (odd rows)
        _employee("E1", ["2024-01-01", "2024-06-01"], ["2024-03-31"]),
        _employee("E1", ["2024-01-01"], [], extracted=dt.datetime(2024, 2, 1)),
        _employee("  ", ["2024-01-01"], []),
    ]})
    got = sorted(map(tuple, workforce.employment_periods(spark, base).collect()))
    assert got == [
        ("E1", DAY(2024, 1, 1), DAY(2024, 3, 31), True, True),
        ("E1", DAY(2024, 6, 1), None, True, False),
    ]


def test_headcount_leaver_counts_in_the_next_month(spark):
    base = land(spark, {
        "employees": [_employee("E2", ["2024-01-01"], ["2024-03-15"], term_value="2024-03-15")],
        "org_units": [],
    })
    daily = workforce.daily_status(spark, base)
    assert daily.agg(F.max("day")).first()[0] == DAY(2024, 3, 15)
    assert daily.filter("is_leaver_day").select("day").first()[0] == DAY(2024, 3, 15)


def test_overlap_is_half_open_with_instants(spark):
    cond = workforce.overlap_condition
    df = spark.createDataFrame(
        [(DAY(2024, 1, 1), DAY(2024, 1, 10), DAY(2024, 1, 10), DAY(2024, 1, 20)),
         (DAY(2024, 1, 10), DAY(2024, 1, 10), DAY(2024, 1, 10), DAY(2024, 1, 20))],
        "s1 date, e1 date, s2 date, e2 date",
    )
    got = [r[0] for r in df.select(cond(F.col("s1"), F.col("e1"), F.col("s2"), F.col("e2"))).collect()]
    assert got == [False, True]


def _payroll(record, company, lines, employee="E1", extracted=dt.datetime(2024, 2, 1)):
    return {"record_id": record, "employee_number": employee, "company_id": company, "trans_date": "2024-01-15",
            "start_time": None, "stop_time": None, "modified_at": "2024-01-16T10:00:00Z", "approved": True,
            "is_deleted": None, "lines": lines, "extracted_at": extracted}


def _line(task, project="20000", type_id="102"):
    return {"line_id": f"l-{task}-{type_id}", "type_id": type_id, "time_code": "ORD", "qty": D("1"),
            "project_number": project, "task_number": task, "project_name": None}


def _ledger(feed, project, account, period, ytd=None, acc=None, task=None, updated=dt.datetime(2025, 1, 1)):
    return {"feed": feed, "company_id": 1, "unit_id": 101, "project_number": project, "task_number": task,
            "account": account, "measure": None, "period": period, "amount_period": None, "amount_ytd": ytd,
            "amount_acc": acc, "updated_at": updated}


def test_longest_numeric_prefix(spark):
    base = land(spark, {
        "ledger_balances": [_ledger("project_account", "12", 3000, 202401), _ledger("project_account", "1234", 3000, 202401),
                            _ledger("project_account", "1234", 3000, 202401, updated=dt.datetime(2025, 2, 1))],
        "payroll_lines": [_payroll("r1", 1, [_line("123456"), _line("1234"), _line("99"), _line(" "), _line("12AB")]),
                          _payroll("r2", 2, [_line("123456")])],
    })
    got = sorted(map(tuple, payroll.task_project_resolution(spark, base).collect()))
    assert got == [
        (1, "1234", "1234", None), (1, "123456", "1234", "56"), (1, "12AB", "12", "AB"), (1, "99", None, "99"),
        (2, "123456", None, "123456"),
    ]


def _wol(line_id, qty, price=None, settlement=None, disposal=None):
    return {"line_id": line_id, "work_order_id": 1, "project_number": "20001", "work_date": DAY(2024, 5, 2),
            "article": "Crushed  rock", "vehicle_id": 7, "plate": "ab 123", "route": "A -> B", "unit": "t",
            "quantity": qty, "price": price, "settlement": settlement, "disposal_cost": disposal,
            "modified_at": dt.datetime(2024, 5, 3)}


def _ticket(row, weight, day="02.05.2024"):
    return {"source_file": "made-up.xlsx", "sheet_row": row, "ticket_day": day, "ticket_time": "08:00", "plate": "AB123",
            "project_id": 20001, "item": "crushed rock", "weight": weight, "entered_at": dt.datetime(2024, 5, 2)}


def _reading(vin, t, trigger="TIMER", speed=10.0):
    return {"feed": "alpha", "vin": vin, "created_at": t, "received_at": t, "trigger_type": trigger,
            "trigger_context": None, "odometer_m": 1000, "engine_hours": 1.0, "fuel_level_pct": 50.0,
            "wheel_speed": speed, "tacho_speed": speed, "position": None, "driver_id": None, "door_status": None,
            "tell_tales": None}


def test_idle_minutes(spark):
    t = dt.datetime(2024, 5, 2, 8, 0, 0)
    base = land(spark, {"vehicle_status": [
        _reading("V1", t, "IGNITION_ON", 0.0), _reading("V1", t + dt.timedelta(seconds=30)),
        _reading("V2", t, "IGNITION_ON", 0.0), _reading("V2", t, "IGNITION_ON", 0.0), _reading("V2", t + dt.timedelta(minutes=5)),
        _reading("V3", t, "IGNITION_ON", None), _reading("V3", t + dt.timedelta(minutes=5)),
        _reading("V4", dt.datetime(2024, 5, 2, 23, 59), "IGNITION_ON", 0.0), _reading("V4", dt.datetime(2024, 5, 3, 0, 10)),
    ]})
    got = {r.vin: (r.idle_starts, r.idle_minutes) for r in fleet.vehicle_idle_time(spark, base).collect()}
    # V3 has no stationary start (NULL speed); V4's next reading is the next day
    assert got == {"V1": (1, 0.0), "V2": (1, 5.0), "V4": (1, 0.0)}


def test_split_name(spark):
    df = spark.createDataFrame([("Ada",), ("Ada Lovelace",), ("Ada  King Lovelace",)], "n string")
    first, middle, last = workforce.split_name(F.col("n"))
    got = [tuple(r) for r in df.select(first, middle, last).collect()]
    assert got == [("Ada", None, None), ("Ada", None, "Lovelace"), ("Ada", " King", "Lovelace")]
    # joining the non-NULL parts with single spaces gives the name back
    assert all(" ".join(p for p in g if p is not None) == n for g, (n,) in zip(got, df.collect()))


def test_sheet_split_at_blank_header_runs(spark):
    cells = spark.createDataFrame(
        [("f", "s", 0, 0, "a"), ("f", "s", 0, 1, "b.x"), ("f", "s", 0, 2, " "), ("f", "s", 0, 4, "c"),
         ("f", "s", 1, 0, "1"), ("f", "s", 1, 1, "2"), ("f", "s", 1, 4, "3"),
         ("f", "s", 2, 0, None), ("f", "s", 2, 1, ""), ("f", "s", 2, 4, "4")],
        "file string, sheet string, row int, col int, value string",
    )
    got = sorted(map(tuple, split_sheet_tables(cells).select("table_name", "row", "column_name", "value").collect()))
    assert got == [
        ("s_table_1", 1, "a", "1"), ("s_table_1", 1, "b", "2"),
        ("s_table_2", 1, "c", "3"), ("s_table_2", 2, "c", "4"),
    ]


def test_department_segments_latest_start_wins_then_resumes(spark):
    from cairn.plans import hr

    iv = spark.createDataFrame(
        [("e", "A", DAY(2024, 1, 1), None, "t1", 1, 10), ("e", "B", DAY(2024, 3, 1), DAY(2024, 3, 31), "t2", 2, 20),
         ("e", "C", DAY(2024, 6, 1), DAY(2024, 6, 1), "t3", 3, 30), ("f", "A", DAY(2024, 1, 5), DAY(2024, 1, 6), "t", 1, 10)],
        "employee_id string, value string, valid_from date, valid_to date, changed_at string, department_id int, division_id int",
    )
    segs = sorted(map(tuple, hr.department_segments(iv).collect()))
    assert segs == [
        ("e", DAY(2024, 1, 1), DAY(2024, 2, 29), 1, 10), ("e", DAY(2024, 3, 1), DAY(2024, 3, 31), 2, 20),
        ("e", DAY(2024, 4, 1), DAY(2024, 5, 31), 1, 10), ("e", DAY(2024, 6, 1), DAY(2024, 6, 1), 3, 30),
        ("e", DAY(2024, 6, 2), None, 1, 10), ("f", DAY(2024, 1, 5), DAY(2024, 1, 6), 1, 10),
    ]
    facts = spark.createDataFrame([("e", DAY(2024, 3, 15)), ("e", DAY(2024, 3, 15)), ("f", DAY(2024, 2, 1)), (None, DAY(2024, 1, 1))],
                                  "emp string, d date")
    got = sorted(map(tuple, hr.department_on_day(facts, "emp", "d", iv).collect()), key=str)
    assert got == sorted([("e", DAY(2024, 3, 15), 2, 20), ("e", DAY(2024, 3, 15), 2, 20), ("f", DAY(2024, 2, 1), None, None),
                          (None, DAY(2024, 1, 1), None, None)], key=str)


def test_instants_in_the_hour_that_occurs_twice(spark):
    from datetime import datetime

    from pyspark.sql import functions as F

    from cairn.functions.dates import instant_utc, utc_instant, utc_wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = spark.createDataFrame([("2024-11-03T05:30:00Z",), ("2024-11-03T06:30:00Z",), ("1969-12-31T23:59:59.5Z",)], "t string")
        found = texts.select(instant_utc(F.col("t")).alias("t")).withColumn("back", utc_wall_clock(utc_instant(F.col("t")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = [datetime(2024, 11, 3, 5, 30), datetime(2024, 11, 3, 6, 30), datetime(1969, 12, 31, 23, 59, 59, 500000)]
    assert [row.t for row in found] == expected and [row.back for row in found] == expected
