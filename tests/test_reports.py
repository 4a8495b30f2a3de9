"""Values of the management reports; the exit forms are made up for the tests."""

import os
from collections import defaultdict
from datetime import date, datetime

import pytest

from cairn.plans import reports
from cairn.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    return os.path.join(data_root, request.param)


def test_kinds_of_leavers_add_up(spark, data_root):
    rows = reports.headcount_metrics(spark, os.path.join(data_root, "sf0.1")).collect()
    assert len({row.metric for row in rows}) == 18
    sums = defaultdict(lambda: defaultdict(int))
    for row in rows:
        sums[row.month, row.division_id][row.metric] += row.value
    for own in sums.values():
        assert own["leavers"] == own["voluntary_leavers"] + own["involuntary_leavers"]
        assert own["voluntary_leavers"] == own["retired_leavers"] + own["other_voluntary_leavers"]
    assert sum(own["voluntary_leavers"] for own in sums.values()) and sum(own["involuntary_leavers"] for own in sums.values())


def test_safety_report_counts_every_figure_once(spark, landing):
    rows = reports.safety_report(spark, landing).collect()
    assert len({(row.month, row.department_id) for row in rows}) == len(rows)
    latest = {}
    for row in read_table(spark, landing, "office_records").where("feed = 'monthly_input'").collect():
        if row.record_id not in latest or latest[row.record_id].recorded_at < row.recorded_at:
            latest[row.record_id] = row
    months = "jan feb mar apr may jun jul aug sep oct nov dec".split()
    used = [row for row in latest.values() if row.department_id is not None and row.year is not None and (row.month or "").strip().lower() in months]
    assert used and sum(row.total_waste for row in rows) == sum(row.total_waste or 0 for row in used)
    assert sum(row.injury_absence_days for row in rows) == sum(row.injury_absence_days or 0 for row in used)
    assert sum(row.hired_hours for row in rows) == sum((row.rented_hours or 0) + (row.subcontractor_hours or 0) for row in used)
    assert all(row.department_id is not None for row in rows if row.hired_hours)
