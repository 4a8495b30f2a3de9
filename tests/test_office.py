"""Jobs on office records and sales lines against plain Python over the landed tables."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from cairn.plans import sales
from cairn.sources import read_table


def _latest(rows, key, order):
    kept = {}
    for row in rows:
        if row[key] not in kept or order(row) > order(kept[row[key]]):
            kept[row[key]] = row
    return list(kept.values())


@pytest.fixture(params=["sf0.01", "odd"])
def landing(request, data_root):
    return f"{data_root}/{request.param}"


def test_net_sales(spark, landing):
    rows = {tuple(row) for row in read_table(spark, landing, "sales_lines").select("line_id", "record_type", "posted_on", "customer_code", "line_total", "gross_profit").collect()}
    expected = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for _, kind, day, _, total, profit in rows:
        sign = -1 if (kind or "").strip().lower() == "credit" else 1
        expected[day and day.year][0] += sign * (total or 0)
        expected[day and day.year][1] += sign * (profit or 0)
    found = sales.net_sales(spark, landing).collect()
    assert {row.year: [row.net_amount, row.net_profit] for row in found if row.level == "year"} == expected
    by_customer = defaultdict(Decimal)
    for row in found:
        if row.level == "customer":
            by_customer[row.year] += row.net_amount
    assert all(by_customer[year] == amount for year, (amount, _) in expected.items())
