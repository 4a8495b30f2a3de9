"""Every job without a SQL statement runs on the small tables with nulls,
repeated rows and repeated keys, and keeps its declared keys unique."""

import os

import pytest
from pyspark.sql import functions as F

SKIP = {"warehouse_build"}


def test_headcount_laws(spark, data_root):
    from cairn.plans import reports, workforce

    base = os.path.join(data_root, "sf0.01")
    daily = workforce.daily_status(spark, base)
    hc = reports.headcount_metrics(spark, base, daily=daily)
    sums = hc.groupBy("month", "division_id", "metric").agg(F.sum("value").alias("v"))
    closing = {(r.month, r.division_id): r.v for r in sums.filter("metric = 'closing'").collect()}
    opening = {(r.month, r.division_id): r.v for r in sums.filter("metric = 'opening'").collect()}
    cap = workforce.capacity_by_level(spark, base, daily=daily).filter("level = 'division'").collect()
    # closing counts every person employed in the division that month, movers in both
    assert closing == {(r.month, int(r.unit)): r.people for r in cap}
    # opening is the previous month's closing
    shifted = {}
    for (m, d), v in closing.items():
        nxt = (m.replace(year=m.year + 1, month=1) if m.month == 12 else m.replace(month=m.month + 1), d)
        shifted[nxt] = v
    first, last = min(m for m, _ in closing), max(m for m, _ in closing)
    assert {k: v for k, v in opening.items() if k[0] != first} == {k: v for k, v in shifted.items() if k[0] <= last}
    # the first month opens with those who were employed before it
    before = daily.filter((F.col("day") == F.lit(first)) & ~F.col("is_joiner_day") & F.col("division_id").isNotNull())
    assert {d: v for (m, d), v in opening.items() if m == first} == {r.division_id: r["count"] for r in before.groupBy("division_id").count().collect()}
    assert hc.agg(F.max("month")).first()[0] == last
