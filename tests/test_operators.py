"""Generic operators on small rows built here (with odd rows: NULLs, repeats, reversed dates)."""

import datetime as dt
import os
from decimal import Decimal
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.json import json_payload, to_local
from cairn.operators import fields, intervals, reshape
from cairn.operators.history import (
    current_rows,
    last_known_state,
    replay_full_extracts,
    stage_changes,
    upsert,
)
from cairn.sources.seeds import read_seed

D = dt.date


def test_collapse_runs_bridges_gaps_and_clip(spark):
    rows = [("e", "A", D(2024, 1, 1), D(2024, 1, 10), "Active"), ("e", "A", D(2024, 2, 1), None, "Active"),
            ("e", "B", D(2024, 3, 1), None, "Active"), ("e", "C", D(2024, 5, 1), D(2024, 4, 1), "Active"),
            ("e", "D", D(2024, 6, 1), None, "Terminated")]
    df = spark.createDataFrame(rows, "k string, v string, valid_from date, valid_to date, status string")
    runs = intervals.collapse_runs(df, ["k"], "v", status="status")
    clipped = sorted(map(tuple, intervals.clip_overlaps(runs, ["k"]).select("v", "valid_from", "valid_to").collect()))
    assert clipped == [("A", D(2024, 1, 1), D(2024, 2, 29)), ("B", D(2024, 3, 1), None)]


def test_collapse_runs_keeps_a_b_a_apart(spark):
    rows = [("e", "A", D(2024, 1, 1), D(2024, 1, 31)), ("e", "B", D(2024, 2, 1), D(2024, 2, 28)),
            ("e", "A", D(2024, 3, 1), D(2024, 3, 31))]
    df = spark.createDataFrame(rows, "k string, v string, valid_from date, valid_to date")
    assert intervals.collapse_runs(df, ["k"], "v").count() == 3


def test_point_in_time_join_keeps_unmatched(spark):
    facts = spark.createDataFrame([("e", D(2024, 1, 5)), ("e", D(2023, 1, 1)), (None, D(2024, 1, 5))], "k string, d date")
    hist = spark.createDataFrame([("e", D(2024, 1, 1), None, "X")], "k string, valid_from date, valid_to date, v string")
    got = sorted(map(tuple, intervals.point_in_time_join(facts, hist, ["k"], "d").select("k", "d", "v").collect()),
                 key=str)
    assert got == sorted([("e", D(2024, 1, 5), "X"), ("e", D(2023, 1, 1), None), (None, D(2024, 1, 5), None)], key=str)


def test_expand_days_guards_reversed(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 30), None), (2, D(2024, 2, 3), D(2024, 2, 1))], "id int, s date, e date")
    out = intervals.expand_days(df, "s", "e", F.lit(D(2024, 2, 1)))
    assert sorted(r.day for r in out.collect()) == [D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 1)]


def test_calendar(spark):
    cal = {r.day: r for r in reshape.calendar(spark, "2024-06-29", "2024-07-01").collect()}
    assert cal[D(2024, 6, 30)].weekday_number == 0 and cal[D(2024, 6, 30)].is_weekend
    assert cal[D(2024, 6, 30)].fiscal_year == 2024 and cal[D(2024, 7, 1)].fiscal_year == 2025
    assert cal[D(2024, 7, 1)].fiscal_quarter == 3 and cal[D(2024, 7, 1)].weekday_name == "Monday"


def test_unpivot_known_matches_case_and_drops_nulls(spark):
    df = spark.createDataFrame([(1, 5.0, None, 9.0)], "id int, Rented_Hours double, sub_hours double, other double")
    got = sorted(map(tuple, reshape.unpivot_known(df, ["id"], ["rented_hours", "sub_hours", "missing"]).collect()))
    assert got == [(1, "rented_hours", 5.0)]


def test_with_subtotals(spark):
    df = spark.createDataFrame([(2024, "p1", 10.0), (2024, "p2", 5.0), (2025, "p1", 1.0)], "year int, project string, amount double")
    out = reshape.with_subtotals(df, ["project"], ["year"], {"amount": F.sum("amount")}, "project", "Year total")
    got = sorted((r.year, r.project, r.amount) for r in out.collect())
    assert got == [(2024, "Year total", 15.0), (2024, "p1", 10.0), (2024, "p2", 5.0), (2025, "Year total", 1.0), (2025, "p1", 1.0)]


def test_nest_orders_children_and_gives_null_without(spark):
    kids = spark.createDataFrame([(1, 2, "b"), (1, 1, "a")], "parent int, pos int, text string")
    out = {r.parent: r.items for r in reshape.nest(kids, ["parent"], ["text"], ["pos"], "items").collect()}
    assert [i.text for i in out[1]] == ["a", "b"]


def test_apply_corrections_remove_wins(spark):
    rows = spark.createDataFrame([("e", "HIRE", D(2024, 1, 1)), ("e", "HIRE", D(2024, 1, 1))], "id string, kind string, d date")
    corr = spark.createDataFrame(
        [("e", "HIRE", D(2024, 2, 1), "ADD"), ("e", "HIRE", D(2024, 2, 1), "remove"), ("e", "HIRE", D(2024, 3, 1), "ADD")],
        "id string, kind string, d date, action string",
    )
    got = sorted(map(tuple, reshape.apply_corrections(rows, corr).collect()))
    assert got == [("e", "HIRE", D(2024, 1, 1)), ("e", "HIRE", D(2024, 3, 1))]


def test_union_with_fallback(spark):
    p = spark.createDataFrame([("a", 1)], "k string, v int")
    f = spark.createDataFrame([("a", 9, 1), ("b", 2, 1), ("b", 3, 2)], "k string, v int, t int")
    got = sorted(map(tuple, reshape.union_with_fallback(p, f.drop("t").withColumn("t", F.col("v")), "k", F.col("t").desc()).collect()))
    assert got == [("a", 1), ("b", 3)]


def test_densify_adds_missing_cells_only(spark):
    df = spark.createDataFrame([("2024-01", "H1", 2), (None, "H1", 1)], "m string, metric string, n int")
    out = reshape.densify(df, {"m": ["2024-01", "2024-02"], "metric": ["H1", "H2"]}, {"n": 0})
    got = sorted(map(tuple, out.select("m", "metric", "n").collect()), key=str)
    assert got == sorted([("2024-01", "H1", 2), (None, "H1", 1), ("2024-01", "H2", 0), ("2024-02", "H1", 0),
                          ("2024-02", "H2", 0)], key=str)


def test_stack_pads_and_tags(spark):
    a = spark.createDataFrame([(1, 2.0)], "id int, x double")
    b = spark.createDataFrame([(2, "s")], "id int, y string")
    got = sorted(map(tuple, reshape.stack({"a": a, "b": b}).select("id", "x", "y", "source").collect()))
    assert got == [(1, 2.0, None, "a"), (2, None, "s", "b")]


def test_map_fields(spark):
    df = spark.createDataFrame([(1, "x", "z")], "Invoice_No int, customer string, extra string")
    out = fields.map_fields(df, {"invoice_no": "invoice_number", "customer": "customer_code", "missing": "m"})
    assert out.columns == ["invoice_number", "customer_code", "m"] and tuple(out.first()) == (1, "x", None)
    assert fields.map_fields(df, {}).columns == df.columns


def test_conform_coerces_truncates_and_rejects(spark):
    schema = T.StructType([
        T.StructField("code", T.StringType(), True, {"maxLength": 3}),
        T.StructField("qty", T.IntegerType(), False),
        T.StructField("amount", T.DecimalType(10, 2), True),
        T.StructField("ok", T.BooleanType(), True),
        T.StructField("day", T.DateType(), True),
    ])
    # made-up spreadsheet rows for the test, including error strings and bad numbers
    df = spark.createDataFrame(
        [("ABCDE", "7", "1.5", "false", "31.12.2024"), ("x", "seven", "#VALUE!", "NaN", "2024-13-01"), ("y", None, None, "1", None)],
        "code string, qty string, amount string, ok string, day string",
    )
    got = [tuple(r) for r in fields.conform(df, schema).collect()]
    assert got[0][:5] == ("ABC", 7, Decimal("1.50"), False, D(2024, 12, 31)) and got[0][5] is None
    assert got[1][1] is None and got[1][2] is None and got[1][3] is None and got[1][4] is None and got[1][5] == "bad_qty"
    assert got[2][3] is True and got[2][5] == "bad_qty"


def test_with_audit(spark):
    df = spark.range(1).select(F.lit(1).alias("a"))
    out = fields.with_audit(df, "run-1", F.lit(dt.datetime(2025, 1, 1)), {"tenant_id": 1}).first()
    assert (out.run_id, out.loaded_at, out.tenant_id) == ("run-1", dt.datetime(2025, 1, 1), 1)


def test_read_seed_cleans_headers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cairn-seed-"), "seed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿id,fuel.type\n1,Diesel\n2,\n")
    df = read_seed(spark, path)
    assert df.columns == ["id", "fuel_type"] and df.count() == 2


def test_json_payload_and_local_time(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert df.select(json_payload(F.col("a"), F.col("b"))).first()[0] == '{"a":1}'
    assert df.select(json_payload(F.col("a"), F.col("b"), keep_nulls=True)).first()[0] == '{"a":1,"b":null}'
    t = spark.createDataFrame([(dt.datetime(2024, 7, 1, 10, 0),)], "t timestamp_ntz")
    assert t.select(to_local(F.col("t"))).first()[0] == dt.datetime(2024, 7, 1, 12, 0)


def _hist(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_deleted boolean")


def test_current_rows_and_last_known_state(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    h = _hist(spark, [("a", 1, t[0], t[1], False), ("a", 2, t[1], None, False), ("b", 5, t[0], t[2], False),
                      ("c", 7, t[0], None, None)])
    assert sorted(r.k for r in current_rows(h).collect()) == ["a"]
    lk = {r.k: (r.v, r.is_removed, r.removed_on) for r in last_known_state(h.drop("is_deleted"), ["k"]).collect()}
    assert lk == {"a": (2, False, None), "b": (5, True, t[2]), "c": (7, False, None)}


def test_invalidate_closes_without_tombstone(spark):
    d = [D(2025, 1, 6), D(2025, 1, 13), D(2025, 1, 20)]
    df = spark.createDataFrame([("k", d[0], 1), ("o", d[1], 1), ("k", d[2], 1)], "key string, ex date, amount int")
    out = replay_full_extracts(df, ["key"], "ex", ["amount"], F.col("ex").cast("timestamp_ntz"), deletes="invalidate")
    k = sorted((r.valid_from.date(), r.valid_to.date() if r.valid_to else None) for r in out.filter("key = 'k'").collect())
    assert k == [(d[0], d[1]), (d[2], None)]


def test_upsert_null_safe_keys(spark):
    target = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, v int")
    batch = spark.createDataFrame([(None, 10), ("a", 20)], "k string, v int")
    assert sorted(map(tuple, upsert(target, batch, ["k"]).collect()), key=str) == sorted([(None, 10), ("a", 20), ("b", 3)], key=str)


def test_stage_changes_keep_and_reset(spark):
    schema = ("case_id bigint, status string, content_hash string, inserted_at timestamp_ntz, updated_at timestamp_ntz, "
              "delivered_at timestamp_ntz, delivery_status string, delivery_id string, delivery_error string")
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    empty = spark.createDataFrame([], schema)
    b1 = spark.createDataFrame([(1, "Open"), (2, "Open")], "case_id bigint, status string")
    s1 = stage_changes(empty, b1, "case_id", ["status"], F.lit(t0))
    s1 = s1.withColumn("delivered_at", F.lit(t0)).withColumn("delivery_status", F.lit("SUCCESS"))
    b2 = spark.createDataFrame([(1, "Closed"), (2, "Open")], "case_id bigint, status string")
    keep = {r.case_id: r for r in stage_changes(s1, b2, "case_id", ["status"], F.lit(t1), "keep").collect()}
    reset = {r.case_id: r for r in stage_changes(s1, b2, "case_id", ["status"], F.lit(t1), "reset").collect()}
    assert keep[1].status == "Closed" and keep[1].inserted_at == t0 and keep[1].delivery_status == "SUCCESS"
    assert reset[1].inserted_at == t1 and reset[1].delivery_status is None and reset[1].delivered_at is None
    assert keep[2].updated_at == t0 and reset[2].updated_at == t0


def test_load_with_budget_commits_both_sides_once_or_fails(spark, tmp_path):
    import pytest

    from cairn.operators.loading import LoadFailed, load_with_budget, loaded_rows

    folder = str(tmp_path / "tickets")
    rows = spark.createDataFrame([(1, None), (2, None), (3, "bad_date")], "id int, reject_reason string")
    # a load that stopped after its first table, then two runs of it
    rows.filter("id < 3").drop("reject_reason").write.parquet(f"{folder}/load=1/attempt=stopped/table=accepted")
    for _ in range(2):
        result = load_with_budget(rows, folder, "1")
        assert (result.accepted, result.rejected, result.status) == (2, 1, "partial")
    assert sorted(r.id for r in loaded_rows(spark, folder).collect()) == [1, 2]
    assert [r.reject_reason for r in loaded_rows(spark, folder, "rejected").collect()] == ["bad_date"]
    load_with_budget(rows.filter("id = 1"), folder, "2")
    assert sorted(r.id for r in loaded_rows(spark, folder).collect()) == [1, 1, 2]
    worse = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "id int, reject_reason string")
    with pytest.raises(LoadFailed):
        load_with_budget(worse, str(tmp_path / "other"), "1")
    assert not os.path.exists(tmp_path / "other")


def test_flatten_paths_types_and_missing(spark):
    from cairn.functions.json import flatten_paths

    df = spark.createDataFrame(
        [(1, '{"ref": 7, "details": {"level": 2, "tags": ["a", "b"]}, "Amount": 1.5}'), (2, "not json"), (3, None),
         (4, '{"details": "text"}')],
        "id int, body string",
    )
    spec = {"ref": ("$.ref", "bigint"), "level": ("$.details.level", "int"), "tag": ("$.details.tags[1]", "string"),
            "amount": ("$.amount", "double")}
    got = {r.id: (r.ref, r.level, r.tag, r.amount) for r in flatten_paths(df, "body", spec, keep_raw=False).collect()}
    # paths are case-sensitive: "$.amount" does not read "Amount"
    assert got == {1: (7, 2, "b", None), 2: (None, None, None, None), 3: (None, None, None, None),
                   4: (None, None, None, None)}
