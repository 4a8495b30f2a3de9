"""SCD2 operators: hand-worked edge cases, and batch-by-batch application
agreeing with the bulk replay over the same backlog."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cairn.operators.history import (
    HistoryStore,
    apply_by_timestamp,
    insert_new_keys,
    replay_by_check,
    replay_by_timestamp,
    replay_full_extracts,
)


def ts(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


def test_timestamp_strategy_ignores_stale_and_equal_times(spark):
    # one key in four batches with update times 1, 3, 3, 2
    rows = [("k", b, ts(t), f"v{b}") for b, t in [(1, 1), (2, 3), (3, 3), (4, 2)]]
    df = spark.createDataFrame(rows, "key string, batch int, updated_at timestamp_ntz, value string")
    v = replay_by_timestamp(df, ["key"], "batch", F.col("updated_at")).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.value) for r in v] == [(ts(1), ts(3), "v1"), (ts(3), None, "v2")]


def test_batch_application_equals_replay(spark):
    # odd rows: repeats, stale times, a NULL-free key that appears late, equal times
    rows = [
        ("a", 1, ts(1), "x"), ("a", 1, ts(1), "x"), ("b", 1, ts(5), "y"),
        ("a", 2, ts(4), "z"), ("b", 2, ts(2), "stale"), ("c", 2, ts(3), "new"),
        ("a", 3, ts(4), "same-time"), ("b", 3, ts(6), "w"), ("c", 3, ts(3), "repeat"),
    ]
    df = spark.createDataFrame(rows, "key string, batch int, t timestamp_ntz, value string")
    replay = replay_by_timestamp(df, ["key"], "batch", F.col("t"), tie_break=[F.col("value").desc()])
    want = sorted((r.key, r.valid_from, r.valid_to, r.value) for r in replay.collect())
    schema = "key string, value string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    hist = spark.createDataFrame([], schema)
    for b in (1, 2, 3):
        batch = df.filter(F.col("batch") == b).select("key", "value", "t")
        hist = apply_by_timestamp(hist, batch, ["key"], F.col("t"), tie_break=[F.col("value").desc()]).select(
            "key", "value", "valid_from", "valid_to", "is_current"
        )
        hist = spark.createDataFrame(hist.collect(), schema)
    got = sorted((r.key, r.valid_from, r.valid_to, r.value) for r in hist.collect())
    assert got == want
    # replaying the last batch again changes nothing
    again = apply_by_timestamp(hist, df.filter(F.col("batch") == 3).select("key", "value", "t"), ["key"],
                               F.col("t"), tie_break=[F.col("value").desc()]).select(*hist.columns)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, hist.collect()))


def test_check_strategy_null_safe(spark):
    # a tracked value goes NULL, NULL, 5: two versions
    rows = [("k", ts(1), None), ("k", ts(2), None), ("k", ts(3), 5)]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, v int")
    out = replay_by_check(df, ["key"], "at", ["v"]).orderBy("valid_from").collect()
    assert [(r.valid_from, r.v) for r in out] == [(ts(1), None), (ts(3), 5)]


def test_full_extracts_tombstone_and_return(spark):
    # present, absent, present again: three versions, the middle one deleted
    d = [dt.date(2025, 1, 6), dt.date(2025, 1, 13), dt.date(2025, 1, 20)]
    rows = [("k", d[0], 10), ("other", d[1], 1), ("k", d[2], 10), ("other", d[2], 1)]
    df = spark.createDataFrame(rows, "key string, ex date, amount int")
    out = replay_full_extracts(df, ["key"], "ex", ["amount"], F.col("ex").cast("timestamp_ntz"))
    k = sorted((r.valid_from, r.valid_to, r.is_deleted, r.amount) for r in out.filter("key = 'k'").collect())
    t = [dt.datetime.combine(x, dt.time()) for x in d]
    assert k == [(t[0], t[1], False, 10), (t[1], t[2], True, 10), (t[2], None, False, 10)]
    # one open row per key, versions do not overlap
    for key in ("k", "other"):
        rows = sorted((r.valid_from, r.valid_to) for r in out.filter(F.col("key") == key).collect())
        assert sum(1 for _, e in rows if e is None) == 1
        assert all(rows[i][1] == rows[i + 1][0] for i in range(len(rows) - 1))


def test_insert_new_keys_keeps_first_delivery(spark):
    hist = spark.createDataFrame([("a", ts(1), ts(2))], "vin string, created_at timestamp_ntz, received_at timestamp_ntz")
    batch = spark.createDataFrame(
        [("a", ts(1), ts(9)), ("b", ts(3), ts(8)), ("b", ts(3), ts(4))],
        "vin string, created_at timestamp_ntz, received_at timestamp_ntz",
    )
    out = insert_new_keys(hist, batch, ["vin", "created_at"], F.col("received_at").asc())
    assert sorted(map(tuple, out.collect())) == [("a", ts(1), ts(2)), ("b", ts(3), ts(4))]


def test_history_store_resumes_and_skips_applied_batches(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cairn-hist-"), "store")
    store = HistoryStore(spark, root)
    assert store.latest() is None
    store.apply("0001", lambda kept: spark.createDataFrame([("a", 1)], "k string, v int"))
    # a second writer for the same batch is skipped
    store.apply("0001", lambda kept: spark.createDataFrame([("zzz", 9)], "k string, v int"))
    assert [tuple(r) for r in store.latest().collect()] == [("a", 1)]
    # a folder without its marker (a stopped run) is ignored on resume
    spark.createDataFrame([("half", 0)], "k string, v int").write.parquet(os.path.join(root, "batch=0002", "attempt=stopped", "table=open"))
    fresh = HistoryStore(spark, root)
    assert fresh.applied_batches() == ["0001"]
    assert [tuple(r) for r in fresh.latest().collect()] == [("a", 1)]


def test_nightly_payroll_history_resumes_and_equals_replay(spark, sf001):
    from cairn.plans import snapshots
    from cairn.sources import read_table

    raw = read_table(spark, sf001, "payroll_lines")
    secs = sorted(r[0] for r in raw.select(F.unix_micros(F.col("extracted_at").cast("timestamp"))).collect())
    t1, t2 = secs[len(secs) // 3], secs[2 * len(secs) // 3]
    us = F.unix_micros(F.col("extracted_at").cast("timestamp"))
    tagged = raw.withColumn("batch", F.when(us <= t1, 1).when(us <= t2, 2).otherwise(3))
    root = os.path.join(tempfile.mkdtemp(prefix="cairn-payroll-"), "history")

    def batch(n):
        return tagged.filter(F.col("batch") == n).drop("batch")

    snapshots.run_payroll_history(batch(1), HistoryStore(spark, root), "1")
    # a stopped run: batch 2's folder is written without its marker, then the job restarts
    half = snapshots.apply_payroll_batch(HistoryStore(spark, root).open_versions(), batch(2))
    half.write.parquet(os.path.join(root, "batch=2", "attempt=stopped", "table=open"))
    snapshots.run_payroll_history(batch(2), HistoryStore(spark, root), "2")
    snapshots.run_payroll_history(batch(2), HistoryStore(spark, root), "2")
    snapshots.run_payroll_history(batch(3), HistoryStore(spark, root), "3")
    final = HistoryStore(spark, root).latest()
    # replaying an applied batch changes nothing
    again = snapshots.apply_payroll_batch(final, batch(2))
    want = replay_by_timestamp(
        tagged, ["record_id"], "batch", F.to_timestamp_ntz(F.try_to_timestamp(F.col("modified_at"))),
        tie_break=[F.col("modified_at").desc_nulls_last()],
    ).select("record_id", "valid_from", "valid_to")
    key = lambda r: (r[0], r[1], r[2] or dt.datetime.max)
    got = sorted((tuple(r) for r in final.select("record_id", "valid_from", "valid_to").collect()), key=key)
    assert got == sorted((tuple(r) for r in want.collect()), key=key)
    assert sorted(map(tuple, again.select("record_id", "valid_from", "valid_to").collect()), key=key) == got
    assert final.filter("valid_to is null").groupBy("record_id").count().filter("count > 1").count() == 0


def test_weekly_extracts_applied_one_by_one_equal_replay(spark, sf001):
    from cairn.plans import snapshots
    from cairn.sources import read_table

    unpaid = read_table(spark, sf001, "receivables").filter("feed = 'unpaid'")
    replayed = snapshots.unpaid_invoice_history(read_table(spark, sf001, "receivables"))
    root = os.path.join(tempfile.mkdtemp(prefix="cairn-unpaid-"), "history")
    for day in sorted(r[0] for r in unpaid.select("extract_date").distinct().collect()):
        snapshots.run_unpaid_invoice_history(unpaid.filter(F.col("extract_date") == F.lit(day)), HistoryStore(spark, root), day)
    got = HistoryStore(spark, root).latest().select(*replayed.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, replayed.collect()), key=str)


def test_incomplete_extract_deletes_nothing(spark, tmp_path):
    from cairn.operators.history import IncompleteExtract
    from cairn.plans import snapshots

    row = {"transaction_number": "t", "customer_id": "c", "currency": "EUR"}
    schema = """transaction_number string, sequence_number string, customer_id string, invoice_date date, due_date date,
                payment_period int, amount decimal(20,4), remaining_amount decimal(20,4), currency string"""
    full = spark.createDataFrame([{**row, "sequence_number": str(n)} for n in range(3)], schema)
    store = HistoryStore(spark, str(tmp_path / "history"))
    snapshots.run_unpaid_invoice_history(full, store, dt.date(2025, 1, 6), expected_rows=3)
    for short, expected in ((full.limit(0), None), (full.limit(2), 3)):
        with pytest.raises(IncompleteExtract):
            snapshots.run_unpaid_invoice_history(short, store, dt.date(2025, 1, 13), expected_rows=expected)
    assert store.applied_batches() == ["2025-01-06"]
    snapshots.run_unpaid_invoice_history(full.limit(2), store, dt.date(2025, 1, 13), expected_rows=2)
    assert store.latest().filter("is_deleted").count() == 1


def test_a_batch_writes_only_open_and_newly_closed_versions(spark, tmp_path):
    from cairn.operators.history import apply_by_check

    schema = "k string, v int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    store = HistoryStore(spark, str(tmp_path / "history"))
    for day in (1, 2, 3):
        batch = spark.createDataFrame([("changes", day), ("stays", 0)], "k string, v int")
        store.apply(str(day), lambda kept: apply_by_check(kept or spark.createDataFrame([], schema), batch, ["k"], ["v"], F.lit(ts(day))))
    written = [spark.read.parquet(os.path.join(path, f"table={part}")).count() for path in store.log.committed().values() for part in ("open", "closed")]
    assert written == [2, 0, 2, 1, 2, 1]
    history = store.latest().filter("k = 'changes'").orderBy("valid_from").select("v", "valid_from", "valid_to").collect()
    assert [tuple(r) for r in history] == [(1, ts(1), ts(2)), (2, ts(2), ts(3)), (3, ts(3), None)]


def _simulate_full_extracts(extracts, deletes):
    """Apply complete extracts one by one in plain Python: key -> list of (from, to, value, deleted)."""
    hist = {}
    for run, present in extracts:
        for key in set(hist) | set(present):
            versions = hist.setdefault(key, [])
            cur = versions[-1] if versions and versions[-1][1] is None else None
            live = cur is not None and not cur[3]
            if key in present:
                if not live or cur[2] != present[key]:
                    if cur is not None:
                        versions[-1] = (cur[0], run, cur[2], cur[3])
                    versions.append((run, None, present[key], False))
            elif live:
                versions[-1] = (cur[0], run, cur[2], cur[3])
                if deletes == "tombstone":
                    versions.append((run, None, cur[2], True))
    return {k: v for k, v in hist.items() if v}


def test_full_extract_replay_matches_step_by_step_simulation(spark):
    import random

    rng = random.Random(7)
    runs = [dt.datetime(2025, 1, 1) + dt.timedelta(days=7 * i) for i in range(8)]
    extracts, rows = [], []
    for run in runs:
        present = {}
        for key in ["a", "b", "c", "d", "e"]:
            if rng.random() < 0.6:
                present[key] = rng.choice([1, 2, None])
                rows.append((key, run.date(), present[key]))
                if rng.random() < 0.2:
                    rows.append((key, run.date(), present[key]))  # an exact repeat in the extract
        extracts.append((run, present))
    # runs with no rows at all are not extracts the table can show
    extracts = [(r, p) for r, p in extracts if p]
    df = spark.createDataFrame(rows, "key string, ex date, amount int")
    for deletes in ("tombstone", "invalidate"):
        want = _simulate_full_extracts(extracts, deletes)
        out = replay_full_extracts(df, ["key"], "ex", ["amount"], F.col("ex").cast("timestamp_ntz"), deletes=deletes)
        got = {}
        for r in out.collect():
            got.setdefault(r.key, []).append((r.valid_from, r.valid_to, r.amount, r.is_deleted))
        assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}, deletes


def test_ledger_history_batch_by_batch_equals_replay(spark, sf001):
    from cairn.plans import snapshots
    from cairn.sources import read_table

    ledger = read_table(spark, sf001, "ledger_balances").withColumn("batch", F.date_format("updated_at", "yyyy-MM"))
    root = os.path.join(tempfile.mkdtemp(prefix="cairn-ledger-"), "history")
    months = sorted(r[0] for r in ledger.select("batch").distinct().collect())
    for m in months:
        snapshots.run_ledger_history(ledger.filter(F.col("batch") == m).drop("batch"), HistoryStore(spark, root), m)
    got = HistoryStore(spark, root).latest()
    want = replay_by_timestamp(ledger, snapshots.LEDGER_KEY, "batch", F.col("updated_at"),
                               tie_break=[F.col("amount_acc").desc_nulls_last()])
    cols = [*snapshots.LEDGER_KEY, "valid_from", "valid_to"]
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, got.select(*cols).collect()), key=key) == sorted(map(tuple, want.select(*cols).collect()), key=key)
    assert got.filter("valid_to is null").count() == got.select(*snapshots.LEDGER_KEY).distinct().count()


def test_hr_extracts_applied_one_by_one_equal_replay(spark, sf001):
    from cairn.plans import snapshots
    from cairn.sources import read_table

    employees = read_table(spark, sf001, "employees")
    root = os.path.join(tempfile.mkdtemp(prefix="cairn-hr-"), "history")
    for at in sorted(r[0] for r in employees.select("extracted_at").distinct().collect()):
        snapshots.run_employee_history(employees.filter(F.col("extracted_at") == F.lit(at)), HistoryStore(spark, root), at)
    got = HistoryStore(spark, root).latest().select("employee_id", "valid_from", "valid_to")
    want = snapshots.employee_history(employees).select("employee_id", "valid_from", "valid_to")
    key = lambda r: (r[0], r[1], r[2] or dt.datetime.max)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_current_records_upserted_per_extract_equal_bulk(spark, sf001):
    from cairn.plans import payroll
    from cairn.sources import read_table

    raw = read_table(spark, sf001, "payroll_lines")
    stamps = sorted(r[0] for r in raw.select(F.to_date("extracted_at")).distinct().collect())
    cuts = [stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]]
    day = F.to_date("extracted_at")
    batches = [raw.filter(day <= cuts[0]), raw.filter((day > cuts[0]) & (day <= cuts[1])), raw.filter(day > cuts[1])]
    root = os.path.join(tempfile.mkdtemp(prefix="cairn-current-"), "records")
    for i, b in enumerate(batches):
        payroll.run_current_records(b, HistoryStore(spark, root), f"{i:03d}")
    payroll.run_current_records(batches[1], HistoryStore(spark, root), "001")  # replay: skipped
    got = HistoryStore(spark, root).latest().select("record_id", "extracted_at", "modified_at")
    want = payroll.current_records(raw).select("record_id", "extracted_at", "modified_at")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
