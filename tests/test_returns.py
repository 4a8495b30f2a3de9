"""Returned safety cases and the archive of delivered events; all rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from cairn.plans.returns import CaseReturns
from cairn.sources.tables import RAW_SCHEMAS


def _cases(spark, rows):
    full = [(k, None, "", text, None, None, None, status, [], [(None, "Cleaned https://files/1 up")], "Ann", at) for k, status, text, at in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["incidents"])


def test_deliveries_are_kept_until_the_content_changes(spark, tmp_path):
    day = [datetime(2025, 1, k) for k in range(1, 9)]
    at = [F.lit(str(x)).cast("timestamp_ntz") for x in day]
    created = spark.createDataFrame([(1,), (2,), (3,)], "case_id bigint")
    returns = CaseReturns(spark, str(tmp_path / "returns"))
    returns.stage("1", _cases(spark, [(1, "Pending", "a https://x/y", day[0]), (2, "Pending", "b", day[0]), (9, "Pending", "not ours", day[0])]), created, at[1])
    assert {(row.case_id, row.status_code, row.description, row.actions_text) for row in returns.undelivered().collect()} == {(1, 0, "a", "Cleaned  up"), (2, 0, "b", "Cleaned  up")}

    sent = returns.undelivered().select("case_id", "content_hash", at[2].alias("delivered_at"), F.lit("SUCCESS").alias("delivery_status"), F.lit("r").alias("delivery_id"), F.lit(None).cast("string").alias("delivery_error"))
    sent = spark.createDataFrame(sent.collect(), sent.schema)
    returns.record("2", sent.where("case_id = 1"))
    returns.stage("3", _cases(spark, [(1, "Pending", "a", day[3]), (2, "Closed", "b", day[3]), (3, "Rejected", None, day[3])]), created, at[4])
    returns.record("4", sent.where("case_id = 2"))  # tells of content that has changed since
    returns.record("4", sent)  # the same batch again
    state = {row.case_id: (row.status_code, row.inserted_at, row.delivered_at) for row in returns.state().collect()}
    assert state == {1: (0, day[1], day[2]), 2: (2, day[4], None), 3: (None, day[4], None)}

    returns.stage("5", _cases(spark, [(1, "Done", "a", day[5])]), created, at[6])
    assert {row.case_id: (row.inserted_at, row.delivered_at, row.delivery_status) for row in returns.state().collect()}[1] == (day[6], None, None)
