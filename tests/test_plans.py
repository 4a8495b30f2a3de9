"""Plan shape of every batch job: no Cartesian or nested-loop joins, no window
without a partition key (which would run in one task), no Python evaluation."""

import os

import pytest

from cairn.jobs import JOBS

SKIP = {"warehouse_build", "replicate_source_tables", "copy_count_check"}
FORBIDDEN = {
    "CartesianProductExec",
    "BroadcastNestedLoopJoinExec",
    "BatchEvalPythonExec",
    "ArrowEvalPythonExec",
    "MapInPandasExec",
}


def _nodes(plan):
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.inputPlan())
        return
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
    if hasattr(plan, "subqueries"):
        subs = plan.subqueries()
        for i in range(subs.size()):
            yield from _nodes(subs.apply(i))


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n not in SKIP and not n.startswith("stream_")))
def test_plan_shape(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        kind = node.getClass().getSimpleName()
        assert kind not in FORBIDDEN, f"{name}: {kind}"
        if kind == "WindowExec":
            assert not node.partitionSpec().isEmpty(), f"{name}: window without partition key"


def test_walker_flags_bad_shapes(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    kinds = [n.getClass().getSimpleName() for n in _nodes(df._jdf.queryExecution().executedPlan())]
    windows = [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if n.getClass().getSimpleName() == "WindowExec"]
    assert windows and windows[0].partitionSpec().isEmpty()
    cross = spark.range(3).crossJoin(spark.range(4).withColumnRenamed("id", "j"))
    kinds = {n.getClass().getSimpleName() for n in _nodes(cross._jdf.queryExecution().executedPlan())}
    assert kinds & {"CartesianProductExec", "BroadcastNestedLoopJoinExec"}
