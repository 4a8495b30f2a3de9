"""Return sync: what became of the safety cases that the integration has created.

The field system gets a case's status, actions and description back.  Two
writers share the state: one stages the cases whose content is new or has
changed, the other notes what was delivered.  Both go through ``CaseReturns``,
so neither overwrites the other's fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.history import DELIVERY_FIELDS, HistoryStore, stage_changes
from cairn.plans import safety

#: Status codes of the field system for each case status.
STATUS_CODES = {"Pending": 0, "InProgress": 1, "Done": 1, "Approved": 1, "Closed": 2}
CONTENT = ["status_code", "actions_text", "description"]
_STATE = (
    "case_id bigint, status_code int, actions_text string, description string, content_hash string, inserted_at timestamp_ntz, "
    "updated_at timestamp_ntz, delivered_at timestamp_ntz, delivery_status string, delivery_id string, delivery_error string"
)


def return_status(status: Column) -> Column:
    code = F.lit(None).cast("int")
    for name, number in STATUS_CODES.items():
        code = F.when(status == name, F.lit(number)).otherwise(code)
    return code


def returned_content(incidents: DataFrame) -> DataFrame:
    """What is returned of each case's latest extract; links to attachments are left out of texts."""
    description = F.trim(F.regexp_replace("description", safety.LINK_PATTERN, ""))
    return safety.current_cases(incidents).select("case_id", return_status(F.col("status")).alias("status_code"), safety.executed_actions(F.col("actions")).alias("actions_text"), description.alias("description"))


class CaseReturns:
    """The state of all returned cases in a folder; batch ids have to sort in their order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = HistoryStore(spark, root)

    def state(self) -> DataFrame:
        state = self.store.open_versions()
        return state if state is not None else self.spark.createDataFrame([], _STATE)

    def stage(self, batch_id: str, incidents: DataFrame, created: DataFrame, run_ts: Column) -> None:
        """Stage extracted cases that the integration has created (``case_id``) and whose content is new or changed.

        A changed case gets a new insert time and loses its delivery fields, so
        it is delivered again; all others keep theirs.
        """
        cases = returned_content(incidents).join(created.select("case_id").distinct(), "case_id", "left_semi")
        self.store.apply(batch_id, lambda _: stage_changes(self.state(), cases, "case_id", CONTENT, run_ts, on_change="reset"))

    def undelivered(self) -> DataFrame:
        """What is to be sent: staged cases without a successful delivery."""
        return self.state().where("delivery_status is null or delivery_status != 'SUCCESS'")

    def record(self, batch_id: str, results: DataFrame) -> None:
        """Note deliveries: ``case_id``, the ``content_hash`` that was sent and the delivery fields.

        The result for content that has changed since is left out, as the new
        content is still to be sent.
        """
        state = self.state().alias("s")
        sent = results.select("case_id", "content_hash", *DELIVERY_FIELDS).dropDuplicates(["case_id", "content_hash"]).alias("r")
        joined = state.join(sent, ["case_id", "content_hash"], "left")
        has_result = F.coalesce(F.col("r.delivery_status"), F.col("r.delivery_error")).isNotNull()
        noted = {name: F.when(has_result, F.col(f"r.{name}")).otherwise(F.col(f"s.{name}")) for name in DELIVERY_FIELDS}
        columns = [noted[name].alias(name) if name in noted else F.col(name) for name in self.state().columns]
        self.store.apply(batch_id, lambda _: joined.select(*columns))
