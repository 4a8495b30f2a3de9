"""Star schema publication: eight dimensions and four facts with surrogate keys.

Each dimension is the current state of one entity with a surrogate key that
is the MD5 digest of its natural key (``cairn.functions.keys.surrogate_key``).
Facts compute the same digests from their own natural-key columns, so a fact
carries its dimension keys without joining the dimensions, and facts and
dimensions can be published independently and in parallel.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.keys import surrogate_key
from cairn.functions.text import blank_to_null, squash_upper
from cairn.plans import fleet, finance, haulage, payroll, reports, workforce
from cairn.plans.warehouse import build_root
from cairn.sources import read_table


def _key(name: str, *cols: Column | str) -> Column:
    return surrogate_key(*cols).alias(name)


def star_tables(spark: SparkSession, base_dir: str, **built: DataFrame) -> dict[str, DataFrame]:
    """The dimensions (``dim_*``) and facts (``fct_*``) of the star.

    ``built`` holds results of other jobs, by the job's name, and the current
    payroll ``records``, as far as they are already built.
    """

    def result(job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return built[job.__name__] if job.__name__ in built else job(spark, base_dir)

    ledger = read_table(spark, base_dir, "ledger_balances")
    lines = haulage.current_lines(read_table(spark, base_dir, "work_order_lines"))
    pl = payroll.payroll_lines_of(spark, base_dir, records=built.get("records"))

    dims = {
        "dim_employee": result(workforce.employee_master).select(
            _key("employee_key", "employee_id"), "*"
        ),
        "dim_customer": read_table(spark, base_dir, "receivables")
        .groupBy("customer_id")
        .agg(F.min("invoice_date").alias("first_invoice_date"), F.max("invoice_date").alias("last_invoice_date"))
        .select(_key("customer_key", "customer_id"), "*"),
        "dim_project": result(reports.project_master).drop("project_key").select(
            _key("project_key", "company_id", "project_number"), "*"
        ),
        "dim_task": result(payroll.task_project_resolution).select(
            _key("task_key", "company_id", "task_number"), "*"
        ),
        "dim_account": ledger.filter(F.col("account").isNotNull())
        .select("company_id", "account")
        .distinct()
        .select(
            _key("account_key", "company_id", "account"),
            "company_id",
            "account",
            F.when(F.col("account") >= finance.COST_ACCOUNT_FROM, "cost").otherwise("income").alias("account_class"),
        ),
        "dim_vehicle": result(fleet.vehicle_master).select(_key("vehicle_key", "vin"), "*"),
        "dim_article": lines.select(squash_upper(F.col("article")).alias("article_code"), "article", "unit")
        .groupBy("article_code")
        .agg(F.min("article").alias("article_name"), F.sort_array(F.collect_set("unit")).alias("units"))
        .select(_key("article_key", "article_code"), "*"),
        "dim_time_code": pl.groupBy(F.col("type").alias("type_id"), F.col("time_code"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            _key("time_code_key", "type_id", "time_code"),
            "type_id",
            "time_code",
            payroll.hour_category(F.col("type_id")).alias("category"),
        ),
    }
    registry = fleet.registry_current(read_table(spark, base_dir, "vehicles")).select(
        F.col("vehicle_id").alias("_vid"), F.col("vin").alias("_vin")
    )
    facts = {
        "fct_hours": result(payroll.time_ledger).select(
            _key("employee_key", "employee_number"),
            _key("project_key", "company_id", "project_number"),
            _key("task_key", "company_id", "task_number"),
            _key("time_code_key", "type_id", "time_code"),
            "*",
        ),
        "fct_invoices": result(finance.invoice_payment_status).select(
            _key("customer_key", "customer_id"), "*"
        ),
        "fct_vouchers": finance.current_balances(
            ledger,
            ["project_account", "task_account"],
            ["feed", "company_id", "project_number", "task_number", "account", "period"],
        ).select(
            _key("account_key", "company_id", "account"),
            _key("project_key", "company_id", blank_to_null(F.col("project_number"))),
            "feed", "company_id", "unit_id", "project_number", "task_number", "account", "period",
            "amount_period", "amount_ytd", "amount_acc", "updated_at",
        ),
        "fct_work_orders": lines.join(registry, lines.vehicle_id == registry._vid, "left").select(
            _key("vehicle_key", "_vin"),
            _key("article_key", squash_upper(F.col("article"))),
            "line_id", "work_order_id", "project_number", "work_date", "article", "vehicle_id", "route", "unit",
            "quantity", "price", "settlement", "disposal_cost", "modified_at",
        ),
    }
    return {**dims, **facts}


# What facts know of the members of a dimension: dimension -> (key, its natural columns, fact -> that fact's columns).
FACT_MEMBERS = {
    "dim_employee": ("employee_key", ["employee_id"], {"fct_hours": ["employee_number"]}),
    "dim_customer": ("customer_key", ["customer_id"], {"fct_invoices": ["customer_id"]}),
    "dim_project": (
        "project_key",
        ["company_id", "project_number"],
        {"fct_hours": ["company_id", "project_number"], "fct_vouchers": ["company_id", "project_number"]},
    ),
    "dim_task": ("task_key", ["company_id", "task_number"], {"fct_hours": ["company_id", "task_number"]}),
    "dim_account": ("account_key", ["company_id", "account"], {"fct_vouchers": ["company_id", "account"]}),
    "dim_vehicle": ("vehicle_key", [], {"fct_work_orders": []}),
    "dim_time_code": ("time_code_key", ["type_id", "time_code"], {"fct_hours": ["type_id", "time_code"]}),
}


def missing_members(dimension: DataFrame, key: str, natural: list[str], facts: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Members that only facts mention, NULL keys included, with what the facts tell of them."""
    seen = [
        fact.select(key, *[F.col(own).cast(dimension.schema[name].dataType).alias(name) for name, own in zip(natural, columns)])
        for fact, columns in facts
    ]
    members = reduce(DataFrame.unionByName, seen).groupBy(key).agg(F.count(F.lit(1)).alias("_facts"), *[F.min(name).alias(name) for name in natural])
    new = members.drop("_facts").join(dimension.select(key), key, "left_anti")
    return dimension.filter(F.lit(False)).unionByName(new, allowMissingColumns=True)


def group_star(spark: SparkSession, base_dir: str, parallelism: int = 4, **built: DataFrame) -> DataFrame:
    """Publish the star under a fresh folder of the build location; one row per table.

    The tables are independent (keys are digests, not lookups), so up to
    ``parallelism`` of them are written at once.  Members that only the facts
    mention are then added to their dimensions, so every key of a fact is found.
    """
    root = os.path.join(build_root(spark), f"star-{uuid.uuid4().hex[:12]}")

    def path(name: str) -> str:
        return os.path.join(root, name)

    def publish(item: tuple[str, DataFrame]) -> None:
        item[1].write.mode("errorifexists").parquet(path(item[0]))

    def complete(name: str) -> None:
        key, natural, facts = FACT_MEMBERS[name]
        known = [(spark.read.parquet(path(fact)), columns) for fact, columns in facts.items()]
        missing_members(spark.read.parquet(path(name)), key, natural, known).write.mode("append").parquet(path(name))

    def summary(name: str) -> tuple:
        written = spark.read.parquet(path(name))
        counts = written.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(written.columns[0]).alias("k")).first()
        return (name, "dimension" if name.startswith("dim_") else "fact", path(name), counts["n"], counts["k"])

    tables = star_tables(spark, base_dir, **built)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for step, items in ((publish, tables.items()), (complete, FACT_MEMBERS)):
            list(pool.map(step, items))
        rows = list(pool.map(summary, tables))
    return spark.createDataFrame(rows, "table_name string, kind string, path string, rows bigint, distinct_keys bigint")
