"""Jobs on the landed API pages of the foreign branch's ERP.

The pages are turned into typed records, and every version of a record is kept:
a changed voucher or a renamed project doesn't replace what was known before.
Reports use the newest versions.  The star gives each fact the version of a
dimension's member that was valid on the fact's day.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.keys import surrogate_key
from cairn.operators.history import HistoryStore, apply_backlog, current_rows, replay_by_check
from cairn.plans.warehouse import build_root
from cairn.sources import read_table
from cairn.sources.landing import Stream, extract_records, has_records, last_good_fetches

MONEY = "decimal(20,4)"

STREAMS = {
    "accounts": Stream({"account_number": ("accountNo", "string"), "account_name": ("description", "string"), "is_active": ("active", "boolean")}),
    "account_map": Stream({"account_number": ("accountNo", "string"), "mapped_name": ("accountName", "string"), "account_group": ("accountGroup", "string")}),
    "projects": Stream({"project_id": ("id", "bigint"), "project_number": ("projectNo", "string"), "project_name": ("name", "string"), "status": ("status", "string")}),
    "work_orders": Stream(
        {
            "work_order_id": ("id", "bigint"),
            "work_order_number": ("workOrderNo", "string"),
            "project_number": ("projectNo", "string"),
            "work_order_name": ("name", "string"),
            "created_on": ("created", "date"),
        }
    ),
    "work_order_rows": Stream(
        {"row_id": ("id", "bigint"), "article": ("article", "string"), "quantity": ("quantity", MONEY), "price": ("price", MONEY)}, parent=("work_order_id", "bigint")
    ),
    "booked_hours": Stream(
        {
            "booking_id": ("id", "bigint"),
            "employee_number": ("employeeNo", "string"),
            "time_code": ("timeCode", "string"),
            "project_number": ("projectNo", "string"),
            "work_date": ("date", "date"),
            "hours": ("hours", MONEY),
        }
    ),
    "customer_invoices": Stream(
        {
            "invoice_id": ("id", "bigint"),
            "invoice_number": ("invoiceNumber", "string"),
            "customer_number": ("customer.no", "string"),
            "customer_name": ("customer.name", "string"),
            "project_number": ("projectNo", "string"),
            "invoice_date": ("invoiceDate", "date"),
            "amount": ("amount", MONEY),
        }
    ),
    "voucher_rows": Stream(
        {
            "voucher_id": ("id", "string"),
            "changed_at": ("changed", "timestamp_ntz"),
            "voucher_number": ("voucherNumber", "string"),
            "account_number": ("accountNo", "string"),
            "project_number": ("projectNo", "string"),
            "ledger_date": ("ledgerDate", "date"),
            "amount": ("amount", MONEY),
            "description": ("text", "string"),
        }
    ),
}

#: What tells the records of a stream apart, where it isn't the first field.
_KEYS = {"projects": "project_number"}


def _key_of(stream: str) -> str:
    return _KEYS.get(stream, next(iter(STREAMS[stream].fields)))


def _each(work: Callable, items: Iterable, parallelism: int = 4) -> list:
    """Run independent Spark jobs side by side."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(work, items))


def land_api_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every stream as a table of typed records and count what came.

    One row per stream: its table, the pages with records, the fetches that
    failed, the records and, for records fetched per parent, their parents.  Of
    a page that was fetched again the last good fetch counts, so fetching it
    once more changes nothing.
    """
    root = os.path.join(build_root(spark), f"erp-records-{uuid.uuid4().hex[:12]}")
    pages = read_table(spark, base_dir, "erp_pages")
    good = last_good_fetches(pages)

    def land(name: str) -> tuple:
        path = os.path.join(root, name)
        extract_records(good, name, STREAMS[name]).write.mode("errorifexists").parquet(path)
        parent = STREAMS[name].parent
        found = spark.read.parquet(path).agg(F.count("*").alias("records"), F.count_distinct(parent[0] if parent else F.lit(None)).alias("parents")).first()
        return name, path, found["records"], found["parents"] if parent else None

    landed = spark.createDataFrame(_each(land, STREAMS), "stream string, path string, records bigint, parents bigint")
    is_good = has_records(F.col("body"))
    fetched = pages.groupBy("stream").agg(
        F.count_distinct(F.when(is_good, F.struct("parent_id", "page_no"))).alias("pages"), F.count_if(~is_good).alias("failed_fetches")
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("pages", "failed_fetches")]
    return landed.join(fetched, "stream", "left").select("stream", "path", *counts, "records", "parents")


def keep_versions(spark: SparkSession, pages: DataFrame, stream: str, root: str, batch_id: str) -> DataFrame:
    """Apply a batch of pages to the kept versions of a stream in a folder, and return them all.

    A record opens a version when it is new or has changed, at the time of the
    change if the ERP tells it, else of the fetch.  A batch that has been
    applied is skipped.
    """
    rows = extract_records(pages, stream, STREAMS[stream])
    seen_at = F.coalesce("changed_at", F.lit("1900-01-01").cast("timestamp_ntz")) if "changed_at" in rows.columns else F.col("fetched_at")
    rows = rows.withColumn("seen_at", seen_at)
    tracked = [name for name in rows.columns if name not in (_key_of(stream), "changed_at", "fetched_at", "seen_at")]
    newest = [F.col("fetched_at").desc(), *[F.col(name) for name in tracked]]
    store = HistoryStore(spark, os.path.join(root, stream))
    store.apply(batch_id, lambda current: apply_backlog(current, rows, [_key_of(stream)], "seen_at", tracked, newest))
    return store.latest()


def _kept(spark: SparkSession, base_dir: str, streams: Iterable[str]) -> dict[str, DataFrame]:
    """All versions of the streams, kept in a new folder."""
    root = os.path.join(build_root(spark), f"erp-history-{uuid.uuid4().hex[:12]}")
    pages = read_table(spark, base_dir, "erp_pages")
    return dict(_each(lambda name: (name, keep_versions(spark, pages, name, root, "first")), streams))


def kept_versions(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All versions of every stream's records, for the jobs that begin with them."""
    return _kept(spark, base_dir, STREAMS)


def erp_project_ledger(spark: SparkSession, base_dir: str, versions: dict[str, DataFrame] | None = None) -> DataFrame:
    """Vouchers and their amount by month, project and account group.

    A voucher counts once, as it was last changed; its earlier versions are
    kept.  Vouchers without a valid ledger date are left out; those without a
    project, or with an account that the mapping sheet doesn't place, form
    groups of their own.
    """
    kept = versions or _kept(spark, base_dir, ["voucher_rows", "account_map"])
    vouchers = current_rows(kept["voucher_rows"]).where("ledger_date is not null")
    placed = vouchers.join(current_rows(kept["account_map"]).select("account_number", "account_group"), "account_number", "left")
    return placed.groupBy(F.trunc("ledger_date", "month").alias("month"), "project_number", "account_group").agg(
        F.count("*").alias("vouchers"), F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY).alias("amount")
    )


def erp_unbilled_work(spark: SparkSession, base_dir: str, versions: dict[str, DataFrame] | None = None) -> DataFrame:
    """Work done, hours booked and amounts invoiced by project and month, and what is still to be invoiced.

    Work counts in the month its order was created, at quantity times price.
    ``unbilled`` adds up work less invoices over the project's months so far.
    Each source is summed before they are put together, so none multiplies
    another.  Rows without a valid date, or of an unknown order, are left out.
    """
    streams = ["work_orders", "work_order_rows", "booked_hours", "customer_invoices"]
    versions = versions or _kept(spark, base_dir, streams)
    kept = {name: current_rows(versions[name]) for name in streams}
    work = kept["work_order_rows"].join(kept["work_orders"].select("work_order_id", "project_number", "created_on"), "work_order_id")

    def measure(rows: DataFrame, day: str, name: str, amount: Column) -> DataFrame:
        return rows.where(F.col(day).isNotNull()).select("project_number", F.trunc(day, "month").alias("month"), F.coalesce(amount, F.lit(0)).alias(name))

    parts = [
        measure(work, "created_on", "work_value", F.col("quantity").cast("decimal(18,4)") * F.col("price").cast("decimal(18,4)")),
        measure(kept["booked_hours"], "work_date", "hours", F.col("hours")),
        measure(kept["customer_invoices"], "invoice_date", "invoiced", F.col("amount")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    months = stacked.groupBy("project_number", "month").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("work_value", "hours", "invoiced")])
    so_far = Window.partitionBy("project_number").orderBy("month")
    unbilled = F.sum(F.col("work_value") - F.col("invoiced")).over(so_far)
    return months.select("project_number", "month", *[F.col(name).cast(MONEY).alias(name) for name in ("work_value", "hours", "invoiced")], unbilled.cast(MONEY).alias("unbilled"))


@dataclass(frozen=True)
class Fact:
    stream: str
    key: str
    day: str
    #: Dimension -> the fact's column with the member's number.
    members: dict[str, str]


#: Dimension -> the number of its members.
DIMENSIONS = {
    "dim_account": "account_number",
    "dim_account_mapping": "account_number",
    "dim_project": "project_number",
    "dim_work_order": "work_order_id",
    "dim_customer": "customer_number",
    "dim_employee": "employee_number",
    "dim_time_code": "time_code",
    "dim_article": "article",
}
FACTS = {
    "fct_vouchers": Fact("voucher_rows", "voucher_id", "ledger_date", {name: DIMENSIONS[name] for name in ("dim_account", "dim_account_mapping", "dim_project")}),
    "fct_booked_hours": Fact("booked_hours", "booking_id", "work_date", {name: DIMENSIONS[name] for name in ("dim_employee", "dim_time_code", "dim_project")}),
    "fct_invoices": Fact("customer_invoices", "invoice_id", "invoice_date", {name: DIMENSIONS[name] for name in ("dim_customer", "dim_project")}),
    "fct_work_order_rows": Fact("work_order_rows", "row_id", "created_on", {name: DIMENSIONS[name] for name in ("dim_work_order", "dim_article", "dim_project")}),
}


def key_name(dimension: str) -> str:
    return dimension.removeprefix("dim_") + "_key"


def dimension_versions(versions: DataFrame, dimension: str, facts: list[DataFrame]) -> DataFrame:
    """The versions of a dimension's members, each with a key of its own.

    Members that only facts mention are added without attributes, the missing
    number included, so every fact finds one.
    """
    number = DIMENSIONS[dimension]
    mentioned = reduce(DataFrame.unionByName, [fact.select(number) for fact in facts]).distinct()
    known = versions.select(F.col(number).alias("_known")).distinct()
    new = mentioned.join(known, F.col(number).eqNullSafe(F.col("_known")), "left_anti")
    members = versions.unionByName(new.withColumn("is_current", F.lit(True)), allowMissingColumns=True)
    return members.select(surrogate_key(number, "valid_from").alias(key_name(dimension)), "*")


def with_member_key(fact: DataFrame, members: DataFrame, dimension: str, day: str) -> DataFrame:
    """Add the key of the member's version that was valid at the end of the fact's day.

    Facts from before the first version get that one, those without a day the
    current one.
    """
    number, key = DIMENSIONS[dimension], key_name(dimension)
    first = F.min("valid_from").over(Window.partitionBy(number))
    spans = members.select(F.col(number).alias("_number"), key, F.when(F.col("valid_from") > first, F.col("valid_from")).alias("_from"), F.col("valid_to").alias("_to"))
    until = F.coalesce(F.date_add(day, 1), F.lit("9999-12-31").cast("date")).cast("timestamp_ntz")
    valid = (F.col("_from").isNull() | (F.col("_from") < until)) & (F.col("_to").isNull() | (F.col("_to") >= until))
    return fact.join(spans, fact[number].eqNullSafe(F.col("_number")) & valid, "left").drop("_number", "_from", "_to")


def star_tables(kept: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Eight dimensions with all versions and four facts with current rows, from the kept versions of each stream."""
    record = ["fetched_at", "seen_at"]
    facts = {name: current_rows(kept[fact.stream]).drop(*record, "valid_from", "valid_to", "is_current") for name, fact in FACTS.items()}
    orders = current_rows(kept["work_orders"]).select("work_order_id", "project_number", "created_on")
    facts["fct_work_order_rows"] = facts["fct_work_order_rows"].join(orders, "work_order_id", "left")

    invoices = facts["fct_invoices"].where("customer_number is not null and invoice_date is not null").select("customer_number", "customer_name", F.col("invoice_date").cast("timestamp_ntz").alias("seen_at"))
    versions = {
        "dim_account": kept["accounts"],
        "dim_account_mapping": kept["account_map"],
        "dim_project": kept["projects"],
        "dim_work_order": kept["work_orders"],
        "dim_customer": replay_by_check(invoices, ["customer_number"], "seen_at", ["customer_name"], [F.col("customer_name")]),
    }
    nobody = kept["accounts"].select("valid_from", "valid_to", "is_current").where(F.lit(False))
    tables = {}
    for name, number in DIMENSIONS.items():
        using = [facts[fact] for fact, spec in FACTS.items() if name in spec.members]
        known = versions[name].drop(*record) if name in versions else nobody.withColumn(number, F.lit(None).cast("string"))
        tables[name] = dimension_versions(known, name, using)
    for name, spec in FACTS.items():
        keyed = reduce(lambda fact, dimension: with_member_key(fact, tables[dimension], dimension, spec.day), spec.members, facts[name])
        keys = [f"{name.removeprefix('fct_')}_key", *map(key_name, spec.members)]
        tables[name] = keyed.withColumn(keys[0], surrogate_key(spec.key)).select(*keys, *facts[name].columns)
    return tables


def erp_sync_star(spark: SparkSession, base_dir: str, versions: dict[str, DataFrame] | None = None) -> DataFrame:
    """Keep the ERP's records and publish the star made from them; one row per table.

    Dimensions hold every version of their members.  A fact points to the one
    that was valid on its day, so old vouchers keep the project name and the
    account group of their time.
    """
    kept = versions or kept_versions(spark, base_dir)
    root = os.path.join(build_root(spark), f"erp-star-{uuid.uuid4().hex[:12]}")

    def publish(item: tuple[str, DataFrame]) -> tuple:
        name, table = item
        path = os.path.join(root, name)
        table.write.mode("errorifexists").parquet(path)
        counts = spark.read.parquet(path).agg(F.count("*").alias("rows"), F.count_distinct(table.columns[0]).alias("keys")).first()
        return name, "dimension" if name in DIMENSIONS else "fact", path, counts["rows"], counts["keys"]

    return spark.createDataFrame(_each(publish, star_tables(kept).items()), "table_name string, kind string, path string, rows bigint, distinct_keys bigint")
