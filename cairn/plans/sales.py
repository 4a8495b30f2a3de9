"""Sales workbooks: typed loads of invoice and credit-note rows, and net sales.

Workbook rows arrive as text cells under the workbook's own headers.  A load
maps the headers to the target fields (exact, else case-insensitive),
coerces every value to the target type, rejects rows that miss a required
field, and decides the load status from an error budget.  Net sales put invoice
lines and credit-note lines together with the credit amounts negated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.fields import conform, map_fields
from cairn.operators.loading import load_summary
from cairn.sources import read_table

# Workbook header -> target field, for both invoice and credit-note sheets.
SALES_FIELDS = {
    "Invoice No": "invoice_number",
    "Line": "line_number",
    "Customer": "customer_code",
    "Invoice Date": "posted_date",
    "Due Date": "due_date",
    "Amount": "line_total",
    "Currency": "currency",
}

SALES_SCHEMA = T.StructType([
    T.StructField("invoice_number", T.StringType(), False),
    T.StructField("line_number", T.StringType(), False),
    T.StructField("customer_code", T.StringType(), False),
    T.StructField("posted_date", T.DateType(), False),
    T.StructField("due_date", T.DateType(), True),
    T.StructField("line_total", T.DecimalType(20, 4), False),
    T.StructField("currency", T.StringType(), True, {"maxLength": 3}),
])


def typed_sales_rows(workbook_rows: DataFrame, kind: str) -> DataFrame:
    """Map and coerce workbook rows of one kind ('invoice' or 'credit') with a reject reason."""
    mapped = map_fields(workbook_rows, SALES_FIELDS)
    return conform(mapped, SALES_SCHEMA).withColumn("kind", F.lit(kind))


def invoice_workbook_load(invoices: DataFrame, credits: DataFrame, max_error_rate: float = 0.5) -> DataFrame:
    """Typed invoice and credit-note rows with reject reasons, and each sheet's load status.

    One row per workbook row; ``load_status`` is the status of its sheet
    (``success``, ``partial`` or ``error``).
    """
    parts = []
    for kind, rows in (("invoice", invoices), ("credit", credits)):
        typed = typed_sales_rows(rows, kind)
        status = load_summary(typed, max_error_rate=max_error_rate).select(F.col("status").alias("load_status"))
        parts.append(typed.withColumn("load_status", status.scalar()))
    return parts[0].unionByName(parts[1])


def net_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net amount and gross profit by year and by customer: invoice lines less credit-note lines.

    Lines that were landed twice count once and an unknown profit as 0.
    Customers whose net amount is zero are left out; the year rows
    (``customer_code`` NULL, ``level`` year) hold the totals of all lines.
    """
    lines = read_table(spark, base_dir, "sales_lines").select("line_id", "record_type", "posted_on", "customer_code", "line_total", "gross_profit").distinct()
    credit = F.lower(F.trim("record_type")) == "credit"
    signed = [F.when(credit, -F.col(name)).otherwise(F.col(name)).alias(name) for name in ("line_total", "gross_profit")]
    lines = lines.select(F.year("posted_on").alias("year"), "customer_code", credit.alias("credit"), *signed)
    measures = [
        F.sum("line_total").cast("decimal(20,4)").alias("net_amount"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("decimal(20,4)").alias("net_profit"),
        F.count_if(~F.col("credit")).alias("invoice_lines"),
        F.count_if("credit").alias("credit_lines"),
    ]
    by_customer = lines.groupBy(F.lit("customer").alias("level"), "year", "customer_code").agg(*measures).where("net_amount <> 0")
    by_year = lines.groupBy(F.lit("year").alias("level"), "year").agg(*measures).withColumn("customer_code", F.lit(None).cast("string"))
    return by_year.unionByName(by_customer)


def customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer of the receivables and sales feeds with a key, the latest name and the feeds that know it."""
    billed = read_table(spark, base_dir, "receivables").select(F.trim("customer_id").alias("customer_id"), F.lit("receivables").alias("feed"))
    name = F.nullif(F.trim("customer_name"), F.lit(""))
    sold = read_table(spark, base_dir, "sales_lines").select(
        F.trim("customer_code").alias("customer_id"), F.lit("sales").alias("feed"), F.when(name.isNotNull(), F.struct("posted_on", "line_id", name.alias("name"))).alias("named")
    )
    customers = billed.unionByName(sold, allowMissingColumns=True).where("customer_id != ''").groupBy("customer_id")
    known = customers.agg(F.max("named").alias("latest"), *[F.bool_or(F.col("feed") == feed).alias(f"in_{feed}") for feed in ("receivables", "sales")])
    return known.select("customer_id", F.md5("customer_id").alias("customer_key"), "latest.name", "in_receivables", "in_sales")
