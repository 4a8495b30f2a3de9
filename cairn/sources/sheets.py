"""Spreadsheet sheets as cell tables, split into side-by-side tables.

A sheet arrives as cells ``(file, sheet, row, col, value)`` with the header
in row 0.  Several tables may sit side by side, separated by one or more
columns whose header cell is blank or absent.  Each table gets the name
``<sheet>_table_<n>`` (n from 1, left to right); a sheet holding one table
keeps its own name.  When a sheet is split, rows whose cells are all empty
are dropped (and so are tables left without rows), and a header is cut at
its first dot when that stem is unique within its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHEET = ["file", "sheet"]


def _blank(c):
    return c.isNull() | (F.trim(c) == "")


def split_sheet_tables(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Long form ``(file, sheet, table_name, row, column_name, value)`` of every split table."""
    headers = cells.filter((F.col("row") == header_row) & ~_blank(F.col("value"))).select(
        *SHEET, "col", F.trim("value").alias("header")
    )
    w = Window.partitionBy(*SHEET).orderBy("col")
    headers = headers.withColumn(
        "_start", F.when((F.col("col") - F.lag("col").over(w)).isNull() | (F.col("col") - F.lag("col").over(w) > 1), 1).otherwise(0)
    ).withColumn("table_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_sheet = Window.partitionBy(*SHEET)
    headers = headers.withColumn("_tables", F.max("table_no").over(per_sheet))
    stem = F.split_part(F.col("header"), F.lit("."), F.lit(1))
    headers = headers.withColumn("_stem", stem).withColumn(
        "_stem_n", F.count(F.lit(1)).over(Window.partitionBy(*SHEET, "table_no", "_stem"))
    )
    split = F.col("_tables") > 1
    headers = headers.select(
        *SHEET,
        "col",
        "table_no",
        split.alias("split"),
        F.when(split & (F.col("_stem_n") == 1) & F.col("header").contains("."), F.col("_stem"))
        .otherwise(F.col("header"))
        .alias("column_name"),
        F.when(split, F.concat(F.col("sheet"), F.lit("_table_"), F.col("table_no").cast("string")))
        .otherwise(F.col("sheet"))
        .alias("table_name"),
    )
    data = cells.filter(F.col("row") != header_row)
    body = data.join(headers, [*SHEET, "col"], "inner")
    filled = Window.partitionBy(*SHEET, "table_no", "row")
    body = body.withColumn("_filled", F.max(F.when(~_blank(F.col("value")), 1).otherwise(0)).over(filled))
    body = body.filter(~F.col("split") | (F.col("_filled") == 1))
    return body.select(*SHEET, "table_name", "row", "column_name", "value")
