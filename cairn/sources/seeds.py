"""Small lookup CSVs (seeds) with a header row.

Header names are cleaned: a leading byte-order mark is removed and dots
become underscores, so every column can be referenced by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_seed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    df = reader.schema(schema).csv(path) if schema else reader.csv(path)
    clean = [c.lstrip("﻿").strip().replace(".", "_") for c in df.columns]
    return df.toDF(*clean)
