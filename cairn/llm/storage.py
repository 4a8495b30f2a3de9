"""Intermediate tables in a folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    Only a local session, whose executors run in the same process, gets a
    temporary folder where the setting is missing; a cluster has to name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = "file://" + tempfile.mkdtemp(prefix="cairn-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for a new folder; each call gives another one."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def carrying(frame: DataFrame, names: list[str], added: str) -> StructType:
    """The schema of a result that carries columns of a frame along and adds some of its own."""
    return StructType([StructField(name, frame.schema[name].dataType) for name in names] + StructType.fromDDL(added).fields)


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write the rows once and read them from there: later steps neither repeat the work nor lose it with an executor.

    The shuffle files of the step are no longer needed then and are given up.
    """
    spark, cleanup = frame.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = new_folder(spark, label), spark.conf.get(cleanup, None)
    spark.conf.set(cleanup, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.unset(cleanup) if before is None else spark.conf.set(cleanup, before)
    return spark.read.schema(frame.schema).parquet(path)
