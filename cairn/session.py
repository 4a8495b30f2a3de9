"""Session construction for command-line runs and tests.

Library functions never create a session; they take the caller's.  This helper
only sets the options every job relies on: UTC session time (timestamps in the
feeds are wall-clock values without zone), adaptive query execution with skew
handling, and a checkpoint directory when the cluster has not named one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


# Settings for a large cluster (hundreds of executors, tens of terabytes):
# start from many shuffle partitions and let adaptive execution coalesce them
# to ~256 MB each, split skewed join partitions, read Parquet in 256 MB
# splits, and keep broadcasts to sides measured below 64 MB.
CLUSTER_DEFAULTS: dict[str, str] = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply the large-cluster settings to a running session (only SQL settings)."""
    for key, value in {**CLUSTER_DEFAULTS, **(overrides or {})}.items():
        spark.conf.set(key, value)


def build_session(
    master: str = "local[*]",
    app_name: str = "cairn",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
