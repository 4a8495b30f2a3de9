"""Write-once output folders with commit markers.

Every attempt at writing a unit of output (a micro-batch, a history batch, a
load) goes to a new folder ``<root>/<unit>/attempt=<id>``, which holds one
table or several.  Only after all of them are written is the marker
``<root>/_committed/<unit>~<id>`` created.  Readers use committed attempts
only, one per unit, so a retried or stopped attempt is never read, tables of
one unit appear together, and nothing already written is replaced or deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_committed"


def shared_root(spark: SparkSession, name: str) -> str:
    """A folder for outputs that the driver and all executors share.

    It lies in the ``spark.checkpoint.dir`` that the cluster names, else in the
    context's checkpoint directory.  Only a local session may do without both
    and use its SQL warehouse directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, name)


class AttemptLog:
    """Units are named ``<key>=<value>``; the key becomes a column when they are read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def committed(self) -> dict[str, str]:
        """Unit -> folder of its committed attempt (the first by id when a unit has several), from one listing."""
        fs, base = self._fs(os.path.join(self.root, COMMITTED))
        if not fs.exists(base):
            return {}
        out: dict[str, str] = {}
        for name in sorted(status.getPath().getName() for status in fs.listStatus(base)):
            unit, _, attempt = name.rpartition("~")
            out.setdefault(unit, os.path.join(self.root, unit, f"attempt={attempt}"))
        return out

    def write(self, unit: str, partition_by: Mapping[str, str] | None = None, **tables: DataFrame) -> None:
        """Write the named tables of a unit, some in a folder for each value of a column, and commit them together."""
        attempt = uuid.uuid4().hex
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            if name in (partition_by or {}):
                writer = writer.partitionBy(partition_by[name])
            writer.parquet(os.path.join(self.root, unit, f"attempt={attempt}", f"table={name}"))
        fs, marker = self._fs(os.path.join(self.root, COMMITTED, f"{unit}~{attempt}"))
        fs.create(marker, False).close()

    def read(self, table: str, units: list[str] | None = None) -> DataFrame | None:
        """A table of the given units (all when None); None when there are none."""
        done = self.committed()
        paths = [os.path.join(done[u], f"table={table}") for u in sorted(done) if units is None or u in units]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("attempt", "table")
