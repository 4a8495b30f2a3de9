"""Write small raw tables, built by a test, into a fresh landing folder."""

import os
import tempfile

from cairn.sources.tables import RAW_SCHEMAS


def land(spark, tables):
    root = tempfile.mkdtemp(prefix="cairn-landing-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
