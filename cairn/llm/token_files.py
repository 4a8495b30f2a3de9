"""Document lengths in flat token files.

Such a file holds the token ids of many documents one after another, each
document closed by an end-of-document id, and no index.  Its blocks are scanned
in parallel for that id; a running maximum and sum over the blocks then tell
where the document that a block begins with has begun, and its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCAN_BYTES = 1 << 20


def document_lengths(spark: SparkSession, folder: str, end_id: int, token_type: str = "uint16", block_bytes: int = 64 << 20) -> DataFrame:
    """Find all documents in the token files (``*.tokens``) of a folder.

    Returns for each file, number (0 for the first document of a file),
    first_token, n_tokens (without the end id) and closed, which is false only
    for tokens after the last end id of a file.  token_type is the numpy type
    of an id.  An empty file has no documents; two end ids in a row hold an
    empty one.  The folder is a URI that all executors can read.
    """
    width = np.dtype(token_type).itemsize
    block = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("length") / width).cast("long").alias("size"))
    blocks = files.where("size > 0").select("file", "size", F.explode(F.expr(f"sequence(0L, size - 1, {block}L)")).alias("first"))
    scanned = blocks.repartition(F.col("file"), F.col("first")).mapInArrow(_scan(folder, end_id, np.dtype(token_type), block), "file string, size long, first long, ends array<int>")

    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scanned = scanned.withColumns(
        {
            "begun": F.coalesce(F.max(F.when(F.size("ends") > 0, F.col("first") + F.element_at("ends", -1) + 1)).over(before), F.lit(0)),
            "number": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        }
    )
    last = F.col("first") + block >= F.col("size")
    rest = F.when(last & (F.coalesce(F.col("first") + F.try_element_at("ends", F.lit(-1)) + 1, "begun") < F.col("size")), F.array((F.col("size") - F.col("first")).cast("int")))
    found = scanned.select("file", "size", "first", "begun", "number", "ends", F.posexplode(F.concat("ends", F.coalesce(rest, F.array().cast("array<int>")))).alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("begun")).otherwise(F.col("first") + F.get("ends", F.col("k") - 1) + 1)
    return found.select(
        "file",
        (F.col("number") + F.col("k")).alias("number"),
        start.alias("first_token"),
        (F.col("first") + F.col("end") - start).alias("n_tokens"),
        (F.col("k") < F.size("ends")).alias("closed"),
    )


def _scan(folder: str, end_id: int, kind: np.dtype, block: int):
    """Positions of the end id within each block, read a piece at a time."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ends = [np.zeros(0, dtype=np.int32)]
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    stop = min(row["first"] + block, row["size"])
                    for at in range(row["first"], stop, SCAN_BYTES):
                        tokens = np.frombuffer(file.read_at(min(SCAN_BYTES, stop - at) * kind.itemsize, at * kind.itemsize), dtype=kind)
                        ends.append((np.flatnonzero(tokens == end_id) + (at - row["first"])).astype(np.int32))
                yield pa.RecordBatch.from_pydict({"file": [row["file"]], "size": [row["size"]], "first": [row["first"]], "ends": pa.array([np.concatenate(ends)], pa.list_(pa.int32()))})

    return scan
