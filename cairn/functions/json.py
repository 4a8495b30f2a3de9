"""JSON payload building and local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Oslo"


def json_payload(*fields: Column, keep_nulls: bool = False) -> Column:
    """JSON object text of the given (aliased) columns, dropping NULL fields unless asked to keep them."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false" if keep_nulls else "true"})


def to_local(ts_utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall-clock timestamp to the wall-clock time of a zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc.cast("timestamp_ntz"))


def flatten_paths(df, text_col: str, spec: dict[str, tuple[str, str]], keep_raw: bool = True):
    """Typed columns pulled out of JSON text by path, parsing each value once.

    ``spec`` maps an output column to a (JSON path, Spark type) pair such as
    ``("$.details.level", "int")`` or ``("$.tags[0]", "string")``.  Paths are
    case-sensitive; a missing path, malformed JSON or a value of another
    shape gives NULL.  The parsed value is a column of its own, so the text is
    parsed once however many paths are read.
    """
    parsed = df.withColumn("_v", F.try_parse_json(F.col(text_col)))
    cols = [F.try_variant_get(F.col("_v"), path, dtype).alias(name) for name, (path, dtype) in spec.items()]
    out = parsed.select(*df.columns, *cols)
    return out if keep_raw else out.drop(text_col)
