"""Surrogate keys and content fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str, null_token: str = "") -> Column:
    """MD5 hex digest of the values as text joined by ``-``; NULL counts as ``null_token``."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def fingerprint(*cols: Column | str) -> Column:
    """NULL-safe content hash of several columns of any type.

    The values are serialised as one JSON object with positional field names
    and explicit nulls, so a NULL differs from an empty string and column
    boundaries cannot shift.
    """
    fields = [(F.col(c) if isinstance(c, str) else c).alias(f"c{i}") for i, c in enumerate(cols)]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
