"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when it is empty after trimming."""
    trimmed = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(trimmed != "", trimmed)


def norm_id(c: Column | str) -> Column:
    """Identifier normal form used by crosswalk lookups: trimmed, upper case."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def squash_upper(c: Column | str) -> Column:
    """Remove all white space and fold to upper case (plates, article names)."""
    return F.upper(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\s+", ""))
