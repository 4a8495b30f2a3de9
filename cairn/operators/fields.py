"""Field mapping, schema conforming and audit stamping for loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spreadsheet error and placeholder values that mean "no value".
SHEET_ERRORS = ["#N/A", "#VALUE!", "#REF!", "#DIV/0!", "#NUM!", "#NAME?", "#NULL!"]


def map_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to target names: exact match first, else case-insensitive.

    A missing source becomes a NULL column, unmapped columns are dropped, and
    an empty mapping returns the frame unchanged.
    """
    if not mapping:
        return df
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for source, target in mapping.items():
        found = source if source in df.columns else lower.get(source.lower())
        cols.append((F.col(f"`{found}`") if found else F.lit(None).cast("string")).alias(target))
    return df.select(*cols)


def null_sentinels(c: Column, values: list[str] = SHEET_ERRORS) -> Column:
    """NULL for placeholder values (after trimming)."""
    return F.when(~F.trim(c).isin(values), c)


def conform(df: DataFrame, schema: T.StructType, reason_col: str = "reject_reason") -> DataFrame:
    """Coerce a frame of text values to a target schema and give failing rows a reason.

    Text is truncated to a ``maxLength`` in the field metadata.  A value that
    does not convert becomes NULL in a nullable column; in a required column
    the row is rejected with ``bad_<column>``, as is a required column that
    is missing or NULL.  Columns not in the schema are an error.
    """
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the target schema: {unknown}")
    from cairn.operators.loading import reject_reasons

    cols, required = [], []
    for f in schema.fields:
        raw = null_sentinels(F.col(f.name).cast("string")) if f.name in df.columns else F.lit(None).cast("string")
        if isinstance(f.dataType, T.StringType):
            limit = f.metadata.get("maxLength")
            value = F.substring(raw, 1, int(limit)) if limit else raw
        elif isinstance(f.dataType, T.BooleanType):
            t = F.lower(F.trim(raw))
            value = F.when(t.isin("true", "1", "yes"), True).when(t.isin("false", "0", "no"), False)
        elif isinstance(f.dataType, T.DateType):
            value = F.coalesce(F.try_to_date(F.trim(raw), "yyyy-MM-dd"), F.try_to_date(F.trim(raw), "dd.MM.yyyy"))
        else:
            value = F.trim(raw).try_cast(f.dataType)
        cols.append(value.alias(f.name))
        if not f.nullable:
            required.append(f.name)
    out = df.select(*cols)
    return out.withColumn(reason_col, reject_reasons([(f"bad_{n}", F.col(n).isNull()) for n in required]))


def with_audit(df: DataFrame, run_id: str, run_ts: Column, constants: Mapping[str, object] | None = None) -> DataFrame:
    """Stamp run id, load time and constant columns (tenant, source)."""
    cols = {"run_id": F.lit(run_id), "loaded_at": run_ts.cast("timestamp_ntz")}
    for k, v in (constants or {}).items():
        cols[k] = F.lit(v)
    return df.withColumns(cols)
