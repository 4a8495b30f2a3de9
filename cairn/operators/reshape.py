"""Reshaping: calendars, unpivot of catalogued measures, subtotals, nesting,
corrections and fallback unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.dedup import latest_per_key

WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]


def calendar(spark: SparkSession, start: str, end: str, fiscal_start_month: int = 7) -> DataFrame:
    """Daily spine with weekday (Sunday 0), weekend flag, ISO week, quarter, names and fiscal year.

    The fiscal year advances in ``fiscal_start_month``; the fiscal quarter is
    the calendar quarter.
    """
    d = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))).alias("day")
    )
    wd = F.dayofweek("day") - 1
    return d.select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        wd.alias("weekday_number"),
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), wd + 1).alias("weekday_name"),
        wd.isin(0, 6).alias("is_weekend"),
        F.weekofyear("day").alias("iso_week"),
        F.quarter("day").alias("quarter"),
        F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month("day")).alias("month_name"),
        F.trunc("day", "month").alias("month_start"),
        F.last_day("day").alias("month_end"),
        (F.year("day") + F.when(F.month("day") >= fiscal_start_month, 1).otherwise(0)).alias("fiscal_year"),
        F.quarter("day").alias("fiscal_quarter"),
    )


def unpivot_known(df: DataFrame, ids: Sequence[str], catalog: Sequence[str], name: str = "measure",
                  value: str = "value") -> DataFrame:
    """Wide to long for the catalogued measures present as columns (any case); NULL values dropped."""
    lower = {c.lower(): c for c in df.columns}
    present = [(m, lower[m.lower()]) for m in catalog if m.lower() in lower]
    if not present:
        return df.select(*ids, F.lit(None).cast("string").alias(name), F.lit(None).cast("double").alias(value)).limit(0)
    pairs = F.array(*[F.struct(F.lit(m).alias(name), F.col(f"`{c}`").cast("double").alias(value)) for m, c in present])
    return df.select(*ids, F.inline(pairs)).filter(F.col(value).isNotNull())


def with_subtotals(df: DataFrame, detail: Sequence[str], total_by: Sequence[str], measures: dict[str, Column],
                   label_col: str, total_label: str = "Total") -> DataFrame:
    """Detail rows plus one labelled total row per ``total_by`` group, in one grouping-sets pass."""
    keys = list(dict.fromkeys([*total_by, *detail]))
    aggs = [expr.alias(n) for n, expr in measures.items()]
    g = df.groupingSets([keys, list(total_by)], *keys).agg(*aggs, F.grouping_id().alias("_gid"))
    is_total = F.col("_gid") != 0
    out = g.withColumn(label_col, F.when(is_total, F.lit(total_label)).otherwise(F.col(label_col) if label_col in keys else F.lit(None)))
    return out.drop("_gid")


def nest(df: DataFrame, keys: Sequence[str], fields: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Collect child rows into an ordered array of structs per key; NULL when there are none."""
    items = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], *[F.col(f) for f in fields])))
    agg = df.groupBy(*keys).agg(items.alias("_items"))
    pick = F.transform(F.col("_items"), lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return agg.select(*keys, F.when(F.size("_items") > 0, pick).alias(out))


def apply_corrections(rows: DataFrame, corrections: DataFrame, action: str = "action") -> DataFrame:
    """(rows plus ADD corrections) minus REMOVE corrections; distinct, and REMOVE wins."""
    cols = rows.columns
    add = corrections.filter(F.upper(F.col(action)) == "ADD").select(*cols)
    remove = corrections.filter(F.upper(F.col(action)) == "REMOVE").select(*cols)
    return rows.unionByName(add).subtract(remove)


def union_with_fallback(primary: DataFrame, fallback: DataFrame, key: str, latest_by: Column) -> DataFrame:
    """All primary rows plus the latest fallback row of each key the primary lacks."""
    missing = fallback.join(primary.select(key).distinct(), key, "left_anti")
    return primary.unionByName(latest_per_key(missing, [key], [latest_by]).select(*primary.columns))


def stack(frames: dict[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """UNION ALL of differently shaped frames, padded with NULLs and tagged by origin."""
    parts = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def densify(df: DataFrame, axes: dict[str, list], fill: dict[str, object]) -> DataFrame:
    """Keep the real rows and add a filled row for every missing combination of the axis values.

    The spine is generated from the literal axis values with ``explode`` (no
    join with the facts); keys are matched NULL-safely, so real rows with a
    NULL key stay as they are.
    """
    names = list(axes)
    spine = df.sparkSession.range(1).select(*[F.explode(F.array(*[F.lit(v) for v in axes[n]])).alias(n) for n in names[:1]])
    for n in names[1:]:
        spine = spine.select("*", F.explode(F.array(*[F.lit(v) for v in axes[n]])).alias(n))
    cond = None
    for n in names:
        t = F.col(f"s.{n}").eqNullSafe(F.col(f"d.{n}"))
        cond = t if cond is None else cond & t
    missing = spine.alias("s").join(df.alias("d"), cond, "left_anti")
    filled = missing.select(*[F.col(n).cast(df.schema[n].dataType) for n in names],
                            *[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in fill.items()])
    return df.unionByName(filled, allowMissingColumns=True)
