"""Versioned (SCD2) history.

Two ways to build the same history:

* ``apply_*`` functions take the written history, or only its open versions,
  and one new batch and return them with the batch applied.  A nightly run
  does so once through a ``HistoryStore`` and can resume after a stop.
* ``replay_*`` functions take a whole backlog of batches and compute the
  versions that applying them one by one in order would give.  They are
  window computations partitioned by key, so a backfill over years of
  extracts is one Spark job rather than a loop of thousands of small ones.

Conventions: a version is open while ``valid_to`` is NULL; versions of a key
never overlap (``valid_to`` of one is ``valid_from`` of the next).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.keys import fingerprint
from cairn.operators.attempts import AttemptLog
from cairn.operators.dedup import latest_per_key


def _k(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def _null_safe_on(keys: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        term = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = term if cond is None else cond & term
    return cond


def _close_chain(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*_k(keys)).orderBy("valid_from")
    v = versions.withColumn("valid_to", F.lead("valid_from").over(w))
    return v.withColumn("is_current", F.col("valid_to").isNull())


def replay_by_timestamp(
    rows: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    version_ts: Column,
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Versions from applying batches in ``batch_col`` order with the timestamp strategy.

    Within a batch only the latest version time per key counts.  A key's
    first row opens a version; a later batch opens one only when its version
    time is strictly later than every earlier one, so repeats and stale rows
    add nothing.  Adds ``valid_from``, ``valid_to`` and ``is_current``.
    """
    r = rows.withColumn("_vt", version_ts)
    per_batch = latest_per_key(r, [*keys, batch_col], [F.col("_vt").desc_nulls_last(), *tie_break])
    w = Window.partitionBy(*_k(keys)).orderBy(batch_col)
    earlier = F.max("_vt").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first = F.row_number().over(w) == 1
    opened = per_batch.withColumn("_open", first | (F.col("_vt") > earlier)).filter("_open")
    return _close_chain(opened.withColumn("valid_from", F.col("_vt")).drop("_vt", "_open"), keys)


def apply_by_timestamp(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_ts: Column,
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Apply one batch to a history with the timestamp strategy (see ``replay_by_timestamp``)."""
    b = latest_per_key(batch.withColumn("valid_from", version_ts), keys, [F.col("valid_from").desc_nulls_last(), *tie_break])
    b = b.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).withColumn("is_current", F.lit(True))
    b = b.select(*history.columns)
    latest = history.groupBy(*_k(keys)).agg(F.max("valid_from").alias("_latest"))
    cand = b.alias("b").join(latest.alias("l"), _null_safe_on(keys, "b", "l"), "left")
    opened = cand.filter(F.col("l._latest").isNull() | (F.col("b.valid_from") > F.col("l._latest"))).select("b.*")
    return _close_chain(history.drop("valid_to", "is_current").unionByName(opened.drop("valid_to", "is_current")), keys)


def replay_by_check(
    rows: DataFrame, keys: Sequence[str], order_col: str, tracked: Sequence[str], tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Versions from applying rows in ``order_col`` order with the check strategy.

    A row opens a version when any tracked column differs, NULL-safely, from
    the open version (which is the previous row's content, because identical
    rows change nothing).  ``valid_from`` is the row's ``order_col``.
    """
    r = latest_per_key(rows, [*keys, order_col], list(tie_break) or [F.lit(1)])
    content = F.struct(*[F.col(c) for c in tracked])
    w = Window.partitionBy(*_k(keys)).orderBy(order_col)
    prev = F.lag(content).over(w)
    first = F.row_number().over(w) == 1
    opened = r.withColumn("_open", first | ~content.eqNullSafe(prev)).filter("_open").drop("_open")
    return _close_chain(opened.withColumn("valid_from", F.col(order_col)), keys)


def apply_backlog(
    current: DataFrame | None, rows: DataFrame, keys: Sequence[str], order_col: str, tracked: Sequence[str], tie_break: Sequence[Column] = ()
) -> DataFrame:
    """Apply a batch that may hold several versions of a key, with the check strategy.

    ``current`` holds the open versions, or is None before the first batch.
    Rows that are not later than the open version of their key add nothing, so
    a batch that is delivered again changes nothing.
    """
    if current is None:
        return replay_by_check(rows, keys, order_col, tracked, tie_break)
    since = current.select(*keys, F.col("valid_from").alias("_since")).alias("c")
    newer = rows.alias("b").join(since, _null_safe_on(keys, "b", "c"), "left").filter(F.col("_since").isNull() | (F.col(f"b.{order_col}") > F.col("_since")))
    return replay_by_check(current.select(rows.columns).unionByName(newer.select("b.*")), keys, order_col, tracked, tie_break)


def apply_by_check(history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str], run_ts: Column) -> DataFrame:
    """Apply one batch with the check strategy: a changed or new key opens a version at ``run_ts``."""
    cur = history.filter(F.col("valid_to").isNull())
    b = batch.dropDuplicates([*keys, *tracked]).withColumn("valid_from", run_ts.cast("timestamp_ntz"))
    cand = b.alias("b").join(cur.alias("c"), _null_safe_on(keys, "b", "c"), "left")
    same = None
    for c in tracked:
        term = F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}"))
        same = term if same is None else same & term
    changed = F.col("c.valid_from").isNull() | ~same
    opened = cand.filter(changed).select("b.*").select(*[c for c in history.columns if c not in ("valid_to", "is_current")])
    return _close_chain(history.drop("valid_to", "is_current").unionByName(opened), keys)


def replay_full_extracts(
    rows: DataFrame,
    keys: Sequence[str],
    extract_col: str,
    tracked: Sequence[str],
    run_ts: Column,
    deletes: str = "tombstone",
) -> DataFrame:
    """History of full extracts with deletes as tombstones (check strategy).

    Every value of ``extract_col`` is one complete extract.  A key present in
    an extract opens a version when it is new, returns after deletion, or any
    tracked value changed (NULL-safe).  A key missing from an extract while it
    has a live version is closed at that run time, and a tombstone carrying
    its last values opens (``is_deleted``).  With ``deletes="invalidate"`` the
    version is only closed; no tombstone row is kept.  ``run_ts`` maps an
    extract value to its run time.

    Only the rows present are processed: each row's position in the sorted
    list of extracts (a scalar subquery, one entry per run) tells whether the
    key skipped a run (it was deleted in between) and whether the next run
    lacks it (a tombstone opens there), so the work grows with the rows, not
    with keys times runs.
    """
    r = latest_per_key(rows, [*keys, extract_col], [fingerprint(*tracked)])
    runs = rows.select(extract_col).distinct().agg(F.sort_array(F.collect_list(extract_col)).alias("a")).scalar()
    r = r.withColumn("_idx", F.array_position(runs, F.col(extract_col)))
    w = Window.partitionBy(*_k(keys)).orderBy("_idx")
    content = F.struct(*[F.col(c) for c in tracked])
    r = (
        r.withColumn("_prev_idx", F.lag("_idx").over(w))
        .withColumn("_next_idx", F.lead("_idx").over(w))
        .withColumn("_prev", F.lag(content).over(w))
    )
    returned = F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("_idx") - 1)
    live = r.filter(returned | ~content.eqNullSafe(F.col("_prev"))).select(
        *keys, *tracked, run_ts.alias("valid_from"), F.lit(False).alias("is_deleted")
    )
    next_run = F.try_element_at(runs, (F.col("_idx") + 1).cast("int"))
    vanishes = next_run.isNotNull() & (F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("_idx") + 1))
    tomb = r.filter(vanishes).withColumn(extract_col, next_run).select(
        *keys, *tracked, run_ts.alias("valid_from"), F.lit(True).alias("is_deleted")
    )
    chained = _close_chain(live.unionByName(tomb), keys)
    if deletes == "invalidate":
        return chained.filter(~F.col("is_deleted")).withColumn("is_current", F.col("valid_to").isNull())
    return chained


def insert_new_keys(history: DataFrame, batch: DataFrame, keys: Sequence[str], first_by: Column) -> DataFrame:
    """Add keys not yet in the history, each with its first row by ``first_by``; never close or change a key."""
    b = latest_per_key(batch, keys, [first_by])
    fresh = b.alias("b").join(history.alias("h"), _null_safe_on(keys, "b", "h"), "left_anti")
    return history.unionByName(fresh.select(*history.columns))


class HistoryStore:
    """A history table to which batches are applied one by one.

    Each batch stores the versions that are open after it and those that it
    closed; versions closed earlier stay where they are.  So a nightly run
    reads and writes the open versions, not the whole history.  A table without
    ``valid_to`` counts as open.

    A batch is committed when complete (``cairn.operators.attempts``): a
    stopped run resumes from the last complete history, and a batch already
    applied is skipped.  Batch ids must sort in applying order (for example
    zero-padded numbers or ISO timestamps).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = AttemptLog(spark, root)

    def applied_batches(self) -> list[str]:
        return sorted(u[len("batch="):] for u in self.log.committed())

    def open_versions(self) -> DataFrame | None:
        """What the next batch is applied to; None before the first."""
        done = self.applied_batches()
        return self.log.read("open", [f"batch={done[-1]}"]).drop("batch") if done else None

    def latest(self) -> DataFrame | None:
        """The whole history; None before the first batch."""
        current = self.open_versions()
        return current.unionByName(self.log.read("closed").drop("batch")) if current is not None else None

    def apply(self, batch_id: str, step: Callable[[DataFrame | None], DataFrame]) -> None:
        """Store what ``step`` makes of the open versions, unless the batch has been applied."""
        if batch_id not in self.applied_batches():
            rows = step(self.open_versions()).persist(StorageLevel.MEMORY_AND_DISK)
            closed = F.col("valid_to").isNotNull() if "valid_to" in rows.columns else F.lit(False)
            try:
                self.log.write(f"batch={batch_id}", open=rows.filter(~closed), closed=rows.filter(closed))
            finally:
                rows.unpersist()


def current_rows(history: DataFrame, drop_deleted: bool = True, deleted_col: str = "is_deleted") -> DataFrame:
    """Open versions; optionally without tombstones and soft deletes (a NULL flag counts as deleted)."""
    cur = history.filter(F.col("valid_to").isNull())
    if drop_deleted and deleted_col in history.columns:
        cur = cur.filter(F.col(deleted_col) == F.lit(False))
    return cur


def last_known_state(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the open version, else the latest closed one flagged removed.

    Adds ``is_removed`` and ``removed_on`` (the closing time of a removed key).
    """
    best = latest_per_key(
        history, keys, [F.col("valid_to").isNull().desc(), F.col("valid_from").desc()]
    )
    removed = F.col("valid_to").isNotNull()
    return best.withColumn("is_removed", removed).withColumn("removed_on", F.when(removed, F.col("valid_to")))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key (NULL keys match); other rows stay."""
    kept = target.alias("t").join(batch.alias("b"), _null_safe_on(keys, "t", "b"), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


DELIVERY_FIELDS = ["delivered_at", "delivery_status", "delivery_id", "delivery_error"]


def stage_changes(
    state: DataFrame,
    batch: DataFrame,
    key: str,
    content: Sequence[str],
    run_ts: Column,
    on_change: str = "keep",
    delivery_fields: Sequence[str] = DELIVERY_FIELDS,
) -> DataFrame:
    """Stage rows that are new or whose content changed, for an outbound integration.

    ``state`` holds the staged rows (key, content, ``content_hash``,
    ``inserted_at``, ``updated_at`` and the delivery fields).  A new key is
    inserted at ``run_ts``.  A changed key takes the new content; with
    ``on_change="keep"`` it keeps its ``inserted_at`` and delivery fields,
    with ``"reset"`` it gets ``inserted_at = run_ts`` and its delivery fields
    are cleared so it is delivered again.  Unchanged keys stay as they are.
    Returns the new state.
    """
    b = batch.select(key, *content).dropDuplicates([key]).withColumn("content_hash", fingerprint(*content))
    cur = state.select(
        F.col(key).alias("_k"), F.col("content_hash").alias("_h"), F.col("inserted_at").alias("_ins"),
        *[F.col(f).alias(f"_{f}") for f in delivery_fields],
    )
    j = b.join(cur, F.col(key) == F.col("_k"), "left")
    changed = j.filter(F.col("_k").isNull() | (F.col("_h") != F.col("content_hash")))
    keep = on_change == "keep"
    is_new = F.col("_k").isNull()
    out = changed.select(
        key,
        *content,
        "content_hash",
        F.when(is_new | F.lit(not keep), run_ts).otherwise(F.col("_ins")).cast("timestamp_ntz").alias("inserted_at"),
        run_ts.cast("timestamp_ntz").alias("updated_at"),
        *[
            (F.col(f"_{f}") if keep else F.lit(None)).cast(state.schema[f].dataType).alias(f)
            for f in delivery_fields
        ],
    )
    return upsert(state, out.select(*state.columns), [key])


class IncompleteExtract(ValueError):
    """Raised instead of applying deletions from an extract that lacks rows."""


def apply_full_extract(
    history: DataFrame,
    extract: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    run_ts: Column,
    deletes: str = "tombstone",
    expected_rows: int | None = None,
) -> DataFrame:
    """Apply one complete extract to a history with ``is_deleted`` (check strategy).

    A key in the extract opens a version at ``run_ts`` when it is new, comes
    back after deletion, or a tracked value changed; the version it replaces
    closes at ``run_ts``.  A key with a live version that is missing from the
    extract closes at ``run_ts``; with ``deletes="tombstone"`` a deleted row
    carrying its last values opens at the same time.  An extract that is empty
    or has fewer rows than the source said (``expected_rows``) is incomplete:
    it raises ``IncompleteExtract``, as it would close keys that still live.
    """
    rows = extract.count()
    if rows < max(1, expected_rows or 0):
        raise IncompleteExtract(f"extract has {rows} rows, expected {expected_rows or 'some'}")
    ts = run_ts.cast("timestamp_ntz")
    b = latest_per_key(extract, keys, [fingerprint(*tracked)]).select(*keys, *tracked)
    cur = history.filter(F.col("valid_to").isNull())
    j = b.alias("b").join(cur.alias("c"), _null_safe_on(keys, "b", "c"), "full")
    in_b = F.coalesce(*[F.when(F.col(f"b.{k}").isNotNull(), F.lit(True)) for k in keys], F.lit(False))
    has_c = F.col("c.valid_from").isNotNull()
    c_live = has_c & ~F.coalesce(F.col("c.is_deleted"), F.lit(False))
    same = None
    for c in tracked:
        t = F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}"))
        same = t if same is None else same & t
    opens = in_b & (~c_live | ~same)
    vanished = ~in_b & c_live
    key_cols = [F.coalesce(F.col(f"b.{k}"), F.col(f"c.{k}")).alias(k) for k in keys]
    events = j.select(
        *key_cols,
        opens.alias("_open"),
        vanished.alias("_gone"),
        (has_c & (opens | vanished)).alias("_close"),
        *[F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in tracked],
    )
    closes = events.filter("_close").select(*keys, F.lit(True).alias("_closing"))
    h = history.alias("h").join(closes.alias("x"), _null_safe_on(keys, "h", "x"), "left")
    closed = h.select(
        *[F.col(f"h.{c}") for c in history.columns if c != "valid_to"],
        F.when(F.col("h.valid_to").isNull() & F.coalesce(F.col("x._closing"), F.lit(False)), ts)
        .otherwise(F.col("h.valid_to"))
        .alias("valid_to"),
    ).select(*history.columns)
    new_live = events.filter("_open").select(*keys, *tracked, ts.alias("valid_from"),
                                             F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                                             F.lit(False).alias("is_deleted"))
    parts = closed.unionByName(new_live.select(*history.columns))
    if deletes == "tombstone":
        tomb = events.filter("_gone").select(*keys, *tracked, ts.alias("valid_from"),
                                             F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                                             F.lit(True).alias("is_deleted"))
        parts = parts.unionByName(tomb.select(*history.columns))
    return parts
