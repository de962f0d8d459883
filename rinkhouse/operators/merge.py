"""Upserts of keyed tables expressed as joins and aggregations.

Parquet has no ``MERGE INTO``, so a merge is a DataFrame that the caller
writes to a new location.  Two shapes cover every table:

* ``upsert``: a batch stamped with one run time is merged into a target by a
  full outer join on the key.  New keys insert every column; existing keys
  change only ``updates`` (nulls overwrite); keys absent from the batch stay.
  ``created_at`` is set once and ``updated_at`` moves on every match.
* ``merge_latest``: rows carry their own order (document time, document id,
  position).  Per key the latest row wins whatever order batches arrive in,
  which makes late documents and reruns harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkhouse.schemas import TableSpec


def upsert(target: DataFrame, batch: DataFrame, spec: TableSpec, run_ts: Column,
           updates: Sequence[str] | None = None) -> DataFrame:
    """Merge ``batch`` (data columns of ``spec``) into ``target`` (full table)."""
    updates = list(spec.updates if updates is None else updates)
    t = target.select(*[F.col(c).alias("t_" + c) for c in spec.columns], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias("b_" + c) for c in spec.data_columns],
                     run_ts.cast("timestamp_ntz").alias("b_run_ts"), F.lit(True).alias("_in_b"))
    cond = [F.col("t_" + k) == F.col("b_" + k) for k in spec.key]
    j = t.join(b, on=cond, how="full_outer")
    in_t, in_b = F.coalesce("_in_t", F.lit(False)), F.coalesce("_in_b", F.lit(False))
    out = []
    for c in spec.data_columns:
        if c in spec.key:
            expr = F.coalesce("b_" + c, "t_" + c)
        elif c in updates:
            expr = F.when(in_b, F.col("b_" + c)).otherwise(F.col("t_" + c))
        else:
            expr = F.when(in_t, F.col("t_" + c)).otherwise(F.col("b_" + c))
        out.append(expr.alias(c))
    out.append(F.when(in_t, F.col("t_created_at")).otherwise(F.col("b_run_ts")).alias("created_at"))
    out.append(F.when(in_b, F.col("b_run_ts")).otherwise(F.col("t_updated_at")).alias("updated_at"))
    return j.select(*out)


def replay_upserts(batches: DataFrame, spec: TableSpec, step: str, run_ts: str,
                   updates: Sequence[str] | None = None) -> DataFrame:
    """The table that successive ``upsert`` calls of each step's batch produce.

    ``batches`` holds every step's rows (one per key and step) with a ``step``
    ordering column and a ``run_ts`` column.  Applying the upserts one after
    another leaves, per key, the insert-only columns of its first step, the
    update columns of its last step, ``created_at`` of the first and
    ``updated_at`` of the last; so the whole replay is one aggregation by key
    instead of one join and write per step.
    """
    updates = list(spec.updates if updates is None else updates)
    keep = [c for c in spec.data_columns if c not in spec.key and c not in updates]
    first = F.min_by(F.struct(*keep, F.col(run_ts).alias("_ts")), F.col(step))
    last = F.max_by(F.struct(*updates, F.col(run_ts).alias("_ts")), F.col(step))
    agg = batches.groupBy(*spec.key).agg(first.alias("_first"), last.alias("_last"))
    cols = []
    for c in spec.data_columns:
        if c in spec.key:
            cols.append(F.col(c))
        elif c in updates:
            cols.append(F.col("_last." + c).alias(c))
        else:
            cols.append(F.col("_first." + c).alias(c))
    cols += [F.col("_first._ts").alias("created_at"), F.col("_last._ts").alias("updated_at")]
    return agg.select(*cols)


ORDER_COLS = ["_fetched_at", "_doc_id", "_pos"]


def merge_latest(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collapse rows to one per key: the latest by ``ORDER_COLS`` wins.

    ``rows`` has ``key`` and ``columns``, ``created_at`` (the earliest
    document time of the row's key within its source) and the order columns.
    A stored table keeps the order columns so that later merges compare
    against the winner it already has.  The aggregation is partial before the
    shuffle, so repeated snapshots of one game collapse map-side.
    """
    payload = [c for c in columns if c not in key]
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    win = F.max_by(F.struct(*payload, *ORDER_COLS), order)
    agg = rows.groupBy(*key).agg(win.alias("_w"), F.min("created_at").alias("created_at"))
    return agg.select(
        *key, *[F.col("_w." + c).alias(c) for c in payload],
        "created_at", F.col("_w._fetched_at").alias("updated_at"),
        *[F.col("_w." + c).alias(c) for c in ORDER_COLS],
    )
