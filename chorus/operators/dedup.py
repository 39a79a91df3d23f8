"""Skipping what is already stored, and auditing a batch.

Incoming batches are small next to the store.  The stored-id lookup
broadcasts the batch's distinct keys into a semi join with the store's key
columns, so the store is only scanned, never shuffled.  The broadcast is
used only after counting the batch keys against a limit; above it the
lookup falls back to a shuffled semi join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Batch keys broadcast into the stored-key lookup at most (about 50 bytes each).
BROADCAST_KEY_LIMIT = 2_000_000

STATUSES = ("inserted", "skipped", "failed")


def fits(rows: DataFrame, distinct: DataFrame, limit: int) -> bool:
    """Whether `distinct` (distinct keys of `rows`) has at most `limit` rows.

    The row count is an upper bound that needs no shuffle (a Parquet scan can
    answer it from file footers); the distinct keys are counted only when the
    rows alone exceed the limit.
    """
    return rows.count() <= limit or distinct.count() <= limit


def stored_keys(store: DataFrame, batch_keys: DataFrame, keys: Sequence[str],
                broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """The distinct batch keys that already occur in the store."""
    distinct_batch = batch_keys.select(*keys).where(
        F.coalesce(*[F.col(k).isNotNull() for k in keys])).distinct()
    probe = F.broadcast(distinct_batch) if fits(batch_keys, distinct_batch, broadcast_limit) else distinct_batch
    return store.select(*keys).join(probe, list(keys), "left_semi").distinct()


def new_records(incoming: DataFrame, stored: DataFrame, lookback: int | None = None) -> DataFrame:
    """(id, records): each non-null incoming id not in the store, with its row count.

    Incoming rows are counted per id before the lookup.  With `lookback`,
    only the store's newest `lookback` ids count as stored, the way a
    collector that remembers a bounded window of ids behaves.
    """
    per_id = incoming.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    if lookback is not None:
        from chorus.operators.profiles import newest_ids
        stored = newest_ids(stored, lookback).select("id")
    known = stored_keys(stored, per_id, ["id"])
    return per_id.join(known, "id", "left_anti")


def choose_one(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by the remaining columns in order.

    An aggregation, not a window, so a key with very many copies is reduced
    map-side.  The choice is deterministic, so a recomputed task picks the same row.
    """
    rest = [c for c in columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*columns)


def audit_counts(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(status, n) for a classified batch with `_known` and `reject_reason`.

    Rows of a stored key are skipped.  Of every other key exactly one row
    counts: inserted if any of its rows is valid, else failed; the rest are
    skipped.  Rows with a null id are failed.  One partial aggregation per
    key, then a global sum; the three statuses are always reported.
    """
    per_key = (classified.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.max(F.col("_known").cast("int")).alias("_known"),
                    F.max(F.col("reject_reason").isNull().cast("int")).alias("_valid")))
    null_id = F.col("id").isNull()
    fresh = ~null_id & (F.col("_known") == 0)
    totals = per_key.agg(
        F.sum(F.when(fresh & (F.col("_valid") == 1), 1).otherwise(0)).alias("inserted"),
        F.sum(F.when(null_id, 0).when(fresh, F.col("_rows") - 1).otherwise(F.col("_rows"))).alias("skipped"),
        F.sum(F.when(null_id, F.col("_rows")).when(fresh & (F.col("_valid") == 0), 1).otherwise(0)).alias("failed"),
    )
    return totals.select(F.expr(
        "stack(3, 'inserted', coalesce(inserted, 0L), 'skipped', coalesce(skipped, 0L), "
        "'failed', coalesce(failed, 0L)) as (status, n)"
    )).select("status", F.col("n").cast("long").alias("n"))
