"""Loading landed records into stores.

Every load runs the same steps: validate the normalised batch, look up which
keys are stored, write the classified batch once (this fixes the audit and
cuts the lineage, so nothing is recomputed against the grown store), choose
one valid row per new key, append those rows partitioned by creation date,
quarantine the invalid rows of new keys with their reason, and append the
audit counts.  Loading the same batch again appends nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.text import author_key
from chorus.operators.dedup import BROADCAST_KEY_LIMIT, audit_counts, choose_one, fits
from chorus.operators.profiles import newest_ids
from chorus.operators.validate import with_reject_reason
from chorus.sources.catalogue import IdCatalogue
from chorus.sources.stores import Store, finished


@dataclass
class LoadResult:
    inserted: DataFrame
    rejected: DataFrame
    audit: DataFrame


def with_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`df` with the case-folded user name, if it is a key and not there yet."""
    return df.withColumn("author_key", author_key()) if "author_key" in keys and "author_key" not in df.columns else df


def classify(normalized: DataFrame, stored: DataFrame, keys: Sequence[str],
             limits: Sequence[tuple[str, int]], broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """The batch with `reject_reason` and `_known` (its key is already stored).

    The batch's distinct keys are counted; within the limit they are
    broadcast into a semi join over the store's key columns, so the store
    is scanned but not shuffled.  Rows without an id never match and skip
    the lookup, which keeps them from piling into one partition.
    """
    tagged = with_keys(with_reject_reason(normalized, limits), keys)
    with_id = tagged.where(F.col("id").isNotNull())
    batch_keys = with_id.select(*keys).distinct()
    small = fits(with_id, batch_keys, broadcast_limit)
    probe = F.broadcast(batch_keys) if small else batch_keys
    known = (with_keys(stored, keys).select(*keys).join(probe, list(keys), "left_semi")
             .distinct().withColumn("_known", F.lit(True)))
    looked_up = with_id.join(F.broadcast(known) if small else known, list(keys), "left")
    no_id = tagged.where(F.col("id").isNull()).withColumn("_known", F.lit(False))
    return (looked_up.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
            .unionByName(no_id))


def load_batch(normalized: DataFrame, store: Store, work_dir: str, limits: Sequence[tuple[str, int]],
               keys: Sequence[str] = ("id",), rejected_location: str | None = None,
               audit_location: str | None = None, dedup: bool = True, batch_id: int | None = None,
               catalogue: IdCatalogue | None = None) -> LoadResult:
    """Append the new, valid rows of a normalised batch to `store`.

    `work_dir` is a fresh folder for this batch's staging tables.  A stream
    names its `batch_id`: a batch replayed after a failure goes on from what it
    staged before, appends what the store still lacks, and writes its rejects
    and its audit once, as `batch=<id>` below their locations.  With
    `dedup=False` every valid row is appended, stored or not.  With a
    `catalogue` of the store's keys, known records are found in it without
    reading the store, and the appended ones are added to it.
    """
    spark = normalized.sparkSession
    columns = [f.name for f in store.schema.fields]
    keys = list(keys)
    staging = f"{work_dir}/classified"
    replayed = batch_id is not None and finished(spark, staging)
    if catalogue is not None and keys != list(catalogue.keys):
        raise ValueError(f"the catalogue lists {catalogue.keys}, not {keys}")
    if not replayed:
        if dedup:
            stored = store.read(spark) if catalogue is None else catalogue.covering(normalized)
            classified = classify(normalized, stored, keys, limits)
        else:
            classified = with_keys(with_reject_reason(normalized, limits), keys).withColumn("_known", F.lit(False))
        classified.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)

    fresh_valid = staged.where(~F.col("_known") & F.col("reject_reason").isNull() & F.col("id").isNotNull())
    chosen = choose_one(fresh_valid, keys, columns + [k for k in keys if k not in columns]) if dedup \
        else fresh_valid
    # The choice is deterministic over the written batch, so the rows appended
    # and the rows returned are the same.
    inserted = chosen.select(*columns)
    if replayed:
        missing = with_keys(inserted, keys).join(with_keys(store.read(spark), keys).select(*keys), keys, "left_anti")
        store.append(missing.select(*columns))
    else:
        store.append(inserted)

    if catalogue is not None:
        # Named after the batch's own folder: a replayed batch lists its ids once.
        catalogue.add(with_keys(inserted, keys).select(*keys).distinct(), uuid.uuid5(uuid.NAMESPACE_URL, work_dir).hex)

    rejected = staged.where(~F.col("_known") & F.col("reject_reason").isNotNull()).select(*columns, "reject_reason")
    audit = audit_counts(staged, keys)
    run = batch_id if batch_id is not None else uuid.uuid4().hex[:12]
    for location, rows in ((rejected_location, rejected),
                           (audit_location, audit.select(F.current_timestamp().alias("loaded_at"), "status", "n"))):
        if location and batch_id is not None:
            if not finished(spark, f"{location}/batch={run}"):
                rows.write.mode("overwrite").parquet(f"{location}/batch={run}")
        elif location:
            (rows if location == rejected_location else rows.withColumn("batch", F.lit(run))).write.mode("append").parquet(location)
    return LoadResult(inserted, rejected, audit)


def newest_history(normalized: DataFrame, n: int = 1000) -> DataFrame:
    """History records of each user's n newest distinct ids (an id dated by its
    latest record), as a listing capped at n returns them."""
    keyed = normalized.withColumn("author_key", author_key())
    keep = newest_ids(keyed, n, ["author_key"]).select("author_key", "id")
    return keyed.join(keep, ["author_key", "id"], "left_semi").drop("author_key")


def comment_store(location: str, snapshots: Sequence[str] = ()) -> Store:
    return Store(schemas.COMMENTS, location, list(snapshots))


def history_store(location: str, snapshots: Sequence[str] = ()) -> Store:
    """Histories span years per user and are read per user, so they are
    clustered by user rather than split into date folders."""
    return Store(schemas.USER_COMMENTS, location, list(snapshots), partition_by_date=False,
                 cluster_by=("author",))


def submission_store(location: str, snapshots: Sequence[str] = ()) -> Store:
    return Store(schemas.SUBMISSIONS, location, list(snapshots))


@dataclass
class UserProfile:
    schedule: DataFrame
    share: DataFrame
    loaded: LoadResult


def user_profile(raw_history: DataFrame, comments: DataFrame, communities: DataFrame | None, store: Store,
                 work_dir: str, n: int = 1000, tz: str | None = None, users: Sequence[str] | None = None) -> UserProfile:
    """Load landed histories into the history store, then report each of their
    users' merged posting schedule and community shares from the grown store.
    With `users`, only the named users' histories are loaded and reported."""
    from chorus.functions.text import strip_nul
    from chorus.operators.normalize import normalize_history
    from chorus.operators.profiles import community_share
    from chorus.operators.schedules import merged_schedule, of_users

    landed = author_key(strip_nul("author"))
    if users is not None:
        raw_history = raw_history.where(landed.isin([u.lower() for u in users]))
    loaded = load_batch(newest_history(normalize_history(raw_history), n), store, work_dir,
                        schemas.HISTORY_LIMITS, ("author_key", "id"))
    chosen = users if users is not None else raw_history.select(landed.alias("author_key")).distinct()
    history = of_users(store.read(raw_history.sparkSession), chosen)
    return UserProfile(merged_schedule(history, comments, communities, users=chosen, tz=tz), community_share(history), loaded)
