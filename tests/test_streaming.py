"""Streams: each comment stored once across batches, late records kept,
restarts resume from the checkpoint, and the live trend equals a batch
query.  Record contents are made up for the tests."""

from __future__ import annotations

import re
import time

from chorus import schemas
from chorus.operators.normalize import normalize_history
from chorus.plans.loading import history_store, load_batch, with_keys
from chorus.session import run_folder
from chorus.sources.catalogue import IdCatalogue
from chorus.sources.tables import load
from tests.fixtures import rows_of

BASE = 1483228800.0


def land(spark, folder, name, rows):
    rows_of(spark, schemas.RAW_COMMENT, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def record(id_, hours=0.0, body="solar power rocket"):
    return dict(id=id_, subreddit="alpha", author="Ann", body=f" {body} ", created_utc=BASE + hours * 3600,
                created=BASE + hours * 3600, edited="false", link_id="t3_s", parent_id="t3_s")


def test_a_history_is_catalogued_by_user_and_id(spark):
    run = run_folder(spark, "test-history-catalogue")
    store, catalogue = history_store(f"{run}/histories"), IdCatalogue(f"{run}/keys", ("author_key", "id"))
    history = lambda *keys: normalize_history(rows_of(spark, schemas.RAW_COMMENT, [record(i) | {"author": a} for a, i in keys]))
    store.append(history(("Ann", "1"), ("bob", "2")))
    catalogue.create(with_keys(store.read(spark), catalogue.keys))
    for n in range(2):  # the second load finds everything stored
        load_batch(history(("ANN", "1"), ("ann", "2"), ("bob", "2"), ("cat", "3")), store, f"{run}/staging-{n}", schemas.HISTORY_LIMITS,
                   catalogue.keys, catalogue=catalogue)
        assert sorted((r["author"], r["id"]) for r in store.read(spark).collect()) == [("Ann", "1"), ("ann", "2"), ("bob", "2"), ("cat", "3")]
