"""Duplicate suppression on a live stream, with memory that stays bounded.

A collector sees many records again: pages overlap and connections restart.  Here
each community remembers the ids that landed last, starting from its newest
stored ones, and a record whose id is remembered goes no further.  An id is forgotten only
after `remember` other ids have landed since, however much time that takes, so
late records pass like any others.  Spark keeps the memory in the query's
checkpoint: a restarted query goes on where it stopped.

A community's ids are dealt over `shards` memories, so a community with a third
of all records still keeps many tasks busy.  Each holds at most `remember` landed ids and
the stored ones it began with.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from chorus.session import setting

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RecentIds(StatefulProcessor):
    """Passes the records whose id is not remembered, and remembers it."""

    def __init__(self, remember: int, columns: list[str]):
        self.remember = remember
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("ids", "stored array<string>, landed array<string>")

    def handleInitialState(self, key: Any, initialState: pd.DataFrame, timerValues: Any) -> None:
        stored, landed = self.state.get() if self.state.exists() else ([], [])
        self.state.update(([*stored, *initialState["id"]], list(landed)))

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        stored, landed = self.state.get() if self.state.exists() else ([], [])
        stored, landed = set(stored), dict.fromkeys(landed)
        for batch in rows:
            if batch.empty:  # a key that has only initial state
                continue
            passes = []
            for id_ in batch["id"]:
                if id_ is None:  # nothing tells whether it landed before
                    passes.append(True)
                    continue
                passes.append(id_ not in landed and id_ not in stored)
                # An id that lands again becomes the last one: it moves to the end.
                landed.pop(id_, None)
                stored.discard(id_)
                landed[id_] = None
                if len(landed) > self.remember:
                    del landed[next(iter(landed))]
                if len(landed) == self.remember:
                    stored.clear()
            yield batch.loc[passes, self.columns]
        self.state.update((sorted(stored), list(landed)))

    def close(self) -> None:
        pass


def without_repeats(records: DataFrame, stored: DataFrame, remember: int = 500, shards: int = 16) -> DataFrame:
    """The stream's records (with id and subreddit) without those whose id is remembered.

    `stored` (subreddit, id) is what each community remembers at the start; a restarted
    query takes its memory from the checkpoint instead.  Records without an id all pass.
    Start the query with `start`, which picks the state store this needs.
    """
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).alias("_shard")
    seeds = stored.select("subreddit", "id", shard).groupBy("subreddit", "_shard")
    return records.select("*", shard).groupBy("subreddit", "_shard").transformWithStateInPandas(
        RecentIds(remember, records.columns), outputStructType=records.schema, outputMode="Append", timeMode="None", initialState=seeds)


def start(records: DataFrame, location: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start appending the stream's records to a Parquet table, each micro-batch once."""
    writer = records.writeStream.format("parquet").outputMode("append").option("path", location).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with setting(records.sparkSession, STATE_STORE, ROCKSDB):
        return writer.start()
