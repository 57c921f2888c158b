"""Streaming merge of user extracts into the type-2 history.

An extract is the whole user table, and which row of a user counts depends on all rows of
the extract. Its files may arrive over several micro-batches, so rows are stored as they
arrive and an extract is merged when it is complete: when rows of a later extract have
come, or when the caller says that nothing more will (:func:`merge_waiting`).

The stored rows are kept by micro-batch. A micro-batch that runs again after a failure
replaces its own rows, and merging an extract twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans import dimension
from tidemark.plans.store import Store
from tidemark.session import RunContext
from tidemark.sources import fs
from tidemark.sources.tables import snapshots_scan
from tidemark.spec import USERS, drop_table_schema


def _arrived_path(store: Store) -> str:
    return store.bronze(USERS.name + "_batches")


def _merged_path(store: Store) -> str:
    """Markers of merged extracts: their date and the last micro-batch whose rows they had."""
    return store.progress("merge-users-stream")


def _merge(spark: SparkSession, store: Store, latest_too: bool) -> None:
    arrived = spark.read.parquet(_arrived_path(store))
    last = arrived.groupBy("snapshot_date").agg(F.max("batch_id").alias("batch")).collect()
    newest = max((r["snapshot_date"] for r in last), default=None)
    merged = set(fs.list_names(spark, _merged_path(store)))
    due: dict[dt.date, str] = {
        r["snapshot_date"]: f"{r['snapshot_date']}_{r['batch']}" for r in last
        if latest_too or r["snapshot_date"] != newest
    }
    due = {day: marker for day, marker in due.items() if marker not in merged}
    if not due:
        return
    raw = arrived.select(*[f.name for f in drop_table_schema(USERS)])
    dimension.refine(spark, snapshots_scan(raw, due), store, sorted(due), RunContext())
    for marker in due.values():
        fs.write_text(spark, f"{_merged_path(store)}/{marker}", "")


def merge_batch(batch: DataFrame, batch_id: int, store: Store) -> None:
    """Store one micro-batch of raw extract rows, then merge the extracts it completes."""
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in drop_table_schema(USERS)])
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "snapshot_date").parquet(_arrived_path(store))
    )
    _merge(batch.sparkSession, store, latest_too=False)


def merge_waiting(spark: SparkSession, store: Store) -> DataFrame:
    """Merge the latest extract too, once all its files have arrived. Returns the history."""
    _merge(spark, store, latest_too=True)
    return dimension.read_history(spark, store)


def merge_stream(raw: DataFrame, store: Store, checkpoint: str) -> StreamingQuery:
    """Merge a stream of raw user extract rows; drains available input, then stops."""
    return (
        raw.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
