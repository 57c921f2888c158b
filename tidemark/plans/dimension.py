"""The user dimension pipeline: validate extracts and merge them into a type-2 history.

A run validates the extracts of its snapshots, quarantines rejected rows,
keeps one row per user per extract, merges the survivors into the stored
history and replaces the history by staging and swap. Runs may come in any
order and may repeat: versions are placed by source time, and of two copies of
one version the one from the later snapshot wins, so the result does not
depend on how the snapshots were grouped into runs.

A store can also keep every extract's own copy of the versions it brought. A faulty extract
can then be taken back out of the history, as if it had never arrived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dedup import dedup_dimension
from tidemark.operators import history as versions
from tidemark.operators.history import incoming_versions, scd2_merge
from tidemark.operators.quality import (
    quarantine_rows,
    split_quarantine,
    split_valid,
    validate,
    version_timestamp,
)
from tidemark.plans.erased import without_erased
from tidemark.plans.events import snapshot_dates
from tidemark.plans.landing import LineSource, land
from tidemark.plans.store import Store
from tidemark.session import RunContext, use_utc
from tidemark.sources import fs, sinks
from tidemark.sources.sinks import clear_snapshots, overwrite_snapshots, recover_table
from tidemark.sources.tables import read_or_empty, read_partitioned, read_table, snapshots_scan
from tidemark.spec import CORRUPT_RECORD, USERS, USERS_HISTORY, quarantine_schema

TABLE = USERS.name
#: A version as an extract brought it.
COPY = T.StructType([USERS_HISTORY[c] for c in versions.VERSION_COLUMNS])


@dataclass(frozen=True)
class DimensionPlan:
    """The outputs of one dimension run, as lazy DataFrames."""

    history: DataFrame
    quarantine: DataFrame


def valid_versions(raw: DataFrame, latest: bool = False) -> DataFrame:
    """Valid extract rows with their ``valid_from``, one per user per snapshot."""
    return dedup_dimension(version_timestamp(split_valid(validate(raw, USERS))), latest)


def plan_merge(raw: DataFrame, stored: DataFrame, ctx: RunContext) -> DimensionPlan:
    """Build (without running) the merged history and the quarantine for ``raw``."""
    return plan_labelled(validate(raw, USERS), stored, ctx)


def plan_labelled(
    labelled: DataFrame, stored: DataFrame, ctx: RunContext
) -> DimensionPlan:
    """As :func:`plan_merge`, from rows already typed and labelled."""
    deduped = dedup_dimension(version_timestamp(split_valid(labelled)))
    history = scd2_merge(stored, incoming_versions(deduped, ctx.ingest_time))
    quarantine = quarantine_rows(split_quarantine(labelled), USERS, ctx.ingest_time)
    return DimensionPlan(history, quarantine)


def history_path(store: Store) -> str:
    return store.silver(TABLE)


def read_history(spark: SparkSession, store: Store) -> DataFrame:
    """The live history, first restoring a set-aside copy if a run stopped mid-swap."""
    path = history_path(store)
    recover_table(spark, path)
    if fs.exists(spark, path):
        return read_table(spark, path, USERS_HISTORY)
    return read_or_empty(spark, path, USERS_HISTORY)


def seed_history(spark: SparkSession, store: Store, existing: str) -> None:
    """Start ``store``'s history from a history table kept elsewhere."""
    sinks.replace_table(read_table(spark, existing, USERS_HISTORY), history_path(store), USERS_HISTORY)


def refine(
    spark: SparkSession,
    raw: DataFrame,
    store: Store,
    dates: Iterable[dt.date | str] | None = None,
    ctx: RunContext | None = None,
    retractable: bool = False,
) -> DataFrame:
    """One run: merge the extracts of ``dates`` into the stored history.

    No stored history means an empty one. The new history is written to a
    staging folder before the live one is set aside and replaced, so a failed
    run leaves the old history readable and complete. Rejected rows go to the
    quarantine partitions of the processed snapshots. Returns the history.

    With ``retractable`` the store begins to keep each extract's copies, which every
    later run carries on; the history so far becomes what nobody can take back. Users whose
    data was erased from the store stay out of it.
    """
    use_utc(spark)
    ctx = ctx or RunContext()
    dates = snapshot_dates(raw) if dates is None else sorted({str(d) for d in dates})
    # Two scans: the quarantine pass is a filter without a shuffle, which costs less
    # than keeping the whole labelled feed between the writes.
    extracts = without_erased(snapshots_scan(raw, dates), store, USERS)
    stored = read_history(spark, store)
    plan = plan_merge(extracts, stored, ctx)
    if retractable or fs.is_written(spark, first_copies(store)):
        if not fs.is_written(spark, first_copies(store)):
            stored.select(*COPY.fieldNames()).write.mode("overwrite").parquet(first_copies(store))
        brought = incoming_versions(valid_versions(extracts), ctx.ingest_time)
        overwrite_snapshots(brought, extract_copies(store), dates, COPY)
        brought = snapshots_scan(read_partitioned(spark, extract_copies(store), COPY), dates)
        plan = DimensionPlan(scd2_merge(stored, brought), plan.quarantine)
    sinks.replace_table(plan.history, history_path(store), USERS_HISTORY, ctx.run_id)
    with_corrupt = CORRUPT_RECORD in raw.columns
    overwrite_snapshots(
        plan.quarantine, store.quarantine(TABLE), dates, quarantine_schema(USERS, with_corrupt)
    )
    return read_history(spark, store)


def first_copies(store: Store) -> str:
    """The versions that the history held before extracts' copies were kept."""
    return store.copies(f"{TABLE}-before")


def extract_copies(store: Store) -> str:
    return store.copies(TABLE)


def retract(
    spark: SparkSession, store: Store, dates: Iterable[dt.date | str], ctx: RunContext | None = None
) -> DataFrame:
    """Take the extracts of ``dates`` back out of the history and return it.

    Only versions whose latest copy came from one of them can differ. Each gets back its
    latest remaining copy, or goes if there is none, and its neighbours are linked again. The
    history is replaced first, then the extracts' copies and quarantined rows are cleared, so a
    run that stops in between can be repeated. A date without an extract changes nothing, and
    merging an extract again brings its versions back.
    """
    use_utc(spark)
    ctx = ctx or RunContext()
    dates = sorted({str(d) for d in dates})
    if not fs.is_written(spark, first_copies(store)):
        raise ValueError("the store keeps no extracts' copies; refine it with retractable=True first")
    from_faulty = F.coalesce(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in dates]), F.lit(False))
    stored = read_history(spark, store)
    touched = stored.where(from_faulty).select(versions.KEY, "valid_from")
    before = read_table(spark, first_copies(store), COPY)
    remaining = read_or_empty_copies(spark, store).where(~from_faulty)
    restored = versions.dedup_versions(
        versions.union_versions(before, remaining).join(touched, [versions.KEY, "valid_from"], "left_semi")
    )
    untouched = stored.where(~from_faulty).select(*COPY.fieldNames())
    history = versions.close_intervals(untouched.unionByName(restored))
    sinks.replace_table(history, history_path(store), USERS_HISTORY, ctx.run_id)
    clear_snapshots(spark, extract_copies(store), dates, COPY)
    clear_quarantine(spark, store, dates)
    return read_history(spark, store)


def read_or_empty_copies(spark: SparkSession, store: Store) -> DataFrame:
    if fs.list_names(spark, extract_copies(store)):
        return read_partitioned(spark, extract_copies(store), COPY)
    return spark.createDataFrame([], COPY)


def clear_quarantine(spark: SparkSession, store: Store, dates: Iterable[dt.date | str]) -> None:
    """Empty the quarantine of the extracts of ``dates``."""
    clear_snapshots(spark, store.quarantine(TABLE), dates, quarantine_schema(USERS, with_corrupt=True))


def publish_changes(
    before: DataFrame, after: DataFrame, store: Store, ctx: RunContext | None = None
) -> DataFrame:
    """Store what a merge added to or changed in a history as a table of its own, one per run.

    A copy of the old history becomes the new one by putting these versions in by key.
    """
    ctx = ctx or RunContext()
    path = f"{store.changes(TABLE)}/{ctx.run_id}"
    versions.changed_versions(before, after).write.parquet(path)
    return after.sparkSession.read.parquet(path)


def backfill(
    spark: SparkSession,
    raw: DataFrame,
    store: Store,
    dates: Sequence[dt.date | str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Apply extracts one run per snapshot, each merging into the previous run's
    history (in date order, or newest first). Each run has its own run time."""
    use_utc(spark)
    raw = sinks.by_snapshot(snapshots_scan(raw, dates))
    dates = snapshot_dates(raw) if dates is None else sorted({str(d) for d in dates})
    for d in sorted(dates, reverse=descending):
        refine(spark, raw, store, [d], RunContext())
    return read_history(spark, store)


def read_quarantine(spark: SparkSession, store: Store, with_corrupt: bool = False) -> DataFrame:
    return read_partitioned(spark, store.quarantine(TABLE), quarantine_schema(USERS, with_corrupt))


def ingest(
    spark: SparkSession,
    source: LineSource,
    dates: Iterable[dt.date | str],
    root: str,
    ctx: RunContext | None = None,
) -> DataFrame:
    """Land the users extracts of ``dates`` from ``source``, then merge them.

    Writes Bronze, the history and the quarantine under ``root``; the first
    run finds no history and starts from an empty one. Returns the history.
    """
    ctx = ctx or RunContext()
    store = Store(root)
    dates = sorted({str(d) for d in dates})
    bronze = land(spark, USERS, source, dates, store, ctx)
    return refine(spark, bronze, store, dates, ctx)
