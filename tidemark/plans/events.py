"""The event pipeline: refine a feed's raw rows into Silver plus a quarantine.

The feed is given by its spec; plays are the default. Refining types the raw text,
labels every row with the rules it breaks, sends rejected rows to the quarantine,
keeps one valid row per key within each snapshot and dates each event by when it
happened. Each snapshot is a unit of
work: a run replaces exactly the Silver and quarantine partitions of the
snapshots it processed, so re-running any date is idempotent, and one run over
many snapshots gives what day-by-day runs give.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import dedup_events
from tidemark.operators.quality import (
    conform_events,
    quarantine_rows,
    split_quarantine,
    split_valid,
    validate,
)
from tidemark.plans.erased import without_erased
from tidemark.plans.landing import LineSource, land
from tidemark.plans.store import Store
from tidemark.session import RunContext, new_run_id, use_utc
from tidemark.sources import fs
from tidemark.sources.sinks import clear_snapshots, write_snapshots
from tidemark.sources.tables import read_partitioned, snapshots_scan
from tidemark.spec import CORRUPT_RECORD, PLAYS, TableSpec, event_schema, quarantine_schema


@dataclass(frozen=True)
class EventPlan:
    """The two outputs of refining events, as lazy DataFrames."""

    silver: DataFrame
    quarantine: DataFrame


def plan_refine(
    raw: DataFrame, ctx: RunContext, per_snapshot: bool = True, spec: TableSpec = PLAYS
) -> EventPlan:
    """Build (without running) the Silver and quarantine outputs of ``raw``.

    Validation runs before de-duplication, so an invalid copy never displaces a
    valid one; rejected rows are never de-duplicated.
    """
    return plan_labelled(validate(raw, spec), ctx, per_snapshot, spec)


def plan_labelled(
    labelled: DataFrame, ctx: RunContext, per_snapshot: bool = True, spec: TableSpec = PLAYS
) -> EventPlan:
    """As :func:`plan_refine`, from rows already typed and labelled."""
    silver = conform_events(dedup_events(split_valid(labelled), per_snapshot, spec), ctx.ingest_time, spec)
    quarantine = quarantine_rows(split_quarantine(labelled), spec, ctx.ingest_time)
    return EventPlan(silver, quarantine)


def snapshot_dates(raw: DataFrame) -> list[dt.date]:
    """The distinct snapshots in ``raw`` (one small aggregate)."""
    return sorted(r[0] for r in raw.select("snapshot_date").distinct().collect() if r[0] is not None)


def refine(
    spark: SparkSession,
    raw: DataFrame,
    store: Store,
    dates: Iterable[dt.date | str] | None = None,
    ctx: RunContext | None = None,
    spec: TableSpec = PLAYS,
    labelled: bool = False,
) -> DataFrame:
    """Refine the snapshots ``dates`` of ``raw`` into ``store`` and return Silver.

    ``raw`` holds the declared text fields plus ``snapshot_date`` and
    ``source_file``; a table partitioned by ``snapshot_date`` is pruned to the
    processed partitions. ``dates`` defaults to every snapshot present. Users whose
    data was erased from the store stay out of it. ``labelled`` rows are typed and
    labelled already.
    """
    use_utc(spark)
    ctx = ctx or RunContext()
    if dates is not None:
        dates = sorted({str(d) for d in dates})
        raw = snapshots_scan(raw, dates)
    raw = without_erased(raw, store, spec)
    q_schema, schema = quarantine_schema(spec, CORRUPT_RECORD in raw.columns), event_schema(spec)
    # Two scans: the quarantine pass is a filter without a shuffle, which costs less
    # than keeping the whole labelled feed between the writes.
    plan = (plan_labelled if labelled else plan_refine)(raw, ctx, spec=spec)
    kept = write_snapshots(plan.silver, store.silver(spec.name), schema)
    rejected = write_snapshots(plan.quarantine, store.quarantine(spec.name), q_schema)
    # Every processed snapshot has kept or rejected rows, so without explicit
    # dates the two writes name them all.
    processed = {dt.date.fromisoformat(d) for d in dates} if dates is not None else kept | rejected
    clear_snapshots(spark, store.silver(spec.name), processed - kept, schema)
    clear_snapshots(spark, store.quarantine(spec.name), processed - rejected, q_schema)
    return read_silver(spark, store, spec)


def read_silver(spark: SparkSession, store: Store, spec: TableSpec = PLAYS) -> DataFrame:
    return read_partitioned(spark, store.silver(spec.name), event_schema(spec))


def read_quarantine(
    spark: SparkSession, store: Store, with_corrupt: bool = False, spec: TableSpec = PLAYS
) -> DataFrame:
    return read_partitioned(spark, store.quarantine(spec.name), quarantine_schema(spec, with_corrupt))


#: The marker of an attempt that has processed all its snapshots.
_COMPLETE = "complete"


def open_attempt(spark: SparkSession, store: Store, job: str) -> str | None:
    """The run id of the job's latest attempt if that one was cut short."""
    attempts = fs.list_names(spark, store.progress(job))
    if attempts and _COMPLETE not in fs.list_names(spark, f"{store.progress(job)}/{attempts[-1]}"):
        return attempts[-1]
    return None


def completed_snapshots(spark: SparkSession, store: Store, job: str) -> set[str]:
    """Snapshots that a job's unfinished attempt has committed (both outputs written)."""
    attempt = open_attempt(spark, store, job)
    names = fs.list_names(spark, f"{store.progress(job)}/{attempt}") if attempt else []
    return {n for n in names if not n.startswith(".")}


def backfill(
    spark: SparkSession,
    raw: DataFrame,
    store: Store,
    dates: Sequence[dt.date | str] | None = None,
    ctx: RunContext | None = None,
    job: str = "backfill-plays",
    batch_size: int | None = None,
    resume: bool = True,
    on_batch_done: Callable[[list[str]], None] | None = None,
) -> DataFrame:
    """Refine a run of snapshots in one or more jobs, resumably.

    Snapshots are processed in date order, ``batch_size`` at a time (all in one
    job by default). After both outputs of a batch are committed a marker per
    snapshot is written in the attempt's progress folder. If the last attempt was
    cut short, ``resume`` carries on with it: committed snapshots are skipped, and
    one whose write was cut short is replaced whole because every write overwrites
    its partitions. After a complete backfill, the next one processes every
    snapshot anew, so corrected drops take effect.
    """
    ctx = ctx or RunContext()
    wanted = snapshot_dates(raw) if dates is None else sorted({dt.date.fromisoformat(str(d)) for d in dates})
    wanted = [d.isoformat() for d in wanted]
    attempt = open_attempt(spark, store, job) if resume else None
    done = completed_snapshots(spark, store, job) if attempt else set()
    progress = f"{store.progress(job)}/{attempt or new_run_id()}"
    pending = [d for d in wanted if d not in done]
    size = batch_size or max(len(pending), 1)
    for i in range(0, len(pending), size):
        batch = pending[i:i + size]
        refine(spark, raw, store, batch, ctx)
        for d in batch:
            fs.write_text(spark, f"{progress}/{d}", ctx.run_id)
        if on_batch_done:
            on_batch_done(batch)
    fs.write_text(spark, f"{progress}/{_COMPLETE}", ctx.run_id)
    return read_silver(spark, store)


def ingest(
    spark: SparkSession,
    source: LineSource,
    dates: Iterable[dt.date | str],
    root: str,
    ctx: RunContext | None = None,
    spec: TableSpec = PLAYS,
) -> DataFrame:
    """Land the feed's drops of ``dates`` from ``source``, then refine them.

    Writes Bronze, Silver and quarantine tables under ``root``; corrupt lines are
    rejected with their text kept in the quarantine. Returns Silver.
    """
    ctx = ctx or RunContext()
    store = Store(root)
    dates = sorted({str(d) for d in dates})
    bronze = land(spark, spec, source, dates, store, ctx)
    return refine(spark, bronze, store, dates, ctx, spec)


def in_range(raw: DataFrame, first: dt.date | str | None, last: dt.date | str | None) -> DataFrame:
    """Rows whose snapshot falls in ``[first, last]`` (open ends allowed)."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("snapshot_date") >= F.lit(str(first)).cast("date"))
    if last is not None:
        cond = cond & (F.col("snapshot_date") <= F.lit(str(last)).cast("date"))
    return raw.where(cond)
