"""Idempotent Parquet sinks.

* :func:`overwrite_snapshots` replaces exactly the ``snapshot_date`` partitions
  of the snapshots a run processed, also when a snapshot now has no rows, and
  leaves every other partition untouched.
* :func:`replace_table` replaces an unpartitioned table by writing a staging
  copy and swapping folders, so a failed run never leaves the table half
  written, and it works although the new content was read from the old table.
  The version before stays beside the live one until the next replacement is
  written over it, so there are never more than two.
* :func:`export_json_drops` writes a table back out as JSON-lines drop folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import fs
from tidemark.session import new_run_id, work_folder
from tidemark.sources.tables import read_partitioned

PARTITION = "snapshot_date"


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def write_snapshots(
    df: DataFrame, path: str, schema: T.StructType, rows_per_file: int | None = None
) -> set[dt.date]:
    """Replace, in the table at ``path``, the partitions of the snapshots that
    have rows in ``df``; return those snapshots.

    One distributed write with dynamic partition overwrite; the snapshots come
    from the write's own metrics (bounded by the number of days), without
    another pass. ``rows_per_file`` bounds the files, so that many tasks can read one snapshot.
    """
    obs = Observation(f"written-{new_run_id()}")
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    # Bring the rows of a snapshot together, so that not every task writes a file into
    # every folder; a large snapshot still spreads over several tasks.
    out = out.hint("rebalance", PARTITION).observe(obs, F.collect_set(PARTITION).alias("dates"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_file or 0)
        .partitionBy(PARTITION)
        .parquet(path)
    )
    return set(obs.get.get("dates") or [])


def by_snapshot(df: DataFrame, rows_per_file: int = 20_000) -> DataFrame:
    """A copy of ``df`` partitioned by snapshot, for jobs that take one snapshot after another.

    Each of them then reads its own rows only, with many tasks, instead of searching the whole input.
    """
    path = work_folder(df.sparkSession, "by-snapshot")
    if not write_snapshots(df, path, df.schema, rows_per_file):
        return df
    return read_partitioned(df.sparkSession, path, df.schema)


def clear_snapshots(spark: SparkSession, path: str, dates: Iterable[dt.date | str], schema: T.StructType) -> None:
    """Empty the partitions of ``dates`` that exist in the table at ``path``.

    A dynamic overwrite with no rows for a snapshot would leave its old files
    in place; each such partition is overwritten with an empty file of the
    declared schema instead.
    """
    empty_schema = T.StructType([f for f in schema if f.name != PARTITION])
    for d in sorted({_as_date(d) for d in dates}):
        folder = f"{path.rstrip('/')}/{PARTITION}={d.isoformat()}"
        if fs.exists(spark, folder):
            spark.createDataFrame([], empty_schema).coalesce(1).write.mode("overwrite").parquet(folder)


def overwrite_snapshots(
    df: DataFrame, path: str, dates: Iterable[dt.date | str], schema: T.StructType
) -> set[dt.date]:
    """Replace the partitions of ``dates`` in the table at ``path`` with ``df``,
    also when a snapshot now has no rows, leaving every other partition
    untouched. Returns the snapshots that received rows."""
    written = write_snapshots(df, path, schema)
    clear_snapshots(df.sparkSession, path, {_as_date(d) for d in dates} - written, schema)
    return written


def stage_snapshots(df: DataFrame, folder: str, schema: T.StructType) -> None:
    """Write ``df`` to ``folder``, one partition per snapshot, for :func:`swap_snapshots`."""
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).hint("rebalance", PARTITION)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION).parquet(folder)


def swap_snapshots(
    spark: SparkSession, staged: str, path: str, dates: Iterable[dt.date | str], schema: T.StructType, aside: str
) -> None:
    """Move the staged partitions of ``dates`` into the table at ``path`` and its own to ``aside``.

    A snapshot without staged rows is emptied. If a swap stops, the same call finishes it: a
    snapshot that was set aside and has nothing staged any more is in place already.
    """
    fs.make_folder(spark, aside)
    for d in sorted({_as_date(d) for d in dates}):
        new, live, old = (f"{p.rstrip('/')}/{PARTITION}={d.isoformat()}" for p in (staged, path, aside))
        if fs.exists(spark, new):
            if not fs.exists(spark, old):
                fs.rename(spark, live, old)
            fs.rename(spark, new, live)
        elif not fs.exists(spark, old):
            clear_snapshots(spark, path, [d], schema)


def set_aside_name(path: str, run_id: str) -> str:
    return f"{path.rstrip('/')}.prev-{run_id}"


def staging_name(path: str, run_id: str) -> str:
    return f"{path.rstrip('/')}.staging-{run_id}"


def set_aside_copies(spark: SparkSession, path: str) -> list[str]:
    """Set-aside previous versions of the table at ``path``, oldest first."""
    parent, name = fs.parent_and_name(path)
    prefix = name + ".prev-"
    return [f"{parent}/{n}" for n in fs.list_names(spark, parent) if n.startswith(prefix)]


def recover_table(spark: SparkSession, path: str) -> bool:
    """If the live table is missing but a set-aside copy exists, put the newest
    copy back. A run stopped between setting the old table aside and moving the
    new one in is thereby undone; it never restarts from empty. Returns True
    when a copy was restored."""
    if fs.exists(spark, path):
        return False
    copies = set_aside_copies(spark, path)
    if not copies:
        return False
    fs.rename(spark, copies[-1], path)
    return True


def stage_table(df: DataFrame, path: str, schema: T.StructType, run_id: str) -> str:
    """Write ``df`` in declared order to a folder beside ``path`` and return it.

    While the live table is in place, the oldest version set aside is of no more use
    and is written over; otherwise the folder is new.
    """
    spark = df.sparkSession
    old = set_aside_copies(spark, path) if fs.exists(spark, path) else []
    staging = old[0] if old else staging_name(path, run_id)
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("overwrite").parquet(staging)
    return staging


def set_aside(spark: SparkSession, path: str, run_id: str) -> str | None:
    """Move the live table out of the way, where it stays readable."""
    if not fs.exists(spark, path):
        return None
    aside = set_aside_name(path, run_id)
    fs.rename(spark, path, aside)
    return aside


def replace_table(df: DataFrame, path: str, schema: T.StructType, run_id: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``: stage, set the old one aside, swap.

    The new content is completely written before the live folder is touched,
    so ``df`` may be computed from the table it replaces. The previous version
    stays readable under ``<path>.prev-<run>`` until the next replacement.
    This assumes one writer per table and is not atomic on object stores.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    staging = stage_table(df, path, schema, run_id)
    set_aside(spark, path, run_id)
    fs.rename(spark, staging, path)


def export_json_drops(df: DataFrame, root: str, fields: list[str]) -> None:
    """Write ``df`` as JSON-lines drop folders ``<root>/<yyyy-MM-dd>/``.

    Every field is written as text and null fields are omitted. The write is
    spread over many tasks; nothing is gathered on one. ``root`` must be new.
    Spark names partition folders ``snapshot_date=<d>``; those folders, made by
    this write, are then renamed to the plain drop layout.
    """
    spark = df.sparkSession
    (
        df.select(*[F.col(f).cast("string").alias(f) for f in fields], F.col(PARTITION).cast("date"))
        .write.partitionBy(PARTITION)
        .option("ignoreNullFields", "true")
        .json(root)
    )
    prefix = PARTITION + "="
    for name in fs.list_names(spark, root):
        if name.startswith(prefix):
            fs.rename(spark, f"{root.rstrip('/')}/{name}", f"{root.rstrip('/')}/{name[len(prefix):]}")
