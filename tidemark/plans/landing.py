"""Landing: raw JSON-lines drops to all-text Bronze Parquet with provenance.

Landing rejects nothing. Every non-blank line becomes one row; a line that is
not a JSON object keeps its text in ``_corrupt_record``. Only the partitions of
the snapshots processed are replaced.

A source may begin to send a field that is declared later on. Each landing registers the
fields it read, so that a snapshot from before is known to lack the new field, while a
snapshot that should have it and does not fails the read.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.quality import ingest_stamp
from tidemark.plans.erased import without_erased
from tidemark.plans.store import Store
from tidemark.session import RunContext, use_utc
from tidemark.sources import fs
from tidemark.sources.json_lines import parse_lines, read_drop_files
from tidemark.sources.sinks import overwrite_snapshots
from tidemark.sources.tables import check_schema, read_partitioned, snapshots_scan
from tidemark.spec import CORRUPT_RECORD, TableSpec, landed_schema

LineSource = str | DataFrame


def drop_lines(spark: SparkSession, source: LineSource, dates: Iterable[dt.date | str]) -> DataFrame:
    """Lines of the drops of ``dates``: read from ``<source>/<date>/`` when
    ``source`` is a location, else taken from a DataFrame of
    ``(source_file, snapshot_date, line)``."""
    dates = [str(d) for d in dates]
    if isinstance(source, str):
        return read_drop_files(spark, source, dates)
    return snapshots_scan(source, dates).select("source_file", "snapshot_date", "line")


def landed_rows(lines: DataFrame, spec: TableSpec, ctx: RunContext) -> DataFrame:
    """Parse lines into declared text fields and stamp them with provenance."""
    parsed = parse_lines(lines, spec.fields, keep=["source_file", "snapshot_date"])
    return parsed.select(
        *spec.fields,
        CORRUPT_RECORD,
        ingest_stamp(ctx.ingest_time).alias("ingested_at"),
        "source_file",
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
    )


def land(
    spark: SparkSession,
    spec: TableSpec,
    source: LineSource,
    dates: Iterable[dt.date | str],
    store: Store,
    ctx: RunContext | None = None,
) -> DataFrame:
    """Land the drops of ``dates`` into ``store``'s Bronze table and return it.

    Scan, parse and write form one stage with no shuffle. Rows of people whose data was
    erased from the store are left out.
    """
    use_utc(spark)
    ctx = ctx or RunContext()
    dates = sorted({str(d) for d in dates})
    rows = without_erased(landed_rows(drop_lines(spark, source, dates), spec, ctx), store, spec)
    overwrite_snapshots(rows, store.bronze(spec.name), dates, landed_schema(spec))
    register = landed_fields(spark, spec, store) | dict.fromkeys(dates, list(spec.fields))
    fs.write_text(spark, f"{store.fields(spec.name)}/{ctx.run_id}", json.dumps(register))
    return read_landed(spark, spec, store)


def landed_fields(spark: SparkSession, spec: TableSpec, store: Store) -> dict[str, list[str]]:
    """The fields with which each snapshot was last landed."""
    runs = [n for n in fs.list_names(spark, store.fields(spec.name)) if not n.startswith(".")]
    return json.loads(fs.read_text(spark, f"{store.fields(spec.name)}/{runs[-1]}")) if runs else {}


def read_landed(spark: SparkSession, spec: TableSpec, store: Store) -> DataFrame:
    """The landed table under the spec's present declaration.

    A field that was not declared yet when a snapshot was landed is null there. Of all
    snapshots landed with one set of fields, the latest one's files are checked for them.
    """
    path = store.bronze(spec.name)
    latest = {tuple(fields): date for date, fields in sorted(landed_fields(spark, spec, store).items())}
    for fields, date in latest.items():
        folder = f"{path}/snapshot_date={date}"
        if fs.exists(spark, folder):
            declared = [f for f in landed_schema(spec) if f.name in fields]
            check_schema(spark.read.parquet(folder), T.StructType(declared), folder)
    return read_partitioned(spark, path, landed_schema(spec))
