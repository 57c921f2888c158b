"""Streaming ingestion of plays.

* :func:`land_stream` lands JSON lines continuously into Bronze with the
  Parquet file sink; its checkpoint and commit log make each line land exactly
  once across restarts.
* :func:`refine_stream` refines plays as they arrive. A snapshot may arrive
  over several micro-batches, and a later copy of a play can displace the
  survivor chosen earlier, so each micro-batch first types and labels its rows and
  stores them under its own batch id (replacing them if the batch is re-run after a
  failure), then re-refines every snapshot it touched from all stored rows of that
  snapshot and replaces those snapshots' Silver, quarantine and daily-count
  partitions. The stored rows are the de-duplication state; each is parsed once. Replays and
  restarts are idempotent, and the result equals the batch pipeline's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.quality import validate
from tidemark.plans import events
from tidemark.plans.landing import landed_rows
from tidemark.plans.store import Store
from tidemark.session import RunContext, use_utc
from tidemark.sources import fs
from tidemark.sources.json_lines import DATE_FOLDER
from tidemark.sources.sinks import overwrite_snapshots
from tidemark.sources.tables import read_partitioned, snapshots_scan
from tidemark.spec import PLAYS, drop_table_schema, landed_schema

DAILY_COUNTS = "plays_daily_counts"
COUNTS_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("plays", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])


def read_lines_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the lines of drop files arriving under ``<landing_root>/<date>/``."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(f"{landing_root.rstrip('/')}/*/")
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.to_date(F.regexp_extract(F.col("_metadata.file_path"), DATE_FOLDER, 1)).alias("snapshot_date"),
            F.col("value").alias("line"),
        )
    )


def land_stream(lines: DataFrame, store: Store, checkpoint: str) -> StreamingQuery:
    """Land a stream of ``(source_file, snapshot_date, line)`` rows into Bronze.

    Rows are parsed against the declared all-text schema, stamped with the
    micro-batch's processing time and appended partitioned by snapshot date.
    Drains what is available, then stops.
    """
    use_utc(lines.sparkSession)
    landed = landed_rows(lines, PLAYS, RunContext()).withColumn("ingested_at", F.current_timestamp())
    return (
        landed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("snapshot_date")
        .trigger(availableNow=True)
        .start(_landed_path(store))
    )


def read_landed(spark: SparkSession, store: Store) -> DataFrame:
    return read_partitioned(spark, _landed_path(store), landed_schema(PLAYS))


def _landed_path(store: Store) -> str:
    """A table of the stream's own: its commit log names the files that count, so a batch
    landing must not replace any of them."""
    return store.bronze(PLAYS.name + "_streamed")


def _batches_path(store: Store) -> str:
    return store.bronze(PLAYS.name + "_labelled_batches")


def _unlabelled_path(store: Store) -> str:
    """Where earlier versions kept the batches, as raw rows; a stream they began carries on from them."""
    return store.bronze(PLAYS.name + "_batches")


def refine_batch(batch: DataFrame, batch_id: int, store: Store) -> None:
    """Process one micro-batch of raw plays (see the module docstring)."""
    spark = batch.sparkSession
    use_utc(spark)
    raw_schema = drop_table_schema(PLAYS)
    labelled = validate(batch.select(*[F.col(f.name).cast(f.dataType) for f in raw_schema]), PLAYS)
    rows = labelled.withColumn("batch_id", F.lit(batch_id).cast("long"))
    seen = Observation(f"batch-{batch_id}-{RunContext().run_id}")
    (
        rows.observe(seen, F.collect_set("snapshot_date").alias("dates"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "snapshot_date")
        .parquet(_batches_path(store))
    )
    touched = sorted(seen.get.get("dates") or [])
    if not touched:
        return
    stored = spark.read.schema(rows.schema).parquet(_batches_path(store)).select(labelled.columns)
    if fs.exists(spark, _unlabelled_path(store)):
        earlier = spark.read.parquet(_unlabelled_path(store)).where(F.col("batch_id") != batch_id)
        stored = stored.unionByName(validate(snapshots_scan(earlier, touched).select(raw_schema.names), PLAYS))
    silver = events.refine(spark, stored, store, touched, labelled=True)
    per_snapshot = (
        snapshots_scan(silver, touched)
        .groupBy("snapshot_date", "event_date")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select("event_date", "plays", "snapshot_date")
    )
    overwrite_snapshots(per_snapshot, store.silver(DAILY_COUNTS), touched, COUNTS_SCHEMA)


def refine_stream(raw: DataFrame, store: Store, checkpoint: str) -> StreamingQuery:
    """Refine a stream of raw play rows into ``store``; drains available input, then stops."""
    return (
        raw.writeStream.foreachBatch(lambda df, bid: refine_batch(df, bid, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_counts(spark: SparkSession, store: Store) -> DataFrame:
    """Plays per event date, summed over the per-snapshot counts kept by the stream."""
    counts = read_partitioned(spark, store.silver(DAILY_COUNTS), COUNTS_SCHEMA)
    return counts.groupBy("event_date").agg(F.sum("plays").cast("bigint").alias("plays"))
