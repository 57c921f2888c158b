"""Listener totals over a stream of plays in which better copies replace earlier ones.

Each play counts once, by the copy that comes first in the survivors' order whenever it arrives.
A micro-batch adds the best copy of each of its own plays to a table of survivors, under the
batch's number, and so costs what its own rows cost; a batch that runs again after a stop writes
over its own part. Nothing about earlier plays is held in memory. Of a play's entries the best
one is its surviving copy, and totals are sums over those: a copy that was replaced is no longer
among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.dedup import dedup_events
from tidemark.operators.quality import split_valid, validate
from tidemark.operators.reports import count_rows, sum_bigint
from tidemark.plans.store import Store
from tidemark.session import use_utc
from tidemark.spec import PARSED_SUFFIX, PLAYS, drop_table_schema

#: What the survivors' order and the totals look at.
SURVIVORS = T.StructType([
    *(f for f in drop_table_schema(PLAYS) if f.name not in PLAYS.integers),
    *(T.StructField(f + PARSED_SUFFIX, T.TimestampType()) for f in PLAYS.timestamps),
    *(T.StructField(f + PARSED_SUFFIX, T.LongType()) for f in PLAYS.integers),
])


def _survivors_path(store: Store) -> str:
    return store.silver(f"{PLAYS.name}_best_copies")


def keep_survivors(raw: DataFrame, store: Store, checkpoint: str) -> StreamingQuery:
    """Keep the table of surviving plays up to date with a stream of raw rows.

    Rejected rows never count, and no play is too late. Drains what is available, then stops;
    the next run carries on from ``checkpoint``.
    """
    use_utc(raw.sparkSession)

    def add(batch: DataFrame, number: int) -> None:
        best = dedup_events(split_valid(validate(batch, PLAYS)), per_snapshot=False)
        best.select(SURVIVORS.names).write.mode("overwrite").parquet(f"{_survivors_path(store)}/batch_id={number}")

    return (
        raw.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def listener_totals(spark: SparkSession, store: Store) -> DataFrame:
    """Plays, total time and first and last play of every listener who has any surviving play.

    The total is null if it exceeds 64 bits.
    """
    entries = spark.read.schema(SURVIVORS).parquet(_survivors_path(store))
    kept = dedup_events(entries, per_snapshot=False).select(
        "user_id", F.col("played_at_c").alias("played_at"), F.col("ms_played_c").alias("ms_played")
    )
    return kept.groupBy("user_id").agg(
        count_rows("plays"), sum_bigint("ms_played", "ms_played_total"),
        F.min("played_at").alias("first_played_at"), F.max("played_at").alias("last_played_at"),
    )
