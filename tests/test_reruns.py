"""Runs that repeat, resume or receive their input in pieces, on made-up drops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.reports import user_daily_listening
from tidemark.plans import dimension, events
from tidemark.plans.store import Store
from tidemark.spec import PLAYS, USERS, drop_table_schema
from tidemark.streaming.dimension import merge_stream, merge_waiting
from tidemark.streaming.events import refine_batch

DAYS = [dt.date(2026, 3, 20), dt.date(2026, 3, 21), dt.date(2026, 3, 22)]


def drops(spark, ms):
    rows = [
        (f"run-{day.day}", "nils", "c", "d", f"{day}T05:00:00", f"{day}T06:00:00", None, ms, day, "f")
        for day in DAYS
    ]
    return spark.createDataFrame(rows, drop_table_schema(PLAYS))


def stored(spark, store):
    return sorted((r.snapshot_date, r.ms_played) for r in events.read_silver(spark, store).collect())


def test_a_repeated_backfill_takes_in_corrected_drops(spark, scratch):
    store = Store(scratch)
    events.backfill(spark, drops(spark, "100"), store)
    events.backfill(spark, drops(spark, "250"), store)
    assert stored(spark, store) == [(day, 250) for day in DAYS]


def test_an_interrupted_backfill_resumes_where_it_stopped(spark, scratch):
    store = Store(scratch)

    def stop(batch):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        events.backfill(spark, drops(spark, "100"), store, batch_size=2, on_batch_done=stop)
    events.backfill(spark, drops(spark, "250"), store, batch_size=2)
    assert stored(spark, store) == [(DAYS[0], 100), (DAYS[1], 100), (DAYS[2], 250)]


def test_durations_of_any_size_can_be_summed(spark):
    day, most = DAYS[0], 2**63 - 1
    rows = [("a", day, most, "x"), ("a", day, most, "y"), ("b", day, most, "x"), ("c", day, 5, "x"), ("c", day, 6, "x")]
    silver = spark.createDataFrame(rows, "user_id string, event_date date, ms_played long, content_id string")
    totals = {r.user_id: r.ms_played_total for r in user_daily_listening(silver).collect()}
    assert totals == {"a": None, "b": most, "c": 11}


def test_extracts_that_arrive_in_pieces_are_merged_whole(spark, scratch):
    """Both rows of a user in one extract count, though they arrive in different micro-batches."""
    schema = drop_table_schema(USERS)

    def row(user, day, changed=None, email="e@mail.example"):
        return (user, email, "LV", "free", "2026-01-02T03:04:05", changed, day, "f")

    pieces = [
        [row("ada", DAYS[0], "2026-03-19T00:00:00"), row("bo", DAYS[0])],
        [row("ada", DAYS[0]), row("cy", DAYS[0], email=None)],
        [row("bo", DAYS[1], "2026-03-21T01:00:00")],
    ]
    arrivals = os.path.join(scratch, "arrivals")
    store, whole = Store(os.path.join(scratch, "stream")), Store(os.path.join(scratch, "batch"))
    for piece in pieces:
        spark.createDataFrame(piece, schema).coalesce(1).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        merge_stream(stream, store, os.path.join(scratch, "checkpoint")).awaitTermination()
    merge_waiting(spark, store)
    dimension.refine(spark, spark.createDataFrame([r for p in pieces for r in p], schema), whole)

    def rows(df):
        return sorted(tuple(r) for r in df.drop("ingested_at").collect())

    history = rows(dimension.read_history(spark, store).select("user_id", "valid_from"))
    assert [user for user, _ in history] == ["ada", "bo", "bo"]
    assert history == rows(dimension.read_history(spark, whole).select("user_id", "valid_from"))
    assert rows(dimension.read_quarantine(spark, store)) == rows(dimension.read_quarantine(spark, whole))
    assert dimension.read_quarantine(spark, store).count() == 1


def test_backfill_reads_its_input_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def row(day):
        read.add(1)
        return (f"u{day % 2}", "a@b.test", "FR", "free", f"2026-03-0{day}T08:00:00", None, dt.date(2026, 3, day), "f")

    raw = spark.createDataFrame(spark.sparkContext.parallelize(range(1, 7), 2).map(row), drop_table_schema(USERS))
    history = dimension.backfill(spark, raw, Store(scratch))
    assert history.count() == 6
    assert read.value == 6


def test_streamed_plays_are_parsed_once_and_join_rows_stored_raw(spark, scratch):
    store = Store(scratch)
    # A batch as earlier versions stored it.
    old = drops(spark, "100").withColumn("batch_id", F.lit(0))
    old.write.partitionBy("batch_id", "snapshot_date").parquet(f"{store.bronze(PLAYS.name)}_batches")
    new = drops(spark, "250").where("snapshot_date = '2026-03-20'").withColumn("play_id", F.lit("other"))
    refine_batch(new, 1, store)
    assert stored(spark, store) == [(DAYS[0], 100), (DAYS[0], 250)]
    kept = spark.read.parquet(f"{store.bronze(PLAYS.name)}_labelled_batches").collect()
    assert [(r.play_id, r.ms_played_c) for r in kept] == [("other", 250)]
