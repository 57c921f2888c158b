"""Merging changed users into a history in buckets."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import history
from tidemark.plans import bucketed, dimension, jobs
from tidemark.plans.store import Store
from tidemark.session import RunContext
from tidemark.spec import USERS_HISTORY

DAY = dt.date(2026, 3, 1)


def files(store):
    """Every file of the table with its time of writing, by bucket."""
    table = bucketed._table(store)
    return {
        b: {f: os.path.getmtime(os.path.join(table, b, f)) for f in os.listdir(os.path.join(table, b))}
        for b in os.listdir(table) if b.startswith("bucket=")
    }


def versions(spark, *own):
    rows = [(u, "e", "PL", tier, dt.datetime(2026, 3, day), None, True, None, "f", DAY) for u, day, tier in own]
    return history.close_intervals(spark.createDataFrame(rows, USERS_HISTORY))


def rows(df):
    return Counter(tuple(r) for r in df.drop("ingested_at").collect())


def test_one_user_rewrites_one_bucket(spark, scratch):
    store = Store(scratch)
    stored = versions(spark, *((f"u{i}", 1, "free") for i in range(200)))
    bucketed.start(stored, store, 16)
    before = files(store)
    assert len(before) == 16
    incoming = versions(spark, ("u7", 3, "family"), ("u7", 2, "student")).drop("valid_to", "is_current")
    merged = bucketed.merge(spark, store, incoming)
    assert rows(merged) == rows(history.scd2_merge(stored, incoming))
    assert sum(files(store)[b] != before[b] for b in before) == 1
    # The same again changes nothing, and nothing at all touches no bucket.
    assert rows(bucketed.merge(spark, store, incoming)) == rows(history.scd2_merge(stored, incoming))
    held = files(store)
    bucketed.merge(spark, store, incoming.limit(0))
    assert files(store) == held


def test_stops_before_and_after_the_commit(spark, scratch, monkeypatch):
    store = Store(scratch)
    stored = versions(spark, ("a", 1, "free"), ("b", 1, "free"))
    bucketed.start(stored, store, 2)
    incoming = versions(spark, ("a", 2, "family"), ("c", 2, "free")).drop("valid_to", "is_current")
    broken = incoming.withColumn("email", F.when(F.col("user_id") > "", F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        bucketed.merge(spark, store, broken)
    assert rows(bucketed.read(spark, store)) == rows(stored)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(bucketed, "_put_in_place", stop)
    with pytest.raises(RuntimeError):
        bucketed.merge(spark, store, incoming)
    monkeypatch.undo()
    assert rows(bucketed.read(spark, store)) == rows(history.scd2_merge(stored, incoming))


def test_changed_rows(spark):
    at = dt.datetime(2026, 3, 1)
    day = lambda n: DAY + dt.timedelta(days=n)
    own = [("a", None, at, 0), ("a", None, at, 1), ("a", "x", at, 3), ("a", "x", at, 4), ("a", None, at, 5), ("b", "x", at, 4)]
    df = spark.createDataFrame([(u, "e", c, "t", v, day(n)) for u, c, v, n in own],
                               "user_id string, email string, country string, plan_tier string, valid_from timestamp, snapshot_date date")
    got = {(r.user_id, r.snapshot_date) for r in history.changed_rows(df).collect()}
    assert got == {("a", day(0)), ("a", day(3)), ("a", day(5)), ("b", day(4))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merging_changes_gives_the_merged_history(spark, scale):
    folder = data_dir(scale)
    seen = ("source_file", "snapshot_date")
    got = jobs.merge_user_changes(spark, folder)
    assert rows(got.drop(*seen)) == rows(jobs.merged_history(spark, folder).drop(*seen))
    feed = history.incoming_versions(history.changed_rows(dimension.valid_versions(jobs.user_drops(spark, folder))), RunContext().ingest_time)
    assert rows(got) == rows(history.scd2_merge(jobs.stored_history(spark, folder), feed))
