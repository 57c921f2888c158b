import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import dimension, events
from tidemark.plans.landing import land
from tidemark.plans.store import Store
from tidemark.session import RunContext
from tidemark.sources import fs, sinks
from tidemark.sources.tables import SchemaMismatch, read_or_empty, read_table, snapshot_scan
from tidemark.spec import PLAYS, USERS, USERS_HISTORY, drop_table_schema

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
RUN = RunContext(ingest_time=dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))


def play(pid, snap, ms="1000", user="u1"):
    return (pid, user, "c", "d", f"{snap}T10:00:00", f"{snap}T10:00:00", None, ms, snap, "f")


def test_rerun_replaces_only_its_snapshot_even_when_empty(spark, scratch):
    store = Store(scratch)
    raw = spark.createDataFrame([play("a", D1), play("b", D2), play("c", D2, user=None)], drop_table_schema(PLAYS))
    events.refine(spark, raw, store, ctx=RUN)
    assert events.read_silver(spark, store).count() == 2
    assert events.read_quarantine(spark, store).count() == 1
    fixed = raw.where(F.col("snapshot_date") == D2).withColumn("ms_played", F.lit("0"))
    events.refine(spark, fixed, store, [D2], RUN)
    silver = events.read_silver(spark, store).collect()
    assert [(r.play_id, r.snapshot_date) for r in silver] == [("a", D1)]
    assert events.read_quarantine(spark, store).where(F.col("snapshot_date") == D2).count() == 2
    clean = raw.where(F.col("snapshot_date") == D2).where(F.col("user_id").isNotNull())
    events.refine(spark, clean, store, [D2], RUN)
    assert events.read_quarantine(spark, store).count() == 0


def test_rerun_with_fixed_ingest_time_is_identical(spark, scratch):
    store = Store(scratch)
    raw = spark.createDataFrame([play("a", D1), play("a", D1, ms="5"), play("b", D2)], drop_table_schema(PLAYS))
    events.refine(spark, raw, store, ctx=RUN)
    first = sorted(events.read_silver(spark, store).collect())
    events.refine(spark, raw, store, [D1], RUN)
    assert sorted(events.read_silver(spark, store).collect()) == first


def test_history_swap_reads_its_own_source(spark, scratch):
    store = Store(scratch)
    users = spark.createDataFrame(
        [("u1", "e", "PL", "free", "2026-01-01T00:00:00", None, D1, "f")], drop_table_schema(USERS))
    dimension.refine(spark, users, store, ctx=RUN)
    changed = spark.createDataFrame(
        [("u1", "e", "PL", "premium", "2026-01-01T00:00:00", "2026-03-02T09:00:00", D2, "f")],
        drop_table_schema(USERS))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hist = dimension.refine(spark, changed, store, ctx=RunContext()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(r.plan_tier for r in hist) == ["free", "premium"]
    assert len(sinks.set_aside_copies(spark, dimension.history_path(store))) == 1


def test_stop_between_set_aside_and_swap_is_recovered(spark, scratch):
    store = Store(scratch)
    users = spark.createDataFrame(
        [("u1", "e", "PL", "free", "2026-01-01T00:00:00", None, D1, "f")], drop_table_schema(USERS))
    dimension.refine(spark, users, store, ctx=RUN)
    path = dimension.history_path(store)
    sinks.set_aside(spark, path, "stopped-run")
    assert not fs.exists(spark, path)
    hist = dimension.read_history(spark, store)
    assert hist.count() == 1 and fs.exists(spark, path)


def test_read_or_empty(spark, scratch):
    missing = read_or_empty(spark, f"file://{scratch}/nothing-here", USERS_HISTORY)
    assert missing.count() == 0 and missing.schema == USERS_HISTORY
    path = f"{scratch}/history"
    spark.createDataFrame([], USERS_HISTORY).write.parquet(path)
    assert read_or_empty(spark, f"file://{path}", USERS_HISTORY).schema == USERS_HISTORY


def test_vanished_column_fails_the_read(spark, scratch):
    path = f"{scratch}/broken"
    spark.createDataFrame([("u1",)], "user_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, USERS_HISTORY)


def test_json_export_round_trip(spark, scratch):
    rows = [("u1", " Ünïcode@Example.COM ", "pl", "Free", "2026-01-01T00:00:00Z", None, D1, "f"),
            ("u1", " Ünïcode@Example.COM ", "pl", "Free", "2026-01-01T00:00:00Z", None, D1, "f"),
            ("u2", None, None, None, None, None, D2, "f")]
    raw = spark.createDataFrame(rows, drop_table_schema(USERS))
    root = os.path.join(scratch, "export")
    sinks.export_json_drops(raw, root, list(USERS.fields))
    assert sorted(n for n in os.listdir(root) if not n.startswith((".", "_"))) == ["2026-03-01", "2026-03-02"]
    back = land(spark, USERS, root, ["2026-03-01", "2026-03-02"], Store(os.path.join(scratch, "store")), RUN)
    got = sorted(tuple(r) for r in back.select(*USERS.fields, "snapshot_date").collect())
    assert got == sorted(tuple(r[:6]) + (r[6],) for r in rows)


def test_snapshot_scan_prunes_partitions(spark, scratch):
    path = f"{scratch}/bronze"
    raw = spark.createDataFrame([play("a", D1), play("b", D2)], drop_table_schema(PLAYS))
    raw.write.partitionBy("snapshot_date").parquet(path)
    scan = snapshot_scan(spark.read.schema(drop_table_schema(PLAYS)).parquet(path), "2026-03-02")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert [r.play_id for r in scan.collect()] == ["b"]


def test_failed_history_write_leaves_the_live_history_intact(spark, scratch):
    store = Store(scratch)
    users = spark.createDataFrame(
        [("u1", "e", "PL", "free", "2026-01-01T00:00:00", None, D1, "f")], drop_table_schema(USERS))
    dimension.refine(spark, users, store, ctx=RUN)
    before = sorted(dimension.read_history(spark, store).collect())
    failing = dimension.read_history(spark, store).withColumn(
        "email", F.when(F.col("user_id").isNotNull(), F.raise_error(F.lit("stopped mid-write")))
    )
    with pytest.raises(Exception):
        sinks.replace_table(failing, dimension.history_path(store), USERS_HISTORY, "failing-run")
    assert sorted(dimension.read_history(spark, store).collect()) == before
    assert sinks.set_aside_copies(spark, dimension.history_path(store)) == []
