"""Feeds known from their declaration, fields added later, and rejected rows judged again."""

import datetime as dt
import json
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators.reconsider import reconsider
from tidemark.plans import events, jobs
from tidemark.plans.landing import land, read_landed
from tidemark.plans.store import Store
from tidemark.session import RunContext
from tidemark.sources.tables import SchemaMismatch
from tidemark.spec import PLAYS, Rule, TableSpec, drop_table_schema

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
LINES = "source_file string, snapshot_date date, line string"
#: A feed made up for the test: sensor readings.
READINGS = TableSpec(
    name="readings", fields=("sensor", "taken", "value"), timestamps=("taken",), integers=("value",),
    rules=(Rule("null sensor", "sensor IS NULL"), Rule("invalid taken", "taken_c IS NULL")),
    key="sensor", event_time="taken", leading=("taken_c", "value_c"), tie_breakers=("source_file",), subject="owner",
)


def lines(spark, *rows):
    return spark.createDataFrame([("f", d, x if isinstance(x, str) else json.dumps(x)) for d, x in rows], LINES)


def test_a_feed_from_its_declaration(spark, scratch):
    source = lines(
        spark,
        (D1, {"sensor": "a", "taken": "2026-03-01T10:00:00Z", "value": 5}),
        (D1, {"sensor": "a", "taken": "2026-03-01T09:00:00Z", "value": "7"}),
        (D1, {"sensor": "a", "taken": "2026-03-01T09:00:00Z", "value": 6, "other": 1}),
        (D1, {"taken": "today"}), (D1, "no json"),
        (D2, {"sensor": "a", "taken": "2026-03-01T23:59:59-01:00"}),
    )
    stored = events.ingest(spark, source, [D1, D2], scratch, spec=READINGS)
    assert stored.columns == ["sensor", "taken", "value", "event_date", "ingested_at", "source_file", "snapshot_date"]
    got = sorted((r.sensor, r.taken, r.value, r.event_date, r.snapshot_date) for r in stored.collect())
    assert got == [
        ("a", dt.datetime(2026, 3, 1, 9), 6, D1, D1), ("a", dt.datetime(2026, 3, 2, 0, 59, 59), None, D2, D2),
    ]
    rejected = events.read_quarantine(spark, Store(scratch), with_corrupt=True, spec=READINGS).collect()
    assert sorted((r.reject_reason, r._corrupt_record or "") for r in rejected) == [
        ("null sensor, invalid taken", ""), ("null sensor, invalid taken", "no json")]
    # A corrected drop replaces its own snapshot only.
    again = events.ingest(spark, lines(spark, (D1, {"sensor": "b", "taken": "2026-03-01"})), [D1], scratch, spec=READINGS)
    assert sorted((r.sensor, r.snapshot_date) for r in again.collect()) == [("a", D2), ("b", D1)]
    assert events.read_quarantine(spark, Store(scratch), with_corrupt=True, spec=READINGS).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_client_feed_equals_plain_reading(spark, scale):
    folder = data_dir(scale)
    typed = jobs.lines(spark, folder, "plays").select("snapshot_date", "source_file", "line").collect()
    fields = jobs.CLIENTS.fields
    best = {}
    texts = {r.line for r in typed}
    # Only the time's parser is the library's; it has its own tests.
    times = {}
    created = []
    for text in texts:
        try:
            value = json.loads(text)
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("created_at"), str):
            created.append((value["created_at"],))
    from tidemark.operators.quality import cast_columns

    parsed = cast_columns(spark.createDataFrame(created, "created_at string"), replace(jobs.CLIENTS, timestamps=("created_at",)))
    times = {r.created_at: r.created_at_c for r in parsed.collect()}
    last = lambda v: (v is None, v or "")
    for r in typed:
        try:
            value = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        own = {f: v if isinstance(v := value.get(f), str) or v is None else json.dumps(v, separators=(",", ":")) for f in fields}
        at = times.get(own["created_at"])
        if own["device_id"] is None or own["app_version"] is None or at is None:
            continue
        order = (at, own["app_version"], last(own["user_id"]), own["created_at"], r.source_file)
        key = (r.snapshot_date, own["device_id"])
        if key not in best or order < best[key][0]:
            best[key] = (order, (own["device_id"], own["user_id"], own["app_version"], at, r.source_file, r.snapshot_date))
    got = jobs.ingest_declared_feed(spark, folder).drop("event_date", "ingested_at").collect()
    assert Counter(map(tuple, got)) == Counter(row for _, row in best.values())


def test_added_field_leaves_landed_snapshots_alone(spark, scratch):
    store = Store(scratch)
    source = lines(
        spark, (D1, {"sensor": "a", "unit": "K"}), (D2, {"sensor": "b", "unit": "C"}), (D2, {"sensor": "c"}), (D2, "broken"))
    short = replace(READINGS, fields=("sensor",), timestamps=(), integers=())
    land(spark, short, source, [D1], store)
    folder = os.path.join(store.bronze("readings"), f"snapshot_date={D1}")
    files = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    longer = replace(short, fields=("sensor", "unit"))
    landed = land(spark, longer, source, [D2], store)
    assert files == {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    assert sorted(map(str, (tuple(r)[:3] for r in landed.drop("ingested_at").collect()))) == sorted(
        map(str, [("a", None, None), ("b", "C", None), ("c", None, None), (None, None, "broken")]))
    # A snapshot that was landed with the field must have it.
    part = os.path.join(store.bronze("readings"), f"snapshot_date={D2}")
    spark.createDataFrame([("x",)], "sensor string").write.mode("overwrite").parquet(part)
    with pytest.raises(SchemaMismatch):
        read_landed(spark, longer, store)


def test_added_field_job(spark):
    folder = data_dir("sf0.001")
    got = jobs.land_added_field(spark, folder).drop("ingested_at")
    assert Counter(map(tuple, got.drop("app_version").collect())) == Counter(
        map(tuple, jobs.land_events(spark, folder).drop("ingested_at").collect()))
    since = dt.date(2026, 3, 15)
    versions = Counter(r[0] for r in got.where(F.col("snapshot_date") >= since).select("app_version").collect())
    want = Counter()
    for r in jobs.lines(spark, folder, "plays").where(F.col("snapshot_date") >= since).select("line").collect():
        try:
            value = json.loads(r.line)
        except ValueError:
            value = None
        if r.line.strip():
            want[value.get("app_version") if isinstance(value, dict) else None] += 1
    assert versions == want and len(want) > 1
    assert got.where((F.col("snapshot_date") < since) & F.col("app_version").isNotNull()).count() == 0


@pytest.mark.parametrize("dropped", [("null user_id",), ("null play_id", "ms_played <= 0")])
def test_replayed_quarantine_equals_refining_under_the_new_rules(spark, dropped):
    folder = data_dir("odd")
    raw = jobs.play_drops(spark, folder)
    replayed = jobs.quarantine_replay(spark, folder, dropped).collect()
    old = events.plan_refine(raw, RunContext())
    assert len(replayed) == old.quarantine.count()
    lenient = replace(PLAYS, rules=tuple(r for r in PLAYS.rules if r.label not in dropped))
    new = events.plan_refine(raw, RunContext(), spec=lenient)
    assert Counter(r.new_reject_reason for r in replayed if r.outcome == "rejected") == Counter(
        r.reject_reason for r in new.quarantine.collect())
    row = lambda r: (r.snapshot_date, r.play_id, r.user_id, r.content_id, r.device_id, r.source_file)
    stored = Counter(row(r) for r in replayed if r.outcome == "stored")
    kept = Counter(map(row, new.silver.collect()))
    assert stored and not stored - kept
    # All else that is kept now was kept before.
    assert not kept - stored - Counter(map(row, old.silver.collect()))


def test_passing_rows_compete_with_stored_ones(spark):
    def play(pid, user, ms="5", created="2026-03-01T10:00:00"):
        return (pid, user, "c", "d", "2026-03-01T10:00:00", created, None, ms, D1, "f")

    rows = [
        play("a", None), play("a", None), play("a", "u", created="2026-03-01T09:00:00"),
        play("b", None), play("b", None), play("b", "u", created="2026-03-01T11:00:00"),
        play("c", None, ms="05"), play("c", None), play("d", None, ms="x"),
    ]
    raw = spark.createDataFrame(rows, drop_table_schema(PLAYS))
    rejected = events.plan_refine(raw, RunContext()).quarantine
    got = Counter((r.play_id, r.ms_played, r.outcome) for r in reconsider(rejected, raw, ["null user_id"]).collect())
    assert got == Counter({
        ("a", "5", "duplicate"): 2, ("b", "5", "stored"): 1, ("b", "5", "duplicate"): 1,
        ("c", "05", "stored"): 1, ("c", "5", "duplicate"): 1, ("d", "x", "rejected"): 1,
    })
    with pytest.raises(ValueError):
        reconsider(rejected, raw, ["no such rule"])
