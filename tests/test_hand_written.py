"""Jobs over small tables written for the test, with the rows that must come out."""

import datetime as dt
import json

import pytest

from tidemark.plans import jobs
from tidemark.sources.tables import read_or_empty
from tidemark.spec import PLAYS, USERS, USERS_HISTORY, drop_table_schema

D0, D1, D2 = dt.date(2026, 2, 28), dt.date(2026, 3, 1), dt.date(2026, 3, 2)
at = lambda text: text and dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two extracts over a stored history of two users, two plays, and users sent as JSON lines."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("play_drops", [
        ("p1", "a", "c", "d", "2026-03-01T10:00:00", None, None, "5", D1, "f1"),
        (None, "a", "", None, "soon", None, None, "-1", D2, "f2"),
    ], drop_table_schema(PLAYS))
    write("user_drops", [
        ("a", "a@x", "PL", "free", "2026-01-01T00:00:00", None, D1, "u1"),
        ("a", "a@x", "PL", "family", "2026-01-01T00:00:00", "2026-03-02T08:00:00Z", D2, "u2"),
        ("b", None, "DE", "free", "2026-02-01T00:00:00", None, D2, "u2"),
        ("b", "b@x", "DE", "free", "never", "2026-13-01", D2, "u2"),
    ], drop_table_schema(USERS))
    write("user_history", [
        ("a", "a@x", "PL", "free", at("2026-01-01"), None, True, at("2026-02-28T02:00:00"), "u0", D0),
        ("z", "z@x", None, "free", at("2026-01-05"), None, True, at("2026-02-28T02:00:00"), "u0", D0),
    ], USERS_HISTORY)
    lines = [
        {"user_id": "n", "email": "n@x", "created_at": "2026-03-01T00:00:00", "country": {"code": "PL", "share": 0.50}},
        {"user_id": "n", "email": "n@x", "created_at": "2026-03-01T00:00:00", "updated_at": "2026-03-02T00:00:00", "plan_tier": 1},
        "not json", " ",
    ]
    write("drop_lines", [
        (i, "users", d, f"l{i}", 1, x if isinstance(x, str) else json.dumps(x)) for i, (d, x) in enumerate(zip((D1, D2, D2, D2), lines, strict=True))
    ], jobs.LINES_SCHEMA)
    return folder


def rows(df, *without):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=str)


def test_provenance(spark, tables):
    stamp = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    got = jobs.provenance(spark, tables, stamp)
    assert got.columns == [*PLAYS.fields, "ingested_at", "source_file", "snapshot_date"]
    assert rows(got) == sorted([
        ("p1", "a", "c", "d", "2026-03-01T10:00:00", None, None, "5", at("2026-04-01"), "f1", D1),
        (None, "a", "", None, "soon", None, None, "-1", at("2026-04-01"), "f2", D2),
    ], key=str)


HISTORY = [
    ("a", "a@x", "PL", "free", at("2026-01-01"), at("2026-03-02T08:00:00"), False, "u1", D1),
    ("a", "a@x", "PL", "family", at("2026-03-02T08:00:00"), None, True, "u2", D2),
    ("z", "z@x", None, "free", at("2026-01-05"), None, True, "u0", D0),
]


def test_current_dimension(spark, tables):
    assert rows(jobs.current_dimension(spark, tables), "ingested_at") == sorted((r for r in HISTORY if r[6]), key=str)


def test_refined_and_rejected_users(spark, tables):
    assert rows(jobs.refine_dimension(spark, tables), "ingested_at") == sorted(HISTORY, key=str)
    rejected = jobs.quarantine_dimension(spark, tables)
    assert rows(rejected.select("user_id", "email", "created_at_c", "updated_at_c", "reject_reason", "source_file", "snapshot_date")) == sorted([
        ("b", None, at("2026-02-01"), None, "null email", "u2", D2),
        ("b", "b@x", None, None, "invalid updated_at, null valid_from", "u2", D2),
    ], key=str)


def test_landed_and_ingested_users(spark, tables):
    assert rows(jobs.land_dimension(spark, tables), "ingested_at") == sorted([
        ("n", "n@x", '{"code":"PL","share":0.5}', None, "2026-03-01T00:00:00", None, None, "l0", D1),
        ("n", "n@x", None, "1", "2026-03-01T00:00:00", "2026-03-02T00:00:00", None, "l1", D2),
        (None, None, None, None, None, None, "not json", "l2", D2),
    ], key=str)
    assert rows(jobs.ingest_dimension(spark, tables), "ingested_at") == sorted([
        ("n", "n@x", '{"code":"PL","share":0.5}', None, at("2026-03-01"), at("2026-03-02"), False, "l0", D1),
        ("n", "n@x", None, "1", at("2026-03-02"), None, True, "l1", D2),
    ], key=str)


def test_stored_or_empty_history(spark, tables):
    stored = rows(jobs.read_or_empty_job(spark, tables))
    assert [r[0] for r in stored] == ["a", "z"] and stored[0][7] == at("2026-02-28T02:00:00")
    assert rows(read_or_empty(spark, f"{tables}/none-yet", USERS_HISTORY)) == []


def test_stored_schemas(spark, tables):
    got = {}
    for table, position, column, kind in rows(jobs.silver_schema_check(spark, tables)):
        got[table, position] = f"{column} {kind}"
    assert [got["plays", i] for i in range(1, 13)] == [
        "play_id string", "user_id string", "content_id string", "device_id string", "played_at timestamp",
        "created_at timestamp", "updated_at timestamp", "ms_played bigint", "event_date date", "ingested_at timestamp",
        "source_file string", "snapshot_date date"]
    assert [got["users", i] for i in range(1, 11)] == [
        "user_id string", "email string", "country string", "plan_tier string", "valid_from timestamp", "valid_to timestamp",
        "is_current boolean", "ingested_at timestamp", "source_file string", "snapshot_date date"]
    assert len(got) == 22
