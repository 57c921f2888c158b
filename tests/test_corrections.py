"""Taking extracts back, erasing people, and publishing what a merge changed."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import history
from tidemark.plans import dimension, erasure, events, jobs
from tidemark.plans.store import Store
from tidemark.session import RunContext
from tidemark.sources import fs, sinks
from tidemark.sources.tables import snapshots_scan
from tidemark.spec import PLAYS, USERS, USERS_HISTORY, drop_table_schema

D1, D2, D3 = (dt.date(2026, 3, d) for d in (1, 2, 3))


def rows(df, *without):
    return Counter(tuple(r) for r in df.drop("ingested_at", *without).collect())


def user(uid, changed, day, tier="free", mail="e"):
    return (uid, mail, "PL", tier, "2026-01-01T00:00:00", changed, day, f"f{day}")


def users(spark, *own):
    return spark.createDataFrame(list(own), drop_table_schema(USERS))


# ---------------------------------------------------------------- extracts taken back


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retracted_extracts_never_arrived(spark, scale):
    folder = data_dir(scale)
    faulty = ["2026-03-12", "2026-03-28"]
    raw = jobs.user_drops(spark, folder)
    store = jobs._seeded_store(spark, folder, "retract-test")
    merged = rows(dimension.refine(spark, raw, store, retractable=True))
    assert merged == rows(jobs.merged_history(spark, folder))
    others = raw.where(~F.col("snapshot_date").isin([dt.date.fromisoformat(d) for d in faulty]))
    want = rows(dimension.plan_merge(others, jobs.stored_history(spark, folder), RunContext()).history)
    assert want != merged
    assert rows(dimension.retract(spark, store, faulty)) == want
    assert dimension.read_quarantine(spark, store).where(F.col("snapshot_date").cast("string").isin(faulty)).count() == 0
    assert rows(dimension.retract(spark, store, [*faulty, "2030-01-01"])) == want
    assert rows(dimension.refine(spark, raw, store, faulty)) == merged


def test_retracting_gives_back_the_copy_before(spark, scratch):
    store = Store(scratch)
    dimension.refine(spark, users(spark, user("a", None, D1), user("b", None, D1)), store)
    with pytest.raises(ValueError):
        dimension.retract(spark, store, [D1])
    dimension.refine(spark, users(spark, user("a", None, D2, mail="wrong"), user("a", "2026-03-02T08:00:00", D3, "family"), user("c", None, D2)), store, retractable=True)
    got = dimension.retract(spark, store, [D2]).select("user_id", "email", "plan_tier", "is_current", "source_file").collect()
    assert sorted(map(tuple, got)) == [
        ("a", "e", "family", True, f"f{D3}"), ("a", "e", "free", False, f"f{D1}"), ("b", "e", "free", True, f"f{D1}")]
    assert history.integrity_problems(dimension.read_history(spark, store)).count() == 0


# ---------------------------------------------------------------- change sets


def version(uid, start, tier, end=None, mail="e", day=D1):
    at = lambda d: d and dt.datetime(2026, 3, d)
    return (uid, mail, "PL", tier, at(start), at(end), end is None, None, "f", day)


def test_changes_are_told_apart(spark):
    before = spark.createDataFrame([version("a", 1, None), version("b", 1, "free"), version("c", 1, "free"), version("d", 1, "x", 2), version("d", 2, "x")], USERS_HISTORY)
    after = spark.createDataFrame([
        version("a", 1, None, day=D2), version("b", 1, "Free"), version("c", 1, "free", 5), version("c", 5, "free"),
        version("d", 1, None, 3), version("d", 3, "x"), version("d", 2, "x"),
    ], USERS_HISTORY)
    got = {(r.user_id, r.valid_from.day): r.change for r in history.changed_versions(before, after).collect()}
    assert got == {("b", 1): "overwritten", ("c", 1): "relinked", ("c", 5): "added", ("d", 1): "overwritten", ("d", 3): "added"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_lead_to_the_new_history(spark, scale):
    folder = data_dir(scale)
    values = ["user_id", "valid_from", "email", "country", "plan_tier", "valid_to", "is_current"]
    held = {tuple(r)[:2]: tuple(r) for r in jobs.stored_history(spark, folder).select(values).collect()}
    changes = jobs.history_delta(spark, folder).select(values).collect()
    assert changes and len(changes) < jobs.merged_history(spark, folder).count()
    held |= {tuple(r)[:2]: tuple(r) for r in changes}
    assert Counter(held.values()) == Counter(map(tuple, jobs.merged_history(spark, folder).select(values).collect()))


# ---------------------------------------------------------------- erasure


def play(pid, uid, day, ms="5"):
    return (pid, uid, "c", "d", f"{day}T10:00:00", f"{day}T10:00:00", None, ms, day, "f")


def filled(spark, store):
    """Two people over two days, rows about nobody, and one rejected row each."""
    plays = spark.createDataFrame([
        play("1", "a", D1), play("1", "a", D1), play("2", "A", D1), play("3", "a", D1, "x"), play("4", None, D1),
        play("5", "b", D2), play("6", "b", D2, "0"), play("7", "b", D3),
    ], drop_table_schema(PLAYS))
    people = users(spark, user("a", None, D1), user("a", "2026-03-02T00:00:00", D2), user("b", None, D2), user(None, None, D1), user("a", "junk", D2))
    sinks.write_snapshots(plays, store.bronze("plays"), drop_table_schema(PLAYS))
    sinks.write_snapshots(people, store.bronze("users"), drop_table_schema(USERS))
    events.refine(spark, plays, store)
    dimension.refine(spark, people, store, retractable=True)
    return plays, people, erasure.personal_tables(store, drop_table_schema(PLAYS), drop_table_schema(USERS))


RECEIPT = {
    "a": dict(raw_plays=3, valid_plays=1, rejected_plays=1, raw_users=3, rejected_users=1, versions=2, extract_copies=2, first_copies=0),
    "nobody": dict.fromkeys(["raw_plays", "valid_plays", "rejected_plays", "raw_users", "rejected_users", "versions", "extract_copies", "first_copies"], 0),
}


def receipt(df):
    return {r["user_id"]: {k: v for k, v in r.asDict().items() if k != "user_id"} for r in df.collect()}


def test_erased_people_leave_every_table_and_stay_out(spark, scratch):
    store = Store(scratch)
    plays, people, tables = filled(spark, store)
    before = {t.name: Counter(map(tuple, t.read(spark).collect())) for t in tables}
    subject = {t.name: t.schema.names.index("user_id") for t in tables}
    want = {k: Counter({r: n for r, n in c.items() if r[subject[k]] != "a"}) for k, c in before.items()}
    assert receipt(erasure.erase(spark, store, ["a", "nobody", None, "a"], tables, "r1")) == RECEIPT
    assert {t.name: Counter(map(tuple, t.read(spark).collect())) for t in tables} == want
    for old in sinks.set_aside_copies(spark, dimension.history_path(store)):
        assert spark.read.parquet(old).where("user_id = 'a'").count() == 0
    # The receipt stays the same, and neither refining nor merging brings anyone back.
    assert receipt(erasure.erase(spark, store, ["a", "nobody"], tables, "r1")) == RECEIPT
    events.refine(spark, plays, store)
    dimension.refine(spark, people, store)
    assert {t.name: t.read(spark).where("user_id = 'a'").count() for t in tables if "raw" not in t.name} == {
        t.name: 0 for t in tables if "raw" not in t.name}
    assert events.read_quarantine(spark, store).where("user_id is null").count() == 1


@pytest.mark.parametrize("stop_at", [1, 4, 6])
def test_a_stopped_erasure_is_finished_by_the_next_run(spark, scratch, monkeypatch, stop_at):
    store = Store(scratch)
    _, _, tables = filled(spark, store)
    calls = []

    def stopping(*args, real=erasure._rewrite):
        calls.append(args)
        if len(calls) == stop_at:
            if stop_at % 2:  # half of the stops come right after the table was replaced
                real(*args)
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(erasure, "_rewrite", stopping)
    with pytest.raises(RuntimeError):
        erasure.erase(spark, store, ["a", "nobody"], tables, "r1")
    monkeypatch.undo()
    assert all(t.read(spark).where("user_id = 'b'").count() for t in tables if t.name != "first_copies" and t.name != "rejected_users")
    assert receipt(erasure.erase(spark, store, ["a", "nobody"], tables, "r1")) == RECEIPT
    assert not any(t.read(spark).where("user_id = 'a'").count() for t in tables)


def test_erase_users_job(spark):
    folder = data_dir("odd")
    merged, drops = jobs.merged_history(spark, folder), jobs.user_drops(spark, folder)
    latest = events.snapshot_dates(drops)[-7:]
    seen = {r[0] for r in snapshots_scan(drops, latest).select("user_id").collect()}
    gone = {r[0] for r in merged.select("user_id").collect()} - seen | {"u0000000007"}
    plan = events.plan_refine(jobs.play_drops(spark, folder), RunContext())
    users_plan = dimension.plan_merge(drops, jobs.stored_history(spark, folder), RunContext())
    counted = [jobs.play_drops(spark, folder), plan.silver, plan.quarantine, drops, users_plan.quarantine, merged]
    counts = [Counter(r[0] for r in df.select("user_id").collect()) for df in counted]
    assert sorted(map(tuple, jobs.erase_users(spark, folder).collect())) == sorted((u, *(c[u] for c in counts)) for u in gone)


# ---------------------------------------------------------------- old versions of the history


def test_one_old_version_stays(spark, scratch):
    store = Store(scratch)
    path = dimension.history_path(store)
    for day in (D1, D2, D3):
        dimension.refine(spark, users(spark, user("a", f"{day}T01:00:00", day)), store)
        assert len(sinks.set_aside_copies(spark, path)) == (0 if day == D1 else 1)
    assert dimension.read_history(spark, store).count() == 3
    assert spark.read.parquet(sinks.set_aside_copies(spark, path)[0]).count() == 2
    assert [n for n in fs.list_names(spark, fs.parent_and_name(path)[0]) if "staging" in n] == []
