"""Jobs over the delivered tables: laws that must hold, and DuckDB statements."""

import collections
import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.plans import jobs
from tidemark.plans.oracle import ORACLE_SQL

JOBS = {
    "cast_integers": jobs.cast_integers,
    "cast_timestamps": jobs.cast_timestamps,
    "validate_events": jobs.validate_events,
    "split_valid": jobs.split_valid_events,
    "split_quarantine": jobs.split_quarantine_events,
    "dedup_events": jobs.dedup_events_job,
    "snapshot_counts": jobs.snapshot_counts,
    "daily_event_counts": jobs.daily_event_counts,
    "daily_listeners": jobs.daily_listeners,
    "user_daily_listening": jobs.user_daily_listening,
    "late_events": jobs.late_events,
    "late_arrival_profile": jobs.late_arrival_profile,
    "resent_events": jobs.resent_events,
    "top_content_daily": jobs.top_content_daily,
    "row_reconciliation": jobs.row_reconciliation,
    "dedup_loser_report": jobs.dedup_loser_report,
    "quarantine_report": jobs.quarantine_report,
    "quarantine_rate": jobs.quarantine_rate,
    "missing_snapshots": jobs.missing_snapshots,
    "validate_dimension": jobs.validate_dimension,
    "version_timestamp": jobs.version_timestamp_job,
    "dedup_dimension": jobs.dedup_dimension,
    "dedup_dimension_latest": jobs.dedup_dimension_latest,
    "users_as_of": jobs.users_as_of,
    "plan_transitions": jobs.plan_transitions,
    "vanished_users": jobs.vanished_users,
    "dimension_change_log": jobs.dimension_change_log,
    "dimension_arrival_lag": jobs.dimension_arrival_lag,
    "plays_with_user_version": jobs.plays_with_user_version,
    "daily_plays_by_country": jobs.daily_plays_by_country,
    "daily_plays_by_plan_tier": jobs.daily_plays_by_plan_tier,
    "orphan_plays": jobs.orphan_plays,
    "corrupt_lines": jobs.corrupt_lines,
    "schema_drift_report": jobs.schema_drift_report,
    "snapshot_scan": jobs.snapshot_scan_job,
}
TABLES = ["play_drops", "user_drops", "user_history", "drop_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return get


# The odd tables carry nulls, repeated rows and repeated keys; they are checked
# for the jobs where those matter most.
ODD_CHECKED = ["validate_events", "dedup_events", "row_reconciliation", "dedup_loser_report",
               "dedup_dimension", "users_as_of", "plays_with_user_version", "vanished_users"]
CASES = [(n, "sf0.001") for n in sorted(JOBS)] + [(n, "odd") for n in ODD_CHECKED]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_sql(spark, duck, name, scale):
    folder = data_dir(scale)
    assert set(JOBS) == set(ORACLE_SQL)
    got = _rows(JOBS[name](spark, folder).collect())
    want = _rows(duck(folder).sql(ORACLE_SQL[name]).fetchall())
    assert got == want


def _without_ingest_time(df):
    return _rows(df.drop("ingested_at").collect())


def test_refine_backfill_and_replay_agree(spark):
    folder = data_dir("sf0.001")
    refined = _without_ingest_time(jobs.refine_events(spark, folder))
    assert refined == _without_ingest_time(jobs.backfill_events(spark, folder))
    assert refined == _without_ingest_time(jobs.replay_events(spark, folder))
    lazy = _without_ingest_time(jobs.refined_plays(spark, folder))
    assert refined == lazy


def test_dimension_runs_agree(spark):
    folder = data_dir("sf0.001")
    one_pass = _without_ingest_time(jobs.refine_dimension(spark, folder))
    assert one_pass == _without_ingest_time(jobs.merged_history(spark, folder))
    assert one_pass == _without_ingest_time(jobs.backfill_dimension(spark, folder))
    assert one_pass == _without_ingest_time(jobs.scd2_late_change(spark, folder))
    assert one_pass == _without_ingest_time(jobs.replay_dimension(spark, folder))
    assert jobs.scd2_integrity_check(spark, folder).count() == 0


def test_close_intervals_reproduces_stored_history(spark):
    folder = data_dir("sf0.01")
    assert _rows(jobs.close_intervals(spark, folder).collect()) == _rows(jobs.stored_history(spark, folder).collect())


def test_reconciliation_law(spark):
    for r in jobs.row_reconciliation(spark, data_dir("odd")).collect():
        assert r.raw_rows == r.quarantined_rows + r.duplicate_rows + r.stored_rows
        assert r.stored_rows == r.distinct_play_ids


def test_history_positions(spark):
    rows = jobs.history_ordered(spark, data_dir("sf0.001")).collect()
    assert sorted(r.row_number for r in rows) == list(range(1, len(rows) + 1))
    by_pos = [(r.user_id, r.valid_from) for r in sorted(rows, key=lambda r: r.row_number)]
    assert by_pos == sorted(by_pos)


def test_approximations_within_tolerance(spark):
    folder = data_dir("sf0.01")
    exact = {r.event_date: r.listeners for r in jobs.daily_listeners(spark, folder).collect()}
    for r in jobs.approx_daily_listeners(spark, folder).collect():
        assert abs(r.listeners_estimate - exact[r.event_date]) <= 0.05 * exact[r.event_date]
    silver = jobs.refined_plays(spark, folder)
    values = collections.defaultdict(list)
    for r in silver.select("event_date", "ms_played").collect():
        values[r.event_date].append(r.ms_played)
    for r in jobs.approx_play_duration_quantiles(spark, folder).collect():
        v = sorted(values[r.event_date])
        for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            exact_v = v[max(math.ceil(q * len(v)) - 1, 0)]
            assert abs(est - exact_v) <= 0.05 * abs(exact_v) + 1e-9


def test_quarantine_and_land_keep_every_row(spark):
    folder = data_dir("sf0.001")
    assert jobs.quarantine_sink(spark, folder).count() == jobs.split_quarantine_events(spark, folder).count()
    lines = jobs.lines(spark, folder, "plays")
    non_blank = lines.where(~F.col("line").rlike(r"^\s*$")).count()
    assert jobs.land_events(spark, folder).count() == non_blank


def test_ingest_keeps_corrupt_text_in_quarantine(spark):
    from tidemark.plans import events
    from tidemark.plans.store import Store
    from tidemark.session import work_folder

    folder = data_dir("sf0.01")
    source = jobs.lines(spark, folder, "plays")
    root = work_folder(spark, "ingest-test")
    events.ingest(spark, source, events.snapshot_dates(source), root)
    q = events.read_quarantine(spark, Store(root), with_corrupt=True)
    corrupt = q.where(F.col("_corrupt_record").isNotNull()).collect()
    assert corrupt and all(r.reject_reason.startswith("null play_id, null user_id") for r in corrupt)


def test_tracked_history_keeps_the_versions_sql_keeps(spark, duck):
    from tidemark.plans.oracle import SCD2_TRACKED_KEYS_SQL

    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        tracked = jobs.scd2_tracked(spark, folder).collect()
        got = collections.Counter((r.user_id, r.valid_from) for r in tracked)
        want = collections.Counter((r[0], r[1]) for r in duck(folder).sql(SCD2_TRACKED_KEYS_SQL).fetchall())
        assert got == want
        by_user = collections.defaultdict(list)
        for r in tracked:
            by_user[r.user_id].append(r)
        for rows in by_user.values():
            rows.sort(key=lambda r: r.valid_from)
            assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]


def test_heavy_contents_match_brute_force(spark):
    folder = data_dir("sf0.001")
    plays = jobs.refined_plays(spark, folder).select("event_date", "content_id").collect()
    per_day = collections.Counter(r.event_date for r in plays)
    per_content = collections.Counter((r.event_date, r.content_id) for r in plays)
    want = {k for k, n in per_content.items() if k[1] is not None and n >= 0.01 * per_day[k[0]]}
    got = jobs.approx_top_content(spark, folder).collect()
    assert {(r.event_date, r.content_id) for r in got} == want
    for r in got:
        assert r.plays == per_content[(r.event_date, r.content_id)]
