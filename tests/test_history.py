import datetime as dt

from tidemark.operators.history import (
    as_of,
    incoming_versions,
    integrity_problems,
    scd2_merge,
    tier_transitions,
    tracked_history,
)
from tidemark.spec import USERS_HISTORY

RUN = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# A made-up subscriber who joins in autumn, moves in winter and upgrades in spring.
T0, T1, T2 = dt.datetime(2025, 10, 4, 21, 12), dt.datetime(2026, 1, 17, 6, 30), dt.datetime(2026, 3, 11, 13, 5)
D1, D2, D3 = dt.date(2026, 3, 4), dt.date(2026, 3, 7), dt.date(2026, 3, 12)
SCHEMA = ("user_id string, email string, country string, plan_tier string, valid_from timestamp, "
          "snapshot_date date, source_file string")


def extract(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return incoming_versions(df, RUN)


def empty(spark):
    return spark.createDataFrame([], USERS_HISTORY)


def merge_all(spark, *batches):
    hist = empty(spark)
    for rows in batches:
        hist = spark.createDataFrame(scd2_merge(hist, extract(spark, rows)).collect(), USERS_HISTORY)
    return sorted(hist.collect(), key=lambda r: (r.user_id, r.valid_from))


def u(uid="u1", country="NO", tier="student", at=T0, snap=D1, email="kari@mail.example"):
    return (uid, email, country, tier, at, snap, "f")


def spans(rows):
    return [(r.user_id, r.country, r.plan_tier, r.valid_from, r.valid_to, r.is_current) for r in rows]


def test_history_follows_each_user_on_its_own(spark):
    rows = merge_all(
        spark,
        [u(), u(uid="u2", at=T1)],
        [u(country="SE", at=T1, snap=D2), u(uid="u2", at=T1, snap=D2)],
        [u(country="SE", tier="family", at=T2, snap=D3)],
    )
    assert spans(rows) == [
        ("u1", "NO", "student", T0, T1, False),
        ("u1", "SE", "student", T1, T2, False),
        ("u1", "SE", "family", T2, None, True),
        ("u2", "NO", "student", T1, None, True),
    ]
    assert [r.snapshot_date for r in rows] == [D1, D2, D3, D2]


def test_merging_an_extract_again_changes_nothing(spark):
    moved = [u(country="FI", at=T2, snap=D2)]
    assert merge_all(spark, [u()], moved, moved, moved) == merge_all(spark, [u()], moved)


def test_order_of_runs_does_not_matter(spark):
    a = [u()]
    b = [u(tier="premium", at=T1, snap=D2)]
    c = [u(country="DE", tier="premium", at=T2, snap=D3)]
    forward = [(r.valid_from, r.valid_to, r.plan_tier, r.snapshot_date) for r in merge_all(spark, a, b, c)]
    backward = [(r.valid_from, r.valid_to, r.plan_tier, r.snapshot_date) for r in merge_all(spark, c, b, a)]
    assert forward == backward


def test_earlier_snapshot_never_displaces_later_copy(spark):
    rows = merge_all(spark, [u(snap=D3, email="new@example.com")], [u(snap=D1, email="old@example.com")])
    assert [r.email for r in rows] == ["new@example.com"]


def test_absent_user_stays_current(spark):
    rows = merge_all(spark, [u(), u(uid="u2")], [u(snap=D2)])
    assert {r.user_id: r.is_current for r in rows} == {"u1": True, "u2": True}


def test_tracked_view_ignores_email_only_change(spark):
    rows = merge_all(spark, [u()], [u(at=T1, snap=D2, email="x@example.com")])
    assert len(rows) == 2
    hist = spark.createDataFrame(rows, USERS_HISTORY)
    tracked = tracked_history(hist).collect()
    assert len(tracked) == 1 and tracked[0].valid_from == T0 and tracked[0].is_current


def test_tracked_view_splits_on_late_change(spark):
    # student at T0 and again at T2, then a late premium at T1 in between.
    rows = merge_all(spark, [u()], [u(at=T2, snap=D3)], [u(tier="premium", at=T1, snap=D2)])
    tracked = tracked_history(spark.createDataFrame(rows, USERS_HISTORY)).collect()
    assert sorted((r.plan_tier, r.valid_from) for r in tracked) == [("premium", T1), ("student", T0), ("student", T2)]


def test_integrity_check_flags_each_breach(spark):
    good = merge_all(spark, [u()], [u(tier="premium", at=T1, snap=D2)])
    assert integrity_problems(spark.createDataFrame(good, USERS_HISTORY)).count() == 0
    bad = [
        ("a", "e", "PL", "free", T0, T1, True, RUN, "f", D1),
        ("a", "e", "PL", "free", T1, None, True, RUN, "f", D1),
        ("b", "e", "PL", "free", T0, T2, False, RUN, "f", D1),
        ("c", "e", "PL", "free", T0, None, False, RUN, "f", D1),
        ("d", "e", "PL", "free", T0, T0, False, RUN, "f", D1),
        ("d", "e", "PL", "free", T0, None, True, RUN, "f", D1),
    ]
    got = {(r.user_id, r.problem) for r in integrity_problems(spark.createDataFrame(bad, USERS_HISTORY)).collect()}
    assert ("a", "several current versions") in got
    assert ("a", "current flag mismatch") in got
    assert ("b", "no current version") in got and ("b", "broken chain") in got
    assert ("c", "no current version") in got and ("c", "current flag mismatch") in got
    assert ("d", "repeated version") in got


def test_as_of_and_transitions(spark):
    rows = merge_all(spark, [u()], [u(tier="premium", at=T1, snap=D2)])
    hist = spark.createDataFrame(rows, USERS_HISTORY)
    from pyspark.sql import functions as F
    at = as_of(hist, F.lit(dt.datetime(2025, 12, 24, tzinfo=dt.timezone.utc)).cast("timestamp")).collect()
    assert [r.plan_tier for r in at] == ["student"]
    tr = tier_transitions(hist).collect()
    assert [(r.change_date, r.from_tier, r.to_tier, r.users) for r in tr] == [(T1.date(), "student", "premium", 1)]


def test_merge_plan_has_one_exchange(spark):
    merged = scd2_merge(empty(spark), extract(spark, [u()]))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_chunked_timelines_give_the_same_history(spark):
    # A made-up user with many versions, merged as a hot key and as a plain one.
    many = [u(tier=f"t{i % 3}", at=T0.replace(day=1 + i % 28, hour=i % 24), snap=D1) for i in range(200)]
    many += [u(uid="u2"), u(uid="u2", tier="premium", at=T1, snap=D2)]
    incoming = extract(spark, many)
    plain = sorted(tuple(r) for r in scd2_merge(empty(spark), incoming).collect())
    chunked = sorted(tuple(r) for r in scd2_merge(empty(spark), incoming, hot=["u1", "u9"]).collect())
    assert plain == chunked
    assert sum(r[6] for r in chunked if r[0] == "u1") == 1


def test_chunked_views_equal_plain_views(spark):
    # A made-up user with many versions; the views must not depend on chunking.
    many = [u(tier=f"t{i % 3}", country="PL" if i % 5 else "DE", at=T0.replace(day=1 + i % 28, hour=i % 24), snap=D1)
            for i in range(200)]
    many += [u(uid="u2"), u(uid="u2", tier="premium", at=T1, snap=D2)]
    hist = spark.createDataFrame(scd2_merge(empty(spark), extract(spark, many)).collect(), USERS_HISTORY)
    hot = ["u1"]
    for view in (tracked_history, tier_transitions, integrity_problems):
        plain = sorted(tuple(r) for r in view(hist).collect())
        chunked = sorted(tuple(r) for r in view(hist, hot=hot).collect())
        assert plain == chunked, view.__name__
    broken = hist.where(~((hist.user_id == "u1") & (hist.plan_tier == "t1")))
    plain = sorted(tuple(r) for r in integrity_problems(broken).collect())
    assert plain and plain == sorted(tuple(r) for r in integrity_problems(broken, hot=hot).collect())
