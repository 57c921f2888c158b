import datetime as dt

from tidemark.operators.dedup import dedup_dimension, dedup_events
from tidemark.operators.quality import (
    conform_events,
    split_quarantine,
    split_valid,
    validate,
    version_timestamp,
)
from tidemark.spec import PLAYS, PLAYS_SILVER, USERS, drop_table_schema

RUN = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
MONDAY, TUESDAY = dt.date(2026, 3, 9), dt.date(2026, 3, 10)


def play(**values):
    """A made-up record of a lunch-break podcast play; ``values`` replace its fields."""
    row = dict.fromkeys(f.name for f in drop_table_schema(PLAYS))
    row |= {
        "play_id": "lunch-7", "user_id": "mira", "content_id": "podcast-12", "device_id": "kitchen",
        "played_at": "2026-03-09T12:15:42", "created_at": "2026-03-09T12:47:03", "ms_played": "1861000",
        "snapshot_date": MONDAY, "source_file": "monday.json",
    }
    assert values.keys() <= row.keys()
    return tuple((row | values).values())


def plays(spark, rows):
    return spark.createDataFrame(rows, drop_table_schema(PLAYS))


def refined(spark, rows, **how):
    return dedup_events(split_valid(validate(plays(spark, rows), PLAYS)), **how)


def test_labels_name_every_broken_rule_in_order(spark):
    cases = {
        "": play(),
        "invalid played_at": play(played_at="12:15 on Monday", updated_at="never"),
        "invalid ms_played": play(ms_played="31 min"),
        "ms_played <= 0": play(ms_played=" -1 "),
        "null play_id, ms_played <= 0": play(play_id=None, ms_played="+0"),
        "null user_id, invalid played_at": play(user_id=None, played_at="2026-04-31T08:00:00"),
        "null play_id, null user_id, invalid played_at, invalid ms_played": play(
            play_id=None, user_id=None, played_at="", ms_played="9223372036854775808"
        ),
    }
    labelled = validate(plays(spark, list(cases.values())), PLAYS)
    assert [r.reject_reason for r in labelled.collect()] == list(cases)
    assert split_valid(labelled).count() == 1
    assert [r.reject_reason for r in split_quarantine(labelled).collect()] == list(cases)[1:]


def test_empty_ids_are_ids(spark):
    assert refined(spark, [play(play_id="", user_id="")]).count() == 1


def test_first_recorded_copy_survives(spark):
    # The player sent the play when it was paused, finished and synchronised.
    copies = [
        play(created_at=f"2026-03-09T{time}", ms_played=ms)
        for time, ms in (("13:20:00", "1900000"), ("12:31:10", "905000"), ("19:02:55", "1861000"))
    ]
    assert [r.ms_played for r in refined(spark, copies).collect()] == ["905000"]


def test_ties_pick_the_same_survivor_in_any_order(spark):
    rows = [
        play(ms_played="64000"), play(ms_played="8000", device_id="tram"), play(ms_played="8000", device_id="desk"),
        play(created_at="unknown", ms_played="2"),
    ]
    for turn in range(len(rows)):
        kept = refined(spark, rows[turn:] + rows[:turn]).collect()
        assert [(r.ms_played, r.device_id) for r in kept] == [("8000", "desk")]


def test_rejected_copy_never_displaces_a_valid_one(spark):
    rows = [play(created_at="2026-03-09T12:00:00", ms_played="-3"), play()]
    assert [r.ms_played for r in refined(spark, rows).collect()] == ["1861000"]


def test_copies_in_two_drops_stay_unless_all_are_compared(spark):
    rows = [play(), play(snapshot_date=TUESDAY, source_file="tuesday.json")]
    assert refined(spark, rows).count() == 2
    assert [r.source_file for r in refined(spark, rows, per_snapshot=False).collect()] == ["monday.json"]


def test_plays_are_dated_by_the_utc_day_they_happened(spark):
    rows = [
        play(play_id="offline", played_at="2026-02-27T06:05:00", snapshot_date=TUESDAY),
        play(play_id="west", played_at="2026-03-09T20:30:00-05:30"),
        play(play_id="east", played_at="2026-03-09T03:00:00+09:00"),
    ]
    dated = {r.play_id: (r.event_date, r.snapshot_date) for r in conform_events(refined(spark, rows), RUN).collect()}
    assert dated == {
        "offline": (dt.date(2026, 2, 27), TUESDAY),
        "west": (TUESDAY, MONDAY),
        "east": (dt.date(2026, 3, 8), MONDAY),
    }


def test_conformed_schema_is_declared(spark):
    out = conform_events(split_valid(validate(plays(spark, [play()]), PLAYS)), RUN)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in PLAYS_SILVER]


def user(**values):
    """A made-up subscriber row; ``values`` replace its fields."""
    row = {
        "user_id": "otto", "email": "otto@mail.example", "country": "AT", "plan_tier": "family",
        "created_at": "2025-11-20T16:40:00", "updated_at": "2026-02-14T07:05:09",
        "snapshot_date": MONDAY, "source_file": "users.json",
    }
    return tuple((row | values).values())


def users(spark, rows):
    return spark.createDataFrame(rows, drop_table_schema(USERS))


def test_dimension_labels(spark):
    cases = {
        "": user(updated_at=None),
        "null user_id, invalid updated_at": user(user_id=None, updated_at="last week"),
        "null email, null valid_from": user(email=None, created_at="", updated_at=None),
    }
    got = [r.reject_reason for r in validate(users(spark, list(cases.values())), USERS).collect()]
    assert got == list(cases)


def test_a_version_starts_at_the_last_change_or_else_at_creation(spark):
    rows = version_timestamp(validate(users(spark, [user(), user(updated_at=None)]), USERS)).collect()
    assert [r.valid_from for r in rows] == [dt.datetime(2026, 2, 14, 7, 5, 9), dt.datetime(2025, 11, 20, 16, 40)]


def test_one_row_per_user_and_extract(spark):
    rows = [
        user(plan_tier="student", updated_at="2026-01-05T00:00:00"), user(), user(),
        user(snapshot_date=TUESDAY), user(user_id="pia"),
    ]
    valid = version_timestamp(split_valid(validate(users(spark, rows), USERS)))

    def kept(**how):
        return sorted((r.user_id, r.snapshot_date, r.plan_tier) for r in dedup_dimension(valid, **how).collect())

    others = [("otto", TUESDAY, "family"), ("pia", MONDAY, "family")]
    assert kept() == [("otto", MONDAY, "student"), *others]
    assert kept(latest=True) == [("otto", MONDAY, "family"), *others]


def test_no_python_evaluation_in_refine_plan(spark):
    out = conform_events(dedup_events(split_valid(validate(plays(spark, [play()]), PLAYS))), RUN)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_cuts_copies_before_the_shuffle(spark):
    out = dedup_events(split_valid(validate(plays(spark, [play()]), PLAYS)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    below_exchange = plan[plan.index("Exchange hashpartitioning"):]
    assert "WindowGroupLimit" in below_exchange
